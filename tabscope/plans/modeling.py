"""Jobs preparing features and training baseline models on accounts and loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.columns import numeric_columns
from tabscope.operators import features as FT
from tabscope.operators import models as M
from tabscope.plans.tables import table
from tabscope.session import new_output_dir


def prune_features(spark: SparkSession, base: str) -> DataFrame:
    """Which account columns are usable features for churn."""
    return FT.prune_features(table(spark, base, "accounts"), "churn")


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """Plan and segment indicators per account, long form."""
    return FT.one_hot_long(table(spark, base, "accounts"), "account_id", ["plan", "segment"])


def encode_target(spark: SparkSession, base: str) -> DataFrame:
    """Account segment as a classification target."""
    e = FT.encode_target(table(spark, base, "accounts"), "account_id", "segment")
    return e.select("account_id", "segment", F.col("label").cast("int").alias("label"), "task")


def top_variance_features(spark: SparkSession, base: str) -> DataFrame:
    """The five loan features with the highest variance."""
    loans = table(spark, base, "loans")
    return FT.top_variance_features(loans, numeric_columns(loans, exclude=("loan_id", "defaulted")), 5)


def _labelled_accounts(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "accounts").where(F.col("churn").isNotNull())


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Stratified 80/20 split of labelled accounts by churn."""
    acc = _labelled_accounts(spark, base)
    return FT.exact_split(acc, ["account_id"], "churn", 0.2, 42).select("account_id", "churn", "split")


def _churn_forest(spark: SparkSession, base: str):
    acc = _labelled_accounts(spark, base)
    feats = [c for c in FT.kept_features(table(spark, base, "accounts"), "churn") if c != "account_id"]
    split = FT.exact_split(acc, ["account_id"], "churn", 0.2, 42)
    out = new_output_dir(spark, "churn_forest")
    split.write.mode("overwrite").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model, names, levels = M.train_forest_classifier(train, feats, "churn", trees=300, seed=42)
    model.write().overwrite().save(f"{out}/model")
    return model, names, levels, feats, test


def forest_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Churn forest trained on the training accounts, scored on the held-out accounts."""
    model, _, levels, feats, test = _churn_forest(spark, base)
    scored = M.apply_model(model, test, feats, levels)
    p = M.positive_probability(scored)
    return scored.select("account_id", "churn", F.when(p > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
                         p.alias("probability"))


def forest_importance(spark: SparkSession, base: str) -> DataFrame:
    """The 15 most important features of the churn forest."""
    model, names, _, _, _ = _churn_forest(spark, base)
    return M.importances(spark, model, names, 15)


def forest_regressor(spark: SparkSession, base: str) -> DataFrame:
    """Interest-rate forest on 80% of loans, scored on the other 20%."""
    loans = table(spark, base, "loans")
    feats = [c for c in loans.columns if c not in ("loan_id", "applied_at", "interest_rate")]
    split = FT.exact_split(loans, loans.columns, None, 0.2, 42)
    out = new_output_dir(spark, "rate_forest")
    split.write.mode("overwrite").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    train = split.where((F.col("split") == "train") & F.col("interest_rate").isNotNull() & ~F.isnan("interest_rate"))
    test = split.where(F.col("split") == "test")
    model, _, levels = M.train_forest_regressor(train, feats, "interest_rate", trees=300, seed=42)
    model.write().overwrite().save(f"{out}/model")
    scored = M.apply_model(model, test, feats, levels)
    return scored.select("loan_id", "interest_rate", F.col("prediction").alias("prediction"))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the rule 'churn when five or more support tickets'."""
    acc = table(spark, base, "accounts").where(F.col("churn").isNotNull())
    scored = acc.select("churn", F.when(F.col("support_tickets") >= 5, 1).otherwise(0).alias("pred"))
    return M.classification_metrics(scored, "churn", "pred")


GRADES = ["A", "B", "C", "D", "E", "F", "G"]


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the rule rate = 5.5 + 3.2 x grade position."""
    loans = table(spark, base, "loans")
    pos = F.array_position(F.array(*[F.lit(g) for g in GRADES]), F.col("grade")) - 1
    scored = loans.where(F.col("grade").isin(GRADES)).select("interest_rate", (5.5 + 3.2 * pos).alias("pred"))
    return M.regression_metrics(scored, "interest_rate", "pred")


def loan_default_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Numeric loan columns compared between defaulted and repaid loans:
    class means, Cohen's d and Welch p-value (identifiers left out)."""
    loans = table(spark, base, "loans")
    feats = numeric_columns(loans, exclude=("loan_id", "defaulted"))
    from tabscope.operators import inference as I
    return I.numeric_drivers(loans, "defaulted", feats)


def mutual_information(spark: SparkSession, base: str) -> DataFrame:
    """The five account features most informative about churn."""
    acc = table(spark, base, "accounts")
    mi = FT.mutual_information(acc, "churn", exclude=["account_id"])
    from pyspark.sql import Window
    w = Window.orderBy(F.col("mi").desc(), F.col("feature"))
    return mi.select(F.row_number().over(w).cast("int").alias("rank"), "feature", F.bround("mi", 3).alias("mi")).where(F.col("rank") <= 5)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ONE_HOT_ENCODE_SQL = (
    "WITH l AS (SELECT 'plan' AS col, plan AS level FROM accounts WHERE plan IS NOT NULL "
    "UNION SELECT 'segment', segment FROM accounts WHERE segment IS NOT NULL), "
    "k AS (SELECT col, level FROM (SELECT col, level, row_number() OVER (PARTITION BY col ORDER BY level) AS r FROM l) WHERE r > 1) "
    "SELECT a.account_id, k.col || '_' || k.level AS feature, "
    "CAST(CASE WHEN (CASE k.col WHEN 'plan' THEN a.plan ELSE a.segment END) = k.level THEN 1 ELSE 0 END AS INTEGER) AS value "
    "FROM accounts a CROSS JOIN k"
)

ENCODE_TARGET_SQL = (
    "SELECT account_id, segment, CAST(dense_rank() OVER (ORDER BY segment) - 1 AS INTEGER) AS label, 'classification' AS task "
    "FROM accounts WHERE segment IS NOT NULL"
)

TOP_VARIANCE_FEATURES_SQL = (
    "SELECT CAST(rank AS INTEGER) AS rank, column_name, variance FROM (SELECT column_name, variance, "
    "row_number() OVER (ORDER BY variance DESC NULLS LAST, ordinal) AS rank FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i} AS ordinal, CASE WHEN count({c}) >= 2 THEN var_samp(CAST({c} AS DOUBLE)) END AS variance FROM loans"
        for i, c in enumerate(["annual_income", "loan_amount", "term_months", "credit_score", "interest_rate", "dti", "employment_years"]))
    + ")) WHERE rank <= 5"
)

CLASSIFICATION_METRICS_SQL = (
    "WITH b AS (SELECT CAST(churn AS VARCHAR) AS a, CASE WHEN support_tickets >= 5 THEN '1' ELSE '0' END AS p "
    "FROM accounts WHERE churn IS NOT NULL), "
    "c AS (SELECT l AS label, (SELECT count(*) FROM b WHERE a = l) AS support, (SELECT count(*) FROM b WHERE p = l) AS predicted, "
    "(SELECT count(*) FROM b WHERE a = l AND p = l) AS tp FROM (SELECT DISTINCT a AS l FROM b)), "
    "m AS (SELECT label, support, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS pr, "
    "CASE WHEN support > 0 THEN tp / support ELSE 0 END AS re, tp FROM c), "
    "f AS (SELECT *, CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END AS f1 FROM m) "
    "SELECT label, round_even(pr, 4) AS precision, round_even(re, 4) AS recall, round_even(f1, 4) AS f1, CAST(support AS BIGINT) AS support FROM f "
    "UNION ALL SELECT 'accuracy', round_even(sum(tp) / sum(support), 4), round_even(sum(tp) / sum(support), 4), "
    "round_even(sum(tp) / sum(support), 4), CAST(sum(support) AS BIGINT) FROM f "
    "UNION ALL SELECT 'macro avg', round_even(avg(pr), 4), round_even(avg(re), 4), round_even(avg(f1), 4), CAST(sum(support) AS BIGINT) FROM f "
    "UNION ALL SELECT 'weighted avg', round_even(sum(pr * support) / sum(support), 4), round_even(sum(re * support) / sum(support), 4), "
    "round_even(sum(f1 * support) / sum(support), 4), CAST(sum(support) AS BIGINT) FROM f"
)

REGRESSION_METRICS_SQL = (
    "WITH b AS (SELECT interest_rate AS y, 5.5 + 3.2 * (list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], grade) - 1) AS p "
    "FROM loans WHERE grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') AND interest_rate IS NOT NULL AND NOT isnan(interest_rate)) "
    "SELECT CAST(count(*) AS BIGINT) AS n, round_even(1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)), 4) AS r2, "
    "round_even(avg(abs(y - p)), 4) AS mae, round_even(sqrt(avg((y - p) ^ 2)), 4) AS rmse FROM b"
)

PRUNE_FEATURES_SQL = (
    "SELECT column_name, reason = 'kept' AS kept, reason FROM (SELECT column_name, CASE WHEN nn = 0 THEN 'all_null' "
    "WHEN is_text AND d > 50 THEN 'high_cardinality' ELSE 'kept' END AS reason FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS nn, count(DISTINCT {c}) AS d, {str(t).upper()} AS is_text FROM accounts"
        for c, t in [("account_id", False), ("company_name", True), ("country", True), ("segment", True), ("plan", True),
                     ("signup_at", False), ("employees", False), ("monthly_fee", False), ("seats", False),
                     ("support_tickets", False), ("nps", False), ("is_active", True)])
    + "))"
)

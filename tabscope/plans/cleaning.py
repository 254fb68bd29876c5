"""Jobs that parse, impute, fill and merge the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.clean import to_flag, to_number, to_timestamp_multi
from tabscope.operators import clean as CL
from tabscope.plans.tables import table
from tabscope.session import new_output_dir
from tabscope.streaming.current_table import merge_batches


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Purchase quantities typed as text, parsed to numbers."""
    p = table(spark, base, "purchases")
    return p.select("txn_id", "ingested_at", "quantity_text", to_number(F.col("quantity_text")).alias("quantity"))


def coerce_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Order dates typed as text, parsed with a list of formats."""
    p = table(spark, base, "purchases")
    return p.select("txn_id", "ingested_at", "order_date_text", to_timestamp_multi(F.col("order_date_text")).alias("order_date"))


def binary_encode(spark: SparkSession, base: str) -> DataFrame:
    """The returned column's yes/no tokens as 1, 0 or null."""
    p = table(spark, base, "purchases")
    return p.select("txn_id", "ingested_at", "returned", to_flag(F.col("returned")).alias("returned_flag"))


def complete_cases(spark: SparkSession, base: str) -> DataFrame:
    """Purchases with both revenue and cost present."""
    return CL.complete_cases(table(spark, base, "purchases"), ["revenue", "cost"], keep=["txn_id"])


LOAN_GAPS = ["annual_income", "credit_score", "dti", "employment_years"]


def impute_mean(spark: SparkSession, base: str) -> DataFrame:
    """Loan applications with numeric gaps filled by column means."""
    return CL.impute_mean(table(spark, base, "loans"), LOAN_GAPS, keep=["loan_id"])


def impute_median(spark: SparkSession, base: str) -> DataFrame:
    """Loan applications with numeric gaps filled by column medians."""
    return CL.impute_median(table(spark, base, "loans"), LOAN_GAPS, keep=["loan_id"])


def impute_mode(spark: SparkSession, base: str) -> DataFrame:
    """Purchases with gaps filled by each column's most frequent value."""
    cols = ["channel", "category", "region", "status", "discount_pct"]
    return CL.impute_mode(table(spark, base, "purchases"), cols, keep=["txn_id"])


def fill_forward(spark: SparkSession, base: str) -> DataFrame:
    """Store revenue and active users carried forward in day order."""
    d = table(spark, base, "daily_metrics")
    return CL.fill_forward(d, ["store_id"], ["day", "reported_at"], ["revenue", "active_users"],
                           keep=["store_id", "day", "reported_at"])


def fill_backward(spark: SparkSession, base: str) -> DataFrame:
    """Store revenue and active users carried backward in day order."""
    d = table(spark, base, "daily_metrics")
    return CL.fill_backward(d, ["store_id"], ["day", "reported_at"], ["revenue", "active_users"],
                            keep=["store_id", "day", "reported_at"])


def current_purchases(spark: SparkSession, base: str) -> DataFrame:
    """One row per transaction: the most recently ingested version."""
    return CL.latest_per_key(table(spark, base, "purchases"), ["txn_id"], "ingested_at")


def current_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """One row per store and day: the most recent report."""
    return CL.latest_per_key(table(spark, base, "daily_metrics"), ["store_id", "day"], "reported_at")


def yearly_batches(df: DataFrame, time_col: str) -> list[tuple[int, DataFrame]]:
    """The rows split into one delivery batch per calendar year of ``time_col``, in order.

    Rows without a time come first, as batch 0. Only the list of years (a
    handful of numbers) reaches the driver; each batch is a range of times,
    which the Parquet scan applies.
    """
    years = sorted(r[0] or 0 for r in df.select(F.year(time_col)).distinct().collect())
    kind, t = df.schema[time_col].dataType.simpleString(), F.col(time_col)
    start = lambda y: F.lit(f"{y:04d}-01-01 00:00:00").cast(kind)
    return [(y, df.where((t >= start(y)) & (t < start(y + 1)) if y else t.isNull())) for y in years]


def _merge_delivered(spark: SparkSession, job: str, rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    root = new_output_dir(spark, job)
    return merge_batches(spark, root, yearly_batches(rows, order_col), keys, order_col)


def purchases_latest_merge(spark: SparkSession, base: str) -> DataFrame:
    """Upsert delivered purchase records, one yearly delivery batch after another,
    into a stored current table with the latest ingested version per txn_id."""
    return _merge_delivered(spark, "current_purchases", table(spark, base, "purchases"), ["txn_id"], "ingested_at")


def daily_metrics_restatement_merge(spark: SparkSession, base: str) -> DataFrame:
    """Apply resends and restatements batch by batch: the latest report per store and day, stored."""
    return _merge_delivered(spark, "current_daily_metrics", table(spark, base, "daily_metrics"), ["store_id", "day"], "reported_at")


def account_revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Completed current purchases joined to accounts: accounts, purchases and revenue per plan and country.

    Only the five columns the roll-up needs are read. Purchases are then
    reduced to one row per account (a partial aggregate, so the account
    holding a tenth of all rows is summed inside each task), which makes the
    join with accounts one-to-one and free of skew; adaptive execution
    broadcasts the accounts side only when its measured size is small.
    """
    needed = table(spark, base, "purchases").select("txn_id", "ingested_at", "account_id", "status", "revenue")
    cur = CL.latest_per_key(needed, ["txn_id"], "ingested_at")
    done = cur.where((F.col("status") == "completed") & F.col("account_id").isNotNull()
                     & F.col("revenue").isNotNull() & ~F.isnan("revenue"))
    per_account = done.groupBy("account_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"))
    acc = table(spark, base, "accounts").select("account_id", "plan", "country")
    j = per_account.join(acc, "account_id")
    return j.groupBy("plan", "country").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("purchases").cast("bigint").alias("purchases"), F.sum("revenue").alias("revenue"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

COERCE_NUMERIC_SQL = (
    "SELECT txn_id, ingested_at, quantity_text, CASE WHEN regexp_matches(s, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN TRY_CAST(s AS DOUBLE) END AS quantity FROM (SELECT *, regexp_replace(replace(quantity_text, ',', ''), '^\\s+|\\s+$', '', 'g') AS s FROM purchases)"
)

COERCE_TIMESTAMP_SQL = (
    "SELECT txn_id, ingested_at, order_date_text, coalesce("
    "CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(s, '%Y-%m-%d') END, "
    "CASE WHEN regexp_matches(s, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(s, '%d/%m/%Y') END, "
    "CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END"
    ") AS order_date FROM (SELECT *, regexp_replace(order_date_text, '^\\s+|\\s+$', '', 'g') AS s FROM purchases)"
)

BINARY_ENCODE_SQL = (
    "SELECT txn_id, ingested_at, returned, CAST(CASE WHEN lower(returned) IN ('yes', 'y', 'true', '1') THEN 1 "
    "WHEN lower(returned) IN ('no', 'n', 'false', '0') THEN 0 END AS INTEGER) AS returned_flag FROM purchases"
)

COMPLETE_CASES_SQL = (
    "SELECT txn_id, revenue, cost FROM purchases WHERE revenue IS NOT NULL AND NOT isnan(revenue) "
    "AND cost IS NOT NULL AND NOT isnan(cost)"
)

IMPUTE_MEAN_SQL = (
    "SELECT loan_id, " + ", ".join(
        f"coalesce(CAST({c} AS DOUBLE), (SELECT avg(CAST({c} AS DOUBLE)) FROM loans)) AS {c}" for c in LOAN_GAPS) + " FROM loans"
)

IMPUTE_MEDIAN_SQL = (
    "SELECT loan_id, " + ", ".join(
        f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM loans)) AS {c}" for c in LOAN_GAPS) + " FROM loans"
)

IMPUTE_MODE_SQL = (
    "SELECT txn_id, " + ", ".join(
        f"coalesce({c}, (SELECT {c} FROM purchases WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if c == 'discount_pct' else ''} "
        f"GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {c}"
        for c in ("channel", "category", "region", "status", "discount_pct")) + " FROM purchases"
)

FILL_FORWARD_SQL = (
    "SELECT store_id, day, reported_at, "
    "last_value(revenue IGNORE NULLS) OVER w AS revenue, last_value(active_users IGNORE NULLS) OVER w AS active_users "
    "FROM daily_metrics WINDOW w AS (PARTITION BY store_id ORDER BY day, reported_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

FILL_BACKWARD_SQL = (
    "SELECT store_id, day, reported_at, "
    "first_value(revenue IGNORE NULLS) OVER w AS revenue, first_value(active_users IGNORE NULLS) OVER w AS active_users "
    "FROM daily_metrics WINDOW w AS (PARTITION BY store_id ORDER BY day, reported_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
)

PURCHASES_LATEST_MERGE_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn FROM purchases) WHERE rn = 1"
)

DAILY_METRICS_RESTATEMENT_MERGE_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY store_id, day ORDER BY reported_at DESC) AS rn "
    "FROM daily_metrics) WHERE rn = 1"
)

ACCOUNT_REVENUE_ROLLUP_SQL = (
    "WITH cur AS (" + PURCHASES_LATEST_MERGE_SQL + ") "
    "SELECT a.plan, a.country, CAST(count(DISTINCT c.account_id) AS BIGINT) AS accounts, CAST(count(*) AS BIGINT) AS purchases, "
    "sum(c.revenue) AS revenue FROM cur c JOIN accounts a ON a.account_id = c.account_id "
    "WHERE c.status = 'completed' AND c.revenue IS NOT NULL AND NOT isnan(c.revenue) GROUP BY 1, 2"
)

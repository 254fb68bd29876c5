"""Jobs on current purchases: one clean table, what moved revenue from month to month, and how churned accounts bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscope.functions.clean import strip_ws, to_flag, to_number, to_timestamp_multi
from tabscope.functions.columns import clean, schema_of
from tabscope.operators import inference as I
from tabscope.operators.clean import latest_per_key
from tabscope.plans.tables import table
from tabscope.session import new_output_dir

LABELS = ("channel", "category", "region", "status", "currency")


def _label(name: str) -> F.Column:
    """Text without white space at its ends, in lower case; empty text is null."""
    return F.nullif(F.lower(strip_ws(F.col(name))), F.lit(""))


def clean_purchase_rows(purchases: DataFrame) -> DataFrame:
    """One typed row per transaction, from its latest version.

    ``unread`` lists the texts that gave no value, as (column_name, text).
    """
    cur = latest_per_key(purchases, ["txn_id"], "ingested_at")
    types = schema_of(cur)
    share = clean("discount_pct", types["discount_pct"])
    parsed = {
        "quantity": ("quantity_text", to_number(F.col("quantity_text"))),
        "order_date": ("order_date_text", to_timestamp_multi(F.col("order_date_text"))),
        "returned_flag": ("returned", to_flag(F.col("returned"))),
    }
    rows = cur.select(
        "txn_id", "account_id", "purchased_at", *[_label(c).alias(c) for c in LABELS],
        *[clean(c, types[c]).alias(c) for c in ("revenue", "cost")],
        F.when(share > 1, share / 100).otherwise(share).alias("discount"),
        *[value.alias(name) for name, (_, value) in parsed.items()],
        *[F.col(text).alias(f"__{name}") for name, (text, _) in parsed.items()])
    unread = F.filter(F.array(*[
        F.when(F.col(name).isNull() & F.col(f"__{name}").isNotNull(),
               F.struct(F.lit(text).alias("column_name"), F.col(f"__{name}").alias("text")))
        for name, (text, _) in parsed.items()]), lambda v: v.isNotNull())
    return rows.withColumn("unread", unread).withColumn("unparsed", F.size("unread")).drop(*[f"__{name}" for name in parsed])


def clean_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Clean, typed purchases, one row per transaction, written; texts that could not be read are written aside."""
    out = new_output_dir(spark, "clean_purchases")
    clean_purchase_rows(table(spark, base, "purchases")).write.parquet(f"{out}/purchases")
    rows = spark.read.parquet(f"{out}/purchases")
    rows.where(F.col("unparsed") > 0).select("txn_id", F.inline("unread")).write.parquet(f"{out}/quarantine")
    return rows.drop("unread")


def monthly_changes(rows: DataFrame, time: str, value: str, dimensions: list[str]) -> DataFrame:
    """What every level of each dimension added to ``value`` compared with the month before.

    Rows are summed per month and level first. Each sum then counts once for
    its own month and once, as the previous figure, for the month after, so no
    month has to be joined with another.
    """
    levels = F.array(*[F.struct(F.lit(d).alias("dimension"), _label(d).alias("level")) for d in dimensions])
    sums = rows.select(F.trunc(time, "month").alias("month"), F.col(value).alias("v"), F.inline(levels)).groupBy(
        "month", "dimension", "level").agg(F.sum("v").alias("v"))
    # every dimension holds all rows, so its own first and last month are those of the table
    span = Window.partitionBy("dimension")
    sums = sums.select("*", F.min("month").over(span).alias("first"), F.max("month").over(span).alias("last"))
    zero = F.lit(0.0)
    sides = F.array(F.struct(F.col("month").alias("m"), F.col("v").alias("now"), zero.alias("before")),
                    F.struct(F.add_months("month", 1).alias("m"), zero.alias("now"), F.col("v").alias("before")))
    pairs = sums.select("dimension", "level", "first", "last", F.inline(sides)).where((F.col("m") > F.col("first")) & (F.col("m") <= F.col("last")))
    both = pairs.groupBy(F.col("m").alias("month"), "dimension", "level").agg(
        F.sum("now").alias("revenue"), F.sum("before").alias("previous_revenue"))
    return both.withColumn("change", F.col("revenue") - F.col("previous_revenue"))


def revenue_change_drivers(spark: SparkSession, base: str) -> DataFrame:
    """How much each channel, category and region added to or took from revenue, month by month."""
    needed = table(spark, base, "purchases").select("txn_id", "ingested_at", "purchased_at", "revenue", "channel", "category", "region")
    cur = latest_per_key(needed, ["txn_id"], "ingested_at")
    cur = cur.where(F.col("purchased_at").isNotNull() & F.col("revenue").isNotNull() & ~F.isnan("revenue"))
    return monthly_changes(cur, "purchased_at", "revenue", ["channel", "category", "region"])


HABITS = ["purchases", "revenue", "mean_revenue", "refund_share", "days_since_last"]


def churn_purchase_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Which buying habits differ between churned and retained accounts.

    Purchases are summed to one row per account inside each task before they
    travel, so an account with many purchases is no burden to the join. The
    features are written, one row per account.
    """
    out = new_output_dir(spark, "account_habits")
    needed = table(spark, base, "purchases").select("txn_id", "ingested_at", "account_id", "purchased_at", "revenue")
    value = F.nanvl("revenue", F.lit(None).cast("double"))
    latest_per_key(needed, ["txn_id"], "ingested_at").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(value).alias("revenue"), F.avg(value).alias("mean_revenue"),
        F.avg((value < 0).cast("double")).alias("refund_share"), F.max("purchased_at").alias("last")).write.parquet(f"{out}/sums")
    sums = spark.read.parquet(f"{out}/sums")
    end = sums.agg(F.max("last").alias("end")).select("end").scalar()
    acc = table(spark, base, "accounts").where(F.col("churn").isNotNull()).select("account_id", "churn")
    seconds = F.extract(F.lit("DAY"), end - F.col("last")) * 86400 + F.extract(F.lit("HOUR"), end - F.col("last")) * 3600 \
        + F.extract(F.lit("MINUTE"), end - F.col("last")) * 60 + F.extract(F.lit("SECOND"), end - F.col("last"))
    acc.join(sums, "account_id", "left").select(
        "account_id", "churn", F.coalesce("purchases", F.lit(0)).alias("purchases"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "mean_revenue", "refund_share", (seconds.cast("double") / 86400).alias("days_since_last")).write.parquet(f"{out}/accounts")
    return I.numeric_drivers(spark.read.parquet(f"{out}/accounts"), "churn", HABITS)


def retention(rows: DataFrame, who: str, time: str, value: str) -> DataFrame:
    """For everyone who first appears in the same month, how many return in each later month and what ``value`` they add up to.

    Rows are summed per person and month first, so one with many rows is no
    burden. Months without anyone are kept, up to the last month of all rows.
    """
    month = F.trunc(time, "month").alias("month")
    own = rows.groupBy(who, month).agg(F.sum(F.nanvl(value, F.lit(None).cast("double"))).alias("value"))
    own = own.withColumn("cohort", F.min("month").over(Window.partitionBy(who)))
    cells = own.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("value").alias("value"))
    # from here on there is one row per pair of months
    cells = cells.withColumn("last", F.max("month").over(Window.partitionBy(F.lit(0))))
    cohorts = cells.groupBy("cohort").agg(F.max("last").alias("last"), F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "value")))).alias("found"))
    months = cohorts.select("cohort", "found", F.posexplode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month_no", "month"))
    months = months.select("cohort", "month_no", F.col("found")[F.col("cohort")]["active"].alias("accounts"),
                           F.coalesce(F.col("found")[F.col("month")]["active"], F.lit(0)).alias("active"), F.coalesce(F.col("found")[F.col("month")]["value"], F.lit(0.0)).alias("value"))
    return months.select("cohort", "month_no", "accounts", "active", (100 * F.col("active") / F.col("accounts")).alias("retention_pct"), "value")


def purchase_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many accounts still buy in each month after their first purchase, and the revenue they bring."""
    needed = table(spark, base, "purchases").select("txn_id", "ingested_at", "account_id", "purchased_at", "revenue")
    cur = latest_per_key(needed, ["txn_id"], "ingested_at").where("account_id is not null and purchased_at is not null")
    return retention(cur, "account_id", "purchased_at", "revenue").withColumnRenamed("value", "revenue")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CURRENT = "(SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)"
_REVENUE = "CASE WHEN NOT isnan(revenue) THEN revenue END"

REVENUE_CHANGE_DRIVERS_SQL = (
    f"WITH cur AS (SELECT * FROM {_CURRENT} WHERE purchased_at IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)), "
    "s AS (" + " UNION ALL ".join(
        f"SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, '{d}' AS dimension, "
        f"nullif(lower(regexp_replace({d}, '^\\s+|\\s+$', '', 'g')), '') AS level, sum(revenue) AS v FROM cur GROUP BY ALL"
        for d in ("channel", "category", "region")) + "), "
    "m AS (SELECT DISTINCT CAST(x AS DATE) AS month FROM (SELECT unnest(generate_series((SELECT min(month) FROM s)::TIMESTAMP "
    "+ INTERVAL 1 MONTH, (SELECT max(month) FROM s)::TIMESTAMP, INTERVAL 1 MONTH)) AS x)), "
    "k AS (SELECT DISTINCT dimension, level FROM s) "
    "SELECT m.month, k.dimension, k.level, coalesce(a.v, 0) AS revenue, coalesce(b.v, 0) AS previous_revenue, "
    "coalesce(a.v, 0) - coalesce(b.v, 0) AS change FROM m CROSS JOIN k "
    "LEFT JOIN s a ON a.month = m.month AND a.dimension = k.dimension AND a.level IS NOT DISTINCT FROM k.level "
    "LEFT JOIN s b ON b.month = m.month - INTERVAL 1 MONTH AND b.dimension = k.dimension AND b.level IS NOT DISTINCT FROM k.level "
    "WHERE a.month IS NOT NULL OR b.month IS NOT NULL"
)

ACCOUNT_HABITS_SQL = (
    f"WITH cur AS (SELECT *, {_REVENUE} AS rev FROM {_CURRENT}), "
    "s AS (SELECT account_id, count(*) AS purchases, sum(rev) AS revenue, avg(rev) AS mean_revenue, "
    "avg(CASE WHEN rev < 0 THEN 1.0 WHEN rev IS NOT NULL THEN 0.0 END) AS refund_share, max(purchased_at) AS last FROM cur GROUP BY 1) "
    "SELECT churn, coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue, mean_revenue, refund_share, "
    "epoch((SELECT max(purchased_at) FROM cur) - last) / 86400 AS days_since_last "
    "FROM accounts LEFT JOIN s USING (account_id) WHERE churn IS NOT NULL"
)
CHURN_PURCHASE_DRIVERS_SQL = (
    f"WITH h AS ({ACCOUNT_HABITS_SQL}), f AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, churn, CAST({c} AS DOUBLE) AS v FROM h WHERE {c} IS NOT NULL" for c in HABITS) + ") "
    "SELECT feature, count(*) FILTER (WHERE churn = 1) AS n_1, count(*) FILTER (WHERE churn = 0) AS n_0, "
    "avg(v) FILTER (WHERE churn = 1) AS mean_1, avg(v) FILTER (WHERE churn = 0) AS mean_0 FROM f GROUP BY 1 "
    "HAVING n_1 >= 5 AND n_0 >= 5"
)
CLEAN_PURCHASES_SQL = (
    "SELECT txn_id, account_id, purchased_at, "
    + ", ".join(f"nullif(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '') AS {c}" for c in LABELS)
    + f", {_REVENUE} AS revenue, CASE WHEN NOT isnan(cost) THEN cost END AS cost, "
    "CASE WHEN isnan(discount_pct) THEN NULL WHEN discount_pct > 1 THEN discount_pct / 100 ELSE discount_pct END AS discount "
    f"FROM {_CURRENT}"
)

PURCHASE_RETENTION_SQL = (
    f"WITH cur AS (SELECT account_id, date_trunc('month', purchased_at) AS month, {_REVENUE} AS v FROM {_CURRENT} "
    "WHERE account_id IS NOT NULL AND purchased_at IS NOT NULL), "
    "a AS (SELECT account_id, min(month) AS cohort FROM cur GROUP BY 1), "
    "c AS (SELECT cohort, count(*) AS accounts FROM a GROUP BY 1), "
    "g AS (SELECT cohort, accounts, unnest(generate_series(cohort::TIMESTAMP, (SELECT max(month) FROM cur)::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM c), "
    "s AS (SELECT cohort, month, count(DISTINCT account_id) AS active, sum(v) AS revenue FROM cur JOIN a USING (account_id) GROUP BY 1, 2) "
    "SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, g.month) AS INTEGER) AS month_no, accounts, coalesce(active, 0) AS active, "
    "100 * coalesce(active, 0) / accounts AS retention_pct, coalesce(revenue, 0) AS revenue FROM g LEFT JOIN s USING (cohort, month)"
)

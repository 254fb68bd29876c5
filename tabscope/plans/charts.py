"""Jobs producing chart data from the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators import summaries as S
from tabscope.operators.bootstrap import scatter_band
from tabscope.functions.columns import numeric_columns
from tabscope.plans.tables import table


def mean_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Average purchase revenue per category, highest first."""
    m = S.mean_by_group(table(spark, base, "purchases"), "category", "revenue")
    return m.select("category", "rows", F.col("mean").alias("mean_revenue"), "rank")


def rate_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate in percent per plan."""
    r = S.rate_by_group(table(spark, base, "accounts"), "plan", "churn")
    return r.select("plan", F.col("rows").alias("accounts"), F.col("rate_pct").alias("churn_pct"), "rank")


def count_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Purchase rows per channel, most first."""
    return S.count_by_group(table(spark, base, "purchases"), "channel").select("channel", "rows", "rank")


def crosstab_top(spark: SparkSession, base: str) -> DataFrame:
    """Purchases by category and channel for the 25 largest categories, zero-filled."""
    return S.crosstab_top(table(spark, base, "purchases"), "category", "channel", 25)


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Mean purchase revenue per month of purchase, gaps shown as null."""
    return S.monthly_trend(table(spark, base, "purchases"), "purchased_at", "revenue")


def date_counts(spark: SparkSession, base: str) -> DataFrame:
    """The 20 busiest purchase dates."""
    return S.date_counts(table(spark, base, "purchases"), "purchased_at", 20)


def histogram(spark: SparkSession, base: str) -> DataFrame:
    """Thirty-bin histogram of loan interest rates."""
    return S.histogram(table(spark, base, "loans"), "interest_rate", 30)


def kde_curve(spark: SparkSession, base: str) -> DataFrame:
    """Density curve of loan interest rates."""
    return S.kde_curve(table(spark, base, "loans"), "interest_rate", 200, 30)


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot numbers of every numeric loans column."""
    loans = table(spark, base, "loans")
    return S.box_stats(loans, numeric_columns(loans))


def box_stats_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot numbers of purchase revenue per channel."""
    return S.box_stats_by_group(table(spark, base, "purchases"), "revenue", "channel")


def scatter_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares fit of purchase cost on revenue."""
    return S.scatter_fit(table(spark, base, "purchases"), "revenue", "cost")


def scatter_fit_band(spark: SparkSession, base: str) -> DataFrame:
    """95% band around the line of purchase cost on revenue, from resampled purchases."""
    return scatter_band(table(spark, base, "purchases"), "revenue", "cost")


def account_cohort_churn(spark: SparkSession, base: str) -> DataFrame:
    """Churn per signup-month cohort and plan: accounts with a known churn label
    and their churn rate in percent, to see whether newer cohorts churn differently."""
    acc = table(spark, base, "accounts").where(F.col("churn").isNotNull() & F.col("signup_at").isNotNull())
    cohort = F.trunc(F.to_date("signup_at"), "month").alias("cohort_month")
    return acc.groupBy(cohort, "plan").agg(F.count(F.lit(1)).alias("accounts"), (100.0 * F.avg("churn")).alias("churn_pct"))


def loan_grade_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Per credit grade: loans, default rate in percent and mean interest rate,
    to check that pricing follows risk."""
    loans = table(spark, base, "loans").where(F.col("grade").isNotNull())
    rate = F.nanvl(F.col("interest_rate"), F.lit(None).cast("double"))
    return loans.groupBy("grade").agg(F.count(F.lit(1)).alias("loans"), (100.0 * F.avg("defaulted")).alias("default_pct"),
                                      F.avg(rate).alias("mean_interest_rate"))


BIVARIATE_PAIRS = [("category", "revenue"), ("channel", "region"), ("revenue", "cost"),
                   ("purchased_at", "revenue"), ("revenue", "channel")]


def bivariate_summary(spark: SparkSession, base: str) -> DataFrame:
    """Role-driven two-column summaries of purchases for five column pairs."""
    p = table(spark, base, "purchases")
    out = None
    for x, y in BIVARIATE_PAIRS:
        part = S.bivariate_summary(p, x, y)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REV = "(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END)"

MEAN_BY_GROUP_SQL = (
    "SELECT category, rows, mean_revenue, CAST(row_number() OVER (ORDER BY mean_revenue DESC, category) AS INTEGER) AS rank "
    f"FROM (SELECT category, CAST(count(*) AS BIGINT) AS rows, avg({_REV}) AS mean_revenue FROM purchases "
    f"WHERE category IS NOT NULL AND {_REV} IS NOT NULL GROUP BY 1)"
)

RATE_BY_GROUP_SQL = (
    "SELECT plan, accounts, churn_pct, CAST(row_number() OVER (ORDER BY churn_pct DESC, plan) AS INTEGER) AS rank "
    "FROM (SELECT plan, CAST(count(*) AS BIGINT) AS accounts, 100.0 * avg(churn) AS churn_pct FROM accounts "
    "WHERE plan IS NOT NULL AND churn IS NOT NULL GROUP BY 1)"
)

COUNT_BY_GROUP_SQL = (
    "SELECT channel, rows, CAST(row_number() OVER (ORDER BY rows DESC, channel) AS INTEGER) AS rank "
    "FROM (SELECT channel, CAST(count(*) AS BIGINT) AS rows FROM purchases WHERE channel IS NOT NULL GROUP BY 1)"
)

CROSSTAB_TOP_SQL = (
    "WITH base AS (SELECT category, channel FROM purchases WHERE category IS NOT NULL AND channel IS NOT NULL), "
    "top AS (SELECT category FROM base GROUP BY 1 ORDER BY count(*) DESC, category LIMIT 25), "
    "ch AS (SELECT DISTINCT channel FROM base), cells AS (SELECT category, channel, count(*) AS n FROM base GROUP BY 1, 2) "
    "SELECT t.category, c.channel, CAST(coalesce(cells.n, 0) AS BIGINT) AS rows FROM top t CROSS JOIN ch c "
    "LEFT JOIN cells ON cells.category = t.category AND cells.channel = c.channel"
)

MONTHLY_TREND_SQL = (
    f"WITH m AS (SELECT date_trunc('month', purchased_at)::DATE AS m, count(*) AS n, avg({_REV}) AS mean "
    f"FROM purchases WHERE purchased_at IS NOT NULL AND {_REV} IS NOT NULL GROUP BY 1), "
    "cal AS (SELECT unnest(generate_series((SELECT min(m) FROM m), (SELECT max(m) FROM m), INTERVAL 1 MONTH))::DATE AS m) "
    "SELECT last_day(cal.m) AS month_end, CAST(coalesce(n, 0) AS BIGINT) AS rows, mean AS mean_revenue FROM cal LEFT JOIN m USING (m)"
)

DATE_COUNTS_SQL = (
    "SELECT CAST(rank AS INTEGER) AS rank, day, rows FROM (SELECT day, rows, row_number() OVER (ORDER BY rows DESC, day ASC NULLS LAST) AS rank "
    "FROM (SELECT CAST(purchased_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows FROM purchases GROUP BY 1)) WHERE rank <= 20"
)

HISTOGRAM_SQL = (
    "WITH v AS (SELECT interest_rate AS v FROM loans WHERE interest_rate IS NOT NULL AND NOT isnan(interest_rate)), "
    "r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo, "
    "CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v), "
    "b AS (SELECT v, lo, (hi - lo) / 30 AS w, least(29, greatest(0, CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER))) AS b0 FROM v, r), "
    "c AS (SELECT least(29, greatest(0, CASE WHEN v < lo + b0 * w THEN b0 - 1 WHEN v >= lo + (b0 + 1) * w AND b0 <> 29 THEN b0 + 1 ELSE b0 END)) AS bin, "
    "count(*) AS n FROM b GROUP BY 1) "
    "SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 30 AS lower, lo + (g.bin + 1) * (hi - lo) / 30 AS upper, "
    "CAST(coalesce(c.n, 0) AS BIGINT) AS rows FROM (SELECT unnest(range(30)) AS bin) g CROSS JOIN r LEFT JOIN c ON c.bin = g.bin"
)

_LOAN_NUMERIC = ["loan_id", "annual_income", "loan_amount", "term_months", "credit_score", "interest_rate", "dti",
                 "employment_years", "defaulted"]


def _box_sql(source: str, value: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    gsel = f"{group}" if group else ""
    join = f"ON v.{group} IS NOT DISTINCT FROM q.{group}" if group else "ON TRUE"
    return (
        f"WITH v AS (SELECT {g}{value} AS v FROM {source} WHERE {value} IS NOT NULL AND NOT isnan({value})), "
        f"q AS (SELECT {g}count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 "
        f"FROM v {'GROUP BY ' + gsel if group else ''}) "
        f"SELECT {('q.' + group + ', ') if group else ''}CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, "
        "min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker, "
        "max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker, "
        "CAST(count(*) FILTER (WHERE v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS beyond "
        f"FROM q JOIN v {join} GROUP BY {('q.' + group + ', ') if group else ''}q.n, q.q1, q.median, q.q3"
    )


BOX_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, * FROM ({_box_sql(f'(SELECT CAST({c} AS DOUBLE) AS {c} FROM loans)', c, None)})"
    for c in _LOAN_NUMERIC
)

BOX_STATS_BY_GROUP_SQL = _box_sql("purchases", "revenue", "channel")

SCATTER_FIT_SQL = (
    "WITH p AS (SELECT revenue AS x, cost AS y FROM purchases WHERE revenue IS NOT NULL AND NOT isnan(revenue) "
    "AND cost IS NOT NULL AND NOT isnan(cost)), "
    "s AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, avg(x) AS mx, avg(y) AS my FROM p) "
    "SELECT CAST(n AS BIGINT) AS n, CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r, "
    "CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope, CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept, "
    "CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(0, syy - sxy / sxx * sxy) / (n - 2) / sxx) END AS slope_se, "
    "CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(0, syy - sxy / sxx * sxy) / (n - 2) * (1.0 / n + mx * mx / sxx)) END AS intercept_se FROM s"
)

KDE_CURVE_SQL = (
    "WITH v AS (SELECT interest_rate AS v FROM loans WHERE interest_rate IS NOT NULL AND NOT isnan(interest_rate)), "
    "s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v), "
    "g AS (SELECT CAST(unnest(range(200)) AS INTEGER) AS point_no), "
    "x AS (SELECT point_no, lo + point_no * (hi - lo) / 199 AS x FROM g, s) "
    "SELECT point_no, x, sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density, "
    "sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 30 AS scaled "
    "FROM x, v, s WHERE n >= 2 AND sd > 0 GROUP BY point_no, x, n, h, hi, lo"
)

ACCOUNT_COHORT_CHURN_SQL = (
    "SELECT CAST(date_trunc('month', signup_at) AS DATE) AS cohort_month, plan, CAST(count(*) AS BIGINT) AS accounts, "
    "100.0 * avg(churn) AS churn_pct FROM accounts WHERE churn IS NOT NULL AND signup_at IS NOT NULL GROUP BY 1, 2"
)

LOAN_GRADE_CALIBRATION_SQL = (
    "SELECT grade, CAST(count(*) AS BIGINT) AS loans, 100.0 * avg(defaulted) AS default_pct, "
    "avg(CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END) AS mean_interest_rate "
    "FROM loans WHERE grade IS NOT NULL GROUP BY 1"
)

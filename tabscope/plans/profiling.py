"""Jobs over the business tables: profiling, column classification and data quality.

Each job takes a Spark session and the folder holding the tables, reads what
it needs and returns the analysis as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscope.operators import columns as C
from tabscope.operators import profile as P
from tabscope.plans.reference_columns import LOANS, PURCHASES, present, union_all, value
from tabscope.plans.tables import table
from tabscope.session import new_output_dir

_NUMERIC = ("bigint", "double")


def column_roles(spark: SparkSession, base: str) -> DataFrame:
    """Role of each purchases column: datetime, numeric, categorical or text."""
    return P.column_roles(table(spark, base, "purchases"))


def column_info(spark: SparkSession, base: str) -> DataFrame:
    """Non-null count and Spark type of each purchases column."""
    return P.column_info(table(spark, base, "purchases"))


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    """Size of the purchases table: rows, columns, missing cells and logical bytes."""
    return P.dataset_overview(table(spark, base, "purchases"))


def missing_by_column(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per purchases column, worst first."""
    return P.missing_by_column(table(spark, base, "purchases"))


def duplicate_count(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeated rows in purchases and loans."""
    return P.duplicate_count(table(spark, base, "purchases"), "purchases").unionByName(
        P.duplicate_count(table(spark, base, "loans"), "loans"))


def describe_all(spark: SparkSession, base: str) -> DataFrame:
    """Long description of every loans column."""
    return P.describe_all(table(spark, base, "loans"))


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Moments and quartiles of each numeric purchases column."""
    return P.numeric_summary(table(spark, base, "purchases"))


def categorical_summary(spark: SparkSession, base: str) -> DataFrame:
    """Levels, mode and mode frequency of each text column of purchases."""
    return P.categorical_summary(table(spark, base, "purchases"))


def top_categories(spark: SparkSession, base: str) -> DataFrame:
    """Ten most frequent values of each text column of purchases."""
    return P.top_categories(table(spark, base, "purchases"))


def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    """Totals and ranges of the money-like columns of purchases and loans."""
    return P.kpi_summary(table(spark, base, "purchases"), "purchases").unionByName(
        P.kpi_summary(table(spark, base, "loans"), "loans"))


def iqr_outlier_counts(spark: SparkSession, base: str) -> DataFrame:
    """Values outside the 1.5 IQR fences per numeric loans column."""
    return P.iqr_outlier_counts(table(spark, base, "loans"))


def encoding_advice(spark: SparkSession, base: str) -> DataFrame:
    """Encoding advice for each categorical or text purchases column."""
    return P.encoding_advice(table(spark, base, "purchases"))


def scaling_advice(spark: SparkSession, base: str) -> DataFrame:
    """Scaler advice for each numeric loans column."""
    return P.scaling_advice(table(spark, base, "loans"))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric loans columns."""
    return P.correlation_matrix(table(spark, base, "loans"))


def top_correlations(spark: SparkSession, base: str) -> DataFrame:
    """The five strongest correlations among numeric loans columns."""
    return P.top_correlations(table(spark, base, "loans"))


def approx_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct counts and quartiles of every purchases column."""
    return P.approx_column_profile(table(spark, base, "purchases"))


def approx_top_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The heaviest buying accounts in purchases."""
    return P.heavy_hitters(table(spark, base, "purchases"), "account_id", 10).withColumnRenamed("key", "account_id")


def binary_columns(spark: SparkSession, base: str) -> DataFrame:
    """Two-valued columns of accounts, strictly and loosely."""
    return C.binary_columns(table(spark, base, "accounts"))


def id_columns(spark: SparkSession, base: str) -> DataFrame:
    """Identifier-like purchases columns."""
    return C.id_columns(table(spark, base, "purchases"))


def target_column(spark: SparkSession, base: str) -> DataFrame:
    """The outcome column of accounts and loans by each rule."""
    return C.target_column(table(spark, base, "accounts"), "accounts").unionByName(
        C.target_column(table(spark, base, "loans"), "loans"))


def column_samples(spark: SparkSession, base: str) -> DataFrame:
    """Data dictionary of purchases: role and first five values of each column."""
    return C.column_samples(table(spark, base, "purchases"), ["ingested_at", "txn_id"], 5)


def quality_audit(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality audit of purchases, written with its duplicate count; returns the audit table."""
    audit, dups = P.quality_audit(table(spark, base, "purchases"))
    out = new_output_dir(spark, "quality_audit")
    audit.write.mode("overwrite").parquet(f"{out}/columns")
    dups.write.mode("overwrite").parquet(f"{out}/duplicates")
    return spark.read.parquet(f"{out}/columns")


# ---------------------------------------------------------------- reference SQL (DuckDB)

COLUMN_INFO_SQL = union_all([
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS ordinal, CAST(count(*) FILTER (WHERE {present(c, t)}) AS BIGINT) AS non_null, "
    f"'{t}' AS data_type FROM purchases"
    for i, (c, t) in enumerate(PURCHASES, start=1)
])

DATASET_OVERVIEW_SQL = (
    "SELECT CAST(n AS BIGINT) AS rows, CAST(16 AS INTEGER) AS columns, CAST(m AS BIGINT) AS missing_cells, "
    "CASE WHEN n > 0 THEN 100.0 * m / (n * 16) ELSE 0.0 END AS missing_pct, CAST(b AS BIGINT) AS logical_bytes "
    "FROM (SELECT count(*) AS n, "
    + " + ".join(f"count(*) FILTER (WHERE NOT {present(c, t)})" for c, t in PURCHASES) + " AS m, "
    + " + ".join(f"coalesce(sum(strlen(\"{c}\")), 0)" if t == "string" else f"8 * count(\"{c}\")" for c, t in PURCHASES)
    + " AS b FROM purchases) s"
)

MISSING_BY_COLUMN_SQL = (
    "SELECT column_name, missing, CASE WHEN rows > 0 THEN round_even(100.0 * missing / rows, 2) ELSE 0.0 END AS missing_pct, "
    "CAST(row_number() OVER (ORDER BY missing DESC, ordinal) AS INTEGER) AS rank FROM ("
    + union_all([f"SELECT '{c}' AS column_name, {i} AS ordinal, CAST(count(*) FILTER (WHERE NOT {present(c, t)}) AS BIGINT) AS missing, "
                 f"count(*) AS rows FROM purchases" for i, (c, t) in enumerate(PURCHASES, start=1)])
    + ")"
)

DUPLICATE_COUNT_SQL = (
    "SELECT 'purchases' AS table_name, CAST((SELECT count(*) FROM purchases) AS BIGINT) AS rows, "
    "CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS BIGINT) AS distinct_rows, "
    "CAST((SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS BIGINT) AS duplicates "
    "UNION ALL SELECT 'loans', CAST((SELECT count(*) FROM loans) AS BIGINT), "
    "CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM loans)) AS BIGINT), "
    "CAST((SELECT count(*) FROM loans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loans)) AS BIGINT)"
)

# Moments are taken of values minus the column minimum: they do not change,
# and double accumulators stay exact for identifiers near 1e12.
NUMERIC_SUMMARY_SQL = union_all([
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(d) + min(v) AS mean, quantile_cont(v, 0.5) AS median, "
    f"CASE WHEN count(v) = 1 THEN 0.0 ELSE stddev_samp(d) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q1, "
    f"quantile_cont(v, 0.75) AS q3, max(v) AS max, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr, "
    f"CASE WHEN count(v) >= 3 THEN coalesce(skewness(d), 0.0) END AS skewness, "
    f"CASE WHEN count(v) >= 4 THEN coalesce(kurtosis(d), 0.0) END AS kurtosis "
    f"FROM (SELECT v, v - min(v) OVER () AS d FROM (SELECT {value(c, t)} AS v FROM purchases))"
    for c, t in PURCHASES if t in _NUMERIC
])

CATEGORICAL_SUMMARY_SQL = union_all([
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS levels, "
    f"(SELECT \"{c}\" FROM purchases WHERE \"{c}\" IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM purchases WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\" ORDER BY count(*) DESC, \"{c}\" LIMIT 1) AS mode_freq "
    f"FROM purchases"
    for c, t in PURCHASES if t == "string"
])

TOP_CATEGORIES_SQL = (
    "SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows, round_even(100.0 * rows / (SELECT count(*) FROM purchases), 2) AS pct FROM ("
    "SELECT column_name, value, rows, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST) AS rank FROM ("
    + union_all([f"SELECT '{c}' AS column_name, \"{c}\" AS value, CAST(count(*) AS BIGINT) AS rows FROM purchases GROUP BY 2"
                 for c, t in PURCHASES if t == "string"])
    + ")) WHERE rank <= 10"
)

KPI_SUMMARY_SQL = union_all([
    f"SELECT '{tbl}' AS table_name, '{c}' AS column_name, sum(v) AS total, avg(v) AS average, min(v) AS min, max(v) AS max "
    f"FROM (SELECT {value(c, 'double')} AS v FROM {tbl}) HAVING count(v) > 0"
    for tbl, c in (("purchases", "revenue"), ("purchases", "cost"), ("loans", "annual_income"), ("loans", "loan_amount"))
])

IQR_OUTLIER_COUNTS_SQL = (
    "SELECT column_name, q1, q3, lo AS lower_fence, hi AS upper_fence, outliers, "
    "CAST(row_number() OVER (ORDER BY outliers DESC, ordinal) AS INTEGER) AS rank FROM ("
    + union_all([
        f"SELECT '{c}' AS column_name, {i} AS ordinal, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, "
        f"(SELECT CAST(count(*) AS BIGINT) FROM loans WHERE \"{c}\" < q1 - 1.5 * (q3 - q1) OR \"{c}\" > q3 + 1.5 * (q3 - q1)) AS outliers "
        f"FROM (SELECT quantile_cont(\"{c}\", 0.25) AS q1, quantile_cont(\"{c}\", 0.75) AS q3 FROM loans)"
        for i, (c, t) in enumerate(LOANS, start=1) if t in _NUMERIC])
    + ")"
)

ID_COLUMNS_SQL = union_all([
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {value(c, t) if t == 'double' else chr(34) + c + chr(34)}) AS BIGINT) AS distinct_values, "
    f"CAST(count(*) AS BIGINT) AS row_count, "
    f"(count(DISTINCT {value(c, t) if t == 'double' else chr(34) + c + chr(34)}) > 0.9 * count(*)) OR lower('{c}') LIKE '%id' AS is_id FROM purchases"
    for c, t in PURCHASES
])

APPROX_TOP_ACCOUNTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY rows_estimate DESC, account_id) AS INTEGER) AS rank, account_id, rows_estimate "
    "FROM (SELECT account_id, CAST(count(*) AS BIGINT) AS rows_estimate FROM purchases WHERE account_id IS NOT NULL GROUP BY 1) "
    "ORDER BY rank LIMIT 10"
)

COLUMN_ROLES_SQL = union_all([
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS ordinal, '{t}' AS data_type, "
    f"CAST(count(DISTINCT {value(c, t) if t == 'double' else chr(34) + c + chr(34)}) + max(CASE WHEN NOT {present(c, t)} THEN 1 ELSE 0 END) AS BIGINT) AS distinct_with_null, "
    + ("'datetime'" if t.startswith("timestamp") else "'numeric'" if t in _NUMERIC else
       f"CASE WHEN count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) <= greatest(50, floor(count(*) / 20)) "
       "THEN 'categorical' ELSE 'text' END")
    + " AS role FROM purchases"
    for i, (c, t) in enumerate(PURCHASES, start=1)
])

ENCODING_ADVICE_SQL = (
    "SELECT column_name, distinct_with_null AS cardinality, CASE WHEN distinct_with_null <= 15 THEN 'One-Hot' "
    "WHEN distinct_with_null <= 50 THEN 'Target/Mean / Hashing' ELSE 'Text/Embedding / Hashing' END AS recommendation "
    "FROM (" + COLUMN_ROLES_SQL + ") WHERE role IN ('categorical', 'text')"
)

_LOAN_NUMERIC = [c for c, t in LOANS if t in _NUMERIC]

_LOANS_SHIFTED = "(SELECT " + ", ".join(
    f"CAST({c} AS DOUBLE) - (SELECT min({c}) FROM loans) AS {c}" for c in [c for c, t in LOANS if t in _NUMERIC]) + " FROM loans)"

CORRELATION_MATRIX_SQL = union_all([
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(regr_count({b}, {a}) AS BIGINT) AS n, "
    + (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 THEN 1.0 END" if a == b else
       f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
       f"THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END")
    + f" AS r FROM {_LOANS_SHIFTED}"
    for a in _LOAN_NUMERIC for b in _LOAN_NUMERIC
])

TOP_CORRELATIONS_SQL = (
    "SELECT CAST(rank AS INTEGER) AS rank, column_a, column_b, r, abs(r) AS abs_r FROM (SELECT *, row_number() OVER "
    "(ORDER BY abs(r) DESC, oa, ob) AS rank FROM (SELECT m.*, "
    + "CASE column_a " + " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(_LOAN_NUMERIC)) + " END AS oa, "
    + "CASE column_b " + " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(_LOAN_NUMERIC)) + " END AS ob "
    + "FROM (" + CORRELATION_MATRIX_SQL + ") m) WHERE oa < ob AND r IS NOT NULL) WHERE rank <= 5"
)

_ACCOUNT_COLUMNS = [
    ("account_id", "bigint"), ("company_name", "string"), ("country", "string"), ("segment", "string"), ("plan", "string"),
    ("signup_at", "timestamp_ntz"), ("employees", "bigint"), ("monthly_fee", "double"), ("seats", "bigint"),
    ("support_tickets", "bigint"), ("nps", "double"), ("is_active", "string"), ("churn", "bigint"),
]


def _token(c: str, t: str) -> str:
    q = f'"{c}"'
    if t in _NUMERIC:
        v = value(c, t)
        return f"CASE WHEN {v} = floor({v}) THEN CAST(CAST(floor({v}) AS HUGEINT) AS VARCHAR) ELSE CAST({v} AS VARCHAR) END"
    return f"lower(CAST({q} AS VARCHAR))"


BINARY_COLUMNS_SQL = union_all([
    f"SELECT '{c}' AS column_name, count(DISTINCT {value(c, t) if t == 'double' else chr(34) + c + chr(34)}) = 2 AS strict, "
    f"count(*) FILTER (WHERE {present(c, t)}) > 0 AND (count(DISTINCT {_token(c, t)}) = 2 OR "
    f"count(*) FILTER (WHERE {_token(c, t)} IS NOT NULL AND {_token(c, t)} NOT IN ('yes', 'y', 'true', '1', 'no', 'n', 'false', '0')) = 0) AS loose "
    f"FROM accounts"
    for c, t in _ACCOUNT_COLUMNS
])

QUALITY_AUDIT_SQL = (
    "SELECT i.column_name, i.data_type, i.non_null, m.missing, m.missing_pct, o.outliers AS iqr_outliers "
    f"FROM ({COLUMN_INFO_SQL}) i JOIN ({MISSING_BY_COLUMN_SQL}) m USING (column_name) LEFT JOIN ("
    + union_all([
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers "
        f"FROM (SELECT {value(c, t)} AS v FROM purchases) x CROSS JOIN "
        f"(SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT {value(c, t)} AS v FROM purchases)) q"
        for c, t in PURCHASES if t in _NUMERIC])
    + ") o USING (column_name)"
)


def _describe_numeric(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    stats = [("count", f"CAST(count({c}) AS DOUBLE)"), ("mean", f"avg({v} - m) + m"),
             ("std", f"CASE WHEN count({c}) > 1 THEN stddev_samp({v} - m) END"), ("min", f"min({v})"),
             ("25%", f"quantile_cont({v}, 0.25)"), ("50%", f"quantile_cont({v}, 0.5)"), ("75%", f"quantile_cont({v}, 0.75)"),
             ("max", f"max({v})")]
    return union_all([f"SELECT '{c}' AS column_name, '{name}' AS statistic, {expr} AS number, CAST(NULL AS VARCHAR) AS text "
                      f"FROM loans, (SELECT min(CAST({c} AS DOUBLE)) AS m FROM loans) s GROUP BY m" for name, expr in stats])


def _describe_string(c: str) -> str:
    top = f"(SELECT {c} FROM loans WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    freq = f"(SELECT count(*) FROM loans WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    return union_all([
        f"SELECT '{c}', 'count', CAST(count({c}) AS DOUBLE), CAST(NULL AS VARCHAR) FROM loans",
        f"SELECT '{c}', 'unique', CAST(count(DISTINCT {c}) AS DOUBLE), CAST(NULL AS VARCHAR) FROM loans",
        f"SELECT '{c}', 'top', CAST(NULL AS DOUBLE), {top}",
        f"SELECT '{c}', 'freq', CAST({freq} AS DOUBLE), CAST(NULL AS VARCHAR)",
    ])


def _describe_time(c: str) -> str:
    us = f"CAST(epoch_us({c}) AS DOUBLE)"

    def txt(e):
        return f"strftime(make_timestamp(CAST(floor({e}) AS BIGINT)), '%Y-%m-%d %H:%M:%S.%f')"
    stats = [("mean", f"sum(epoch_us({c})) // nullif(count({c}), 0)"), ("min", f"min({us})"), ("25%", f"quantile_cont({us}, 0.25)"),
             ("50%", f"quantile_cont({us}, 0.5)"), ("75%", f"quantile_cont({us}, 0.75)"), ("max", f"max({us})")]
    return union_all([f"SELECT '{c}', 'count', CAST(count({c}) AS DOUBLE), CAST(NULL AS VARCHAR) FROM loans"]
                     + [f"SELECT '{c}', '{name}', CAST(NULL AS DOUBLE), {txt(e)} FROM loans" for name, e in stats])


DESCRIBE_ALL_SQL = union_all(
    [_describe_numeric(c) for c, t in LOANS if t in _NUMERIC]
    + [_describe_string(c) for c, t in LOANS if t == "string"]
    + [_describe_time(c) for c, t in LOANS if t.startswith("timestamp")]
)


def _sample_sql(c: str, t: str) -> str:
    q = f'"{c}"'
    if t == "string":
        return q
    if t == "double":
        return f"CAST(round_even({q}, 4) AS VARCHAR)"
    if t.startswith("timestamp"):
        return (f"strftime({q}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({q}) % 1000000 <> 0 "
                f"THEN '.' || lpad(CAST(epoch_us({q}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END")
    return f"CAST({q} AS VARCHAR)"


COLUMN_SAMPLES_SQL = (
    "SELECT s.column_name, r.role, CAST(s.sample_no AS INTEGER) AS sample_no, s.sample FROM ("
    + union_all([
        f"SELECT '{c}' AS column_name, row_number() OVER (ORDER BY ingested_at, txn_id) AS sample_no, {_sample_sql(c, t)} AS sample "
        f"FROM purchases WHERE {present(c, t)} QUALIFY sample_no <= 5"
        for c, t in PURCHASES])
    + f") s JOIN ({COLUMN_ROLES_SQL}) r USING (column_name)"
)

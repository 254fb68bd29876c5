"""Column classification: binary flags, identifiers, outcome targets and a data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.columns import clean, col, fields, is_numeric, is_string, is_temporal
from tabscope.operators.profile import _census_value, _role_expr, column_census, column_stats

# Yes/no style tokens, compared after lower-casing without trimming.
TRUE_TOKENS = ("yes", "y", "true", "1")
FALSE_TOKENS = ("no", "n", "false", "0")

# Outcome keywords for target detection, in priority order.
EXACT_TARGET_NAMES = ("survived", "outcome", "label", "target", "churn", "default")
BINARY_TARGET_KEYWORDS = ("outcome", "survived", "target", "label", "churn", "default", "is_", "has_", "success", "converted")


def _token_text(name: str, dt) -> F.Column:
    """The value as a lower-cased token; numbers compare as numbers (1.0 is '1')."""
    c = clean(name, dt)
    if is_numeric(dt):
        d = c.cast("double")
        whole = F.when(d == F.floor(d), F.floor(d).cast("decimal(38,0)").cast("string"))
        return F.coalesce(whole, d.cast("string"))
    return F.lower(c.cast("string"))


def binary_flags(df: DataFrame) -> DataFrame:
    """Per column: non-null count, distinct values, distinct lower-cased tokens and non-token count.

    Columns are unpivoted to (column, value, token) rows; each distinct
    (column, value) pair is collapsed map-side before the shuffle.
    """
    fs = fields(df)
    tokens = list(TRUE_TOKENS + FALSE_TOKENS)
    items = F.array(*[
        F.struct(F.lit(i).alias("ordinal"), _census_value(name, dt).alias("value"), _token_text(name, dt).alias("token"))
        for i, name, dt in fs
    ])
    pairs = df.select(F.inline(items)).groupBy("ordinal", "value", "token").agg(F.count(F.lit(1)).alias("__n"))
    per = pairs.groupBy("ordinal").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("__n")).otherwise(0)).alias("non_null"),
        F.count("value").alias("distinct"), F.count_distinct("token").alias("distinct_lower"),
        F.sum(F.when(F.col("token").isNotNull() & ~F.col("token").isin(tokens), F.col("__n")).otherwise(0)).alias("non_tokens"))
    meta = df.sparkSession.createDataFrame(
        [(i, name, is_numeric(dt), dt.simpleString() == "boolean") for i, name, dt in fs],
        "ordinal int, column_name string, is_numeric boolean, is_boolean boolean")
    j = F.broadcast(meta).join(per, "ordinal", "left")
    return j.select("column_name", "ordinal", "is_numeric", "is_boolean",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("non_null", "distinct", "distinct_lower", "non_tokens")]
                    ).orderBy("ordinal")


def binary_columns(df: DataFrame) -> DataFrame:
    """Strict: exactly two distinct values. Loose: two lower-cased values, or only yes/no tokens."""
    b = binary_flags(df)
    loose = (F.col("non_null") > 0) & ((F.col("distinct_lower") == 2) | (F.col("non_tokens") == 0))
    return b.orderBy("ordinal").select("column_name", (F.col("distinct") == 2).alias("strict"), loose.alias("loose"))


def id_columns(df: DataFrame) -> DataFrame:
    """Identifier-like columns: distinct non-null values above 90% of rows, or a name ending in 'id'."""
    st = column_stats(df)
    is_id = (F.col("distinct_non_null") > 0.9 * F.col("rows")) | F.lower(F.col("column_name")).endswith("id")
    return st.orderBy("ordinal").select(
        "column_name", F.col("distinct_non_null").alias("distinct_values"), F.col("rows").alias("row_count"),
        is_id.alias("is_id"))


def id_column_names(df: DataFrame, census: list | None = None) -> list[str]:
    """Names of identifier-like columns (a small, bounded list on the driver)."""
    census = census if census is not None else column_census(df)
    return [r["column_name"] for r in census
            if r["distinct_non_null"] > 0.9 * r["rows"] or r["column_name"].lower().endswith("id")]


def choose_targets(df: DataFrame, hint: str | None = None, census: list | None = None) -> dict[str, str | None]:
    """The outcome column by three rules: exact name, suggestion and binary keyword.

    Only the per-column distinct counts (one row per column) reach the driver.
    """
    census = census if census is not None else column_census(df)
    types = {name: dt for _, name, dt in fields(df)}
    info = {r["column_name"]: {"distinct": r["distinct_non_null"], "is_numeric": is_numeric(types[r["column_name"]]),
                               "is_boolean": types[r["column_name"]].simpleString() == "boolean"} for r in census}
    names = [name for _, name, _ in fields(df)]
    lower = {n: n.lower() for n in names}
    exact = None
    for kw in EXACT_TARGET_NAMES:
        hit = [n for n in names if lower[n] == kw]
        if hit:
            exact = hit[0]
            break
    two_numeric = [n for n in names if info[n]["is_numeric"] and info[n]["distinct"] == 2]
    if hint and hint in names:
        suggest = hint
    elif exact:
        suggest = exact
    else:
        suggest = two_numeric[0] if two_numeric else None
    binary = None
    for kw in BINARY_TARGET_KEYWORDS:
        hit = [n for n in names if kw in lower[n] and info[n]["distinct"] == 2]
        if hit:
            binary = hit[0]
            break
    if binary is None:
        fallback = [n for n in names if info[n]["is_boolean"] or (info[n]["is_numeric"] and info[n]["distinct"] == 2)]
        binary = fallback[0] if fallback else None
    return {"exact": exact, "suggest": suggest, "binary": binary}


def target_column(df: DataFrame, table_name: str, hint: str | None = None) -> DataFrame:
    """One row per rule with the column it picks, or null."""
    t = choose_targets(df, hint)
    rows = [(table_name, rule, t[rule]) for rule in ("exact", "suggest", "binary")]
    return df.sparkSession.createDataFrame(rows, "table_name string, rule string, target string")


def _sample_text(name: str, dt) -> F.Column:
    """A value as dictionary text: doubles to 4 places in shortest form, times to the second."""
    c = clean(name, dt)
    if is_string(dt):
        return c
    if is_numeric(dt) and dt.simpleString() in ("double", "float"):
        r = F.bround(c.cast("double"), 4)
        d = r.try_cast("decimal(38,4)").cast("string")
        d = F.regexp_replace(d, r"0+$", "")
        plain = F.when(d.endswith("."), F.concat(d, F.lit("0"))).otherwise(d)
        # From 1e16 up the shortest form is exponent form, as in 1e+17 or 1.5e+20.
        java = r.cast("string")
        mant = F.regexp_replace(F.regexp_extract(java, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
        expo = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).cast("int")
        sci = F.concat(mant, F.lit("e"), F.when(expo < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(expo).cast("string"), 2, "0"))
        return F.when(F.abs(r) >= 1e16, sci).otherwise(plain)
    if is_temporal(dt) and dt.simpleString() != "date":
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        micros = F.date_format(c, "SSSSSS")
        return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))
    return c.cast("string")


def column_samples(df: DataFrame, order_by: list[str], k: int = 5) -> DataFrame:
    """Each column's role and its first k non-null values (in ``order_by`` order) as text.

    Only rows that can be among a column's first k are ranked. Rows are dealt over
    slots; the k-th smallest of the slots' first values has k rows up to it, so
    no later row is wanted.
    """
    fs = fields(df)
    by_levels = [name for _, name, dt in fs if not is_numeric(dt) and not is_temporal(dt)]  # the type tells the role of all others
    roles = column_stats(df, only=by_levels).select("column_name", _role_expr(df).alias("role"))
    first = col(order_by[0])
    slots = df.groupBy(F.pmod(F.monotonically_increasing_id(), F.lit(64 * k)).alias("__slot")).agg(*[
        F.min(F.when(_sample_text(name, dt).isNotNull(), first)).alias(f"__m{i}") for i, name, dt in fs])
    last = slots.agg(*[F.get(F.array_sort(F.collect_list(f"__m{i}")), F.lit(k - 1)).alias(f"__last{i}") for i, _, _ in fs])
    wanted = lambda i: F.col(f"__last{i}").isNull() | (first <= F.col(f"__last{i}"))
    items = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(i).alias("ordinal"), F.when(wanted(i), _sample_text(name, dt)).alias("sample"))
        for i, name, dt in fs
    ])
    long = df.crossJoin(F.broadcast(last)).select(*[col(c).alias(f"__o{j}") for j, c in enumerate(order_by)], F.inline(items)).where(F.col("sample").isNotNull())
    w = Window.partitionBy("column_name").orderBy(*[F.col(f"__o{j}").asc_nulls_last() for j in range(len(order_by))], F.col("sample"))
    top = long.withColumn("sample_no", F.row_number().over(w)).where(F.col("sample_no") <= k)
    return top.join(F.broadcast(roles), "column_name").select(
        "column_name", "role", F.col("sample_no").cast("int").alias("sample_no"), "sample")

"""Whole-table profiles: column census, missing values, duplicates, moments,
quantiles, frequencies, correlations and the advice derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.columns import (
    as_double, clean, col, fields, is_float, is_missing, is_numeric, is_string, is_temporal,
    kpi_columns, numeric_columns, schema_of, string_columns, type_name,
)
from tabscope.functions.stats import corrected_kurtosis, corrected_skewness, half_even, safe_corr
from tabscope.operators.comoments import comoments
from tabscope.operators.longform import numeric_long, ordinals, rows_to_long, string_long
from tabscope.operators.quantiles import exact_quantiles, join_keys

QUARTILES = [0.25, 0.5, 0.75]


def _distinct_supported(dt: T.DataType) -> bool:
    """Map and variant values cannot be compared, so they get no distinct count."""
    return not isinstance(dt, (T.MapType, T.VariantType))


def _census_value(name: str, dt: T.DataType) -> F.Column:
    """The value as text for counting: NaN is null and -0.0 is 0.0, so equal
    values give equal text; map and variant values only count as present."""
    if isinstance(dt, (T.MapType, T.VariantType)):
        return F.when(col(name).isNotNull(), F.lit(None).cast("string"))
    c = clean(name, dt)
    if is_float(dt):
        c = c + F.lit(0.0).cast(dt)
    return c.cast("string")


def _census_present(name: str, dt: T.DataType) -> F.Column:
    """A column that is null where the value is missing."""
    return col(name) if isinstance(dt, (T.MapType, T.VariantType)) else clean(name, dt)


def column_stats(df: DataFrame, distinct: bool = True, exact: bool = True, only: list[str] | None = None) -> DataFrame:
    """One row per column: name, ordinal, type, rows, non-null, missing, distinct non-null.

    NaN counts as missing. Without ``distinct``, all counts are one wide
    aggregate. Else columns are unpivoted into (column, value) rows in the scan
    stage; counts are a partial aggregate per column, and exact distinct counts first collapse each (column, value) pair map-side, so only
    distinct pairs are shuffled. With ``exact=False`` distinct counts come
    from a HyperLogLog++ sketch per column (1% relative error) and nothing but
    the sketches is shuffled. With ``only``, the values of other columns are not
    compared, and their distinct count is 0.
    """
    fs = fields(df)
    value = lambda name, dt: _census_value(name, dt) if only is None or name in only else F.lit(None).cast("string")
    items = F.array(*[
        F.struct(F.lit(i).alias("ordinal"), value(name, dt).alias("value"),
                 _census_present(name, dt).isNotNull().alias("present"))
        for i, name, dt in fs
    ])
    long = df.select(F.inline(items))
    if distinct and not exact:
        per = long.groupBy("ordinal").agg(F.count(F.lit(1)).alias("rows"), F.count_if("present").alias("non_null"),
                                          F.approx_count_distinct("value", 0.01).alias("distinct_non_null"))
    elif distinct:
        pairs = long.groupBy("ordinal", "value", "present").agg(F.count(F.lit(1)).alias("__n"))
        per = pairs.groupBy("ordinal").agg(
            F.sum("__n").alias("rows"), F.sum(F.when(F.col("present"), F.col("__n")).otherwise(0)).alias("non_null"),
            F.count("value").alias("distinct_non_null"))
    else:
        found = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(_census_present(name, dt)).alias(f"n{i}") for i, name, dt in fs])
        counts = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.col("rows"), F.col(f"n{i}").alias("non_null")) for i, _, _ in fs])
        per = found.select(F.inline(counts)).withColumn("distinct_non_null", F.lit(None).cast("bigint"))
    meta = df.sparkSession.createDataFrame([(i, name, type_name(dt)) for i, name, dt in fs], "ordinal int, column_name string, data_type string")
    j = F.broadcast(meta).join(per, "ordinal", "left")
    return j.select(
        "column_name", "ordinal", "data_type", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("non_null", F.lit(0))).cast("bigint").alias("missing"),
        F.col("distinct_non_null").cast("bigint").alias("distinct_non_null"),
    ).orderBy("ordinal")


def column_census(df: DataFrame) -> list:
    """column_stats collected: one small row per column, for decisions on the driver."""
    return column_stats(df).collect()


def role_of(row, dt: T.DataType) -> str:
    """The role of a column from its census row, as ``column_roles`` assigns it."""
    if is_temporal(dt):
        return "datetime"
    if is_numeric(dt):
        return "numeric"
    with_null = row["distinct_non_null"] + (1 if row["missing"] > 0 else 0)
    return "categorical" if with_null <= max(50, row["rows"] // 20) else "text"


def _role_expr(df: DataFrame) -> F.Column:
    """Role of each column in column_stats' output."""
    sch = {name: dt for _, name, dt in fields(df)}
    temporal = [n for n, d in sch.items() if is_temporal(d)]
    numeric = [n for n, d in sch.items() if is_numeric(d)]
    with_null = F.col("distinct_non_null") + F.when(F.col("missing") > 0, 1).otherwise(0)
    limit = F.greatest(F.lit(50), F.floor(F.col("rows") / 20))
    return (
        F.when(F.col("column_name").isin(temporal) if temporal else F.lit(False), "datetime")
        .when(F.col("column_name").isin(numeric) if numeric else F.lit(False), "numeric")
        .when(with_null <= limit, "categorical")
        .otherwise("text")
    )


def column_roles(df: DataFrame, exact: bool = True) -> DataFrame:
    """datetime / numeric by type; otherwise categorical when the distinct count
    (null counted as one value) is at most max(50, rows // 20), else text.
    ``exact=False`` counts distinct values with a sketch (see ``column_stats``)."""
    st = column_stats(df, exact=exact)
    return st.select(
        "column_name", F.col("ordinal").cast("int").alias("ordinal"), "data_type",
        (F.col("distinct_non_null") + F.when(F.col("missing") > 0, 1).otherwise(0)).alias("distinct_with_null"),
        _role_expr(df).alias("role"),
    )


def column_info(df: DataFrame) -> DataFrame:
    """Name, position, non-null count (NaN as missing) and Spark type per column."""
    st = column_stats(df, distinct=False)
    return st.select("column_name", F.col("ordinal").cast("int").alias("ordinal"), "non_null", "data_type")


_FIXED_BYTES = {
    T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8, T.FloatType: 4, T.DoubleType: 8,
    T.BooleanType: 1, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
}


def _logical_bytes(name: str, dt: T.DataType):
    c = col(name)
    if is_string(dt) or isinstance(dt, T.BinaryType):
        return F.coalesce(F.octet_length(c).cast("bigint"), F.lit(0))
    size = _FIXED_BYTES.get(type(dt))
    if isinstance(dt, T.DecimalType):
        size = 8 if dt.precision <= 18 else 16
    if size is None:
        return F.lit(0).cast("bigint")
    return F.when(c.isNotNull(), F.lit(size)).otherwise(0).cast("bigint")


def dataset_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells (NaN as missing), their share and logical bytes."""
    fs = fields(df)
    ncols = len(fs)
    missing = sum((F.count_if(is_missing(n, d)) for _, n, d in fs), F.lit(0).cast("bigint"))
    byts = sum((F.sum(_logical_bytes(n, d)) for _, n, d in fs), F.lit(0).cast("bigint"))
    one = df.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing_cells"), F.coalesce(byts, F.lit(0)).alias("logical_bytes"))
    cells = F.col("rows") * ncols
    return one.select(
        "rows", F.lit(ncols).alias("columns"), F.col("missing_cells").cast("bigint").alias("missing_cells"),
        F.when(cells > 0, 100.0 * F.col("missing_cells") / cells).otherwise(0.0).alias("missing_pct"),
        F.col("logical_bytes").cast("bigint").alias("logical_bytes"),
    )


def missing_by_column(df: DataFrame) -> DataFrame:
    """Missing count and percent per column (2 places, half-even), worst first."""
    st = column_stats(df, distinct=False)
    w = Window.orderBy(F.col("missing").desc(), F.col("ordinal"))
    return st.select(
        "column_name", "missing",
        F.when(F.col("rows") > 0, half_even(100.0 * F.col("missing") / F.col("rows"), 2)).otherwise(0.0).alias("missing_pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows minus distinct rows; null equals null and NaN equals NaN.

    Copies of a row meet in one group, and the map-side partial aggregate
    collapses them before the shuffle, so a heavily repeated row costs little.
    """
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    one = groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return one.select(
        F.lit(table_name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("duplicates"),
    )


def quartile_stats(long: DataFrame, keys: list[str], exact: bool = True, few_groups: bool = True) -> DataFrame:
    """Per key: n, q1, median, q3 of ``value`` (nulls skipped).

    Exact quartiles are linearly interpolated and computed in bounded memory
    (sketch bracket, then ranks inside the bracket); with ``exact=False`` the
    sketch value alone is returned, one pass and no interpolation.
    """
    if exact:
        q = exact_quantiles(long, keys, QUARTILES, few_groups=few_groups)
        return q.select(*keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    q = F.percentile_approx(F.col("value"), QUARTILES, 10000).cast("array<double>")
    return long.groupBy(*keys).agg(F.count("value").alias("n"), q.alias("__q")).select(
        *keys, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"),
    )


def fence_pass(long: DataFrame, quart: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Join values to their 1.5 IQR fences and count and bound what lies inside.

    ``quart`` has one row per key. Per-column keys are few and broadcast.
    Group keys (``null_safe``, where null is a group) are left to adaptive
    execution: it broadcasts the fences once their measured size is small,
    and otherwise splits a hot group's partition in the sort-merge join.
    """
    fences = quart.select(
        *keys, "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    vals = long.where(F.col("value").isNotNull())
    if null_safe:
        joined = join_keys(vals, fences, keys)
    else:
        joined = vals.join(F.broadcast(fences), keys)
    v, lo, hi = F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    counts = joined.groupBy(*keys).agg(
        F.count_if((v < lo) | (v > hi)).alias("beyond"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
    )
    if null_safe:
        c2 = counts.select(*[F.col(k).alias(f"__c_{k}") for k in keys], "beyond", "lower_whisker", "upper_whisker")
        cond = None
        for k in keys:
            e = fences[k].eqNullSafe(c2[f"__c_{k}"])
            cond = e if cond is None else cond & e
        out = fences.join(c2, cond, "left").drop(*[f"__c_{k}" for k in keys])
    else:
        out = fences.join(counts, keys, "left")
    return out.withColumn("beyond", F.coalesce("beyond", F.lit(0)).cast("bigint"))


def middle_values(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """Approximate median of each column over all rows.

    Moments don't change when a constant is subtracted, but columns far from
    zero (identifiers near 1e12, say) keep more digits around their middle. One row reaches the driver.
    """
    sch = schema_of(df)
    row = df.agg(*[F.percentile_approx(as_double(c, sch[c]), 0.5, 100) for c in cols]).first() if cols else []
    return {c: float(v) if v is not None and abs(v) < float("inf") else 0.0 for c, v in zip(cols, row)}


def numeric_profile(df: DataFrame, cols: list[str] | None = None, exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max and moments per numeric column.

    Columns: column_name, ordinal, count, mean, std, min, q1, median, q3, max,
    g1 and g2 (population skewness and excess kurtosis), skewness and kurtosis
    (bias-corrected).
    """
    cols = cols if cols is not None else numeric_columns(df)
    long = numeric_long(df, cols)
    by_name = [F.lit(x) for pair in middle_values(df, cols).items() for x in pair]
    middle = F.coalesce(F.element_at(F.create_map(*by_name), F.col("column_name")), F.lit(0.0)) if cols else F.lit(0.0)
    long = long.withColumn("__middle", middle)
    v = F.col("value")
    d = v - F.col("__middle")
    moments = [(F.avg(d) + F.first("__middle")).alias("mean"), F.stddev_samp(d).alias("__std"), F.min(v).alias("min"),
               F.max(v).alias("max"), F.skewness(d).alias("__g1"), F.kurtosis(d).alias("__g2")]
    if exact:
        agg = exact_quantiles(long, ["column_name", "ordinal"], QUARTILES, extra=moments).select(
            "*", F.col("n").alias("count"), F.array("q0", "q1", "q2").alias("__q"))
    else:
        q = F.percentile_approx(v, QUARTILES, 10000).cast("array<double>")
        agg = long.groupBy("column_name", "ordinal").agg(F.count(v).alias("count"), q.alias("__q"), *moments)
    n = F.col("count")
    const = F.col("min") == F.col("max")
    g1 = F.when(n > 0, F.when(const, F.lit(0.0)).otherwise(F.col("__g1")))
    g2 = F.when(n > 0, F.when(const, F.lit(0.0)).otherwise(F.col("__g2")))
    return agg.select(
        "column_name", "ordinal", "count", "mean",
        F.when(n == 1, F.lit(0.0)).otherwise(F.col("__std")).alias("std"),
        "min", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"), "max",
        g1.alias("g1"), g2.alias("g2"),
        corrected_skewness(g1, n).alias("skewness"), corrected_kurtosis(g2, n).alias("kurtosis"),
    )


def numeric_summary(df: DataFrame, cols: list[str] | None = None, exact: bool = True) -> DataFrame:
    """Count, mean, median, std, min, quartiles, max, IQR, G1 and G2 per numeric column."""
    p = numeric_profile(df, cols, exact)
    return p.orderBy("ordinal").select(
        "column_name", "count", "mean", "median", "std", "min", "q1", "q3", "max",
        (F.col("q3") - F.col("q1")).alias("iqr"), "skewness", "kurtosis",
    )


def iqr_outlier_counts(df: DataFrame, cols: list[str] | None = None, exact: bool = True) -> DataFrame:
    """Quartiles, 1.5 IQR fences and the count strictly outside them, most first.

    Two passes: quartiles per column, then a pass joining every value to its
    (broadcast, one row per column) fences.
    """
    cols = cols if cols is not None else numeric_columns(df)
    long = numeric_long(df, cols)
    quart = quartile_stats(long, ["column_name", "ordinal"], exact).where(F.col("n") > 0)
    fp = fence_pass(long, quart, ["column_name", "ordinal"])
    w = Window.orderBy(F.col("beyond").desc(), F.col("ordinal"))
    return fp.select(
        "column_name", "q1", "q3", "lower_fence", "upper_fence", F.col("beyond").alias("outliers"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def categorical_summary(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Levels (null counted as one), the mode (smallest on a tie) and its frequency."""
    cols = cols if cols is not None else string_columns(df)
    freq = string_long(df, cols).groupBy("column_name", "ordinal", "value").agg(F.count(F.lit(1)).alias("n"))
    key = F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))
    per = freq.groupBy("column_name", "ordinal").agg(
        F.count("value").alias("__d"), F.max(F.col("value").isNull().cast("int")).alias("__hn"),
        F.min(key).alias("__best"),
    )
    return per.orderBy("ordinal").select(
        "column_name", (F.col("__d") + F.col("__hn")).cast("bigint").alias("levels"),
        F.col("__best.v").alias("mode"), (-F.col("__best.neg")).cast("bigint").alias("mode_freq"),
    )


def top_categories(df: DataFrame, cols: list[str] | None = None, k: int = 10) -> DataFrame:
    """The k most frequent values of each column (null is a value), with share of all rows.

    Ranking uses a per-column window with a row limit, which Spark runs as a
    partial top-k before the shuffle.
    """
    cols = cols if cols is not None else [n for _, n, d in fields(df) if not is_numeric(d) and not is_temporal(d)]
    total = df.select(F.count(F.lit(1))).scalar()
    freq = string_long(df, cols).groupBy("column_name", "ordinal", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last())
    ranked = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "rows",
        half_even(100.0 * F.col("rows") / total, 2).alias("pct"),
    )


def kpi_summary(df: DataFrame, table_name: str, cols: list[str] | None = None) -> DataFrame:
    """Total, average, min and max of the money-like columns; empty columns skipped."""
    cols = cols if cols is not None else kpi_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, total double, average double, min double, max double")
    long = numeric_long(df, cols)
    v = F.col("value")
    agg = long.groupBy("column_name", "ordinal").agg(
        F.count(v).alias("n"), F.sum(v).alias("total"), F.avg(v).alias("average"), F.min(v).alias("min"), F.max(v).alias("max"))
    return agg.where(F.col("n") > 0).orderBy("ordinal").select(
        F.lit(table_name).alias("table_name"), "column_name", "total", "average", "min", "max")


def encoding_advice(df: DataFrame) -> DataFrame:
    """One-hot up to 15 levels, target/mean or hashing up to 50, else embedding or hashing."""
    roles = column_roles(df).where(F.col("role").isin("categorical", "text"))
    card = F.col("distinct_with_null")
    return roles.orderBy("ordinal").select(
        "column_name", card.alias("cardinality"),
        F.when(card <= 15, "One-Hot").when(card <= 50, "Target/Mean / Hashing").otherwise("Text/Embedding / Hashing").alias("recommendation"),
    )


def scaling_advice(df: DataFrame, cols: list[str] | None = None, exact: bool = True) -> DataFrame:
    """RobustScaler for outliers or strong skew; already scaled; MinMax for non-negative; else Standard."""
    cols = cols if cols is not None else numeric_columns(df)
    prof = numeric_profile(df, cols, exact).where(F.col("count") > 0)
    long = numeric_long(df, cols)
    quart = prof.select("column_name", "ordinal", F.col("count").alias("n"), "q1", "median", "q3")
    fp = fence_pass(long, quart, ["column_name", "ordinal"]).select("column_name", "beyond")
    j = prof.join(fp, "column_name", "left")
    robust = ((F.col("q3") > F.col("q1")) & (F.col("beyond") > 0)) | (F.abs(F.col("skewness")) > 1)
    rec = (
        F.when(robust, "RobustScaler")
        .when((F.col("min") >= 0) & (F.col("max") <= 1), "Already 0-1 scaled")
        .when(F.col("min") >= 0, "MinMaxScaler")
        .otherwise("StandardScaler")
    )
    return j.orderBy("ordinal").select(
        "column_name", half_even(F.col("skewness"), 3).alias("skew"), half_even(F.col("kurtosis"), 3).alias("kurtosis"),
        rec.alias("recommendation"))


def pair_comoments(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Complete-pair count and centred sums for each (a, b) pair.

    Columns: column_a, column_b, n, mean_a, mean_b, sxx, syy, sxy, r. All pairs
    come from matrix products over blocks of columns, so a row isn't expanded
    however many pairs there are. Nulls and NaN are dropped pair by pair. Values
    are taken from the column's middle, so that even a weak correlation with an
    identifier keeps its digits.
    """
    names = list(dict.fromkeys(c for pair in pairs for c in pair))
    at = {c: i for i, c in enumerate(names)}
    middle = middle_values(df, names)
    values = [F.nanvl(col(c).cast("double"), F.lit(None).cast("double")) - middle[c] for c in names]
    found = comoments(df.select(F.lit("").alias("key"), F.array(*values).alias("values"))).drop("key")
    wanted = [(i, min(at[x], at[y]), max(at[x], at[y]), at[x] > at[y], x, y, middle[x], middle[y]) for i, (x, y) in enumerate(pairs)]
    wanted = df.sparkSession.createDataFrame(wanted, "pid int, a int, b int, swapped boolean, column_a string, column_b string, middle_a double, middle_b double")
    both = wanted.join(found, ["a", "b"], "left").orderBy("pid")
    pick = lambda one, other: F.when(F.col("swapped"), F.col(other)).otherwise(F.col(one))
    r = F.when(F.col("column_a") == F.col("column_b"), F.when((F.col("sxx") > 0) & (F.col("n") >= 2), F.lit(1.0))) \
        .otherwise(F.when(F.col("n") >= 2, safe_corr(F.col("sxy"), F.col("sxx"), F.col("syy"))))
    return both.select(
        "column_a", "column_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), (pick("mean_a", "mean_b") + F.col("middle_a")).alias("mean_a"),
        (pick("mean_b", "mean_a") + F.col("middle_b")).alias("mean_b"), pick("sxx", "syy").alias("sxx"), pick("syy", "sxx").alias("syy"), "sxy", r.alias("r"))


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns, diagonal included, long form."""
    cols = cols if cols is not None else numeric_columns(df)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    cm = pair_comoments(df, pairs).select("column_a", "column_b", "n", "r")
    mirror = cm.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "n", "r")
    return cm.unionByName(mirror)


def top_correlations(df: DataFrame, cols: list[str] | None = None, k: int = 5) -> DataFrame:
    """The k distinct column pairs with the largest |r|, ties by schema position."""
    cols = cols if cols is not None else numeric_columns(df)
    ords = ordinals(df)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "rank int, column_a string, column_b string, r double, abs_r double")
    cm = pair_comoments(df, pairs).where(F.col("r").isNotNull())
    oa = F.element_at(F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(ords[c]))]), F.col("column_a"))
    ob = F.element_at(F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(ords[c]))]), F.col("column_b"))
    w = Window.orderBy(F.abs(F.col("r")).desc(), oa, ob)
    return cm.select(F.row_number().over(w).cast("int").alias("rank"), "column_a", "column_b", "r",
                     F.abs(F.col("r")).alias("abs_r")).where(F.col("rank") <= k)


def _micros(name: str, dt) -> F.Column:
    """A date or timestamp as microseconds since the epoch (wall clock for timestamp_ntz)."""
    return F.unix_micros(col(name).cast("timestamp")).cast("double")


def _micros_text(x: F.Column, dt) -> F.Column:
    ts = F.timestamp_micros(F.floor(x).cast("bigint"))
    if dt.simpleString() == "timestamp_ntz":
        ts = ts.cast("timestamp_ntz")
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def describe_all(df: DataFrame) -> DataFrame:
    """Every column in one long table (column_name, statistic, number, text).

    Numbers: count, mean, std, min, 25%, 50%, 75%, max. Text: count, unique,
    top, freq. Times: count, then mean, min, quartiles and max as text.
    """
    spark = df.sparkSession
    fs = fields(df)
    parts = []
    num = [n for _, n, d in fs if is_numeric(d)]
    if num:
        p = numeric_profile(df, num)
        stats = [("count", F.col("count").cast("double")), ("mean", F.col("mean")),
                 ("std", F.when(F.col("count") > 1, F.col("std"))), ("min", F.col("min")),
                 ("25%", F.col("q1")), ("50%", F.col("median")), ("75%", F.col("q3")), ("max", F.col("max"))]
        parts.append(p.select("column_name", "ordinal", F.inline(F.array(*[
            F.struct(F.lit(s).alias("statistic"), F.lit(j).alias("__s"), e.alias("number"), F.lit(None).cast("string").alias("text"))
            for j, (s, e) in enumerate(stats)]))))
    strs = [n for _, n, d in fs if is_string(d)]
    if strs:
        freq = string_long(df, strs).groupBy("column_name", "ordinal", "value").agg(F.count(F.lit(1)).alias("n"))
        key = F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))
        per = freq.groupBy("column_name", "ordinal").agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("count"),
            F.count("value").alias("unique"), F.min(key).alias("best"))
        stats = [("count", F.col("count").cast("double"), None), ("unique", F.col("unique").cast("double"), None),
                 ("top", None, F.col("best.v")), ("freq", (-F.col("best.neg")).cast("double"), None)]
        parts.append(per.select("column_name", "ordinal", F.inline(F.array(*[
            F.struct(F.lit(s).alias("statistic"), F.lit(j).alias("__s"),
                     (e if e is not None else F.lit(None).cast("double")).alias("number"),
                     (t if t is not None else F.lit(None).cast("string")).alias("text"))
            for j, (s, e, t) in enumerate(stats)]))))
    times = [(n, d) for _, n, d in fs if is_temporal(d)]
    ords = ordinals(df)
    for name, dt in times:
        tl = df.select(F.lit(name).alias("column_name"), _micros(name, dt).alias("value"))
        v = F.col("value")
        one = exact_quantiles(tl, ["column_name"], QUARTILES, extra=[
            F.avg(v.cast("decimal(18,0)")).cast("bigint").alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")])
        one = one.select("n", "mean", "min", "max", F.array("q0", "q1", "q2").alias("q"))
        stats = [("count", F.col("n").cast("double"), None), ("mean", None, F.col("mean")), ("min", None, F.col("min")),
                 ("25%", None, F.col("q")[0]), ("50%", None, F.col("q")[1]), ("75%", None, F.col("q")[2]),
                 ("max", None, F.col("max"))]
        parts.append(one.select(F.lit(name).alias("column_name"), F.lit(ords[name]).alias("ordinal"), F.inline(F.array(*[
            F.struct(F.lit(s).alias("statistic"), F.lit(j).alias("__s"),
                     (e if e is not None else F.lit(None).cast("double")).alias("number"),
                     (_micros_text(t, dt) if t is not None else F.lit(None).cast("string")).alias("text"))
            for j, (s, e, t) in enumerate(stats)]))))
    if not parts:
        return spark.createDataFrame([], "column_name string, statistic string, number double, text string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("ordinal", "__s").select("column_name", "statistic", "number", "text")


def quality_audit(df: DataFrame, exact: bool = True) -> tuple[DataFrame, DataFrame]:
    """Per-column type, non-null, missing, missing share and IQR outliers, plus the
    table's duplicate row count (a second one-row table)."""
    st = column_stats(df, distinct=False)
    num = numeric_columns(df)
    outl = iqr_outlier_counts(df, num, exact).select("column_name", F.col("outliers").alias("iqr_outliers")) if num else None
    audit = st.select(
        "column_name", "ordinal", "data_type", "non_null", "missing",
        F.when(F.col("rows") > 0, half_even(100.0 * F.col("missing") / F.col("rows"), 2)).otherwise(0.0).alias("missing_pct"))
    if outl is not None:
        audit = audit.join(F.broadcast(outl), "column_name", "left")
        numeric_named = F.col("column_name").isin(num)
        audit = audit.withColumn("iqr_outliers", F.when(numeric_named, F.coalesce("iqr_outliers", F.lit(0))).cast("bigint"))
    else:
        audit = audit.withColumn("iqr_outliers", F.lit(None).cast("bigint"))
    audit = audit.orderBy("ordinal").drop("ordinal")
    return audit, duplicate_count(df, "table")


def approx_column_profile(df: DataFrame, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++, relative error ``rsd``) and
    approximate quartiles (rank error about 1/accuracy of n) in one bounded-memory pass."""
    fs = fields(df)
    aggs = []
    for i, name, dt in fs:
        c = clean(name, dt)
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"d{i}"))
        if is_numeric(dt):
            aggs.append(F.percentile_approx(c.cast("double"), QUARTILES, accuracy).alias(f"q{i}"))
    one = df.agg(*aggs)
    structs = []
    for i, name, dt in fs:
        q = F.col(f"q{i}") if is_numeric(dt) else F.lit(None).cast("array<double>")
        structs.append(F.struct(F.lit(name).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("approx_distinct"),
                                q[0].alias("approx_q1"), q[1].alias("approx_median"), q[2].alias("approx_q3")))
    return rows_to_long(one, structs)


def heavy_hitters(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k most frequent non-null keys with their row counts.

    Counting is a map-side combined aggregate, so a key holding a large share
    of all rows is reduced in every task before the shuffle; only one row per
    distinct key travels. The counts are exact, which meets any stated error
    bound; the top k is a TakeOrderedAndProject.
    """
    counts = df.where(col(key).isNotNull()).groupBy(col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows_estimate"))
    w = Window.orderBy(F.col("rows_estimate").desc(), F.col("key"))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "key", "rows_estimate").where(F.col("rank") <= k)

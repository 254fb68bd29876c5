"""Imputation, directional fills and keeping the latest version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.columns import as_double, clean, col, is_numeric, present, schema_of
from tabscope.operators.longform import numeric_long, string_long
from tabscope.operators.ordering import fill_global
from tabscope.operators.quantiles import exact_quantiles


def complete_cases(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """Rows where every column in ``cols`` is present (NaN counts as missing)."""
    sch = schema_of(df)
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(c, sch[c])
    return df.where(cond).select(*[col(c) for c in (*keep, *cols)])


def _fill(df: DataFrame, stats: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Replace nulls by the one-row ``stats`` values (scalar subqueries, merged by the optimizer)."""
    sch = schema_of(df)
    out = [col(k) for k in keep]
    for i, c in enumerate(cols):
        out.append(F.coalesce(as_double(c, sch[c]), stats.select(F.col(f"s{i}")).scalar()).alias(c))
    return df.select(*out)


def impute_mean(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """Numeric nulls replaced by the column mean, as double."""
    sch = schema_of(df)
    stats = df.agg(*[F.avg(as_double(c, sch[c])).alias(f"s{i}") for i, c in enumerate(cols)])
    return _fill(df, stats, cols, list(keep))


def impute_median(df: DataFrame, cols: list[str], keep: list[str] = (), exact: bool = True) -> DataFrame:
    """Numeric nulls replaced by the interpolated median, as double."""
    sch = schema_of(df)
    if exact:
        med = exact_quantiles(numeric_long(df, cols), ["column_name"], [0.5])
        stats = med.agg(*[F.max(F.when(F.col("column_name") == c, F.col("q0"))).alias(f"s{i}") for i, c in enumerate(cols)])
    else:
        stats = df.agg(*[F.percentile_approx(as_double(c, sch[c]), 0.5, 10000).alias(f"s{i}") for i, c in enumerate(cols)])
    return _fill(df, stats, cols, list(keep))


def column_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent non-null value of each column, smallest on a tie.

    Text and numbers are counted in separate frequency tables so numbers tie-break
    by value. Counting per (column, value) is a partial aggregate; the pick per
    column is a min_by, so no column's values are gathered in one task.
    Output: column_name, mode_text, mode_number, freq.
    """
    sch = schema_of(df)
    num = [c for c in cols if is_numeric(sch[c])]
    txt = [c for c in cols if c not in num]
    parts = []
    if txt:
        f = string_long(df, txt).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        parts.append(f.groupBy("column_name").agg(F.min_by(F.struct("n", "value"), F.struct(-F.col("n"), F.col("value"))).alias("b"))
                     .select("column_name", F.col("b.value").alias("mode_text"), F.lit(None).cast("double").alias("mode_number"), F.col("b.n").alias("freq")))
    if num:
        f = numeric_long(df, num).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        parts.append(f.groupBy("column_name").agg(F.min_by(F.struct("n", "value"), F.struct(-F.col("n"), F.col("value"))).alias("b"))
                     .select("column_name", F.lit(None).cast("string").alias("mode_text"), F.col("b.value").alias("mode_number"), F.col("b.n").alias("freq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def impute_mode(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """Nulls replaced by the column's most frequent value; other values unchanged."""
    sch = schema_of(df)
    mode = [F.col("mode_number").cast(sch[c]) if is_numeric(sch[c]) else F.col("mode_text") for c in cols]
    # one row for all columns, so that their values are counted once
    found = column_modes(df, cols).agg(F.struct(*[F.max(F.when(F.col("column_name") == c, m)).alias(f"s{i}") for i, (c, m) in enumerate(zip(cols, mode))]).alias("s"))
    fills = found.scalar()
    return df.select(*[col(k) for k in keep], *[F.coalesce(clean(c, sch[c]), fills[f"s{i}"]).alias(c) for i, c in enumerate(cols)])


def fill_forward(df: DataFrame, partition_by: list[str], order_by: list[str], cols: list[str], keep: list[str] = ()) -> DataFrame:
    """Carry the last non-null value of each column forward within each series.

    Each series (``partition_by``) is one window partition, sorted once; the
    frame is unbounded-preceding to the current row, which Spark evaluates in
    a single running pass. With no series key the table is one global series,
    filled bucket by bucket (see ``ordering.fill_global``).
    """
    if not partition_by:
        return fill_global(df.select(*[col(c) for c in dict.fromkeys([*keep, *order_by, *cols])]), order_by, cols).select(
            *[col(k) for k in keep], *[col(c) for c in cols])
    w = Window.partitionBy(*[col(p) for p in partition_by]).orderBy(*[col(o) for o in order_by]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return df.select(*[col(k) for k in keep], *[F.last(col(c), ignorenulls=True).over(w).alias(c) for c in cols])


def fill_backward(df: DataFrame, partition_by: list[str], order_by: list[str], cols: list[str], keep: list[str] = ()) -> DataFrame:
    """Carry the next non-null value backward: the forward fill in descending order
    (an unbounded-following frame would be re-evaluated for every row)."""
    if not partition_by:
        return fill_global(df.select(*[col(c) for c in dict.fromkeys([*keep, *order_by, *cols])]), order_by, cols, backward=True).select(
            *[col(k) for k in keep], *[col(c) for c in cols])
    w = Window.partitionBy(*[col(p) for p in partition_by]).orderBy(*[col(o).desc() for o in order_by]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return df.select(*[col(k) for k in keep], *[F.last(col(c), ignorenulls=True).over(w).alias(c) for c in cols])


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the whole row with the greatest ``order_col``.

    A grouped max_by with a row struct is a partial aggregate: each task keeps
    only its newest version per key before the shuffle, so re-delivered
    copies and corrections collapse early. Rows equal in keys and order_col
    are assumed identical.
    """
    names = df.columns
    rest = [c for c in names if c not in keys]
    agg = df.groupBy(*[col(k) for k in keys]).agg(
        F.max_by(F.struct(*[col(c) for c in rest]), col(order_col)).alias("__row"))
    return agg.select(*[col(k) for k in keys], *[F.col("__row")[c].alias(c) for c in rest]).select(*[col(c) for c in names])


def upsert_latest(current: DataFrame, batch: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Merge a batch into a current table: per key the version with the greatest ``order_col``.

    Merging batches one after another equals one merge of all of them, and
    merging the same batch twice changes nothing.
    """
    return latest_per_key(current.unionByName(batch), keys, order_col)

"""Anomalies: rolling z-scores and trend breaks within each series, and
per-column z-score and IQR outliers over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.columns import as_double, col, present, schema_of
from tabscope.operators.longform import numeric_long
from tabscope.operators.ordering import rolling_global
from tabscope.operators.profile import quartile_stats


def rolling_zscore(df: DataFrame, partition_by: list[str], order_by: list[str], value: str,
                   window: int = 30, threshold: float = 3.0) -> DataFrame:
    """Rows whose value lies ``threshold`` or more sample standard deviations
    from the mean of the last ``window`` rows (itself included), full windows only.

    Each series is one window partition; the frame counts rows, not time.
    With no series key the table is one global series, computed in blocks
    (see ``ordering.rolling_global``).
    """
    v = as_double(value, schema_of(df)[value])
    base = df.where(present(value, schema_of(df)[value])).select(*[col(c) for c in (*partition_by, *order_by) if c != value], v.alias(value))
    if partition_by:
        w = Window.partitionBy(*[col(p) for p in partition_by]).orderBy(*[col(o) for o in order_by]).rowsBetween(-(window - 1), 0)
        r = base.select("*", F.count(col(value)).over(w).alias("__n"), F.avg(col(value)).over(w).alias("rolling_mean"),
                        F.stddev_samp(col(value)).over(w).alias("rolling_std"))
    else:
        r = rolling_global(base, order_by, value, window).withColumnRenamed("__mean", "rolling_mean").withColumnRenamed(
            "__std", "rolling_std").drop("__g")
    r = r.where((F.col("__n") == window) & (F.col("rolling_std") > 0))
    r = r.withColumn("z", (col(value) - F.col("rolling_mean")) / F.col("rolling_std"))
    return r.where(F.abs(F.col("z")) >= threshold).drop("__n")


def trend_breaks(df: DataFrame, partition_by: list[str], order_by: list[str], value: str,
                 window: int = 3, threshold: float = 2.0) -> DataFrame:
    """Rows whose distance from the rolling mean of the last ``window`` rows
    (fewer at the start) exceeds ``threshold`` x the sample std of all such
    distances in the same series."""
    v = as_double(value, schema_of(df)[value])
    base = df.where(present(value, schema_of(df)[value])).select(*[col(c) for c in (*partition_by, *order_by) if c != value], v.alias(value))
    if not partition_by:
        r = rolling_global(base, order_by, value, window).withColumnRenamed("__mean", "rolling_mean").drop("__n", "__std", "__g")
        r = r.withColumn("deviation", F.abs(col(value) - F.col("rolling_mean")))
        spread = r.select(F.stddev_samp("deviation")).scalar()
        return r.where(F.col("deviation") > threshold * spread)
    part = Window.partitionBy(*[col(p) for p in partition_by])
    w = part.orderBy(*[col(o) for o in order_by]).rowsBetween(-(window - 1), 0)
    r = base.withColumn("rolling_mean", F.avg(col(value)).over(w))
    r = r.withColumn("deviation", F.abs(col(value) - F.col("rolling_mean")))
    r = r.withColumn("__s", F.stddev_samp("deviation").over(part))
    return r.where(F.col("deviation") > threshold * F.col("__s")).drop("__s")


def zscore_anomalies(df: DataFrame, key: str, cols: list[str], threshold: float = 3.0) -> DataFrame:
    """(column_name, key, value, z) for values more than ``threshold`` population
    standard deviations from their column mean. Column statistics are one row
    per column and are broadcast to the values."""
    long = numeric_long(df, cols, keep=[key]).where(F.col("value").isNotNull())
    st = long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    j = long.join(F.broadcast(st.where(F.col("std") > 0)), "column_name")
    z = (F.col("value") - F.col("mean")) / F.col("std")
    return j.select("column_name", col(key), "value", z.alias("z")).where(F.abs(F.col("z")) > threshold)


def iqr_anomalies(df: DataFrame, key: str, cols: list[str], exact: bool = True) -> DataFrame:
    """(column_name, key, value, side) for values strictly outside the 1.5 IQR fences."""
    long = numeric_long(df, cols, keep=[key]).where(F.col("value").isNotNull())
    q = quartile_stats(long, ["column_name"], exact).where(F.col("n") > 0)
    fences = q.select("column_name", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"))
    j = long.join(F.broadcast(fences), "column_name")
    side = F.when(F.col("value") < F.col("lo"), "low").when(F.col("value") > F.col("hi"), "high")
    return j.select("column_name", col(key), "value", side.alias("side")).where(F.col("side").isNotNull())

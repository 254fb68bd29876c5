"""Ordered operations over one global series without a single-task window.

A plain ``Window.orderBy`` with no partition key sends every row to one
task. Here the first order column is cut into ranges of about equally many rows
(buckets), rows are sorted only within their bucket, and what crosses a bucket border is
carried by small tables of at most one row per bucket:

* a global row index from per-bucket counts and their running sum;
* directional fills from each bucket's last known value;
* rolling frames from blocks of consecutive row indexes, each block also
  holding a copy of the last ``window - 1`` rows of the block before it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.columns import col, is_string, is_temporal, schema_of
from tabscope.session import shared_dir


#: Characters of a text that a border looks at; longer common starts share a range.
_BORDER_CHARS = 256


def _order_number(df: DataFrame, name: str) -> Column:
    """A date, time or number as a double that never reverses its order."""
    if is_temporal(schema_of(df)[name]):
        return F.unix_micros(col(name).cast("timestamp")).cast("double")
    return col(name).cast("double")


def _text_borders(df: DataFrame, order_by: list[str], key: Column, buckets: int) -> list[str]:
    """About evenly spaced values of a text key, from a sample picked by hash: some 20 rows for each range reach the driver."""
    rows = df.where(key.isNotNull())
    share = min(1.0, 20 * buckets / max(rows.count(), 1))
    picked = F.pmod(F.xxhash64(*[col(c) for c in order_by]), F.lit(1 << 32)) < int(share * (1 << 32))
    sample = sorted((r[0] for r in rows.where(picked).select(key).collect()), key=lambda t: t.encode("utf-8", "surrogatepass"))
    return [sample[len(sample) * i // buckets] for i in range(1, buckets)] if sample else []


def with_bucket(df: DataFrame, order_by: list[str], buckets: int = 1024) -> DataFrame:
    """Add ``__b``: ranges of the first order column that hold about equally many rows, in its order.

    The borders are approximate quantiles, so outlying keys don't crowd the
    rest into one range; those of text are texts, so a common start doesn't either. They are read once and fixed in the plan: a row has
    the same range wherever the plan is run. Only a single value that holds
    many rows makes a large range.
    """
    if is_string(schema_of(df)[order_by[0]]):
        key = F.substring(col(order_by[0]), 1, _BORDER_CHARS)
        cuts = list(dict.fromkeys(_text_borders(df, order_by, key, buckets)))
    else:
        key = _order_number(df, order_by[0])
        cuts = df.agg(F.percentile_approx(key, [i / buckets for i in range(1, buckets)], 10 * buckets)).first()[0] or []
        cuts = sorted(set(cuts))
    step = max(1, math.isqrt(len(cuts)))
    groups = [cuts[i:i + step] for i in range(0, len(cuts), step)] or [[]]
    # two short searches instead of one long one: first the group of borders, then the place in it
    group = F.greatest(F.lit(0), _passed(key, F.lit([g[0] for g in groups if g])) - 1)
    place = _passed(key, F.get(F.array(*[F.lit(g) for g in groups]), group)) if cuts else F.lit(0)
    return df.withColumn("__b", F.when(key.isNull(), F.lit(len(cuts) + 1)).otherwise(group * step + place if cuts else F.lit(0)))


def _passed(key: Column, borders: Column) -> Column:
    """How many of the borders are at or below the key."""
    return F.size(F.filter(borders, lambda x: x <= key))


def global_index(df: DataFrame, order_by: list[str], name: str = "__g", buckets: int = 1024) -> DataFrame:
    """Add a 0-based row index in ``order_by`` order (nulls of the first column last)."""
    tagged = with_bucket(df, order_by, buckets)
    counts = tagged.groupBy("__b").agg(F.count(F.lit(1)).alias("__c"))
    offs = counts.withColumn("__o", F.coalesce(F.sum("__c").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    w = Window.partitionBy("__b").orderBy(*[col(c) for c in order_by])
    ranked = tagged.withColumn("__r", F.row_number().over(w))
    return ranked.join(F.broadcast(offs.select("__b", "__o")), "__b").withColumn(
        name, (F.col("__o") + F.col("__r") - 1).cast("bigint")).drop("__o", "__r")


def with_rank(df: DataFrame, order_by: list[Column], name: str = "rank") -> DataFrame:
    """Add the place of each row in the given order, from 1.

    Rows are sorted in ranges over all order columns, so a common first value
    doesn't crowd one task; only the ranges' sizes, a row each, are summed up in one place.
    The sorted rows are written to the shared folder, so that a lost executor can't
    change their places.
    """
    shared_dir(df.sparkSession)
    placed = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("__range", F.shiftright("__at", 33))
    sizes = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__n")
    in_range = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(sizes.select("__range", before.alias("__before"))), "__range").select(
        *[col(c) for c in df.columns], (F.col("__before") + in_range + 1).cast("int").alias(name))


def fill_global(df: DataFrame, order_by: list[str], cols: list[str], backward: bool = False, buckets: int = 1024) -> DataFrame:
    """Forward (or backward) fill over one global series, bucket by bucket.

    Each bucket fills from its own rows; a gap at the start of a bucket takes
    the last known value of the nearest earlier bucket (the next later bucket
    when filling backward), found in a table of one row per bucket.
    """
    tagged = with_bucket(df, order_by, buckets)
    orders = [col(c).desc() if backward else col(c) for c in order_by]
    w = Window.partitionBy("__b").orderBy(*orders).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.select("*", *[F.last(col(c), ignorenulls=True).over(w).alias(f"__l{i}") for i, c in enumerate(cols)])
    key = F.struct(*[col(c) for c in order_by])
    pick = F.min_by if backward else F.max_by
    ends = tagged.groupBy("__b").agg(*[pick(col(c), F.when(col(c).isNotNull(), key)).alias(f"__e{i}") for i, c in enumerate(cols)])
    bw = Window.orderBy(F.col("__b").desc() if backward else F.col("__b")).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select("__b", *[F.last(f"__e{i}", ignorenulls=True).over(bw).alias(f"__k{i}") for i in range(len(cols))])
    j = local.join(F.broadcast(carry), "__b", "left")
    filled = [F.coalesce(F.col(f"__l{i}"), F.col(f"__k{i}")).alias(c) for i, c in enumerate(cols)]
    keep = [c for c in df.columns if c not in cols]
    return j.select(*[col(c) for c in keep], *filled).select(*[col(c) for c in df.columns])


def rolling_global(df: DataFrame, order_by: list[str], value: str, window: int, buckets: int = 1024) -> DataFrame:
    """Rolling count, mean and sample std of ``value`` over the last ``window`` rows
    of one global series (this row included).

    Rows get a global index g and are cut into blocks of ``block`` consecutive
    indexes; each block also receives a copy of the last ``window - 1`` rows of
    the block before it, so every frame lies inside one block. Blocks have
    equal sizes whatever the data looks like.
    """
    indexed = global_index(df, order_by, "__g", buckets)
    n = indexed.select(F.count(F.lit(1))).scalar()
    block = F.greatest(F.lit(window), F.ceil(n / buckets)).cast("bigint")
    home = F.floor(F.col("__g") / block)
    halo = (F.col("__g") % block) >= block - (window - 1)
    copies = F.when(halo, F.array(F.struct(home.alias("blk"), F.lit(False).alias("copy")),
                                  F.struct((home + 1).alias("blk"), F.lit(True).alias("copy")))) \
        .otherwise(F.array(F.struct(home.alias("blk"), F.lit(False).alias("copy"))))
    spread = indexed.select("*", F.inline(copies))
    w = Window.partitionBy("blk").orderBy("__g").rowsBetween(-(window - 1), 0)
    v = col(value)
    r = spread.select("*", F.count(v).over(w).alias("__n"), F.avg(v).over(w).alias("__mean"), F.stddev_samp(v).over(w).alias("__std"))
    return r.where(~F.col("copy")).drop("blk", "copy", "__b")

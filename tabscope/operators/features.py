"""Feature preparation: pruning, one-hot indicators, target codes, variance
ranking, exact reproducible splits and mutual information."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.columns import clean, col, fields, is_numeric, is_string, schema_of
from tabscope.operators.joins import join_small
from tabscope.operators.longform import numeric_long, string_long
from tabscope.operators.ordering import with_rank
from tabscope.operators.profile import column_stats


def prune_features(df: DataFrame, target: str, max_levels: int = 50) -> DataFrame:
    """Keep or drop each non-target column: all-null, high-cardinality text, or kept."""
    st = column_stats(df).where(F.col("column_name") != target)
    strings = [n for _, n, d in fields(df) if is_string(d)]
    reason = (
        F.when(F.col("non_null") == 0, "all_null")
        .when(F.col("column_name").isin(strings) & (F.col("distinct_non_null") > max_levels), "high_cardinality")
        .otherwise("kept")
    ) if strings else F.when(F.col("non_null") == 0, "all_null").otherwise("kept")
    return st.orderBy("ordinal").select("column_name", (reason == "kept").alias("kept"), reason.alias("reason"))


def kept_features(df: DataFrame, target: str, max_levels: int = 50) -> list[str]:
    """Names of the columns prune_features keeps (one row per column reaches the driver)."""
    return [r["column_name"] for r in prune_features(df, target, max_levels).where("kept").collect()]


def level_lists(df: DataFrame, cols: list[str], max_levels: int | None = None) -> dict[str, list[str]]:
    """Sorted distinct non-null levels of each column.

    The levels of all columns come from one distinct aggregate; only the level
    lists, bounded by ``max_levels`` per column, reach the driver.
    """
    if not cols:
        return {}
    lv = string_long(df, cols).where(F.col("value").isNotNull()).select("column_name", "value").distinct()
    if max_levels is not None:
        counts = lv.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"))
        lv = lv.join(counts.where(F.col("k") <= max_levels), "column_name", "left_semi")
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in lv.collect():
        out[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in out.items()}


def indicator_columns(levels: dict[str, list[str]], drop_first: bool = True) -> list[tuple[str, F.Column]]:
    """(name, 0/1 column) per level, named column_level; null is 0 for every level."""
    out = []
    for c, lv in levels.items():
        for level in (lv[1:] if drop_first else lv):
            out.append((f"{c}_{level}", F.when(col(c).cast("string") == level, 1).otherwise(0).cast("int")))
    return out


def one_hot_long(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Long one-hot form (key, feature, value): first sorted level dropped, null all zeros.

    Each row meets the table of levels of its column, so the output is
    exactly rows x indicators. The join key is the column name, a handful of
    values, so the level table is broadcast behind a size check and joined
    with salting beyond it (see ``joins.join_small``).
    """
    long = string_long(df, cols, keep=[key])
    lv = long.where(F.col("value").isNotNull()).select("column_name", F.col("value").alias("level")).distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    kept = lv.withColumn("__r", F.row_number().over(w)).where(F.col("__r") > 1).drop("__r")
    j = join_small(long, kept, ["column_name"])
    return j.select(col(key), F.concat(F.col("column_name"), F.lit("_"), F.col("level")).alias("feature"),
                    F.when(F.col("value") == F.col("level"), 1).otherwise(0).cast("int").alias("value"))


def encode_target(df: DataFrame, key: str, target: str) -> DataFrame:
    """Classification codes 0, 1, ... in sorted level order; regression for numeric targets.

    Rows without a target are dropped. Codes come from the table of distinct
    levels joined back to the rows.
    """
    dt = schema_of(df)[target]
    base = df.where(clean(target, dt).isNotNull())
    if is_numeric(dt):
        return base.select(col(key), col(target), col(target).cast("double").alias("label"), F.lit("regression").alias("task"))
    levels = base.select(col(target).alias("__lv")).distinct()
    codes = with_rank(levels, [F.col("__lv")]).select("__lv", (F.col("rank") - 1).alias("label"))
    return base.join(codes, col(target) == F.col("__lv")).select(
        col(key), col(target), "label", F.lit("classification").alias("task"))


def top_variance_features(df: DataFrame, cols: list[str], k: int = 500) -> DataFrame:
    """The k columns with the highest sample variance; fewer than 2 values rank last."""
    long = numeric_long(df, cols)
    var = long.groupBy("column_name", "ordinal").agg(F.var_samp("value").alias("variance"), F.count("value").alias("n"))
    var = var.withColumn("variance", F.when(F.col("n") >= 2, F.col("variance")))
    w = Window.orderBy(F.col("variance").desc_nulls_last(), F.col("ordinal"))
    return var.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "variance").where(F.col("rank") <= k)


def exact_split(df: DataFrame, key_cols: list[str], strata: str | None = None, test_fraction: float = 0.2,
                seed: int = 42, buckets: int = 4096) -> DataFrame:
    """Add ``split`` ('train' / 'test'): exactly ceil(test_fraction x c) test rows per stratum.

    Rows are ordered by a seeded 64-bit hash of their key columns, which does
    not depend on partitioning. The position of every row in that order is
    found in two levels: counts per (stratum, hash bucket) give each bucket's
    offset, and rows are ranked only within their bucket. Buckets are uniform
    in the hash, so no task receives more than about 1/buckets of a stratum.
    With ``strata``, rows of a single class are refused.
    """
    if strata and df.select(strata).distinct().count() == 1:
        raise ValueError(f"a split by {strata} needs at least two classes, but there is only one")
    h = F.xxhash64(F.lit(seed), *[col(c) for c in key_cols])
    shift = 64 - int(math.log2(buckets))
    s = col(strata) if strata else F.lit(0)
    tagged = df.withColumn("__h", h).withColumn("__b", F.shiftright("__h", shift)).withColumn("__s", s)
    counts = tagged.groupBy("__s", "__b").agg(F.count(F.lit(1)).alias("__c"))
    ws = Window.partitionBy("__s").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.withColumn("__o", F.coalesce(F.sum("__c").over(ws), F.lit(0))).withColumn(
        "__t", F.ceil(F.sum("__c").over(Window.partitionBy("__s")) * test_fraction))
    wb = Window.partitionBy("__s", "__b").orderBy("__h", *[col(c) for c in key_cols])
    ranked = tagged.withColumn("__r", F.row_number().over(wb) - 1)
    j = ranked.join(offs.select("__s", "__b", "__o", "__t"), ["__s", "__b"])
    split = F.when(F.col("__o") + F.col("__r") < F.col("__t"), "test").otherwise("train")
    return j.withColumn("split", split).drop("__h", "__b", "__s", "__c", "__o", "__t", "__r")


def mutual_information(df: DataFrame, target: str, exclude: list[str] = (), max_levels: int = 50, bins: int = 10) -> DataFrame:
    """Plug-in mutual information (nats) between a discrete target and each feature.

    Features: one indicator per level of each string column with at most
    ``max_levels`` levels (sorted, null an extra last level named column_nan,
    first level dropped), and each numeric column cut into ``bins`` equal-width
    bins with null as its own bin. Joint counts are one aggregate per family;
    MI sums p(x,y) ln(p(x,y) / (p(x)p(y))) over observed cells.
    Output: feature, mi.
    """
    sch = schema_of(df)
    base = df.where(clean(target, sch[target]).isNotNull()).withColumn("__y", col(target).cast("string"))
    n = base.select(F.count(F.lit(1)).cast("double")).scalar()
    py = base.groupBy("__y").agg(F.count(F.lit(1)).alias("ny"))
    parts = []
    strs = [c for c in fields(df) if is_string(c[2]) and c[1] != target and c[1] not in exclude]
    if strs:
        names = [nm for _, nm, _ in strs]
        null_level = "\u0000null"
        v = F.coalesce(F.col("value"), F.lit(null_level))
        cells = string_long(base, names, keep=["__y"]).select("column_name", v.alias("value"), "__y").groupBy(
            "column_name", "value", "__y").agg(F.count(F.lit(1)).alias("nvy"))
        lv = cells.groupBy("column_name", "value").agg(F.sum("nvy").alias("nv"))
        nlev = lv.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"))
        w = Window.partitionBy("column_name").orderBy(F.col("value") == null_level, F.col("value"))
        levels = lv.join(nlev.where(F.col("k") <= max_levels), "column_name").withColumn(
            "__r", F.row_number().over(w)).where(F.col("__r") > 1)
        colcells = cells.groupBy("column_name", "__y").agg(F.sum("nvy").alias("ncy"))
        grid = levels.join(colcells, "column_name").join(cells, ["column_name", "value", "__y"], "left")
        nvy = F.coalesce("nvy", F.lit(0))
        one = grid.select("column_name", "value", "__y", nvy.alias("nxy"), F.col("nv").alias("nx"))
        zero = grid.select("column_name", "value", "__y", (F.col("ncy") - nvy).alias("nxy"), (F.lit(n) - F.col("nv")).alias("nx"))
        joint = one.unionByName(zero).join(py, "__y").where(F.col("nxy") > 0)
        term = (F.col("nxy") / n) * F.log((F.col("nxy") * n) / (F.col("nx") * F.col("ny")))
        mi = joint.groupBy("column_name", "value").agg(F.sum(term).alias("mi"))
        label = F.when(F.col("value") == null_level, F.lit("nan")).otherwise(F.col("value"))
        parts.append(mi.select(F.concat(F.col("column_name"), F.lit("_"), label).alias("feature"), "mi"))
    nums = [nm for _, nm, d in fields(df) if is_numeric(d) and nm != target and nm not in exclude]
    if nums:
        long = numeric_long(base, nums, keep=["__y"])
        rng = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        j = long.join(F.broadcast(rng), "column_name")
        width = (F.col("hi") - F.col("lo")) / bins
        b = F.when(F.col("value").isNull(), F.lit(-1)).when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
            F.least(F.lit(bins - 1), F.floor((F.col("value") - F.col("lo")) / width).cast("int")))
        cells = j.select("column_name", b.alias("bin"), "__y").groupBy("column_name", "bin", "__y").agg(F.count(F.lit(1)).alias("nxy"))
        nx = cells.groupBy("column_name", "bin").agg(F.sum("nxy").alias("nx"))
        joint = cells.join(nx, ["column_name", "bin"]).join(py, "__y")
        term = (F.col("nxy") / n) * F.log((F.col("nxy") * n) / (F.col("nx") * F.col("ny")))
        parts.append(joint.groupBy(F.col("column_name").alias("feature")).agg(F.sum(term).alias("mi")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

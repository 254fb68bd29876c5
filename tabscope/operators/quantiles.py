"""Exact, linearly interpolated quantiles in bounded memory.

Spark's ``percentile`` keeps a value-to-count map per group, which grows with
the number of distinct values. Here each target rank is first bracketed with
a quantile sketch (``percentile_approx``, rank error n/accuracy), then one
more pass counts the values below each bracket and ranks only the values
inside it. The bracket is widened for small groups so it always contains the
target ranks; for large groups it holds a fifth of a percent of the values, and
any number of copies of its two ends. Equal values are counted, not kept, so only
distinct ones matter. When ``max_bracket`` is given and a bracket may still hold more distinct values than that,
extra passes cut it into equal-width cells, count them exactly and keep the
cells around the target ranks, until the bracket is small; only bracket
values are ever ranked together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bracket half-widths tried, as shares of the rows; the first one wider than
# 3 / accuracy + 3 / n is used. 1.0 spans the whole range (small groups).
_OFFSETS = (1e-4, 1e-3, 1e-2, 5e-2, 1.0)


def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", broadcast: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where null matches null (group keys may be null)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    if broadcast:
        r = F.broadcast(r)
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def _narrow(vals: DataFrame, stats: DataFrame, keys: list[str], k: int, few_groups: bool, cells: int) -> DataFrame:
    """One narrowing pass: cut each bracket into ``cells`` equal-width cells, count
    exactly, and keep only the cells around the target ranks (one cell of margin
    on each side, so values on a cell border are never lost)."""
    bounds = stats.select(*keys, *[c for i in range(k) for c in (f"__lo{i}", f"__hi{i}")])
    joined = join_keys(vals, bounds, keys, broadcast=few_groups)
    items = []
    for i in range(k):
        lo, hi, v = F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.col("__v")
        width = (hi - lo) / cells
        cell = F.when(width > 0, F.least(F.lit(cells - 1), F.floor((v - lo) / width).cast("int"))).otherwise(F.lit(0))
        items.append(F.struct(F.lit(i).alias("__i"), F.when(v < lo, F.lit(-1)).when(v <= hi, cell).alias("__cell")))
    counts = joined.select(*keys, F.inline(F.array(*items))).where(F.col("__cell").isNotNull()).groupBy(
        *keys, "__i", "__cell").agg(F.count(F.lit(1)).alias("__cnt"))
    w = Window.partitionBy(*keys, "__i").orderBy("__cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("__end", F.sum("__cnt").over(w) - 1).withColumn("__start", F.col("__end") - F.col("__cnt") + 1)
    ranks = stats.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(i).alias("__i"), F.col(f"__r0_{i}").alias("__r0"), F.col(f"__r1_{i}").alias("__r1"),
                 F.col(f"__lo{i}").alias("__lo"), F.col(f"__hi{i}").alias("__hi")) for i in range(k)])))
    c = join_keys(cum, ranks, [*keys, "__i"])
    hit0 = F.when((F.col("__start") <= F.col("__r0")) & (F.col("__r0") <= F.col("__end")), F.col("__cell"))
    hit1 = F.when((F.col("__start") <= F.col("__r1")) & (F.col("__r1") <= F.col("__end")), F.col("__cell"))
    found = c.groupBy(*keys, "__i").agg(F.min(hit0).alias("__c0"), F.max(hit1).alias("__c1"), F.first("__lo").alias("__lo"),
                                        F.first("__hi").alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / cells
    new_lo = F.greatest(F.col("__lo"), F.col("__lo") + (F.greatest(F.col("__c0"), F.lit(0)) - 1) * width)
    new_hi = F.least(F.col("__hi"), F.col("__lo") + (F.col("__c1") + 2) * width)
    narrowed = found.select(*keys, "__i", F.coalesce(new_lo, F.col("__lo")).alias("__nlo"), F.coalesce(new_hi, F.col("__hi")).alias("__nhi"))
    wide = narrowed.groupBy(*keys).agg(*[c for i in range(k) for c in (
        F.max(F.when(F.col("__i") == i, F.col("__nlo"))).alias(f"__nlo{i}"), F.max(F.when(F.col("__i") == i, F.col("__nhi"))).alias(f"__nhi{i}"))])
    out = join_keys(stats, wide, keys, "left")
    for i in range(k):
        out = out.withColumn(f"__lo{i}", F.coalesce(F.col(f"__nlo{i}"), F.col(f"__lo{i}"))).withColumn(
            f"__hi{i}", F.coalesce(F.col(f"__nhi{i}"), F.col(f"__hi{i}"))).drop(f"__nlo{i}", f"__nhi{i}")
    return out


def _bracket_sizes(vals: DataFrame, stats: DataFrame, keys: list[str], k: int, few_groups: bool) -> int:
    """About the largest number of distinct values inside any bracket (one number reaches the driver)."""
    bounds = stats.select(*keys, *[c for i in range(k) for c in (f"__lo{i}", f"__hi{i}")])
    joined = join_keys(vals, bounds, keys, broadcast=few_groups)
    inside = [F.approx_count_distinct(F.when((F.col("__v") >= F.col(f"__lo{i}")) & (F.col("__v") <= F.col(f"__hi{i}")), F.col("__v"))).alias(f"__m{i}")
              for i in range(k)]
    per = joined.groupBy(*keys).agg(*inside)
    biggest = F.col("__m0") if k == 1 else F.greatest(*[F.col(f"__m{i}") for i in range(k)])
    top = per.agg(F.max(biggest)).first()[0]
    return int(top or 0)


def _most_distinct(n: int, offsets: list[float], eps: float) -> float:
    """The most distinct values that a first bracket can hold in a group of ``n``: both ends, and the ranks between them with the sketch's error."""
    wide = next((o for o in offsets if n and o >= 3 * eps + 3 / n), 1.0)
    return min(n, (2 * wide + 4 * eps) * n + 2)


def exact_quantiles(long: DataFrame, keys: list[str], probs: list[float], accuracy: int = 10000,
                    extra: list[Column] = (), value: str = "value", few_groups: bool = True,
                    max_bracket: int | None = 5_000_000, cells: int = 1000, max_rounds: int = 4) -> DataFrame:
    """keys, n, q0 .. q(k-1) (the interpolated quantiles at ``probs``) and any ``extra``
    aggregates of the first pass. Nulls are skipped; a group without values has null quantiles.

    ``few_groups`` says the groups are bounded (for example one per column),
    so the per-group brackets are broadcast; otherwise the join is left to
    adaptive execution (runtime broadcast of measured-small sides, skewed
    partitions split)."""
    eps = 1.0 / accuracy
    offs = [3 * eps] + [o for o in _OFFSETS if o > 3 * eps]
    pcts = []
    for p in probs:
        for o in offs:
            pcts += [max(0.0, p - o), min(1.0, p + o)]
    v = F.col(value)
    first = long.groupBy(*keys).agg(F.count(v).alias("n"), F.percentile_approx(v, pcts, accuracy).cast("array<double>").alias("__sk"), *extra)
    n = F.col("n").cast("double")
    need = F.lit(3 * eps) + F.try_divide(F.lit(3.0), n)
    pick = None
    for j in reversed(range(len(offs))):
        pick = F.lit(j) if pick is None else F.when(F.lit(offs[j]) >= need, F.lit(j)).otherwise(pick)
    cols = []
    for i, p in enumerate(probs):
        base = i * len(offs)
        lo = F.element_at("__sk", (F.lit(base) + pick) * 2 + 1)
        hi = F.element_at("__sk", (F.lit(base) + pick) * 2 + 2)
        h = F.lit(p) * (n - 1)
        cols += [lo.alias(f"__lo{i}"), hi.alias(f"__hi{i}"), F.floor(h).cast("bigint").alias(f"__r0_{i}"),
                 F.least(F.floor(h) + 1, n - 1).cast("bigint").alias(f"__r1_{i}"), (h - F.floor(h)).alias(f"__f{i}")]
    stats = first.select("*", *cols)
    largest = None
    if few_groups:
        # One small row per group: computing it once here keeps the sketch pass
        # from running again, and tells whether any bracket can be too large.
        rows = stats.collect()
        stats = long.sparkSession.createDataFrame(rows, stats.schema)
        first = stats
        largest = max([_most_distinct(r["n"], offs, eps) for r in rows], default=0)
    vals = long.where(v.isNotNull()).select(*keys, v.alias("__v"))
    if max_bracket is not None and (largest is None or largest > max_bracket):
        rounds = 0
        while rounds < max_rounds and _bracket_sizes(vals, stats, keys, len(probs), few_groups) > max_bracket:
            stats = _narrow(vals, stats, keys, len(probs), few_groups, cells)
            if few_groups:  # else each round would repeat all passes before it
                stats = long.sparkSession.createDataFrame(stats.collect(), stats.schema)
            rounds += 1
    bounds = stats.select(*keys, *[c for i in range(len(probs)) for c in (f"__lo{i}", f"__hi{i}")])
    joined = join_keys(vals, bounds, keys, broadcast=few_groups)
    items = F.array(*[
        F.struct(F.lit(i).alias("__i"), F.when(F.col("__v") >= F.col(f"__lo{i}"), F.col("__v")).alias("__c"),
                 (F.col("__v") <= F.col(f"__hi{i}")).alias("__keep"))
        for i in range(len(probs))
    ])
    cells = joined.select(*keys, F.inline(items)).where("__keep").groupBy(*keys, "__i", "__c").agg(F.count(F.lit(1)).alias("__cnt"))
    below = cells.where(F.col("__c").isNull()).select(*keys, "__i", F.col("__cnt").alias("__below"))
    cand = cells.where(F.col("__c").isNotNull())
    w = Window.partitionBy(*keys, "__i").orderBy("__c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("__cum", F.sum("__cnt").over(w))
    ranks = stats.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(i).alias("__i"), F.col(f"__r0_{i}").alias("__r0"), F.col(f"__r1_{i}").alias("__r1"), F.col(f"__f{i}").alias("__f"))
        for i in range(len(probs))])))
    c = join_keys(join_keys(cand, ranks, [*keys, "__i"]), below, [*keys, "__i"], "left")
    start = F.coalesce("__below", F.lit(0)) + F.col("__cum") - F.col("__cnt")
    end = start + F.col("__cnt") - 1
    picked = c.groupBy(*keys, "__i").agg(
        F.max(F.when((start <= F.col("__r0")) & (F.col("__r0") <= end), F.col("__c"))).alias("__v0"),
        F.max(F.when((start <= F.col("__r1")) & (F.col("__r1") <= end), F.col("__c"))).alias("__v1"),
        F.first("__f").alias("__f"))
    q = picked.select(*keys, "__i", (F.col("__v0") + F.col("__f") * (F.col("__v1") - F.col("__v0"))).alias("__q"))
    wide = q.groupBy(*keys).agg(*[F.max(F.when(F.col("__i") == i, F.col("__q"))).alias(f"q{i}") for i in range(len(probs))])
    extra_names = [c for c in first.columns if c not in (*keys, "n", "__sk")]
    return join_keys(first.select(*keys, "n", *extra_names), wide, keys, "left")

"""The uncertainty band of a least-squares line, by resampling that reads the data once.

A bootstrap draws as many pairs as there are, many times over. A line only needs
a few sums over the drawn pairs, so the pairs are first dealt into groups by
hash, and whole groups are drawn: their sums vary as those of single pairs do,
since a group is a random handful of pairs. Copies of a pair are dealt one by
one; of pairs with very many copies, how often each is drawn is close to a
normal distribution, and they enter with the spread that it has.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.functions.columns import as_double, present, schema_of
from tabscope.operators.profile import middle_values

#: From so many copies on, a pair's draws are taken as normally distributed.
MANY_COPIES = 100
BAND_SCHEMA = "point int, x double, y_fit double, lower double, upper double"


def _line(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean of x, mean of y and slope from rows of (n, x, y, x², xy); NaN where x doesn't vary."""
    with np.errstate(divide="ignore", invalid="ignore"):
        n, x, y, xx, xy = sums.T
        spread = xx - x * x / n
        slope = np.where(spread > 1e-12 * xx, (xy - x * y / n) / spread, np.nan)
        return x / n, y / n, slope


def _sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones_like(x), x, y, x * x, x * y])


def scatter_band(df: DataFrame, x: str, y: str, points: int = 100, draws: int = 1000, coverage: float = 0.95, groups: int = 16384, seed: int = 42) -> DataFrame:
    """(point, x, y_fit, lower, upper): the least-squares line of ``y`` on ``x`` and its bootstrap band at evenly spaced places.

    Rows without both values are left out; repeated rows count each time. The
    same rows give the same band, however they are spread. Up to ``groups``
    pairs, it is the plain bootstrap. Without two different ``x`` there are no rows.
    """
    spark, types = df.sparkSession, schema_of(df)
    df = df.where(present(x, types[x]) & present(y, types[y]))
    middle = middle_values(df, [x, y])
    # adding 0.0 turns -0.0 into 0.0, which is the same value but has another hash
    pairs = df.select((as_double(x, types[x]) + 0.0).alias("x"), (as_double(y, types[y]) + 0.0).alias("y")).groupBy("x", "y").agg(F.count("*").alias("c"))

    many = F.col("c") >= MANY_COPIES
    copies = F.when(many, 1).otherwise(F.col("c")).cast("int")
    dealt = pairs.select("x", "y", "c", many.alias("many"), F.explode(F.sequence(F.lit(1), copies)).alias("copy")).withColumn("hash", F.xxhash64("x", "y", "copy"))
    dealt = dealt.withColumn("x", F.col("x") - middle[x]).withColumn("y", F.col("y") - middle[y])  # near zero, squares keep their digits
    sign = F.when(F.col("hash") < 0, -1).otherwise(1)
    parts = {"one": F.when(~F.col("many"), 1.0), "whole": F.when(F.col("many"), F.col("c").cast("double")), "spread": F.when(F.col("many"), sign * F.sqrt("c"))}
    terms = {"n": F.lit(1.0), "x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y")}
    grouped = dealt.groupBy(F.pmod("hash", F.lit(groups)).alias("group")).agg(
        F.min("x").alias("low"), F.max("x").alias("high"), *[F.coalesce(F.sum(w * t), F.lit(0.0)).alias(f"{part}_{term}") for part, w in parts.items() for term, t in terms.items()])
    rows = grouped.orderBy("group").toPandas()  # at most one row per group
    if rows.empty or rows["low"].min() == rows["high"].max():
        return spark.createDataFrame([], BAND_SCHEMA)
    one, whole, spread = (rows[[f"{part}_{term}" for term in terms]].to_numpy() for part in parts)
    places = np.linspace(rows["low"].min(), rows["high"].max(), points)
    mean_x, mean_y, slope = _line((one + whole).sum(0, keepdims=True))
    fit = mean_y + slope * (places - mean_x)
    if (one + whole)[:, 0].sum() <= groups:  # few pairs: every one is drawn by itself
        few = pairs.orderBy("x", "y").toPandas()
        one = _sums(*(np.repeat(few[c].to_numpy() - m, few["c"]) for c, m in (("x", middle[x]), ("y", middle[y]))))
        whole = spread = np.zeros((len(one), 5))

    rng, heights = np.random.default_rng(seed), np.empty((0, points))
    one, spread = one[one[:, 0] > 0], spread[spread[:, 0] != 0]
    while len(heights) < draws:  # draws without two different x are repeated
        n = min(100, draws)
        drawn = np.tile(whole.sum(0), (n, 1)) + rng.normal(size=(n, len(spread))) @ spread
        if len(one):
            drawn += rng.multinomial(len(one), np.full(len(one), 1 / len(one)), n) @ one
        mean_x, mean_y, slope = (v[:, None] for v in _line(drawn))
        lines = mean_y + slope * (places - mean_x)
        heights = np.concatenate([heights, lines[np.isfinite(slope[:, 0])]])
    lower, upper = np.quantile(heights[:draws], [(1 - coverage) / 2, (1 + coverage) / 2], axis=0)
    out = zip(range(1, points + 1), places + middle[x], fit + middle[y], lower + middle[y], upper + middle[y])
    return spark.createDataFrame([(p, *map(float, v)) for p, *v in out], BAND_SCHEMA)

"""Global-series fills and rolling windows equal the single-partition window versions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabscope.operators import anomalies, clean, ordering


@pytest.fixture(scope="module")
def series(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        t = rnd.randint(0, 400) if i % 7 else 0
        v = None if rnd.random() < 0.3 else rnd.gauss(10, 3) + (40 if rnd.random() < 0.01 else 0)
        u = None if rnd.random() < 0.5 else rnd.randint(0, 9)
        rows.append((i, t, v, u))
    rows.append((3000, None, 1.0, None))
    return spark.createDataFrame(rows, "id long, t long, v double, u long").repartition(7)


def _plain_fill(df, backward):
    order = [F.col("t").desc_nulls_first(), F.col("id").desc()] if backward else [F.col("t").asc_nulls_last(), F.col("id")]
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("id", F.last("v", True).over(w).alias("v"), F.last("u", True).over(w).alias("u"))


@pytest.mark.parametrize("backward", [False, True])
def test_fill_matches_single_window(spark, series, backward):
    fill = clean.fill_backward if backward else clean.fill_forward
    got = fill(series, [], ["t", "id"], ["v", "u"], keep=["id"])
    want = _plain_fill(series, backward)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_global_index_is_a_permutation(spark, series):
    g = ordering.global_index(series, ["t", "id"], buckets=16)
    idx = sorted(r["__g"] for r in g.select("__g").collect())
    assert idx == list(range(series.count()))
    w = Window.orderBy(F.col("t").asc_nulls_last(), "id")
    want = series.select("id", (F.row_number().over(w) - 1).alias("__g"))
    assert sorted(map(tuple, g.select("id", "__g").collect())) == sorted(map(tuple, want.collect()))


def test_rolling_zscore_matches_single_window(spark, series):
    base = series.where(F.col("t").isNotNull())
    got = anomalies.rolling_zscore(base, [], ["t", "id"], "v", 30, 2.0).select("id", "z").collect()
    clean_rows = base.where(F.col("v").isNotNull())
    w = Window.orderBy("t", "id").rowsBetween(-29, 0)
    r = clean_rows.select("id", "v", F.count("v").over(w).alias("n"), F.avg("v").over(w).alias("m"), F.stddev_samp("v").over(w).alias("s"))
    want = r.where((F.col("n") == 30) & (F.col("s") > 0)).select("id", ((F.col("v") - F.col("m")) / F.col("s")).alias("z")).where(F.abs("z") >= 2.0)
    g = dict(map(tuple, got))
    wd = dict(map(tuple, want.collect()))
    assert g.keys() == wd.keys() and len(g) > 0
    assert all(math.isclose(g[k], wd[k], rel_tol=1e-9) for k in g)


def test_trend_breaks_matches_single_window(spark, series):
    base = series.where(F.col("t").isNotNull())
    got = {r["id"] for r in anomalies.trend_breaks(base, [], ["t", "id"], "v", 3, 2.0).collect()}
    rows = base.where(F.col("v").isNotNull())
    w = Window.orderBy("t", "id").rowsBetween(-2, 0)
    r = rows.select("id", F.abs(F.col("v") - F.avg("v").over(w)).alias("d"))
    s = r.select(F.stddev_samp("d")).first()[0]
    want = {x["id"] for x in r.where(F.col("d") > 2 * s).collect()}
    assert got == want and got


def test_text_with_a_common_start_spreads_over_ranges(spark):
    rows = [(f"https://www.example.org/{'é' * (i % 3)}{i * 7919 % 5000:05d}", i) for i in range(5000)] + [(None, 5000), ("", 5001)]
    df = spark.createDataFrame(rows, "url string, id long").repartition(5)
    sizes = [r["count"] for r in ordering.with_bucket(df, ["url", "id"], 50).groupBy("__b").count().collect()]
    assert len(sizes) > 45 and max(sizes) < 300
    got = {r["id"]: r["__g"] for r in ordering.global_index(df, ["url", "id"], buckets=50).collect()}
    want = sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0].encode(), r[1])) + [(None, 5000)]
    assert got == {i: k for k, (_, i) in enumerate(want)}


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_ranks_match_single_window(spark, rows):
    df = spark.range(rows).select((F.col("id") % 3).alias("n"), F.concat(F.lit("g"), "id").alias("g")).repartition(5)
    order = [F.col("n").desc(), F.col("g")]
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, ordering.with_rank(df, order).collect())) == sorted(map(tuple, want.collect()))

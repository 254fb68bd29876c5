"""Statistics of one group or pair don't depend on extreme values elsewhere; statements keep their own limits."""

from __future__ import annotations

import pytest

from tabscope.operators.profile import pair_comoments
from tabscope.operators.rows import sql_select
from tabscope.plans.cleaning import yearly_batches


def test_extreme_first_value_leaves_other_pairs_alone(spark):
    rows = [(1e17, None, 0.0)] + [(float(k), float(k * k % 17), float(k % 5)) for k in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double").coalesce(1)
    found = pair_comoments(df, [("a", "b")]).first()
    want = df.where("b is not null").selectExpr("corr(a, b) r", "avg(a) m").first()
    assert found["r"] == pytest.approx(want["r"], abs=1e-12) and found["mean_a"] == want["m"]


def test_identifiers_keep_their_digits(spark):
    df = spark.createDataFrame([(1e12 + k, float(k)) for k in range(1000)], "a double, b double")
    assert pair_comoments(df, [("a", "b")]).first()["r"] == pytest.approx(1.0, abs=1e-9)


def test_select_keeps_its_own_limit(spark):
    df = spark.range(500).toDF("x")
    assert sql_select(df, "select x from df order by x limit 300 offset 5").count() == 300
    assert sql_select(df, "select x from df -- all of them").count() == 200
    assert sql_select(df, "select x from df limit 250 -- no more").count() == 250


def test_rows_without_a_time_form_a_batch(spark):
    df = spark.sql("select * from values (1, timestamp_ntz'2022-12-31 23:59:59'), (2, timestamp_ntz'2023-01-01 00:00:00'), (3, null) as t(k, at)")
    assert [(y, [r.k for r in rows.collect()]) for y, rows in yearly_batches(df, "at")] == [(0, [3]), (2022, [1]), (2023, [2])]


def test_weak_correlation_with_large_identifiers_keeps_its_digits(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    y = rng.normal(size=5000)
    df = spark.createDataFrame([(8 * 10 ** 12 + i, float(v)) for i, v in enumerate(y)], "id long, y double")
    got = pair_comoments(df, [("id", "y")]).first()
    assert abs(got["r"] - np.corrcoef(np.arange(5000), y)[0, 1]) < 1e-12
    assert got["mean_a"] == 8 * 10 ** 12 + 2499.5

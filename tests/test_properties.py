"""Properties that must hold whatever the data: partitioning invariance,
idempotence, exact split sizes and batch-wise merges."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabscope.operators import clean, features, profile, rows, summaries
from tabscope.plans.tables import table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_summaries_do_not_depend_on_partitioning(spark, sf001):
    loans = table(spark, sf001, "loans")
    # Partial aggregates merge in a different order after repartitioning, which
    # may move the last digits.
    a = _sorted(profile.numeric_summary(loans))
    b = _sorted(profile.numeric_summary(loans.repartition(7)))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert u == v


def test_histogram_counts_sum_to_values(spark, sf001):
    loans = table(spark, sf001, "loans")
    h = summaries.histogram(loans, "interest_rate", 30)
    assert h.count() == 30
    assert h.agg(F.sum("rows")).first()[0] == loans.where(F.col("interest_rate").isNotNull()).count()


def test_histogram_of_a_constant_column(spark):
    df = spark.createDataFrame([(5.0,)] * 4, "v double")
    h = summaries.histogram(df, "v", 30).collect()
    assert h[0]["lower"] == 4.5 and math.isclose(h[-1]["upper"], 5.5)
    assert sum(r["rows"] for r in h) == 4


def test_fills_are_idempotent(spark, sf001):
    d = table(spark, sf001, "daily_metrics")
    keep = ["store_id", "day", "reported_at"]
    once = clean.fill_forward(d, ["store_id"], ["day", "reported_at"], ["revenue", "active_users"], keep)
    twice = clean.fill_forward(once, ["store_id"], ["day", "reported_at"], ["revenue", "active_users"], keep)
    assert _sorted(once) == _sorted(twice)
    back = clean.fill_backward(d, ["store_id"], ["day", "reported_at"], ["revenue", "active_users"], keep)
    assert _sorted(back) == _sorted(clean.fill_backward(back, ["store_id"], ["day", "reported_at"], ["revenue", "active_users"], keep))


def test_fill_never_crosses_series(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 2, None), (2, 1, None), (2, 2, 7.0)], "s int, t int, v double")
    f = {(r["s"], r["t"]): r["v"] for r in clean.fill_forward(df, ["s"], ["t"], ["v"], ["s", "t"]).collect()}
    assert f == {(1, 1): 5.0, (1, 2): 5.0, (2, 1): None, (2, 2): 7.0}
    b = {(r["s"], r["t"]): r["v"] for r in clean.fill_backward(df, ["s"], ["t"], ["v"], ["s", "t"]).collect()}
    assert b == {(1, 1): 5.0, (1, 2): None, (2, 1): 7.0, (2, 2): 7.0}


def test_split_sizes_are_exact_and_stable(spark, sf001):
    acc = table(spark, sf001, "accounts").where(F.col("churn").isNotNull())
    s1 = features.exact_split(acc, ["account_id"], "churn", 0.2, 42)
    s2 = features.exact_split(acc.repartition(5), ["account_id"], "churn", 0.2, 42)
    assert _sorted(s1.select("account_id", "split")) == _sorted(s2.select("account_id", "split"))
    per = {(r["churn"], r["split"]): r["n"] for r in s1.groupBy("churn", "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    for c in (0, 1):
        total = per.get((c, "test"), 0) + per.get((c, "train"), 0)
        assert per[(c, "test")] == math.ceil(0.2 * total)
    other = features.exact_split(acc, ["account_id"], "churn", 0.2, 7)
    assert _sorted(other.select("account_id", "split")) != _sorted(s1.select("account_id", "split"))


def test_sample_is_exact_and_partition_free(spark, sf001):
    loans = table(spark, sf001, "loans")
    a = rows.sample_rows(loans, 100, 42)
    b = rows.sample_rows(loans.repartition(9), 100, 42)
    assert a.count() == 100 and _sorted(a) == _sorted(b)
    assert _sorted(rows.sample_rows(loans, 100, 43)) != _sorted(a)
    assert rows.sample_rows(loans, 10 ** 6, 42).count() == loans.count()


def test_batchwise_merge_equals_one_merge(spark, sf001):
    p = table(spark, sf001, "purchases")
    keys, order = ["txn_id"], "ingested_at"
    cut1, cut2 = "2023-01-01", "2024-01-01"
    b1 = p.where(F.col(order) < cut1)
    b2 = p.where((F.col(order) >= cut1) & (F.col(order) < cut2))
    b3 = p.where(F.col(order) >= cut2)
    empty = spark.createDataFrame([], p.schema)
    step = clean.upsert_latest(empty, b1, keys, order)
    step = clean.upsert_latest(step, b2, keys, order)
    step = clean.upsert_latest(step, b3, keys, order)
    whole = clean.latest_per_key(p, keys, order)
    assert step.count() == whole.count() == p.select("txn_id").distinct().count()
    assert step.exceptAll(whole).count() == 0
    again = clean.upsert_latest(step, b2, keys, order)
    assert again.exceptAll(step).count() == 0 and again.count() == step.count()


def test_duplicate_count_treats_null_and_nan_as_equal(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (1, None, float("nan")), (1, "a", 1.0)], "a int, b string, c double")
    r = profile.duplicate_count(df, "t").first()
    assert (r["rows"], r["distinct_rows"], r["duplicates"]) == (3, 2, 1)


def test_odd_tables_run(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    p = table(spark, odd, "purchases")
    assert profile.numeric_summary(p).count() == 5
    assert profile.top_categories(p).count() > 0
    assert clean.latest_per_key(p, ["txn_id"], "ingested_at").count() == p.select("txn_id").distinct().count()


def test_salted_join_equals_broadcast_join(spark):
    from tabscope.operators.joins import join_small
    big = spark.range(5000).select((F.col("id") % 3).alias("k"), F.col("id"))
    small = spark.range(30).select((F.col("id") % 3).alias("k"), (F.col("id") * 10).alias("w"))
    a = join_small(big, small, ["k"])
    b = join_small(big, small, ["k"], max_rows=5)
    assert a.count() == 5000 * 10
    assert sorted(map(tuple, a.select("k", "id", "w").collect())) == sorted(map(tuple, b.select("k", "id", "w").collect()))


def test_null_safe_salted_join(spark):
    from tabscope.operators.joins import join_small
    big = spark.createDataFrame([("a", 1), (None, 2), ("b", 3), (None, 4)], "g string, v int")
    small = spark.createDataFrame([("a", 10), (None, 20)], "g string, w int")
    for rows in (100, 0):
        got = sorted(map(tuple, join_small(big, small, ["g"], null_safe=True, max_rows=rows).select("g", "v", "w").collect()),
                     key=lambda t: t[1])
        assert got == [("a", 1, 10), (None, 2, 20), (None, 4, 20)]

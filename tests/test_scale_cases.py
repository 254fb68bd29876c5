"""Cases that only show at scale: outlying order keys, many repeated rows, wide text columns, wide tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabscope.operators.models import apply_model, train_forest_regressor
from tabscope.operators.ordering import global_index, with_bucket
from tabscope.operators.profile import describe_all
from tabscope.operators.rows import sample_rows


def test_outlying_key_does_not_crowd_a_range(spark):
    df = spark.range(10_000).unionAll(spark.createDataFrame([(10 ** 15,)], "id long"))
    assert with_bucket(df, ["id"], 100).groupBy("__b").count().agg(F.max("count")).first()[0] <= 300


def test_text_keys_are_numbered_in_order(spark):
    keys = ["", "a", "ab", "abcdefgh", "abcdefgi", "b", "é", "日本", "Z", "10", "9"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r["k"] for r in global_index(df, ["k"]).orderBy("__g").collect()]
    assert got == sorted(keys)


def test_sample_is_exact_with_many_repeats(spark):
    df = spark.range(3000).select(F.when(F.col("id") < 2000, 7).otherwise(F.col("id")).alias("v"))
    a = sorted(r["v"] for r in sample_rows(df.repartition(3), 500).collect())
    b = sorted(r["v"] for r in sample_rows(df.repartition(9), 500).collect())
    assert len(a) == 500 and a == b
    assert sample_rows(df, 5000).count() == 3000 and sample_rows(df.where("v < 0"), 5).count() == 0


def test_text_column_with_many_levels_is_a_feature(spark):
    df = spark.range(1200).select(F.concat(F.lit("level "), F.col("id") % 60).alias("c"), ((F.col("id") % 60) % 2 * 10.0).alias("y"))
    model, names, levels = train_forest_regressor(df, ["c"], "y", trees=5)
    assert len(names) == 32
    error = apply_model(model, df, ["c"], levels).agg(F.avg(F.abs(F.col("prediction") - F.col("y")))).first()[0]
    assert error < 4.5  # the mean alone is 5 off


def test_mean_of_times_is_exact(spark):
    df = spark.range(100_001).select(F.timestamp_micros(F.lit(1_700_000_000_000_001) + F.col("id") * 2).cast("timestamp_ntz").alias("t"))
    got = {r["statistic"]: r["text"] for r in describe_all(df).collect()}
    assert got["mean"].endswith(".100001")

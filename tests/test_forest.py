"""The regression forest: its splits against a search over all of them, its inputs, and saved models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabscope.operators.forest import Inputs, best_splits
from tabscope.operators.models import apply_model, importances, train_forest_regressor


def test_best_split_is_that_of_all_indicators_and_thresholds():
    rng = np.random.default_rng(5)
    inputs = Inputs([[0, 1, 2], [3]], [None, [0.5, 1.5, 2.5, 3.5]])
    for _ in range(50):
        data, y, times = np.array([rng.integers(0, 4, 12), rng.integers(0, 5, 12)]), rng.normal(size=12), rng.integers(0, 3, 12)
        n, s = (np.concatenate([np.bincount(x, v, w) for x, w in zip(data, inputs.widths())])[None] for v in (times, times * y))
        right = {(0, k): data[0] == k for k in (1, 2, 3)} | {(1, k): data[1] > k for k in range(4)}
        spread = lambda some: float((times[some] * (y[some] - np.average(y[some], weights=times[some])) ** 2).sum())
        gains = {k: spread(y < 99) - spread(r) - spread(~r) for k, r in right.items() if times[r].sum() and times[~r].sum()}
        found = best_splits(n, s, inputs)[0]
        assert found["gain"] == pytest.approx(max(gains.values()))
        assert gains[int(found["input"]), int(found["cut"])] == pytest.approx(max(gains.values()))


def test_indicators_of_a_text_column_are_counted_together(spark, tmp_path):
    df = spark.range(3000).select((F.col("id") % 40).cast("string").alias("c"), F.when(F.col("id") % 7 > 0, F.col("id") % 11).alias("x"))
    df = df.withColumn("y", F.when(F.col("c") == "23", 9.0).otherwise(0.0) + F.coalesce("x", F.lit(5)))
    model, names, levels = train_forest_regressor(df, ["c", "x"], "y", trees=8)
    assert len(names) == 40 and [len(some) for some in model.stages[-1].inputs.features] == [39, 1]
    assert {r.feature for r in importances(spark, model, names, 2).collect()} == {"c_23", "x"}
    scored = apply_model(model, df, ["c", "x"], levels)
    assert scored.agg(F.max(F.abs(F.col("prediction") - F.col("y")))).first()[0] < 0.5
    model.write().save(f"{tmp_path}/model")
    again = apply_model(PipelineModel.load(f"{tmp_path}/model"), df, ["c", "x"], levels)
    assert [r.prediction for r in again.collect()] == [r.prediction for r in scored.collect()]


def test_nothing_to_learn_from(spark):
    with pytest.raises(ValueError, match="no rows"):
        train_forest_regressor(spark.createDataFrame([("a", None), ("b", None)], "c string, y double"), ["c"], "y", trees=2)

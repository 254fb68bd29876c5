"""Models and estimators checked by held-out accuracy, planted signals and brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tabscope.operators import features, models
from tabscope.operators.forecast import forecast
from tabscope.plans import cleaning, modeling
from tabscope.plans.tables import table


def _auc(labels, scores):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    s = pd.Series(scores)
    ranks = s.rank().to_numpy()
    pos = np.asarray(labels) == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_churn_forest_beats_the_majority(spark, sf001):
    base = __import__("os").path.join(__import__("os").environ["TEST_DATA_DIR"], "sf0.1")
    pred = modeling.forest_classifier(spark, base).toPandas()
    assert len(pred) >= 100
    assert ((pred["probability"] > 0.5).astype(int) == pred["prediction"]).all()
    assert _auc(pred["churn"].to_numpy(), pred["probability"].to_numpy()) >= 0.65
    majority = max(pred["churn"].mean(), 1 - pred["churn"].mean())
    assert (pred["churn"] == pred["prediction"]).mean() >= majority - 0.01
    imp = modeling.forest_importance(spark, base).toPandas()
    assert "support_tickets" in list(imp["feature"][:3])
    assert (np.diff(imp["importance"].to_numpy()) <= 1e-12).all()


def test_rate_forest_explains_most_variance(spark, sf001):
    pred = modeling.forest_regressor(spark, sf001).toPandas()
    loans = table(spark, sf001, "loans").count()
    assert len(pred) == math.ceil(0.2 * loans)
    y, p = pred["interest_rate"].to_numpy(), pred["prediction"].to_numpy()
    r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2 >= 0.8


def test_forecast_band_covers_history(spark, sf001):
    cur = cleaning.current_daily_metrics(spark, sf001)
    fc = forecast(cur, "store_id", "day", "revenue", 30).toPandas()
    actual = cur.where(F.col("revenue").isNotNull()).select("store_id", F.col("day").alias("ds"), "revenue").toPandas()
    m = fc.merge(actual, on=["store_id", "ds"])
    assert (fc["yhat_lower"] <= fc["yhat"]).all() and (fc["yhat"] <= fc["yhat_upper"]).all()
    for sid, g in m.groupby("store_id"):
        inside = ((g["revenue"] >= g["yhat_lower"]) & (g["revenue"] <= g["yhat_upper"])).mean()
        assert 0.7 <= inside <= 0.9, (sid, inside)
        mae = (g["revenue"] - g["yhat"]).abs().mean()
        mad = (g["revenue"] - g["revenue"].mean()).abs().mean()
        assert mae < mad
    last = actual.groupby("store_id")["ds"].max()
    fut = fc[fc["is_future"]].groupby("store_id")["ds"].agg(["min", "max", "count"])
    assert (fut["count"] == 30).all()
    assert ((fut["max"] - last).dt.days == 30).all()


def test_forecast_recovers_planted_trend_and_week(spark):
    days = pd.date_range("2023-01-01", periods=400, freq="D")
    rng = np.random.default_rng(0)
    y = 100 + 0.5 * np.arange(400) + 20 * (days.dayofweek >= 5) + rng.normal(0, 1, 400)
    df = spark.createDataFrame(pd.DataFrame({"k": 1, "day": days, "y": y}))
    fc = forecast(df, "k", "day", "y", 30).toPandas()
    fut = fc[fc["is_future"]]
    truth = 100 + 0.5 * np.arange(400, 430) + 20 * (pd.to_datetime(fut["ds"]).dt.dayofweek.to_numpy() >= 5)
    assert np.abs(fut["yhat"].to_numpy() - truth).mean() < 3


def test_mutual_information_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    n = 400
    pdf = pd.DataFrame({
        "k": np.arange(n),
        "plan": rng.choice(["a", "b", "c", None], n),
        "x": np.where(rng.random(n) < 0.1, np.nan, rng.normal(size=n)),
        "y": rng.integers(0, 2, n),
    })
    df = spark.createDataFrame(pdf.astype({"plan": object})).withColumn("x", F.nanvl("x", F.lit(None).cast("double")))
    got = {r["feature"]: r["mi"] for r in features.mutual_information(df, "y", exclude=["k"]).collect()}

    def mi(a, b):
        t = pd.crosstab(a, b, dropna=False).to_numpy() / len(a)
        px, py = t.sum(1, keepdims=True), t.sum(0, keepdims=True)
        nz = t > 0
        return float((t[nz] * np.log(t[nz] / (px @ py)[nz])).sum())

    plan = pdf["plan"].fillna("<null>")
    for level in ["b", "c"]:
        assert math.isclose(got[f"plan_{level}"], mi((plan == level).astype(int), pdf["y"]), rel_tol=1e-9)
    assert math.isclose(got["plan_nan"], mi((plan == "<null>").astype(int), pdf["y"]), rel_tol=1e-9)
    x = pdf["x"]
    lo, hi = x.min(), x.max()
    b = np.minimum(9, np.floor((x - lo) / ((hi - lo) / 10))).fillna(-1)
    assert math.isclose(got["x"], mi(b, pdf["y"]), rel_tol=1e-9)


def test_classification_metrics_by_hand(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] * 1 + [(0, 1)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "a int, p int")
    got = {r["label"]: r for r in models.classification_metrics(df, "a", "p").collect()}
    assert got["1"]["precision"] == 0.6 and got["1"]["recall"] == 0.75 and got["1"]["support"] == 4
    assert got["0"]["precision"] == 0.8 and got["0"]["recall"] == round(4 / 6, 4)
    assert got["accuracy"]["f1"] == 0.7 and got["accuracy"]["support"] == 10

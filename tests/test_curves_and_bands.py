"""Density curves, bands around lines and forecasts, against direct formulas and plain resampling."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tabscope.operators.bootstrap import scatter_band
from tabscope.operators.forecast import fit_series
from tabscope.operators.summaries import kde_curve


@pytest.mark.parametrize("make", [lambda r: r.normal(5, 2, 3000), lambda r: r.standard_cauchy(2000), lambda r: r.integers(0, 4, 500) * 1.0, lambda r: np.array([1.0, 2.0]), lambda r: 1e9 + r.random(300)])
def test_density_equals_the_direct_sum(spark, make):
    values = make(np.random.default_rng(4))
    found = kde_curve(spark.createDataFrame([(float(v),) for v in values] + [(None,), (math.nan,)], "v double"), "v").toPandas()
    h = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min(), values.max(), 200)
    want = np.exp(-0.5 * ((x[:, None] - values) / h) ** 2).sum(1) / (len(values) * h * math.sqrt(2 * math.pi))
    assert found["point_no"].tolist() == [*range(200)] and np.allclose(found["x"], x)
    assert np.allclose(found["density"], want, rtol=1e-6, atol=1e-13 / h)
    assert np.allclose(found["scaled"], found["density"] * len(values) * np.ptp(values) / 30)


def test_density_needs_two_different_values(spark):
    for rows in ([], [(1.0,)], [(2.0,)] * 5):
        assert kde_curve(spark.createDataFrame(rows, "v double"), "v").count() == 0


def plain_bootstrap(x, y, draws=1000):
    rng, places, out = np.random.default_rng(9), np.linspace(x.min(), x.max(), 100), []
    while len(out) < draws:
        some = rng.integers(0, len(x), len(x))
        a, b = x[some], y[some]
        if np.ptp(a):
            out.append(np.polyval(np.polyfit(a - x.mean(), b, 1), places - x.mean()))
    return np.quantile(out, [0.025, 0.975], axis=0)


CASES = {
    "uneven scatter": lambda r, x: x * (1 + r.normal(size=len(x))),
    "copies": lambda r, x: x * (1 + r.normal(size=len(x))),
    "few values": lambda r, x: r.integers(0, 3, len(x)) * 1.0,
    "an outlier": lambda r, x: np.where(x == x.max(), 50 * x, x + r.normal(size=len(x))),
}


@pytest.mark.parametrize("groups", [16384, 2000])
@pytest.mark.parametrize("case", CASES)
def test_band_agrees_with_a_plain_bootstrap(spark, case, groups):
    rng = np.random.default_rng(6)
    x = rng.lognormal(3, 1, 6000)
    if case == "few values":
        x = np.floor(x / 40)
    y = CASES[case](rng, x)
    if case == "copies":
        x, y = np.repeat(x[:1200], 5), np.repeat(y[:1200], 5)
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (1e9, None), (math.nan, 2.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    found = scatter_band(df, "x", "y", groups=groups).toPandas()
    lower, upper = plain_bootstrap(x, y)
    assert np.allclose(found["y_fit"], np.polyval(np.polyfit(x, y, 1), found["x"]))
    assert (found["x"].iloc[0], found["x"].iloc[-1]) == pytest.approx((x.min(), x.max()))
    off = np.maximum(abs(found["lower"] - lower), abs(found["upper"] - upper)) / (upper - lower)
    assert off.max() < 0.2
    assert scatter_band(df.repartition(9), "x", "y", groups=groups).toPandas().round(6).equals(found.round(6))


def test_band_of_few_or_equal_pairs(spark):
    for rows in ([], [(1.0, 2.0)], [(1.0, 2.0), (1.0, 3.0)]):
        assert scatter_band(spark.createDataFrame(rows, "x double, y double"), "x", "y").count() == 0
    two = scatter_band(spark.createDataFrame([(1.0, 2.0), (3.0, 6.0)], "x double, y double"), "x", "y").toPandas()
    assert np.allclose(two["lower"], 2 * two["x"]) and np.allclose(two["upper"], 2 * two["x"])


def test_forecast_band_widens_with_time():
    rng = np.random.default_rng(8)
    days = pd.date_range("2022-01-01", periods=700)
    trend = np.cumsum(np.repeat(rng.normal(0, 1, 14), 50))
    found = fit_series(pd.DataFrame({"key": 1, "ds": days, "y": 500 + trend + rng.normal(0, 5, 700)}))
    width = (found["yhat_upper"] - found["yhat_lower"]).to_numpy()
    past, future = width[:700], width[700:]
    assert np.allclose(past, past[0]) and len(future) == 30
    assert (np.diff(future) >= -1e-9).all() and future[0] >= past[0] - 1e-9 and future[-1] > 1.2 * past[0]

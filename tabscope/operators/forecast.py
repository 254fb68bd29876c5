"""Per-series forecasting with a decomposable regression model.

The model follows the additive structure of Taylor and Letham (2018): a
piecewise-linear trend with changepoints, plus weekly and yearly Fourier
cycles, fitted by (lightly regularised) least squares. Each series is fitted
in its own group of a grouped pandas UDF: a series is bounded by its time
span, while the number of series grows with the data and spreads over tasks.
The band is cut from the ranked residuals, so it holds the stated share of the
history even when spikes make residuals heavy-tailed. Ahead of the history it
widens with time, since the trend may change again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.functions.columns import as_double, col, schema_of

# Executors receive this module's functions by value, so they need numpy and
# pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _design(t: np.ndarray, span: float, changepoints: np.ndarray, weekly: int, yearly: int, day_of_week: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t), t / span]
    for c in changepoints:
        cols.append(np.maximum(0.0, t - c) / span)
    for k in range(1, weekly + 1):
        cols.append(np.sin(2 * np.pi * k * day_of_week / 7.0))
        cols.append(np.cos(2 * np.pi * k * day_of_week / 7.0))
    for k in range(1, yearly + 1):
        cols.append(np.sin(2 * np.pi * k * t / 365.25))
        cols.append(np.cos(2 * np.pi * k * t / 365.25))
    return np.column_stack(cols)


def fit_curve(ds: pd.Series, y: np.ndarray, n_changepoints: int = 10, weekly: int = 3, yearly: int = 10,
              ridge: float = 1e-3) -> tuple[Callable[[pd.DatetimeIndex], np.ndarray], np.ndarray, float]:
    """Fit one series of days in ascending order.

    Returns a function that gives the value of any other day, the changes of the
    trend's daily slope at the changepoints, and how many of these a day has on average.
    """
    first = ds.iloc[0]
    t = (ds - first).dt.days.to_numpy(dtype=float)
    span = max(t[-1], 1.0)
    cp_cut = t[: max(1, int(len(t) * 0.8))]
    changepoints = np.unique(np.quantile(cp_cut, np.linspace(0, 1, n_changepoints + 2)[1:-1])) if len(t) > 20 else np.array([])
    cycles = (weekly if span >= 14 else 0, yearly if span >= 365 else 0)
    x = _design(t, span, changepoints, *cycles, ds.dt.dayofweek.to_numpy(dtype=float))
    scale = np.std(y) if np.std(y) > 0 else 1.0
    center = np.mean(y)
    reg = ridge * np.eye(x.shape[1])
    reg[0, 0] = 0.0
    beta = np.linalg.solve(x.T @ x + reg, x.T @ ((y - center) / scale))

    def predict(days: pd.DatetimeIndex) -> np.ndarray:
        since = (days - first).days.to_numpy(dtype=float)
        return _design(since, span, changepoints, *cycles, days.dayofweek.to_numpy(dtype=float)) @ beta * scale + center

    changes = beta[2 : 2 + len(changepoints)] * scale / span
    return predict, changes, len(changepoints) / max(cp_cut[-1], 1.0)


def future_band(resid: np.ndarray, changes: np.ndarray, rate: float, horizon: int, coverage: float, paths: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Distances below and above the curve for each day ahead.

    The trend may go on changing as it did: each path draws days on which the
    slope changes, and changes of the size seen so far, up or down. Residuals are
    added to what the paths drift apart. The band never narrows with time.
    """
    rng = np.random.default_rng(7)
    size = np.abs(changes).mean() if len(changes) else 0.0
    slopes = np.cumsum(np.where(rng.random((paths, horizon)) < rate, rng.laplace(0.0, size, (paths, horizon)), 0.0), axis=1)
    drift = np.cumsum(slopes, axis=1)
    near = band(resid, coverage)
    ends = np.quantile(drift + rng.choice(resid, (paths, horizon)), [(1 - coverage) / 2, (1 + coverage) / 2], axis=0)
    return np.minimum.accumulate(np.minimum(ends[0], near[0])), np.maximum.accumulate(np.maximum(ends[1], near[1]))


def band(resid: np.ndarray, coverage: float) -> tuple[float, float]:
    """Distances below and above the curve between which ``coverage`` of the residuals lie, to the nearest whole number of them."""
    outside = round(len(resid) * (1.0 - coverage))
    ranked = np.sort(resid)
    slack = 1e-9 * (1.0 + np.abs(resid).max())
    return min(ranked[outside // 2], 0.0) - slack, max(ranked[len(resid) - 1 - (outside - outside // 2)], 0.0) + slack


def _in_order(pdf: pd.DataFrame) -> tuple[pd.Series, np.ndarray]:
    pdf = pdf.sort_values("ds")
    return pd.to_datetime(pdf["ds"]).dt.normalize().reset_index(drop=True), pdf["y"].to_numpy(dtype=float)


def fit_series(pdf: pd.DataFrame, horizon: int = 30, coverage: float = 0.8) -> pd.DataFrame:
    """Fit one series (columns key, ds, y) and return history plus ``horizon`` future days."""
    ds, y = _in_order(pdf)
    predict, changes, rate = fit_curve(ds, y)
    resid = y - predict(pd.DatetimeIndex(ds))
    days = pd.date_range(ds.iloc[0], ds.iloc[-1] + pd.Timedelta(days=horizon), freq="D")
    yhat = predict(days)
    past = len(days) - horizon
    below, above = (np.concatenate([np.full(past, near), far]) for near, far in zip(band(resid, coverage), future_band(resid, changes, rate, horizon, coverage)))
    return pd.DataFrame({
        "key": pdf["key"].iloc[0], "ds": days, "yhat": yhat, "yhat_lower": yhat + below, "yhat_upper": yhat + above,
        "is_future": days > ds.iloc[-1],
    })


def holdout_errors(pdf: pd.DataFrame, held: int) -> pd.DataFrame:
    """Fit all but the last ``held`` days of one series and compare the curve with those days."""
    ds, y = _in_order(pdf)
    past = y[:-held]
    miss = fit_curve(ds[:-held], past)[0](pd.DatetimeIndex(ds[-held:])) - y[-held:]
    return pd.DataFrame({
        "key": [pdf["key"].iloc[0]], "test_from": [ds.iloc[-held]], "test_to": [ds.iloc[-1]], "train_days": [len(past)],
        "mae": [np.abs(miss).mean()], "rmse": [np.sqrt((miss ** 2).mean())], "bias": [miss.mean()],
        "baseline_mae": [np.abs(past.mean() - y[-held:]).mean()],
    })


def _series(df: DataFrame, key: str, time: str, value: str, min_days: int) -> DataFrame:
    """Rows (key, ds, y) with a day and a value, of every series that has at least ``min_days`` days."""
    base = df.select(col(key).alias("key"), F.to_date(col(time)).cast("timestamp_ntz").alias("ds"),
                     as_double(value, schema_of(df)[value]).alias("y")).where(F.col("y").isNotNull() & F.col("ds").isNotNull())
    days = base.groupBy("key").agg(F.count_distinct("ds").alias("__d"))
    return base.join(days.where(F.col("__d") >= min_days), "key", "left_semi")


def forecast(df: DataFrame, key: str, time: str, value: str, horizon: int = 30) -> DataFrame:
    """Daily forecast per series: history days (gaps included) plus ``horizon`` days ahead.

    Output: key, ds, yhat, yhat_lower, yhat_upper, is_future. A series with
    fewer than 2 days of data gets no rows.
    """
    schema = f"key {schema_of(df)[key].simpleString()}, ds timestamp_ntz, yhat double, yhat_lower double, yhat_upper double, is_future boolean"
    out = _series(df, key, time, value, 2).groupBy("key").applyInPandas(lambda pdf: fit_series(pdf, horizon), schema)
    return out.withColumnRenamed("key", key)


def forecast_accuracy(df: DataFrame, key: str, time: str, value: str, held: int = 30) -> DataFrame:
    """Per series, how far a forecast made before its last ``held`` days with data misses them.

    ``df`` has one row per series and day. ``baseline_mae`` is the error of
    predicting the mean of the earlier days. A series with fewer than 2 earlier
    days gets no row.
    """
    schema = (f"key {schema_of(df)[key].simpleString()}, test_from timestamp_ntz, test_to timestamp_ntz, train_days bigint, "
              "mae double, rmse double, bias double, baseline_mae double")
    out = _series(df, key, time, value, held + 2).groupBy("key").applyInPandas(lambda pdf: holdout_errors(pdf, held), schema)
    return out.withColumnRenamed("key", key)

"""Revenue, churn and accuracy jobs against reference SQL or figures worked out from the raw tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabscope.operators.drift import monthly_drift
from tabscope.operators.forecast import forecast, forecast_accuracy
from tabscope.plans import revenue
from tabscope.plans.tables import table
from .conftest import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def test_changes_of_each_dimension_add_up_alike(spark, folder):
    rows = revenue.revenue_change_drivers(spark, folder).groupBy("month", "dimension").agg(F.sum("change").alias("c")).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r["month"], []).append(r["c"])
    assert all(len(v) == 3 and max(v) - min(v) < 1e-4 * (1 + abs(v[0])) for v in by_month.values())


def test_unparsed_counts_texts_without_a_value(spark, folder):
    df = revenue.clean_purchase_rows(table(spark, folder, "purchases"))
    assert df.where(F.col("unparsed") > 0).count() > 0
    texts = {(r["column_name"], r["text"]) for r in df.select(F.inline("unread")).distinct().collect()}
    assert ("quantity_text", "N/A") in texts and ("returned", "maybe") in texts
    assert not any(text is None for _, text in texts)


def test_later_levels_and_empty_months(spark):
    rows = spark.createDataFrame([("2024-01-05", 10.0, " Web"), ("2024-01-09", 1.0, ""), ("2024-03-02", 4.0, "web ")],
                                 "day string, revenue double, channel string")
    got = {(str(r["month"]), r["level"]): r["change"] for r in revenue.monthly_changes(
        rows.withColumn("day", F.to_date("day")), "day", "revenue", ["channel"]).collect()}
    assert got == {("2024-02-01", "web"): -10.0, ("2024-02-01", None): -1.0, ("2024-03-01", "web"): 4.0}


def test_retention_keeps_months_without_purchases(spark):
    rows = spark.createDataFrame([(1, "2024-01-05", 10.0), (1, "2024-01-06", None), (2, "2024-01-09", 1.0), (2, "2024-04-02", float("nan")), (3, "2024-04-02", 4.0)],
                                 "who long, day string, v double").withColumn("day", F.to_date("day"))
    got = sorted((str(r["cohort"]), *r[1:]) for r in revenue.retention(rows, "who", "day", "v").collect())
    assert got == [("2024-01-01", 0, 2, 2, 100.0, 11.0), ("2024-01-01", 1, 2, 0, 0.0, 0.0), ("2024-01-01", 2, 2, 0, 0.0, 0.0),
                   ("2024-01-01", 3, 2, 1, 50.0, 0.0), ("2024-04-01", 0, 1, 1, 100.0, 4.0)]


def test_drift_between_months_with_rows(spark):
    inf = float("inf")
    rows = [("2024-01-05", -inf, "a"), ("2024-01-06", -2.5, "a"), ("2024-01-07", 0.0, "b"), ("2024-01-08", 1e300, None),
            ("2024-03-01", -2.5, "A"), ("2024-03-01", -0.0, "b"), ("2024-03-02", float("nan"), None), ("2024-04-01", None, "b")]
    df = spark.createDataFrame(rows, "day string, v double, t string").withColumn("day", F.to_date("day"))
    got = {(str(r["month"]), r["column_name"]): tuple(r)[2:] for r in monthly_drift(df, "day", ["v", "t"]).collect()}
    assert got[("2024-03-01", "v")] == pytest.approx((3, 4, 100 / 3, 0.0, 0.25))
    assert got[("2024-03-01", "t")] == pytest.approx((3, 4, 100 / 3, 25.0, 2 / 3))
    assert got[("2024-04-01", "v")] == (1, 3, 100.0, pytest.approx(100 / 3), None)
    assert got[("2024-04-01", "t")] == pytest.approx((1, 3, 0.0, 100 / 3, 0.5))
    assert len(got) == 4


def _days(spark, values):
    return spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(values)], "s int, i int, y double").select(
        "s", F.date_add(F.lit("2024-01-01"), F.col("i")).alias("day"), "y")


def test_held_out_values_only_shift_the_bias(spark):
    past, held = [100 + (i % 7) for i in range(90)], [i % 5 for i in range(30)]
    a = forecast_accuracy(_days(spark, past + held), "s", "day", "y").first()
    b = forecast_accuracy(_days(spark, past + [v + 50 for v in held]), "s", "day", "y").first()
    assert math.isclose(a["bias"] - 50, b["bias"], abs_tol=1e-6) and a["train_days"] == 90


@pytest.mark.parametrize("n", [5, 6, 9, 40])
def test_band_holds_most_of_a_short_history(spark, n):
    values = [(i * 37) % 11 + i for i in range(n)]
    got = forecast(_days(spark, values), "s", "day", "y").where(~F.col("is_future")).orderBy("ds").collect()
    inside = sum(r["yhat_lower"] <= v <= r["yhat_upper"] for r, v in zip(got, values))
    assert 0.7 * n <= inside <= 0.9 * n

"""Small inputs built here, with hand-checked answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tabscope.functions import stats
from tabscope.operators import anomalies, clean, features, inference, profile, summaries
from tabscope.plans.tables import table


def test_moments_of_a_skewed_column(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "x double")
    r = profile.numeric_summary(df).first()
    assert r["q1"] == 2.0 and r["median"] == 3.0 and r["q3"] == 4.0
    assert math.isclose(r["std"], 43.617657, rel_tol=1e-6)
    assert math.isclose(r["skewness"], 2.232396, rel_tol=1e-6)
    assert math.isclose(r["kurtosis"], 4.986866, rel_tol=1e-6)


def test_moments_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (None, 5.0, None), (float("nan"), 5.0, None)], "a double, b double, c double")
    rows = {r["column_name"]: r for r in profile.numeric_summary(df).collect()}
    assert rows["a"]["count"] == 1 and rows["a"]["std"] == 0.0 and rows["a"]["skewness"] is None
    assert rows["b"]["count"] == 3 and rows["b"]["skewness"] == 0.0
    assert rows["c"]["count"] == 0 and rows["c"]["mean"] is None


def test_zscore_has_no_anomaly_below_threshold(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate((1, 2, 3, 4, 100))], "k long, x double")
    assert anomalies.zscore_anomalies(df, "k", ["x"], 3.0).count() == 0
    z = anomalies.zscore_anomalies(df, "k", ["x"], 1.9).first()["z"]
    assert math.isclose(z, 1.999343, rel_tol=1e-6)


def test_pairwise_correlation_drops_nulls_per_pair(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 2.0), (None, 7.0), (9.0, 4.0)], "x double, y double")
    r = [row for row in profile.correlation_matrix(df).collect() if row["column_a"] == "x" and row["column_b"] == "y"][0]
    assert r["n"] == 3 and math.isclose(r["r"], 0.995871, rel_tol=1e-6)


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "c double, x double")
    r = [row for row in profile.correlation_matrix(df).collect() if row["column_a"] == "c" and row["column_b"] == "x"][0]
    assert r["r"] is None


def test_mode_fill_takes_smallest_on_tie(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 1.0, 2.0, 2.0, None, None, None])], "k long, x double")
    out = clean.impute_mode(df, ["x"], keep=["k"]).orderBy("k").collect()
    assert [r["x"] for r in out] == [1.0, 1.0, 2.0, 2.0, 1.0, 1.0, 1.0]


def test_monthly_trend_shows_empty_months(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 5), 1.0), (dt.datetime(2023, 3, 5), 2.0)], "t timestamp_ntz, v double")
    out = summaries.monthly_trend(df, "t", "v").collect()
    assert [(r["month_end"], r["rows"], r["mean_revenue"]) for r in out] == [
        (dt.date(2023, 1, 31), 1, 1.0), (dt.date(2023, 2, 28), 0, None), (dt.date(2023, 3, 31), 1, 2.0)]


def test_one_hot_drops_first_level_and_zeroes_null(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "c")], "k int, c string")
    out = {(r["k"], r["feature"]): r["value"] for r in features.one_hot_long(df, "k", ["c"]).collect()}
    assert [out[(k, "c_b")] for k in (1, 2, 3, 4)] == [1, 0, 0, 0]
    assert [out[(k, "c_c")] for k in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert not any(f == "c_a" for _, f in out)


def test_rolling_zscore_full_window(spark):
    vals = [10.0] * 29 + [100.0]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(vals)], "s int, t int, v double")
    out = anomalies.rolling_zscore(df, ["s"], ["t"], "v", 30, 3.0).collect()
    assert len(out) == 1 and math.isclose(out[0]["z"], 5.294651, rel_tol=1e-6)


def test_trend_breaks_flags_only_the_spike(spark):
    vals = [10.0] * 9 + [100.0, 10.0, 10.0]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(vals)], "s int, t int, v double")
    out = anomalies.trend_breaks(df, ["s"], ["t"], "v", 3, 2.0).collect()
    assert [r["v"] for r in out] == [100.0]
    assert math.isclose(out[0]["deviation"], 60.0)


def test_tail_probabilities(spark):
    row = spark.range(1).select(
        stats.t_two_sided_p(F.lit(2.228138851986274), F.lit(10.0)).alias("t"),
        stats.f_upper_p(F.lit(4.102821015130399), F.lit(2), F.lit(10)).alias("f"),
        stats.chi2_upper_p(F.lit(3.841458820694124), F.lit(1)).alias("c"),
    ).first()
    for v in row:
        assert math.isclose(v, 0.05, rel_tol=1e-9)


def test_anova_on_lineitem(spark, sf0001):
    li = table(spark, sf0001, "lineitem")
    r = inference.anova_test(li, "l_extendedprice", "l_returnflag").first()
    assert (r["groups"], r["df1"], r["df2"]) == (3, 2, 5997)
    assert math.isclose(r["f_stat"], 1.804081, rel_tol=1e-6)
    assert math.isclose(r["p_value"], 0.164715, rel_tol=1e-5)
    k = inference.kpi_anova(li, kpis=["l_extendedprice"], features=["l_returnflag"]).first()
    assert k["top_level"] == "R" and math.isclose(k["top_mean"], 53471.6268, rel_tol=1e-8)


def test_welch_matches_hand_computation(spark):
    a = [1.0, 2.0, 3.0, 4.0]
    b = [2.0, 4.0, 6.0, 8.0, 10.0]
    df = spark.createDataFrame([("x", v) for v in a] + [("y", v) for v in b], "g string, v double")
    r = inference.welch_t_test(df, "v", "g").first()
    va, vb = 5 / 3, 10.0
    t = (2.5 - 6.0) / math.sqrt(va / 4 + vb / 5)
    assert r["level_1"] == "x" and math.isclose(r["t"], t, rel_tol=1e-9)


def test_chi_square_with_yates_on_two_by_two(spark):
    rows = [("a", "u")] * 10 + [("a", "v")] * 20 + [("b", "u")] * 30 + [("b", "v")] * 5
    df = spark.createDataFrame(rows, "x string, y string")
    r = inference.chi_square_tests(df, [("x", "y")]).first()
    n = 65
    o = {("a", "u"): 10, ("a", "v"): 20, ("b", "u"): 30, ("b", "v"): 5}
    rt = {"a": 30, "b": 35}
    ct = {"u": 40, "v": 25}
    want = sum(max(abs(o[(i, j)] - rt[i] * ct[j] / n) - 0.5, 0) ** 2 / (rt[i] * ct[j] / n) for i in rt for j in ct)
    assert r["dof"] == 1 and math.isclose(r["chi2"], want, rel_tol=1e-9)


def test_chi_square_counts_empty_cells(spark):
    rows = [("a", "u")] * 5 + [("b", "v")] * 5 + [("c", "w")] * 5
    df = spark.createDataFrame(rows, "x string, y string")
    r = inference.chi_square_tests(df, [("x", "y")]).first()
    assert r["dof"] == 4 and math.isclose(r["chi2"], 30.0, rel_tol=1e-9)


@pytest.mark.parametrize("n", [7, 8])
def test_normality_needs_eight_values(spark, n):
    df = spark.createDataFrame([(float(i * i),) for i in range(n)], "x double")
    r = inference.normality_test(df, ["x"]).first()
    assert (r["k2"] is None) == (n < 8)


def test_binary_flags_on_odd_values(spark):
    from tabscope.operators import columns
    rows = [("yes", 1.0, "a", None, " yes"), ("No", 0.0, "b", None, "no"), ("y", 1.0, "A", None, None), (None, None, "a", None, "n")]
    df = spark.createDataFrame(rows, "tok string, num double, two string, empty string, spaced string")
    got = {r["column_name"]: (r["strict"], r["loose"]) for r in columns.binary_columns(df).collect()}
    assert got["tok"] == (False, True)
    assert got["num"] == (True, True)
    assert got["two"] == (False, True)
    assert got["empty"] == (False, False)
    assert got["spaced"] == (False, False)


def test_column_stats_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(float("nan"), "x"), (-0.0, None), (0.0, "x"), (None, "y")], "v double, s string")
    got = {r["column_name"]: r for r in profile.column_stats(df).collect()}
    assert (got["v"]["non_null"], got["v"]["missing"], got["v"]["distinct_non_null"]) == (2, 2, 1)
    assert (got["s"]["non_null"], got["s"]["missing"], got["s"]["distinct_non_null"]) == (3, 1, 2)


def test_sketch_options_stay_close(spark, sf001):
    from tabscope.plans.tables import table
    p = table(spark, sf001, "purchases")
    exact = {r["column_name"]: r["distinct_with_null"] for r in profile.column_roles(p).collect()}
    approx = {r["column_name"]: r["distinct_with_null"] for r in profile.column_roles(p, exact=False).collect()}
    for c in exact:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c] + 1


@pytest.mark.parametrize("max_bracket", [None, 5])
def test_exact_quantiles_with_narrowing(spark, max_bracket):
    import numpy as np

    from tabscope.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.standard_cauchy(3000), np.full(500, 7.0), rng.normal(0, 1e-6, 300)])
    rows = [("a" if i % 3 else "b", float(v)) for i, v in enumerate(vals)] + [("c", 1.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(5)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(probs))]
           for r in exact_quantiles(df, ["g"], probs, accuracy=100, max_bracket=max_bracket).collect()}
    for g in ("a", "b", "c"):
        v = np.array([x for k, x in rows if k == g and x is not None])
        want = np.quantile(v, probs)
        assert np.allclose(got[g], want, rtol=1e-12, atol=1e-15), (g, got[g], want)


def test_sample_text_uses_shortest_form(spark):
    from pyspark.sql import types as T

    from tabscope.operators.columns import _sample_text
    vals = [3.0, 13.35, 0.0001, 1e17, 1.5e20, -2.5e18, 12345678901.5, -0.5, 7.12341]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(_sample_text("x", T.DoubleType())).collect()]
    assert got == [repr(round(v, 4)) for v in vals]


def test_quantiles_of_a_repeated_value_need_no_narrowing(spark, monkeypatch):
    from tabscope.operators import quantiles

    monkeypatch.setattr(quantiles, "_narrow", lambda *_: pytest.fail("copies of one value can't be cut apart"))
    df = spark.range(2000).selectExpr("1 as g", "cast(if(id < 1900, 0, id) as double) as value")
    row = quantiles.exact_quantiles(df, ["g"], [0.25, 0.5, 0.99], accuracy=100, max_bracket=500).first()
    assert (row["n"], row["q0"], row["q1"], row["q2"]) == (2000, 0.0, 0.0, pytest.approx(1979.01))


def test_column_stats_compares_only_the_values_asked_for(spark):
    from tabscope.operators.profile import column_stats

    df = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, None, float("nan"))], "n int, s string, d double")
    found = {r["column_name"]: (r["rows"], r["non_null"], r["missing"], r["distinct_non_null"]) for r in column_stats(df, only=["s"]).collect()}
    assert found == {"n": (3, 3, 0, 0), "s": (3, 2, 1, 2), "d": (3, 1, 2, 0)}


def test_column_samples_with_ties_gaps_and_missing_order(spark):
    from tabscope.operators.columns import column_samples

    df = spark.range(3000).selectExpr(
        "if(id < 2990, cast(id div 7 as int), null) as at", "id", "if(id % 1000 = 999, concat('s', id), null) as rare",
        "if(id >= 2990, concat('t', id), null) as late").repartition(7)
    found: dict[str, list[str]] = {}
    for r in column_samples(df, ["at", "id"]).orderBy("column_name", "sample_no").collect():
        found.setdefault(r["column_name"], []).append(r["sample"])
    assert found == {"at": ["0"] * 5, "id": ["0", "1", "2", "3", "4"], "rare": ["s999", "s1999", "s2999"], "late": [f"t{i}" for i in range(2990, 2995)]}

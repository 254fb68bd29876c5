"""Findings, data dictionary, audit and hypothesis scan against pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tabscope.plans import charts, inference, profiling, reports


@pytest.fixture(scope="module")
def purchases(sf001):
    return pd.read_parquet(f"{sf001}/purchases.parquet")


def _missing(s):
    return s.isna() if s.dtype != float else s.isna() | np.isnan(s)


def test_quality_audit(spark, sf001, purchases):
    got = {r["column_name"]: r for r in profiling.quality_audit(spark, sf001).collect()}
    n = len(purchases)
    for c in purchases.columns:
        miss = int(_missing(purchases[c]).sum())
        r = got[c]
        assert (r["non_null"], r["missing"]) == (n - miss, miss)
        assert math.isclose(r["missing_pct"], round(100 * miss / n, 2), abs_tol=0.0051)
        if purchases[c].dtype.kind in "if":
            v = purchases[c].dropna().astype(float)
            q1, q3 = v.quantile(0.25), v.quantile(0.75)
            out = int(((v < q1 - 1.5 * (q3 - q1)) | (v > q3 + 1.5 * (q3 - q1))).sum())
            assert r["iqr_outliers"] == out
        else:
            assert r["iqr_outliers"] is None


def test_column_samples(spark, sf001, purchases):
    got = {(r["column_name"], r["sample_no"]): r["sample"] for r in profiling.column_samples(spark, sf001).collect()}
    ordered = purchases.sort_values(["ingested_at", "txn_id"], kind="stable")
    for c in ("category", "note"):
        vals = ordered[c].dropna().head(5).tolist()
        assert [got[(c, i)] for i in range(1, len(vals) + 1)] == vals
    ids = ordered["account_id"].dropna().head(5).tolist()
    assert [got[("account_id", i)] for i in range(1, 6)] == [str(int(v)) for v in ids]
    rev = ordered["revenue"].dropna()
    rev = rev[~np.isnan(rev)].head(5).tolist()
    assert [float(got[("revenue", i)]) for i in range(1, 6)] == [round(v, 4) for v in rev]
    assert all("." in got[("revenue", i)] for i in range(1, 6))


def test_insights(spark, sf001, purchases):
    got = reports.insights(spark, sf001).orderBy("rank").collect()
    kinds = [r["kind"] for r in got]
    order = ["kpi", "missing", "duplicates", "outliers", "correlation", "size"]
    assert kinds == sorted(kinds, key=order.index) and len(got) <= 15
    kpi = {r["subject"]: r["value"] for r in got if r["kind"] == "kpi"}
    for c in ("revenue", "cost"):
        v = purchases[c][~_missing(purchases[c])]
        assert math.isclose(kpi[c], v.sum(), rel_tol=1e-9)
    heavy = [c for c in purchases.columns if 100 * _missing(purchases[c]).mean() >= 20]
    assert sorted(r["subject"] for r in got if r["kind"] == "missing") == sorted(heavy)
    dup = [r for r in got if r["kind"] == "duplicates"]
    assert dup and dup[0]["value"] == len(purchases) - len(purchases.drop_duplicates())
    assert not any(r["kind"] == "size" for r in got)


def test_hypothesis_scan(spark, sf001):
    loans = pd.read_parquet(f"{sf001}/loans.parquet")
    got = inference.hypothesis_scan(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) == 5
    for r in got:
        d = loans[[r["x"], r["y"]]].dropna()
        if r["test"] == "pearson":
            assert math.isclose(r["statistic"], np.corrcoef(d[r["x"]], d[r["y"]])[0, 1], rel_tol=1e-9)
        elif r["test"] == "anova":
            num, cat = (r["x"], r["y"]) if d[r["x"]].dtype.kind in "if" else (r["y"], r["x"])
            g = d.groupby(cat)[num]
            m = d[num].mean()
            ssb = (g.count() * (g.mean() - m) ** 2).sum()
            ssw = ((d[num] - g.transform("mean")) ** 2).sum()
            k, n = g.ngroups, len(d)
            assert math.isclose(r["statistic"], (ssb / (k - 1)) / (ssw / (n - k)), rel_tol=1e-9)
        assert r["reject"] == (r["p_value"] <= 0.05)


def test_bivariate_summary_reuses_the_operators(spark, sf001):
    got = charts.bivariate_summary(spark, sf001)
    means = {r["series"]: r["value"] for r in got.where("analysis = 'mean_by_group' AND measure = 'mean'").collect()}
    direct = {r["category"]: r["mean_revenue"] for r in charts.mean_by_group(spark, sf001).where("rank <= 20").collect()}
    assert means == direct
    fit = {r["measure"]: r["value"] for r in got.where("analysis = 'scatter_fit'").collect()}
    s = charts.scatter_fit(spark, sf001).first()
    assert math.isclose(fit["slope"], s["slope"]) and math.isclose(fit["r"], s["r"])


def test_suggested_analyses_match_single_analyses(spark, sf001):
    from pyspark.sql import functions as F

    from tabscope.operators import findings, summaries
    from tabscope.plans.tables import table
    loans = table(spark, sf001, "loans")
    got = findings.suggested_analyses(loans)
    box = got.where("analysis = 'box_by_group'").first()
    direct = {r["branch"]: r for r in summaries.box_stats_by_group(loans, box["x"], box["y"]).collect()}
    rows = got.where((F.col("analysis") == "box_by_group") & (F.col("x") == box["x"])).collect()
    for r in rows:
        assert math.isclose(r["value"], float(direct[r["series"]][r["measure"]]), rel_tol=1e-9)
    pdf = loans.toPandas()
    rate = {r["series"]: r["value"] for r in got.where("analysis = 'rate_by_group' AND x = 'grade'").collect()}
    top = pdf["term_months"].max()
    want = (pdf.dropna(subset=["grade", "term_months"]).groupby("grade")["term_months"].apply(lambda s: 100 * (s == top).mean()))
    assert rate.keys() == set(want.index)
    assert all(math.isclose(rate[k], want[k], rel_tol=1e-9) for k in rate)

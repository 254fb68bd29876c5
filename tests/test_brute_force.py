"""Jobs without reference SQL checked against straightforward pandas/numpy versions."""

from __future__ import annotations

import csv
import io
import math

import numpy as np
import pandas as pd
import pytest

from tabscope.plans import charts, inference, ingest, profiling


@pytest.fixture(scope="module")
def loans(sf001):
    return pd.read_parquet(f"{sf001}/loans.parquet")


@pytest.fixture(scope="module")
def accounts(sf001):
    return pd.read_parquet(f"{sf001}/accounts.parquet")


def close(a, b, rel=1e-7):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def test_welch(spark, sf001, loans):
    r = inference.welch_t_test(spark, sf001).first()
    d = loans.dropna(subset=["interest_rate"])
    a, b = d[d.term_months == 36].interest_rate, d[d.term_months == 60].interest_rate
    va, vb = a.var() / len(a), b.var() / len(b)
    assert (r["level_1"], r["level_2"], r["n_1"], r["n_2"]) == ("36", "60", len(a), len(b))
    assert close(r["t"], (a.mean() - b.mean()) / math.sqrt(va + vb))
    assert close(r["dof"], (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1)))


def test_anova(spark, sf001, loans):
    r = inference.anova_test(spark, sf001).first()
    d = loans.dropna(subset=["interest_rate", "grade"])
    g = d.groupby("grade").interest_rate
    m = d.interest_rate.mean()
    ssb = (g.count() * (g.mean() - m) ** 2).sum()
    ssw = ((d.interest_rate - g.transform("mean")) ** 2).sum()
    k, n = g.ngroups, len(d)
    assert (r["groups"], r["n"], r["df1"], r["df2"]) == (k, n, k - 1, n - k)
    assert close(r["f_stat"], (ssb / (k - 1)) / (ssw / (n - k)))


def _chi2(x, y):
    t = pd.crosstab(x, y).to_numpy().astype(float)
    e = t.sum(1, keepdims=True) * t.sum(0, keepdims=True) / t.sum()
    dof = (t.shape[0] - 1) * (t.shape[1] - 1)
    if dof == 1:
        return (np.maximum(np.abs(t - e) - 0.5, 0) ** 2 / e).sum(), dof
    return ((t - e) ** 2 / e).sum(), dof


def test_chi_square(spark, sf001, loans):
    got = {(r["x"], r["y"]): r for r in inference.chi_square_test(spark, sf001).collect()}
    for x, y in (("grade", "purpose"), ("term_months", "defaulted")):
        d = loans.dropna(subset=[x, y])
        chi2, dof = _chi2(d[x].astype(str), d[y].astype(str))
        assert got[(x, y)]["dof"] == dof and got[(x, y)]["n"] == len(d)
        assert close(got[(x, y)]["chi2"], chi2)


def test_pearson(spark, sf001, loans):
    for r in inference.pearson_test(spark, sf001).collect():
        d = loans[[r["x"], r["y"]]].dropna()
        assert r["n"] == len(d)
        assert close(r["r"], np.corrcoef(d[r["x"]], d[r["y"]])[0, 1], 1e-9)


def test_segment_lift(spark, sf001, accounts):
    d = accounts.dropna(subset=["churn"])
    overall = 100 * d.churn.mean()
    got = {(r["feature"], r["level"]): r for r in inference.segment_lift(spark, sf001).collect()}
    feats = {f for f, _ in got}
    for f in ["country", "segment", "plan", "is_active", "company_name"]:
        levels = d[f].nunique(dropna=True) + int(d[f].isna().any())
        assert (f in feats) == (2 <= levels <= 30)
    for f in feats:
        g = d.dropna(subset=[f]).groupby(f).churn
        chi2, dof = _chi2(d.dropna(subset=[f])[f], d.dropna(subset=[f]).churn.astype(str))
        for level, rows in g.count().items():
            r = got[(f, level)]
            rate = 100 * g.mean()[level]
            assert r["rows"] == rows and close(r["rate_pct"], round(rate, 2), 1e-9)
            assert abs(r["lift_pts"] - (rate - overall)) <= 0.0051


def test_numeric_drivers(spark, sf001, accounts):
    d = accounts.dropna(subset=["churn"])
    for r in inference.numeric_drivers(spark, sf001).collect():
        a, b = d[d.churn == 1][r["feature"]].dropna(), d[d.churn == 0][r["feature"]].dropna()
        pooled = math.sqrt(((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2))
        assert (r["n_1"], r["n_0"]) == (len(a), len(b))
        assert close(r["cohens_d"], (a.mean() - b.mean()) / pooled if pooled > 0 else 0.0)


def test_kpi_anova(spark, sf001):
    p = pd.read_parquet(f"{sf001}/purchases.parquet")
    got = {(r["kpi"], r["feature"]): r for r in inference.kpi_anova(spark, sf001).collect()}
    strings = [c for c in p.columns if p[c].dtype == object]
    for kpi in ("revenue", "cost"):
        for f in strings:
            d = p[[kpi, f]].dropna()
            g = d.groupby(f)[kpi]
            keep = g.ngroups >= 2 and g.count().min() >= 3
            assert ((kpi, f) in got) == keep
            if keep:
                means = g.mean()
                top = sorted(means.items(), key=lambda kv: (-kv[1], kv[0]))[0]
                assert got[(kpi, f)]["top_level"] == top[0] and close(got[(kpi, f)]["top_mean"], top[1])
                assert got[(kpi, f)]["groups"] == g.ngroups


def test_describe_all(spark, sf001, loans):
    got = {(r["column_name"], r["statistic"]): r for r in profiling.describe_all(spark, sf001).collect()}
    desc = loans.select_dtypes("number").describe()
    for c in desc.columns:
        for s in ("count", "mean", "std", "min", "25%", "50%", "75%", "max"):
            assert close(got[(c, s)]["number"], float(desc.loc[s, c]), 1e-9)
    for c in ("branch", "purpose", "grade", "home_owner"):
        vc = loans[c].value_counts()
        top = sorted(vc.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert got[(c, "top")]["text"] == top[0] and got[(c, "freq")]["number"] == top[1]
        assert got[(c, "unique")]["number"] == loans[c].nunique()
    t = loans.applied_at.dropna()
    assert got[("applied_at", "min")]["text"] == t.min().strftime("%Y-%m-%d %H:%M:%S.%f")
    assert got[("applied_at", "max")]["text"] == t.max().strftime("%Y-%m-%d %H:%M:%S.%f")


def test_kde(spark, sf001, loans):
    got = charts.kde_curve(spark, sf001).toPandas()
    v = loans.interest_rate.dropna().to_numpy()
    n, s = len(v), v.std(ddof=1)
    h = s * n ** -0.2
    xs = np.linspace(v.min(), v.max(), 200)
    dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose(got["x"].to_numpy(), xs, rtol=1e-12)
    assert np.allclose(got["density"].to_numpy(), dens, rtol=1e-9)
    assert np.allclose(got["scaled"].to_numpy(), dens * n * (v.max() - v.min()) / 30, rtol=1e-9)


NULLS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
         "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def test_csv_scan_by_brute_force(spark, sf001):
    up = pd.read_parquet(f"{sf001}/uploads.parquet")
    want = set()
    for path, content in zip(up.path, up.content):
        if path.lower().endswith(".xlsx"):
            continue
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            text = content.decode("latin-1")
        text = text.lstrip("﻿")
        recs = [r for r in csv.reader(io.StringIO(text, newline=""))]
        while recs and recs[-1] == []:
            recs.pop()
        header = recs[0]
        for i, rec in enumerate(recs[1:], start=1):
            if len(rec) > len(header):
                continue
            for j, name in enumerate(header):
                v = rec[j] if j < len(rec) else None
                want.add((path, i, j + 1, name, None if v is None or v in NULLS else v))
    got = {tuple(r) for r in ingest.csv_scan(spark, sf001).collect()}
    assert got == want


def test_target_rules(spark, sf001):
    got = {(r["table_name"], r["rule"]): r["target"] for r in profiling.target_column(spark, sf001).collect()}
    assert got == {("accounts", "exact"): "churn", ("accounts", "suggest"): "churn", ("accounts", "binary"): "churn",
                   ("loans", "exact"): None, ("loans", "suggest"): "term_months", ("loans", "binary"): "defaulted"}


def test_approx_profile_within_bounds(spark, sf001):
    p = pd.read_parquet(f"{sf001}/purchases.parquet")
    for r in profiling.approx_column_profile(spark, sf001).collect():
        s = p[r["column_name"]]
        s = s[~s.isna()]
        exact = s.nunique()
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact + 1
        if r["approx_q1"] is not None:
            srt = np.sort(s.to_numpy(dtype=float))
            n = len(srt)
            for q, v in ((0.25, r["approx_q1"]), (0.5, r["approx_median"]), (0.75, r["approx_q3"])):
                lo, hi = np.searchsorted(srt, v, "left"), np.searchsorted(srt, v, "right")
                assert lo < hi
                assert lo - 0.01 * n <= q * n <= hi + 0.01 * n

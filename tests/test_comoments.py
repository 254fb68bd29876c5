"""Correlations of many columns at once, against plain formulas."""

from __future__ import annotations

import numpy as np
import pytest

from tabscope.operators import profile


def test_pairs_match_plain_formulas(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 11)) * 10.0 ** rng.integers(-3, 6, 11) + 10.0 ** rng.integers(0, 9, 11)
    x[:, 3] += x[:, 2] * 7
    x[:, 5] = 4.0
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 7] = np.nan
    x[3:, 8] = np.nan
    names = [f"c{k}" for k in range(11)]
    rows = [tuple(None if np.isnan(v) and k % 2 else float(v) for k, v in enumerate(r)) for r in x]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(6)
    found = {(r.column_a, r.column_b): r for r in profile.pair_comoments(df, [(b, a) for a in names for b in names]).collect()}
    assert len(found) == 121
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            r, p, q = found[a, b], x[both, i], x[both, j]
            assert r.n == both.sum()
            if r.n:
                assert (r.mean_a, r.mean_b) == pytest.approx((p.mean(), q.mean()))
                assert (r.sxx, r.syy) == pytest.approx((((p - p.mean()) ** 2).sum(), ((q - q.mean()) ** 2).sum()), rel=1e-6, abs=1e-20)
            if r.n < 2 or np.ptp(p) == 0 or np.ptp(q) == 0:
                assert r.r is None
            else:
                assert r.r == pytest.approx(1.0 if i == j else np.corrcoef(p, q)[0, 1], abs=1e-9)


def test_wide_tables_are_not_expanded(spark):
    names = [f"c{k}" for k in range(300)]
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 300))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], ", ".join(f"{n} double" for n in names))
    found = {(r.column_a, r.column_b): r.r for r in profile.correlation_matrix(df).collect()}  # several blocks, the last one narrower
    assert np.allclose([[found[a, b] for b in names] for a in names], np.corrcoef(x.T))

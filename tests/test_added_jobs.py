"""Jobs beyond the core catalogue, checked against a brute-force pandas version."""

from __future__ import annotations

import math

import pandas as pd

from tabscope.plans import modeling


def test_loan_default_drivers_by_brute_force(spark, sf001):
    got = {r["feature"]: r for r in modeling.loan_default_drivers(spark, sf001).collect()}
    loans = pd.read_parquet(f"{sf001}/loans.parquet")
    x = loans["interest_rate"]
    one, zero = x[loans["defaulted"] == 1].dropna(), x[loans["defaulted"] == 0].dropna()
    pooled = math.sqrt(((len(one) - 1) * one.var() + (len(zero) - 1) * zero.var()) / (len(one) + len(zero) - 2))
    r = got["interest_rate"]
    assert (r["n_1"], r["n_0"]) == (len(one), len(zero))
    assert math.isclose(r["cohens_d"], (one.mean() - zero.mean()) / pooled, rel_tol=1e-9)
    assert "loan_id" not in got and "defaulted" not in got

"""Composite reports: what they pick, and that their values equal the single analyses."""

from __future__ import annotations

from tabscope.operators import inference
from tabscope.plans import reports


def test_business_findings_lead_with_the_strongest_and_leave_out_identifiers(spark, sf001):
    rows = reports.business_findings(spark, sf001).collect()
    assert not [r for r in rows if "_id" in r["subject"]]
    accounts, loans = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("accounts", "loans"))
    drivers = {r["feature"]: r["cohens_d"] for r in inference.numeric_drivers(accounts, "churn").collect() if r["feature"] != "account_id"}
    found = {r["rank"]: r["subject"] for r in rows if r["section"] == "numeric_driver"}
    assert [found[k] for k in sorted(found)] == sorted(drivers, key=lambda f: (-abs(drivers[f]), f))[:5]
    pairs = {f"{r['column_a']} ~ {r['column_b']}": abs(r["r"]) for r in inference.correlation_tests(loans).collect() if "loan_id" not in (r["column_a"], r["column_b"]) and r["r"] is not None}
    best = next(r for r in rows if r["section"] == "correlation" and r["rank"] == 1)
    assert abs(abs(best["value"]) - max(pairs.values())) < 1e-9


def test_suggestions_for_loans_hold_a_monthly_trend_and_default_rates(spark, sf001):
    rows = reports.suggested_analyses(spark, sf001).collect()
    picked = {(r["analysis"], r["x"], r["y"]) for r in rows}
    assert any(a == "monthly_trend" and x == "applied_at" for a, x, _ in picked)
    assert {y for a, _, y in picked if a == "rate_by_group"} == {"defaulted"}
    assert not [p for p in picked if "loan_id" in p]

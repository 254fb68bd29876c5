"""Column lists of the business tables, used to spell out reference SQL for
the jobs (each job's SQL sits next to it as a constant)."""

PURCHASES = [
    ("txn_id", "bigint"), ("account_id", "bigint"), ("purchased_at", "timestamp_ntz"), ("ingested_at", "timestamp_ntz"),
    ("channel", "string"), ("category", "string"), ("region", "string"), ("status", "string"), ("revenue", "double"),
    ("cost", "double"), ("discount_pct", "double"), ("quantity_text", "string"), ("returned", "string"),
    ("order_date_text", "string"), ("currency", "string"), ("note", "string"),
]

LOANS = [
    ("loan_id", "bigint"), ("applied_at", "timestamp_ntz"), ("branch", "string"), ("purpose", "string"),
    ("annual_income", "double"), ("loan_amount", "double"), ("term_months", "bigint"), ("credit_score", "bigint"),
    ("grade", "string"), ("interest_rate", "double"), ("dti", "double"), ("employment_years", "double"),
    ("home_owner", "string"), ("defaulted", "bigint"),
]


def present(name: str, dtype: str) -> str:
    """SQL condition: the value is neither null nor NaN."""
    q = f'"{name}"'
    return f"({q} IS NOT NULL AND NOT isnan({q}))" if dtype == "double" else f"({q} IS NOT NULL)"


def value(name: str, dtype: str) -> str:
    """SQL expression: the value as double with NaN as null."""
    q = f'"{name}"'
    return f"(CASE WHEN isnan({q}) THEN NULL ELSE {q} END)" if dtype == "double" else f"CAST({q} AS DOUBLE)"


def union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)

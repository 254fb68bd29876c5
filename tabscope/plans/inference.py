"""Jobs running statistical tests over the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscope.operators import inference as I
from tabscope.plans.tables import table


def pearson_test(spark: SparkSession, base: str) -> DataFrame:
    """Correlation tests of three pairs of loan columns."""
    pairs = [("annual_income", "loan_amount"), ("credit_score", "interest_rate"), ("dti", "interest_rate")]
    return I.pearson_tests(table(spark, base, "loans"), pairs)


def welch_t_test(spark: SparkSession, base: str) -> DataFrame:
    """Interest rate of 36- against 60-month loans, unequal variances."""
    return I.welch_t_test(table(spark, base, "loans"), "interest_rate", "term_months")


def anova_test(spark: SparkSession, base: str) -> DataFrame:
    """Interest rate across credit grades, one-way ANOVA."""
    return I.anova_test(table(spark, base, "loans"), "interest_rate", "grade")


def chi_square_test(spark: SparkSession, base: str) -> DataFrame:
    """Independence of grade and purpose, and of term and default."""
    return I.chi_square_tests(table(spark, base, "loans"), [("grade", "purpose"), ("term_months", "defaulted")])


def normality_test(spark: SparkSession, base: str) -> DataFrame:
    """K^2 normality test of income, interest rate and debt-to-income."""
    return I.normality_test(table(spark, base, "loans"), ["annual_income", "interest_rate", "dti"])


def hypothesis_scan(spark: SparkSession, base: str) -> DataFrame:
    """First five hypotheses about loan default."""
    return I.hypothesis_scan(table(spark, base, "loans"), "defaulted", n=5, alpha=0.05)


def segment_lift(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate and lift per level of each account category."""
    return I.segment_lift(table(spark, base, "accounts"), "churn")


def churn_lift_by_plan_and_segment(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate and lift for every combination of plan and segment."""
    return I.combination_lift(table(spark, base, "accounts"), "churn", ["plan", "segment"])


def numeric_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Numeric account columns compared between churned and retained accounts."""
    return I.numeric_drivers(table(spark, base, "accounts"), "churn")


def kpi_anova(spark: SparkSession, base: str) -> DataFrame:
    """Money-like purchase columns against every text column by ANOVA."""
    return I.kpi_anova(table(spark, base, "purchases"))


def correlation_tests(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of numeric loan columns tested for correlation."""
    return I.correlation_tests(table(spark, base, "loans"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

COMBINATION_LIFT_SQL = (
    "SELECT plan, segment, count(*) AS rows, round_even(100 * avg(churn), 2) AS rate_pct, "
    "round_even(100 * avg(churn) - (SELECT 100 * avg(churn) FROM accounts), 2) AS lift_pts "
    "FROM accounts WHERE churn IS NOT NULL AND plan IS NOT NULL AND segment IS NOT NULL GROUP BY 1, 2"
)

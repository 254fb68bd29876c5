"""Jobs assembling findings and reports from several analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscope.operators import findings as FD
from tabscope.operators.file_findings import file_insights
from tabscope.plans.tables import table
from tabscope.session import new_output_dir
from tabscope.sources.uploads import table_rows


def insights(spark: SparkSession, base: str) -> DataFrame:
    """Ranked findings about purchases, written as a findings table."""
    f = FD.insights(table(spark, base, "purchases"), top_k=15)
    out = new_output_dir(spark, "findings")
    f.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def upload_insights(spark: SparkSession, base: str) -> DataFrame:
    """Ranked findings about every uploaded file, each from its own data alone, written as one findings table."""
    out = new_output_dir(spark, "upload_findings")
    table_rows(table(spark, base, "uploads")).write.parquet(f"{out}/records")
    file_insights(spark.read.parquet(f"{out}/records")).write.parquet(f"{out}/findings")
    return spark.read.parquet(f"{out}/findings")


def business_findings(spark: SparkSession, base: str) -> DataFrame:
    """Segment lifts and drivers of churn, KPI ANOVAs on purchases, loan correlations."""
    return FD.business_findings(table(spark, base, "accounts"), "churn", table(spark, base, "purchases"), table(spark, base, "loans"))


def suggested_analyses(spark: SparkSession, base: str) -> DataFrame:
    """Up to twelve suggested two-column analyses of loans, with defaults as the outcome, computed."""
    return FD.suggested_analyses(table(spark, base, "loans"), "defaulted", 12)


def report_table(spark: SparkSession, base: str) -> DataFrame:
    """A stored report on purchases with hypotheses and suggestions on loans."""
    rep = FD.report_table(table(spark, base, "purchases"), table(spark, base, "loans"), "defaulted")
    out = new_output_dir(spark, "report")
    rep.write.mode("overwrite").partitionBy("section").parquet(out)
    return spark.read.parquet(out)

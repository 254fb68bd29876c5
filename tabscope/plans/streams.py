"""Streaming jobs over purchases and the feedback log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscope.session import new_output_dir
from tabscope.streaming.current_table import read_current
from tabscope.streaming.jobs import daily_total_stream, read_daily_totals, table_stream, tally_stream, upsert_stream


def purchases_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stream purchases into an upserted current table (latest ingested version per txn_id)."""
    out = new_output_dir(spark, "purchases_stream")
    stream = table_stream(spark, base, "purchases")
    q = upsert_stream(stream, f"{out}/current", f"{out}/checkpoint", ["txn_id"], "ingested_at")
    q.awaitTermination()
    return read_current(spark, f"{out}/current", stream.schema, ["txn_id"], "ingested_at")


def feedback_stream_tally(spark: SparkSession, base: str) -> DataFrame:
    """Running up and down counts per finding over the feedback log stream."""
    out = new_output_dir(spark, "feedback_stream")
    q = tally_stream(table_stream(spark, base, "feedback_log"), f"{out}/tally", f"{out}/checkpoint")
    q.awaitTermination()
    return read_current(spark, f"{out}/tally", "item_id string, up bigint, down bigint", ["item_id"])


def live_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and revenue per day, kept current while purchases stream in."""
    out = new_output_dir(spark, "daily_revenue")
    stream = table_stream(spark, base, "purchases")
    daily_total_stream(stream, out, "txn_id", "ingested_at", "purchased_at", "revenue").awaitTermination()
    return read_daily_totals(spark, out).withColumnRenamed("rows", "purchases").withColumnRenamed("total", "revenue")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LIVE_DAILY_REVENUE_SQL = (
    "SELECT CAST(purchased_at AS DATE) AS day, count(*) AS purchases, "
    "coalesce(sum(CASE WHEN NOT isnan(revenue) THEN revenue END), 0) AS revenue FROM "
    "(SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1) "
    "WHERE purchased_at IS NOT NULL GROUP BY 1"
)

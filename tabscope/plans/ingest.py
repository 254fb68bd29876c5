"""Jobs reading uploads, extracted PDF tables, the feedback log and row views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators import rows as R
from tabscope.plans.tables import table
from tabscope.session import new_output_dir
from tabscope.sources import feedback as FB
from tabscope.sources import uploads as U
from tabscope.sources.feeds import mark_resent
from tabscope.sources.typed import header_changes, read_files, typed_tables
from tabscope.streaming.jobs import append_stream, table_stream


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every CSV upload as long cells; over-long records quarantined; both written."""
    cells, quarantine = U.csv_scan(table(spark, base, "uploads"))
    out = new_output_dir(spark, "csv_cells")
    cells.write.mode("overwrite").parquet(f"{out}/cells")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/cells")


def csv_scan_latin1(spark: SparkSession, base: str) -> DataFrame:
    """Per CSV upload: UTF-8 or Latin-1, header width and data records."""
    return U.csv_file_facts(table(spark, base, "uploads"))


def excel_scan(spark: SparkSession, base: str) -> DataFrame:
    """First worksheet of every workbook upload as long cells."""
    return U.excel_scan(table(spark, base, "uploads"))


def auto_scan(spark: SparkSession, base: str) -> DataFrame:
    """All uploads, each read by its extension, in one wide table, written."""
    out = new_output_dir(spark, "uploads_wide")
    U.table_rows(table(spark, base, "uploads")).write.parquet(f"{out}/records")
    U.auto_scan(spark.read.parquet(f"{out}/records")).write.parquet(f"{out}/wide")
    return spark.read.parquet(f"{out}/wide")


def upload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """CSV records with more fields than their header, written as a table to repair and load again."""
    out = new_output_dir(spark, "upload_quarantine")
    U.long_records(table(spark, base, "uploads")).write.parquet(out)
    return spark.read.parquet(out)


TICKET_COLUMNS = "ticket_no bigint, opened_at string, topic string, minutes double, solved bigint, rating bigint"


def database_upload_scan(spark: SparkSession, base: str) -> DataFrame:
    """The tickets of every uploaded help-desk database; files without such a table are listed beside them."""
    out = new_output_dir(spark, "database_uploads")
    U.sqlite_tables(table(spark, base, "database_uploads"), TICKET_COLUMNS, "tickets").write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    rows.where(~F.col("found")).select("path").write.parquet(f"{out}/without_table")
    return rows.where("found").drop("found")


def typed_folder(spark: SparkSession, path: str) -> DataFrame:
    """A folder or glob of CSV and Excel files written as typed tables, one per header; returns a summary of every column."""
    summary, _ = typed_tables(read_files(spark, path), new_output_dir(spark, "typed_folder"))
    return summary


def upload_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """How the header of each recurring upload changed since the one before it in its feed."""
    uploads = table(spark, base, "recurring_uploads")
    out = new_output_dir(spark, "recurring_records")
    U.table_rows(uploads).write.parquet(out)
    return header_changes(spark.read.parquet(out), uploads)


def recurring_upload_merge(spark: SparkSession, base: str) -> DataFrame:
    """How many records each recurring upload adds to its feed, and how many an earlier upload had delivered.

    Writes all records with their values by column name; the combined table of
    new ones is the part with ``resent=false``.
    """
    uploads = table(spark, base, "recurring_uploads")
    out = new_output_dir(spark, "recurring_merge")
    U.table_rows(uploads).write.parquet(f"{out}/read")
    mark_resent(spark.read.parquet(f"{out}/read"), uploads).write.partitionBy("resent").parquet(f"{out}/combined")
    records = spark.read.schema("path string, resent boolean").parquet(f"{out}/combined")
    counts = records.groupBy("path").agg(F.count("*").alias("records"), F.count_if("resent").alias("resent_records"), F.count_if(~F.col("resent")).alias("new_records"))
    return uploads.select("path", "feed_id").join(counts, "path", "left").fillna(0, ["records", "resent_records", "new_records"])


def upload_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per CSV upload, written."""
    uploads = table(spark, base, "uploads")
    cells, _ = U.csv_scan(uploads)
    prof = U.upload_profiles(cells, U.csv_file_facts(uploads))
    out = new_output_dir(spark, "upload_profiles")
    prof.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def union_ragged(spark: SparkSession, base: str) -> DataFrame:
    """Extracted statement tables stacked by position into col_0 ... col_11; cells beyond those are written aside."""
    rows = table(spark, base, "extracted_tables")
    U.surplus_cells(rows, ["doc_id", "table_no", "row_no"], "cells", 12).write.parquet(new_output_dir(spark, "surplus_cells"))
    return U.union_ragged(rows, ["doc_id", "table_no"], "row_no", "cells", max_width=12)


def feedback_append(spark: SparkSession, base: str) -> DataFrame:
    """Append every feedback row as an incoming vote to a fresh log, exactly once; return the log."""
    out = new_output_dir(spark, "feedback_log")
    q = append_stream(table_stream(spark, base, "feedback_log").select("ts", "kind", "text", "meta"),
                      f"{out}/log", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/log")


def feedback_tally(spark: SparkSession, base: str) -> DataFrame:
    """Up and down votes per finding; rejected rows written aside."""
    tally, rejected = FB.feedback_tally(table(spark, base, "feedback_log"))
    out = new_output_dir(spark, "feedback_rejected")
    rejected.write.mode("overwrite").parquet(out)
    return tally


def preview(spark: SparkSession, base: str) -> DataFrame:
    """The first 20 purchases in arrival order."""
    return R.preview(table(spark, base, "purchases"), ["ingested_at", "txn_id"], 20)


def sample_rows(spark: SparkSession, base: str) -> DataFrame:
    """10,000 loan rows drawn with seed 42."""
    return R.sample_rows(table(spark, base, "loans"), 10000, 42)


MONTHLY_SQL = ("SELECT date_format(purchased_at, 'yyyy-MM') AS month, count(*) AS n, sum(revenue) AS revenue "
               "FROM df GROUP BY 1 ORDER BY 1")


def sql_select(spark: SparkSession, base: str) -> DataFrame:
    """A monthly roll-up of purchases run as caller-supplied SQL."""
    return R.sql_select(table(spark, base, "purchases"), MONTHLY_SQL)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PREVIEW_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY ingested_at, txn_id) AS INTEGER) AS row_no, * FROM purchases "
    "ORDER BY ingested_at, txn_id LIMIT 20"
)

SQL_SELECT_SQL = (
    "SELECT strftime(purchased_at, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n, sum(revenue) AS revenue "
    "FROM purchases GROUP BY 1 ORDER BY 1"
)

FEEDBACK_TALLY_SQL = (
    "SELECT item_id, CAST(count(*) FILTER (WHERE kind = 'up') AS BIGINT) AS up, "
    "CAST(count(*) FILTER (WHERE kind = 'down') AS BIGINT) AS down FROM feedback_log "
    "WHERE kind IN ('up', 'down') AND item_id IS NOT NULL GROUP BY 1"
)

FEEDBACK_APPEND_SQL = (
    "SELECT CAST(ts AS BIGINT) AS ts, kind, substring(md5(text), 1, 12) AS item_id, text, coalesce(meta, '') AS meta FROM feedback_log"
)

UNION_RAGGED_SQL = (
    "WITH w AS (SELECT doc_id, table_no, max(len(cells)) AS width FROM extracted_tables GROUP BY 1, 2), "
    "k AS (SELECT doc_id, table_no, row_number() OVER (ORDER BY doc_id, table_no) AS source_table FROM w WHERE width >= 2) "
    "SELECT CAST(k.source_table AS BIGINT) AS source_table, e.doc_id, e.table_no, e.row_no, "
    + ", ".join(f"e.cells[{i + 1}] AS col_{i}" for i in range(12))
    + " FROM extracted_tables e JOIN k ON k.doc_id = e.doc_id AND k.table_no = e.table_no"
)

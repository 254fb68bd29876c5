"""Structured Streaming jobs over the business tables.

Sources are the tables' Parquet files read as file streams; every query keeps
its progress in a checkpoint folder under the shared folder, so a stop and a
restart resume from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.sources.feedback import as_log_rows, valid_votes
from tabscope.streaming.current_table import read_current, upsert


#: Bytes of new files that one micro-batch takes when files have piled up.
BATCH_BYTES = 1 << 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None, schema=None,
                 max_bytes: int = BATCH_BYTES) -> DataFrame:
    """The table ``<base>/<name>.parquet``, one file or a folder of part files, as a file stream.

    Files added to the folder are picked up by later triggers; the schema
    defaults to that of the table. A micro-batch takes ``max_files`` files if given,
    else about ``max_bytes``: each one has a fixed cost, so their number should
    follow the size of the data, not how many files hold it.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    r = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    r = r.option("maxFilesPerTrigger", max_files) if max_files else r.option("maxBytesPerTrigger", max_bytes)
    return r.parquet(f"{path[:-1]}[t]")  # as a pattern, the path may also be a single file


def upsert_stream(stream: DataFrame, table_root: str, checkpoint: str, keys: list[str], order_col: str,
                  available_now: bool = True, compact_every: int = 8):
    """Start a query that upserts each micro-batch into the current table at ``table_root``:
    per key, the version with the greatest ``order_col`` wins. Each micro-batch
    writes only its own rows (see ``current_table``)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, table_root, batch_id, batch, keys, order_col, compact_every)

    w = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def tally_stream(stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True):
    """Start a query keeping running up/down counts per item id.

    The counts live in Spark's checkpointed state store; each micro-batch
    emits the items whose counts changed, and those rows replace the items'
    rows in the current table (the latest batch wins).
    """
    log = stream.where(valid_votes(stream))
    counts = log.groupBy("item_id").agg(F.count_if(F.col("kind") == "up").alias("up"),
                                        F.count_if(F.col("kind") == "down").alias("down"))
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, table_root, batch_id, batch.select("item_id", "up", "down"), ["item_id"], None)

    w = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


DAILY_TOTALS = "day date, rows bigint, valued bigint, total double"


def daily_total_stream(stream: DataFrame, root: str, key: str, order_col: str, time: str, value: str, available_now: bool = True):
    """Start a query keeping rows and the sum of ``value`` per day of ``time``, over the latest version of each key.

    Spark's state store holds the versions of each key with the time of the
    micro-batch that brought them. A micro-batch gets the versions of just the
    keys that it touched: where the latest one is new, the former one is taken out of its
    day and the new one is added to its own. So its work follows its own rows,
    not the history, and a repeated or replayed batch changes nothing. A day
    left without rows stays with 0 rows, which ``read_daily_totals`` leaves out.

    The clock must not go back between micro-batches. Unless the session names
    a state store, the versions are kept in RocksDB, on disk, since the keys may exceed the
    executors' memory.
    """
    version = F.struct(
        F.col(order_col).alias("order"), F.current_timestamp().alias("arrived"), F.to_date(time).alias("day"),
        F.nanvl(value, F.lit(None).cast("double")).alias("value"))
    versions = stream.select(F.col(key).alias("key"), version.alias("version")).groupBy("key").agg(F.collect_set("version").alias("versions"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = batch.withColumn("arrived", F.array_max(F.transform("versions", lambda v: v["arrived"])))
        latest = seen.select(F.array_max("versions").alias("new"), F.array_max(F.expr("filter(versions, v -> v.arrived < arrived)")).alias("old"))
        moved = latest.where("not (new.day <=> old.day and new.value <=> old.value)").selectExpr(
            "inline(array(struct(1L as sign, new.day as day, new.value as value), struct(-1L as sign, old.day as day, old.value as value)))")
        change = moved.where("day is not null").groupBy("day").agg(
            F.sum("sign").alias("more_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("sign")).otherwise(0)).alias("more_valued"),
            F.coalesce(F.sum(F.col("sign") * F.col("value")), F.lit(0.0)).alias("more_total"))
        before = read_current(spark, f"{root}/days", DAILY_TOTALS, ["day"], upto=batch_id - 1)
        sums = change.join(before, "day", "left").select(
            "day", *[(F.coalesce(c, F.lit(0)) + F.col(f"more_{c}")).alias(c) for c in ("rows", "valued", "total")])
        upsert(spark, f"{root}/days", batch_id, sums.withColumn("total", F.when(F.col("valued") > 0, F.col("total")).otherwise(0.0)), ["day"])

    w = versions.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w
    conf = stream.sparkSession.conf
    if conf.get(STATE_STORE, None):
        return w.start()
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return w.start()  # the query keeps the settings that it started with
    finally:
        conf.unset(STATE_STORE)


def read_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals that ``daily_total_stream`` keeps under ``root``: day, rows, total."""
    return read_current(spark, f"{root}/days", DAILY_TOTALS, ["day"]).where(F.col("rows") > 0).drop("valued")


def append_stream(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    """Start a query appending incoming votes to the feedback log.

    The Parquet file sink records committed files per batch in its metadata
    log, so each input row is appended exactly once across restarts.
    """
    rows = as_log_rows(stream)
    w = rows.writeStream.format("parquet").option("path", log_path).option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()

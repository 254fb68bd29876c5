"""A keyed current table kept as a Parquet snapshot plus per-batch change logs.

Each batch (a streaming micro-batch or a delivery) writes only its own rows,
to ``log/batch=<id>``; writing the same batch again overwrites the same
folder, so a replay after a failure neither loses nor doubles a row. The
current table is the newest committed snapshot merged with every committed
log after it: per key, the row with the greatest order column (or, when none
is given, the row from the latest batch). Every ``compact_every`` batches the
merge is written as a new snapshot, so reads never have to merge a long log,
and no batch ever rewrites the whole table. A folder counts once its
``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.operators.clean import latest_per_key

BATCH = "__batch"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    fs, path, jvm = _fs(spark, folder)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def _path(root: str, kind: str, batch_id: int) -> str:
    prefix = "batch=" if kind == "log" else "v="
    return f"{root.rstrip('/')}/{kind}/{prefix}{batch_id:012d}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    return _committed(spark, f"{root.rstrip('/')}/log", "batch=")


def committed_snapshots(spark: SparkSession, root: str) -> list[int]:
    return _committed(spark, f"{root.rstrip('/')}/snapshot", "v=")


def append_batch(spark: SparkSession, root: str, batch_id: int, rows: DataFrame) -> None:
    """Write one batch's rows as its change log (overwriting a replay of the same batch)."""
    rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(_path(root, "log", batch_id))


def read_current(spark: SparkSession, root: str, schema, keys: list[str], order_col: str | None = None,
                 upto: int | None = None) -> DataFrame:
    """The current table: newest snapshot (at or before ``upto``) merged with later logs."""
    snaps = [s for s in committed_snapshots(spark, root) if upto is None or s <= upto]
    base = snaps[-1] if snaps else None
    logs = [b for b in committed_batches(spark, root) if (base is None or b > base) and (upto is None or b <= upto)]
    empty = spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("bigint"))
    parts = [empty]
    if base is not None:
        parts.append(spark.read.schema(empty.schema).parquet(_path(root, "snapshot", base)))
    if logs:
        parts.append(spark.read.schema(empty.schema).parquet(*[_path(root, "log", b) for b in logs]))
    if base is None and not logs:
        return empty.drop(BATCH)
    if not logs:
        return parts[1].drop(BATCH)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    if order_col is None:
        merged = latest_per_key(rows, keys, BATCH)
    else:
        ordered = rows.withColumn("__order", F.struct(F.col(order_col), F.col(BATCH)))
        merged = latest_per_key(ordered, keys, "__order").drop("__order")
    return merged.drop(BATCH)


def compact(spark: SparkSession, root: str, batch_id: int, schema, keys: list[str], order_col: str | None = None) -> None:
    """Write the current table as of ``batch_id`` as a snapshot (idempotent)."""
    cur = read_current(spark, root, schema, keys, order_col, upto=batch_id)
    cur.withColumn(BATCH, F.lit(batch_id).cast("bigint")).repartition(*[F.col(k) for k in keys]).write.mode(
        "overwrite").parquet(_path(root, "snapshot", batch_id))


def upsert(spark: SparkSession, root: str, batch_id: int, rows: DataFrame, keys: list[str], order_col: str | None = None,
           compact_every: int = 8) -> None:
    """Record one batch; once ``compact_every`` logs follow the newest snapshot,
    also write a snapshot (a replayed batch finds the same logs and so makes
    the same decision)."""
    if order_col is None:
        rows = rows.dropDuplicates(keys)
    else:
        rows = latest_per_key(rows, keys, order_col)
    append_batch(spark, root, batch_id, rows)
    if compact_every:
        snaps = [x for x in committed_snapshots(spark, root) if x < batch_id]
        since = [b for b in committed_batches(spark, root) if (not snaps or b > snaps[-1]) and b <= batch_id]
        if len(since) >= compact_every:
            compact(spark, root, batch_id, rows.schema, keys, order_col)


def merge_batches(spark: SparkSession, root: str, batches: list[tuple[int, DataFrame]], keys: list[str],
                  order_col: str | None = None, compact_every: int = 8) -> DataFrame:
    """Record batches one after another and return the current table, written as a final snapshot.

    Re-running a batch rewrites the same log folder and changes nothing.
    """
    schema = None
    last = None
    for batch_id, rows in batches:
        schema = rows.schema
        upsert(spark, root, batch_id, rows, keys, order_col, compact_every)
        last = batch_id
    if last is None:
        raise ValueError("no batches to merge")
    top = max(committed_batches(spark, root))
    if top not in committed_snapshots(spark, root):
        compact(spark, root, top, schema, keys, order_col)
    return read_current(spark, root, schema, keys, order_col)

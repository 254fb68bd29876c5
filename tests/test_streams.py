"""Streaming jobs stopped and restarted over files that arrive in batches."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabscope.operators.clean import latest_per_key
from tabscope.plans.tables import table
from tabscope.sources.feedback import feedback_tally
from tabscope.streaming.current_table import committed_batches, committed_snapshots, read_current
from tabscope.streaming.jobs import STATE_STORE, append_stream, daily_total_stream, read_daily_totals, table_stream, tally_stream, upsert_stream


def _write_parts(df, folder, name, cuts, order_col):
    """Stage ``df`` as one Parquet file per slice of ``order_col`` between ``cuts``."""
    bounds = [None, *cuts, None]
    paths = []
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col(order_col) >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col(order_col) < bounds[i + 1])
        path = os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(part.toArrow(), _staging(path))
        paths.append(path)
    return paths


def _staging(path):
    return os.path.join(os.path.dirname(os.path.dirname(path)), os.path.basename(path))


def _publish(path):
    os.rename(_staging(path), path)


def test_upsert_stream_survives_restart(spark, sf001):
    p = table(spark, sf001, "purchases")
    incoming = tempfile.mkdtemp(prefix="tabscope-in-")
    out = tempfile.mkdtemp(prefix="tabscope-out-")
    parts = _write_parts(p, incoming, "purchases", ["2023-01-01", "2023-07-01", "2024-01-01"], "ingested_at")
    for path in parts[:2]:
        _publish(path)
    stream = table_stream(spark, incoming, "purchases", max_files=1, schema=p.schema)
    upsert_stream(stream, f"{out}/current", f"{out}/ckpt", ["txn_id"], "ingested_at", compact_every=3).awaitTermination()
    first = committed_batches(spark, f"{out}/current")
    for path in parts[2:]:
        _publish(path)
    stream = table_stream(spark, incoming, "purchases", max_files=1, schema=p.schema)
    upsert_stream(stream, f"{out}/current", f"{out}/ckpt", ["txn_id"], "ingested_at", compact_every=3).awaitTermination()
    assert first == [0, 1] and committed_batches(spark, f"{out}/current") == [0, 1, 2, 3]
    assert committed_snapshots(spark, f"{out}/current") == [2]
    current = read_current(spark, f"{out}/current", p.schema, ["txn_id"], "ingested_at")
    want = latest_per_key(p, ["txn_id"], "ingested_at")
    assert current.count() == want.count()
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0


def test_tally_stream_matches_batch_tally(spark, sf001):
    log = table(spark, sf001, "feedback_log")
    incoming = tempfile.mkdtemp(prefix="tabscope-in-")
    out = tempfile.mkdtemp(prefix="tabscope-out-")
    cut = log.approxQuantile("ts", [0.5], 0.0)[0]
    parts = _write_parts(log, incoming, "feedback_log", [int(cut)], "ts")
    _publish(parts[0])
    tally_stream(table_stream(spark, incoming, "feedback_log", 1, log.schema), f"{out}/t", f"{out}/c").awaitTermination()
    _publish(parts[1])
    tally_stream(table_stream(spark, incoming, "feedback_log", 1, log.schema), f"{out}/t", f"{out}/c").awaitTermination()
    got = read_current(spark, f"{out}/t", "item_id string, up bigint, down bigint", ["item_id"])
    want, _ = feedback_tally(log)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_append_is_exactly_once_across_restarts(spark, sf001):
    log = table(spark, sf001, "feedback_log")
    out = tempfile.mkdtemp(prefix="tabscope-out-")
    votes = table_stream(spark, sf001, "feedback_log").select("ts", "kind", "text", "meta")
    append_stream(votes, f"{out}/log", f"{out}/ckpt").awaitTermination()
    votes = table_stream(spark, sf001, "feedback_log").select("ts", "kind", "text", "meta")
    append_stream(votes, f"{out}/log", f"{out}/ckpt").awaitTermination()
    written = spark.read.parquet(f"{out}/log")
    assert written.count() == log.count()
    assert written.where(F.col("meta").isNull()).count() == 0


def test_batch_merge_is_idempotent_per_batch(spark, sf001):
    from tabscope.plans.cleaning import yearly_batches
    from tabscope.streaming.current_table import merge_batches

    p = table(spark, sf001, "purchases")
    root = tempfile.mkdtemp(prefix="tabscope-cur-")
    batches = yearly_batches(p, "ingested_at")
    assert len(batches) > 1
    first = merge_batches(spark, root, batches, ["txn_id"], "ingested_at", compact_every=2)
    again = merge_batches(spark, root, batches[1:2], ["txn_id"], "ingested_at", compact_every=2)
    want = latest_per_key(p, ["txn_id"], "ingested_at")
    final = read_current(spark, root, p.schema, ["txn_id"], "ingested_at")
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    assert first.count() == want.count() and again.count() == want.count()


def test_streams_read_tables_of_part_files_and_no_neighbours(spark, sf001):
    from tabscope.plans.cleaning import current_purchases
    from tabscope.plans.streams import feedback_stream_tally, purchases_stream_upsert

    base = tempfile.mkdtemp(prefix="tabscope-in-")
    for name in ("purchases", "feedback_log"):
        rows = table(spark, sf001, name)
        rows.repartition(3).write.parquet(f"{base}/{name}.parquet")
        rows.limit(5).write.parquet(f"{base}/{name}_old.parquet")
    got, want = purchases_stream_upsert(spark, base), current_purchases(spark, base)
    assert got.count() == want.count() > 0 and got.exceptAll(want.select(got.columns)).count() == 0
    tally, _ = feedback_tally(table(spark, sf001, "feedback_log"))
    assert sorted(map(tuple, feedback_stream_tally(spark, base).select(tally.columns).collect())) == sorted(map(tuple, tally.collect()))


def test_daily_totals_follow_corrections_between_days(spark):
    incoming, out = tempfile.mkdtemp(prefix="tabscope-in-"), tempfile.mkdtemp(prefix="tabscope-out-")
    os.makedirs(f"{incoming}/sales.parquet")
    schema = "id long, sent int, at timestamp_ntz, amount double"
    day = lambda d: datetime.datetime(2024, 1, d, 12)
    batches = [
        [(1, 1, day(1), 10.0), (2, 1, day(1), 5.0), (3, 1, day(2), 7.0), (4, 1, None, 3.0), (5, 1, day(3), 1e17)],
        [(1, 2, day(2), 11.0), (2, 1, day(1), 5.0), (3, 1, day(2), 7.0), (5, 2, day(3), float("nan"))],  # 1 moves, 2 and 3 come again
        [(2, 0, day(4), 99.0), (4, 2, day(4), 4.0), (6, 1, day(4), None)],  # an older version of 2 comes late
        [(2, 3, None, 5.0), (1, 3, day(2), 12.0), (1, 4, day(2), 13.0)],  # the first day is left without rows
    ]
    want = [
        {1: (2, 15.0), 2: (1, 7.0), 3: (1, 1e17)},
        {1: (1, 5.0), 2: (2, 18.0), 3: (1, 0.0)},
        {1: (1, 5.0), 2: (2, 18.0), 3: (1, 0.0), 4: (2, 4.0)},
        {2: (2, 20.0), 3: (1, 0.0), 4: (2, 4.0)},
    ]
    for i, (rows, totals) in enumerate(zip(batches, want, strict=True)):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{incoming}/sales.parquet/part-{i}.parquet")
        daily_total_stream(table_stream(spark, incoming, "sales", max_files=1), out, "id", "sent", "at", "amount").awaitTermination()
        assert {r["day"].day: (r["rows"], r["total"]) for r in read_daily_totals(spark, out).collect()} == totals


def test_micro_batches_follow_bytes_not_files(spark):
    incoming, out = tempfile.mkdtemp(prefix="tabscope-in-"), tempfile.mkdtemp(prefix="tabscope-out-")
    os.makedirs(f"{incoming}/votes.parquet")
    for i in range(6):
        pq.write_table(spark.createDataFrame([(i % 4, i)], "id int, sent int").toArrow(), f"{incoming}/votes.parquet/part-{i}.parquet")
    for name, options, batches in (("all", {}, 1), ("each", {"max_bytes": 1}, 6)):
        upsert_stream(table_stream(spark, incoming, "votes", **options), f"{out}/{name}", f"{out}/{name}_progress", ["id"], "sent").awaitTermination()
        assert len(committed_batches(spark, f"{out}/{name}")) == batches
        current = read_current(spark, f"{out}/{name}", "id int, sent int", ["id"], "sent")
        assert sorted(map(tuple, current.collect())) == [(0, 4), (1, 5), (2, 2), (3, 3)]


def test_daily_totals_keep_versions_on_disk(spark):
    incoming, out = tempfile.mkdtemp(prefix="tabscope-in-"), tempfile.mkdtemp(prefix="tabscope-out-")
    os.makedirs(f"{incoming}/sales.parquet")
    rows = spark.createDataFrame([(1, 1, datetime.datetime(2024, 1, 1), 2.0)], "id long, sent int, at timestamp_ntz, amount double")
    pq.write_table(rows.toArrow(), f"{incoming}/sales.parquet/part-0.parquet")
    setting = spark.conf.get(STATE_STORE, None)
    query = daily_total_stream(table_stream(spark, incoming, "sales"), out, "id", "sent", "at", "amount")
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(STATE_STORE, None) == setting

"""Over-long records, uploaded databases, typed folders and the wide table of uploads."""

from __future__ import annotations

import sqlite3

import duckdb
import pytest
from pyspark.sql import functions as F

from tabscope.plans import ingest
from tabscope.plans.tables import table

from .conftest import tables


def _files(spark, files):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")


def _database(*statements):
    con = sqlite3.connect(":memory:")
    for s in statements:
        con.execute(s)
    con.commit()
    return con.serialize()


def test_long_records_and_cells_share_all_records(spark):
    base = tables("sf0.01")
    long = ingest.upload_quarantine(spark, base)
    assert long.where((F.col("record_fields") <= F.col("header_fields")) | (F.size("fields") != F.col("record_fields"))).count() == 0
    numbers = ingest.csv_scan(spark, base).select("path", "record_no").distinct().unionAll(long.select("path", "record_no"))
    per = numbers.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("record_no").alias("d"), F.max("record_no").alias("m"))
    assert long.count() > 0 and per.where((F.col("n") != F.col("d")) | (F.col("n") != F.col("m"))).count() == 0


def test_uploaded_tickets_equal_those_in_the_files(spark):
    base = tables("sf0.01")
    want = []
    names = ["ticket_no", "opened_at", "topic", "minutes", "solved", "rating"]
    for r in table(spark, base, "database_uploads").select("path", "content").collect():
        con = sqlite3.connect(":memory:")
        con.deserialize(bytes(r["content"]))
        if not con.execute("SELECT 1 FROM sqlite_master WHERE type = 'table' AND lower(name) = 'tickets'").fetchone():
            continue
        con.row_factory = sqlite3.Row
        for t in con.execute("SELECT * FROM tickets"):
            d = dict(t)
            want.append((r["path"], *[None if n in ("minutes", "rating", "solved", "ticket_no") and isinstance(d.get(n), str) else d.get(n) for n in names]))
    got = [tuple(r) for r in ingest.database_upload_scan(spark, base).select("path", *names).collect()]
    assert len(got) > 0 and sorted(got, key=repr) == sorted(want, key=repr)


@pytest.fixture()
def folder(tmp_path):
    files = {"in/a.csv": "n,share,ok,name,none\n 1,0.5,TRUE,x,\n-2,3,false,NA,\n", "in/sub/b.csv": "n,share,ok,name,none\n+3,1e1,True,7,null\n1,2,3,4,5,6\n",
             "in/c.csv": "n\n9223372036854775808\n1\n", "in/d.csv": "", "in/e.csv": "only header\n", "other/f.csv": "n\nx\n"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    return tmp_path

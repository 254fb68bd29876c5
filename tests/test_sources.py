"""Readers for uploaded files and database files, on files made up for the test."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import sqlite3
import tempfile
import zipfile

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabscope.sources import databases, feedback


def _uploads(spark, files):
    rows = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary")


# Made-up CSV text: a byte order mark, CRLF line ends, a quoted field with a
# comma, a line break and doubled quotes, missing-value tokens, a short record,
# an over-long record and a final empty line.
UTF8_CSV = (
    "\ufeffname,amount,note\r\n"
    "Ann,\"1,204\",\"said \"\"hi\"\"\r\nthen left\"\r\n"
    "Bob,NA,-nan\r\n"
    "Cy,5\r\n"
    "Dee,1,2,3\r\n"
    "Eve,,null\r\n"
    "\r\n"
).encode("utf-8")

# Made-up Latin-1 bytes that are not valid UTF-8.
LATIN1_CSV = "city,score\nZürich,1\nFaçade,2\n".encode("latin-1")


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    """A minimal made-up workbook with two sheets; only the first holds data."""
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="Other" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_large_database_files_are_read_in_ranges(spark, tmp_path):
    """Every row once, whatever the gaps between row numbers; tables without usable row numbers in one piece."""
    texts = {"plain": "CREATE TABLE t (n BIGINT)", "hidden": "CREATE TABLE t (n BIGINT, rowid BIGINT)", "keyed": "CREATE TABLE t (n BIGINT PRIMARY KEY) WITHOUT ROWID", "all": "CREATE TABLE t (n BIGINT, rowid TEXT, _rowid_ TEXT, oid TEXT)"}
    for kind, connect, scan in (("sqlite", sqlite3.connect, databases.sqlite_scan), ("duckdb", duckdb.connect, databases.duckdb_scan)):
        for name, create in texts.items():
            if kind == "duckdb" and name == "keyed":
                create = "CREATE TABLE base (n BIGINT); CREATE VIEW t AS SELECT * FROM base"
            path = str(tmp_path / f"{name}.{kind}")
            con = connect(path)
            for sql in create.split(";"):
                con.execute(sql)
            con.execute(f"INSERT INTO {'base' if 'VIEW' in create else 't'} (n) WITH RECURSIVE c(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM c WHERE n < 5000) SELECT n FROM c")
            if "VIEW" not in create:
                con.execute("DELETE FROM t WHERE n BETWEEN 100 AND 3000")
            con.commit()
            con.close()
            df = scan(spark, [path], table="t", split_bytes=4096)
            left = [*range(1, 100), *range(3001, 5001)] if "VIEW" not in create else [*range(1, 5001)]
            assert sorted(r["n"] for r in df.collect()) == left
            several = name == "plain" or (kind == "sqlite" and name == "hidden")
            assert (df.rdd.getNumPartitions() > 3) == several, (kind, name)


def test_sqlite_and_duckdb_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="tabscope-db-")
    rows = [(1, dt.datetime(2024, 1, 2, 3, 4, 5, 6), "a", 1.5), (1, dt.datetime(2024, 1, 2, 3, 4, 5, 6), "a", 1.5),
            (2, None, None, None)]
    lite = os.path.join(folder, "a.sqlite")
    con = sqlite3.connect(lite)
    con.execute('CREATE TABLE "my table" (id BIGINT, at TIMESTAMP, name TEXT, v DOUBLE)')
    con.executemany('INSERT INTO "my table" VALUES (?, ?, ?, ?)',
                    [(i, t.isoformat(sep=" ", timespec="microseconds") if t else None, n, v) for i, t, n, v in rows])
    con.commit()
    con.close()
    got = databases.sqlite_scan(spark, [lite])
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["bigint", "timestamp_ntz", "string", "double", "string"]
    assert sorted((r["id"], r["at"], r["name"], r["v"]) for r in got.collect()) == sorted(rows, key=lambda r: r[0])
    assert databases.sqlite_scan(spark, [lite], limit=1).count() == 1
    duck = os.path.join(folder, "b.duckdb")
    empty = os.path.join(folder, "c.duckdb")
    c = duckdb.connect(duck)
    c.execute("CREATE TABLE t (id BIGINT, v DOUBLE)")
    c.execute("INSERT INTO t VALUES (1, 'NaN'::DOUBLE), (1, 'NaN'::DOUBLE), (2, NULL)")
    c.close()
    duckdb.connect(empty).close()
    d = databases.duckdb_scan(spark, [duck, empty])
    vals = sorted((r["id"], r["v"]) for r in d.collect())
    assert len(vals) == 3 and vals[2] == (2, None)
    assert all(v != v for _, v in vals[:2])


def test_database_columns_match_by_name(spark):
    import pytest

    folder = tempfile.mkdtemp(prefix="tabscope-db-")
    tables = {"a": "a TEXT, b TEXT, n BIGINT", "b": "N BIGINT, b TEXT, a TEXT", "c": "b TEXT, a TEXT", "d": "a TEXT, other TEXT"}
    values = {"a": ("x", "y", 1), "b": (2, "y", "x"), "c": ("y", "x"), "d": ("x", "z")}
    for kind, connect, scan in (("sqlite", sqlite3.connect, databases.sqlite_scan), ("duckdb", duckdb.connect, databases.duckdb_scan)):
        paths = []
        for name, columns in tables.items():
            paths.append(os.path.join(folder, f"{name}.{kind}"))
            con = connect(paths[-1])
            con.execute(f"CREATE TABLE t ({columns})")
            con.execute(f"INSERT INTO t VALUES ({', '.join('?' * len(values[name]))})", values[name])
            con.commit()
            con.close()
        got = scan(spark, paths[:3]).orderBy("source_file").collect()
        assert [(r["a"], r["b"], r["n"]) for r in got] == [("x", "y", 1), ("x", "y", 2), ("x", "y", None)]
        with pytest.raises(Exception, match="other"):
            scan(spark, paths).collect()


def test_feedback_tally_rejects_unknown_kinds(spark):
    rows = [(1, "up", "aa", "t"), (2, "up", "aa", "t"), (3, "down", "aa", "t"), (4, "Up", "aa", "t"), (5, "down", None, "t")]
    log = spark.createDataFrame(rows, "ts long, kind string, item_id string, text string")
    tally, rejected = feedback.feedback_tally(log)
    assert [tuple(r) for r in tally.collect()] == [("aa", 2, 1)]
    assert rejected.count() == 2


def test_item_id_is_md5_prefix(spark):
    import hashlib
    text = 'finding, "quoted" ✓'
    got = spark.createDataFrame([(text,)], "text string").select(feedback.item_id(F.col("text"))).first()[0]
    assert got == hashlib.md5(text.encode("utf-8")).hexdigest()[:12]


def test_sql_select_runs_only_one_select(spark):
    import pytest

    from tabscope.operators.rows import sql_select
    df = spark.range(500).withColumnRenamed("id", "v")
    assert sql_select(df, "SELECT v FROM df").count() == 200
    assert sql_select(df, "SELECT v FROM df LIMIT 300").count() == 300
    assert sql_select(df, "-- a comment\nWITH t AS (SELECT v FROM df) SELECT count(*) AS n FROM t").first()["n"] == 500
    assert sql_select(df, "SELECT 'a;b' AS s FROM df LIMIT 1").first()["s"] == "a;b"
    for bad in ("DROP TABLE df", "SELECT 1; SELECT 2", "INSERT INTO df SELECT 1", "SELECT 1) UNION (SELECT 2"):
        with pytest.raises(Exception):
            sql_select(df, bad).collect()


def test_sqlite_query_keeps_types(spark):
    folder = tempfile.mkdtemp(prefix="tabscope-db-")
    lite = os.path.join(folder, "q.sqlite")
    con = sqlite3.connect(lite)
    con.execute('CREATE TABLE t (id BIGINT, at TIMESTAMP, v DOUBLE)')
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", [(1, "2024-01-02 03:04:05.000006", 1.5), (2, None, 2.5)])
    con.commit()
    con.close()
    got = databases.sqlite_scan(spark, [lite], query="SELECT id, at, v * 2 AS doubled FROM t WHERE id = 1")
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["bigint", "timestamp_ntz", "double", "string"]
    r = got.first()
    assert (r["id"], r["at"], r["doubled"]) == (1, dt.datetime(2024, 1, 2, 3, 4, 5, 6), 3.0)


def test_sqlite_columns_keep_values_that_differ_from_their_type(spark, tmp_path):
    path = str(tmp_path / "odd.sqlite")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE t (at TIMESTAMP, v DOUBLE)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [("9999-12-31 00:00:00.000001", 1), (None, None), ("2024-02-29", 2**53 + 1)])
    con.commit()
    con.close()
    got = databases.sqlite_scan(spark, [path]).selectExpr("cast(at AS string)", "v").collect()
    assert [tuple(r) for r in got] == [("9999-12-31 00:00:00.000001", 1.0), (None, None), ("2024-02-29 00:00:00", float(2**53 + 1))]


def test_duckdb_rows_are_not_held_whole(tmp_path):
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    path = str(tmp_path / "long.duckdb")
    with duckdb.connect(path) as con:
        con.execute("CREATE TABLE t AS SELECT range // 100000 AS a, range // 100000 AS b FROM range(20000000)")
    reader = databases.DuckReader({"paths": json.dumps([path])}, StructType().add("a", "long").add("b", "long").add("source_file", "string"))
    before, rows, most = resident(), 0, 0
    for part in reader.partitions():
        for batch in reader.read(part):
            rows, most = rows + batch.num_rows, max(most, resident())
    assert rows == 20_000_000
    assert most - before < 150 << 20  # all rows take 320 MB

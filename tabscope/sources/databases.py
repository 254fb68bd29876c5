"""SQLite and DuckDB database files as Spark tables.

Both readers are Python data sources. Each database file is an input partition
of its own, and a large one is cut into ranges of row numbers, so that many
tasks read it side by side, with no row cap unless one is asked for. Each file is opened read-only on the
executor; files must sit on storage every executor can open. Table names are
quoted as identifiers, never pasted into SQL as text.
"""

from __future__ import annotations

import json
import os
import sys
from contextlib import closing

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def quote_ident(name: str) -> str:
    """A SQL identifier in double quotes, inner quotes doubled."""
    return '"' + name.replace('"', '""') + '"'


def column_places(found: list[str], wanted: list[str], path: str) -> list[int | None]:
    """Where each wanted column stands in a file's rows: matched by name, case aside; None if the file lacks it.

    The first file with a table sets the columns. A later file with a column of
    another name is an error, since leaving it out would lose data.
    """
    if found == wanted:
        return list(range(len(found)))
    at = {name.lower(): i for i, name in enumerate(found)}
    unknown = sorted(at.keys() - {name.lower() for name in wanted})
    if unknown:
        raise ValueError(f"{path} has columns that the first file lacks: {', '.join(unknown)}")
    return [at.get(name.lower()) for name in wanted]


#: Bytes of a database file that one task reads.
SPLIT_BYTES = 128 << 20


def row_ranges(path: str, split_bytes: int, ends) -> list[InputPartition]:
    """Input partitions (path, first row number, end) that together hold every row once.

    ``ends`` gives the table's first and last row numbers and is asked only for
    files over ``split_bytes``. Without them, the file is one partition.
    """
    parts = -(-os.path.getsize(path) // split_bytes)
    found = ends(path) if parts > 1 else None
    if found is None or None in found:
        return [InputPartition((path, None, None))]
    first, end = found[0], found[1] + 1
    cuts = sorted({first + (end - first) * k // parts for k in range(parts + 1)})
    return [InputPartition((path, a, b)) for a, b in zip(cuts, cuts[1:])]


def _in_range(sql: str, row_number: str | None, low: int | None, high: int | None) -> str:
    return sql if low is None else f"{sql} WHERE {row_number} >= {int(low)} AND {row_number} < {int(high)}"


# ---------------------------------------------------------------- SQLite

def _sqlite_type(declared: str) -> str:
    d = (declared or "").upper()
    if "TIMESTAMP" in d or "DATETIME" in d:
        return "timestamp_ntz"
    if d == "DATE":
        return "date"
    if "INT" in d:
        return "bigint"
    if any(k in d for k in ("REAL", "DOUB", "FLOA", "NUMERIC", "DECIMAL")):
        return "double"
    if "BLOB" in d:
        return "binary"
    return "string"


def _sqlite_open(path: str):
    import sqlite3
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _sqlite_first_table(con) -> str | None:
    row = con.execute("SELECT name FROM sqlite_master WHERE type = 'table' ORDER BY name LIMIT 1").fetchone()
    return row[0] if row else None


def _sqlite_sql(con, table: str | None, query: str | None, limit: int | None) -> str | None:
    if query:
        sql = query
    else:
        name = table or _sqlite_first_table(con)
        if name is None:
            return None
        sql = f"SELECT * FROM {quote_ident(name)}"
    if limit is not None:
        sql = f"SELECT * FROM ({sql}) LIMIT {int(limit)}"
    return sql


def _sqlite_row_number(con, table: str) -> str | None:
    """The name under which a table's row numbers can be read; None for views, tables without them, and where columns hide all names."""
    columns = {r[1].lower() for r in con.execute(f"PRAGMA table_info({quote_ident(table)})")}
    kind = con.execute("SELECT type, wr FROM sqlite_master JOIN (SELECT name AS n, wr FROM pragma_table_list) ON n = name WHERE lower(name) = lower(?) AND type IN ('table', 'view')", [table]).fetchone()
    if kind != ("table", 0):
        return None
    return next((n for n in ("rowid", "_rowid_", "oid") if n not in columns), None)


def _sqlite_column(values: tuple, kind: str):
    """Values of one column as an Arrow array of the Spark type ``kind``.

    Arrow converts a whole column at once. SQLite lets any value stand in any
    column, so what Arrow refuses is converted value by value.
    """
    import pandas as pd
    import pyarrow as pa

    target = {"bigint": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "timestamp_ntz": pa.timestamp("us"), "date": pa.date32()}.get(kind, pa.string())
    try:
        return pa.array(values, pa.string()).cast(target) if kind == "timestamp_ntz" else pa.array(values, target)
    except (pa.ArrowException, TypeError, OverflowError):
        if kind == "double":
            return pa.array([None if v is None else float(v) for v in values], target)
        if kind not in ("timestamp_ntz", "date"):
            raise
    parsed = pd.to_datetime(pd.Series(values, dtype=object), format="ISO8601")
    return pa.array(parsed.dt.date if kind == "date" else parsed, type=target, from_pandas=True)


class SqliteReader(DataSourceReader):
    def __init__(self, options, schema):
        self.paths = json.loads(options["paths"])
        self.table = options.get("table")
        self.query = options.get("query")
        self.limit = int(options["limit"]) if options.get("limit") else None
        self.split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self.schema = schema

    def _ends(self, path):
        with closing(_sqlite_open(path)) as con:
            name = self.table or _sqlite_first_table(con)
            number = _sqlite_row_number(con, name) if name else None
            return con.execute(f"SELECT (SELECT min({number}) FROM {quote_ident(name)}), (SELECT max({number}) FROM {quote_ident(name)})").fetchone() if number else None

    def partitions(self):
        if self.query or self.limit is not None:
            return [InputPartition((p, None, None)) for p in self.paths]
        return [part for p in self.paths for part in row_ranges(p, self.split_bytes, self._ends)]

    def read(self, partition):
        import pyarrow as pa

        path, low, high = partition.value
        con = _sqlite_open(path)
        try:
            sql = _sqlite_sql(con, self.table, self.query, self.limit)
            if sql is None:
                return
            if low is not None:
                sql = _in_range(sql, _sqlite_row_number(con, self.table or _sqlite_first_table(con)), low, high)
            fields = self.schema.fields[:-1]
            names = [f.name for f in self.schema.fields]
            cur = con.execute(sql)
            places = column_places([d[0] for d in cur.description], names[:-1], path)
            while True:
                chunk = cur.fetchmany(8192)
                if not chunk:
                    break
                found = list(zip(*chunk))
                cols = [_sqlite_column((None,) * len(chunk) if j is None else found[j], f.dataType.simpleString()) for j, f in zip(places, fields)]
                cols.append(pa.array([path] * len(chunk), pa.string()))
                yield pa.RecordBatch.from_arrays(cols, names=names)
        finally:
            con.close()


class SqliteSource(DataSource):
    """Options: paths (JSON list), optional table, query, limit and split_bytes."""

    @classmethod
    def name(cls):
        return "tabscope_sqlite"

    def schema(self):
        for path in json.loads(self.options["paths"]):
            con = _sqlite_open(path)
            try:
                sql = _sqlite_sql(con, self.options.get("table"), self.options.get("query"), 0)
                if sql is None:
                    continue
                cur = con.execute(sql)
                names = [d[0] for d in cur.description]
                declared = {}
                tables = [self.options.get("table") or _sqlite_first_table(con)]
                if self.options.get("query"):
                    tables = [r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type = 'table' ORDER BY name")]
                for name in tables:
                    for _, cname, ctype, *_ in con.execute(f"PRAGMA table_info({quote_ident(name)})"):
                        declared.setdefault(cname, ctype)
                if self.options.get("query"):
                    first = con.execute(f"SELECT * FROM ({self.options['query']}) LIMIT 1").fetchone() or [None] * len(names)
                    for n, v in zip(names, first):
                        if n not in declared:
                            declared[n] = "INTEGER" if isinstance(v, int) else "REAL" if isinstance(v, float) else "BLOB" if isinstance(v, bytes) else "TEXT"
                cols = [f"`{n}` {_sqlite_type(declared.get(n, ''))}" for n in names]
                return ", ".join(cols + ["source_file string"])
            finally:
                con.close()
        return "source_file string"

    def reader(self, schema):
        return SqliteReader(self.options, schema)


def sqlite_scan(spark: SparkSession, paths: list[str], table: str | None = None, query: str | None = None,
                limit: int | None = None, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Rows of every SQLite file: a query, else the named table, else the first table by name.

    A table in a file over ``split_bytes`` is read by several tasks; a query, or a table under a limit, by one for each file.
    """
    spark.dataSource.register(SqliteSource)
    r = spark.read.format("tabscope_sqlite").option("paths", json.dumps(list(paths))).option("split_bytes", str(split_bytes))
    if table:
        r = r.option("table", table)
    if query:
        r = r.option("query", query)
    if limit is not None:
        r = r.option("limit", str(limit))
    return r.load()


# ---------------------------------------------------------------- DuckDB

def _duck_open(path: str):
    import duckdb
    return duckdb.connect(path, read_only=True)


def _duck_first_table(con) -> str | None:
    rows = con.execute(
        "SELECT table_name FROM information_schema.tables WHERE table_type = 'BASE TABLE' ORDER BY table_name LIMIT 1").fetchall()
    return rows[0][0] if rows else None


def _duck_sql(con, table, query, limit):
    if query:
        sql = query
    else:
        name = table or _duck_first_table(con)
        if name is None:
            return None
        sql = f"SELECT * FROM {quote_ident(name)}"
    if limit is not None:
        sql = f"SELECT * FROM ({sql}) LIMIT {int(limit)}"
    return sql


def _arrow_to_spark(t) -> str:
    import pyarrow as pa
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz else "timestamp_ntz"
    if pa.types.is_date(t):
        return "date"
    if pa.types.is_integer(t):
        return "bigint"
    if pa.types.is_floating(t) or pa.types.is_decimal(t):
        return "double"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    return "string"


def _duck_row_numbers(con, table: str) -> bool:
    """Whether ``rowid`` gives a table's row numbers: not for views, nor where a column has that name."""
    stored = con.execute("SELECT count(*) FROM duckdb_tables() WHERE lower(table_name) = lower(?)", [table]).fetchone()[0]
    hidden = con.execute("SELECT count(*) FROM duckdb_columns() WHERE lower(table_name) = lower(?) AND lower(column_name) = 'rowid'", [table]).fetchone()[0]
    return stored == 1 and hidden == 0


class DuckReader(DataSourceReader):
    def __init__(self, options, schema):
        self.paths = json.loads(options["paths"])
        self.table = options.get("table")
        self.query = options.get("query")
        self.limit = int(options["limit"]) if options.get("limit") else None
        self.split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self.schema = schema

    def _ends(self, path):
        with closing(_duck_open(path)) as con:
            name = self.table or _duck_first_table(con)
            if name is None or not _duck_row_numbers(con, name):
                return None
            return con.execute(f"SELECT min(rowid), max(rowid) FROM {quote_ident(name)}").fetchone()

    def partitions(self):
        if self.query or self.limit is not None:
            return [InputPartition((p, None, None)) for p in self.paths]
        return [part for p in self.paths for part in row_ranges(p, self.split_bytes, self._ends)]

    def read(self, partition):
        import pyarrow as pa

        path, low, high = partition.value
        con = _duck_open(path)
        try:
            sql = _duck_sql(con, self.table, self.query, self.limit)
            if sql is None:
                return
            con.sql("SET threads = 1")  # the task has one core, and each thread holds rows of its own
            # a relation gives its rows as they are read; the result of execute() is held whole
            reader = con.sql(_in_range(sql, "rowid", low, high)).to_arrow_reader(8192)
            names = [f.name for f in self.schema.fields]
            places = column_places(reader.schema.names, names[:-1], path)
            for batch in reader:
                cols = []
                for i, f in zip(places, self.schema.fields[:-1]):
                    arr = pa.nulls(batch.num_rows) if i is None else batch.column(i)
                    t = f.dataType.simpleString()
                    if t == "bigint":
                        arr = arr.cast(pa.int64())
                    elif t == "double":
                        arr = arr.cast(pa.float64())
                    elif t == "timestamp_ntz":
                        arr = arr.cast(pa.timestamp("us"))
                    elif t == "string":
                        arr = arr.cast(pa.string())
                    elif i is None:
                        arr = arr.cast({"date": pa.date32(), "boolean": pa.bool_(), "binary": pa.binary(), "timestamp": pa.timestamp("us", "UTC")}[t])
                    cols.append(arr)
                cols.append(pa.array([path] * batch.num_rows, pa.string()))
                yield pa.RecordBatch.from_arrays(cols, names=names)
        finally:
            con.close()


class DuckSource(DataSource):
    """Options: paths (JSON list), optional table, query, limit and split_bytes."""

    @classmethod
    def name(cls):
        return "tabscope_duckdb"

    def schema(self):
        for path in json.loads(self.options["paths"]):
            con = _duck_open(path)
            try:
                sql = _duck_sql(con, self.options.get("table"), self.options.get("query"), 0)
                if sql is None:
                    continue
                sch = con.sql(sql).to_arrow_table().schema
                return ", ".join([f"`{f.name}` {_arrow_to_spark(f.type)}" for f in sch] + ["source_file string"])
            finally:
                con.close()
        return "source_file string"

    def reader(self, schema):
        return DuckReader(self.options, schema)


def duckdb_scan(spark: SparkSession, paths: list[str], table: str | None = None, query: str | None = None,
                limit: int | None = None, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Rows of every DuckDB file, opened read-only; files without tables add no rows.

    A table in a file over ``split_bytes`` is read by several tasks; a query, or a table under a limit, by one for each file.
    """
    spark.dataSource.register(DuckSource)
    r = spark.read.format("tabscope_duckdb").option("paths", json.dumps(list(paths))).option("split_bytes", str(split_bytes))
    if table:
        r = r.option("table", table)
    if query:
        r = r.option("query", query)
    if limit is not None:
        r = r.option("limit", str(limit))
    return r.load()

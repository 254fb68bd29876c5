"""Row-level views: ordered previews, reproducible samples and caller-supplied SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.columns import col


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first n rows in ``order_by`` order with a 1-based row_no (a top-n, not a full sort)."""
    w = Window.orderBy(*[col(c) for c in order_by])
    return df.select(F.row_number().over(w).cast("int").alias("row_no"), "*").where(F.col("row_no") <= n)


SAMPLE_RANGE_BITS = 20  # about a million hash ranges, each counted in one row


def sample_rows(df: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for any partitioning.

    Rows are ranked by a seeded hash of all their columns (ties by the columns
    themselves) and the n smallest kept. A count of rows per hash range first
    finds the range where the n-th row lies, so only about n rows take part in
    the final ranking. Repeated rows hash alike, so which copy is taken does
    not change the result.
    """
    rows = df.withColumn("__h", F.xxhash64(F.lit(seed), *[col(c) for c in df.columns]))
    part = F.shiftright("__h", 64 - SAMPLE_RANGE_BITS)
    upto = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select("part", upto.alias("upto")).where(
        F.col("upto") >= n).agg(F.min("part").alias("part")).select("part").scalar()
    near = rows.where(part <= F.coalesce(last, F.lit(1 << SAMPLE_RANGE_BITS)))
    return near.orderBy("__h", *[col(c) for c in df.columns]).limit(n).drop("__h")


_LEADING = re.compile(r"^\s*(--[^\n]*\n\s*|/\*.*?\*/\s*)*", re.S)
_LIMIT = re.compile(r"\blimit\s+(\d+|all)\s*(offset\s+\d+\s*)?$", re.I)
_COMMENT_OR_LITERAL = re.compile(r"(--[^\n]*|/\*.*?\*/)|'(?:[^'\\]|\\.|'')*'|\"(?:[^\"\\]|\\.|\"\")*\"|`(?:[^`]|``)*`", re.S)


def sql_select(df: DataFrame, statement: str, name: str = "df", limit: int = 200) -> DataFrame:
    """Run one trusted SELECT over ``df`` registered as ``name``.

    The statement is wrapped as a subquery, so DDL, DML or a second statement
    fail to parse and nothing runs. Without a trailing LIMIT of its own, at
    most ``limit`` rows come back. For trusted SQL only: a query can still
    call functions such as reflect.
    """
    body = statement.strip().rstrip(";").strip()
    head = _LEADING.sub("", body).lower()
    if not (head.startswith("select") or head.startswith("with")):
        raise ValueError("only a single SELECT statement is accepted")
    plain = _without_text(body)
    if ";" in plain:
        raise ValueError("only a single SELECT statement is accepted")
    df.createOrReplaceTempView(name)
    out = df.sparkSession.sql(f"SELECT * FROM ({body}\n) AS q")
    if not _LIMIT.search(plain.rstrip()):
        out = out.limit(limit)
    return out


def _without_text(sql: str) -> str:
    """The statement with comments as spaces and literals as empty ones, found in one pass, so that neither hides in the other."""
    return _COMMENT_OR_LITERAL.sub(lambda m: " " if m[1] else "''", sql)

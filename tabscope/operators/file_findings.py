"""Findings about many small tables of different shape at once: every statistic is keyed by file and column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.clean import PLAIN_NUMBER, strip_ws
from tabscope.functions.columns import KPI_WORDS
from tabscope.functions.stats import half_even, safe_corr
from tabscope.operators.comoments import comoments
from tabscope.operators.findings import MESSAGES
from tabscope.session import shared_dir

_ORDER = ("kpi", "missing", "duplicates", "outliers", "correlation", "size")


def _number(value: Column) -> Column:
    text = strip_ws(value)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def file_columns(rows: DataFrame) -> DataFrame:
    """(path, pos, name, numeric, rows, n, total, average, min, max, q1, median, q3) of every column of every file.

    A column is numeric if all its values are plain numbers, white space aside.
    Quartiles are exact; their memory is bounded by one column of one file.
    """
    cells = rows.select("path", F.posexplode("header").alias("pos", "name"), "fields").withColumn("value", F.get("fields", F.col("pos")))
    number = _number(F.col("value"))
    per = cells.groupBy("path", "pos", "name").agg(
        F.count("*").alias("rows"), F.count("value").alias("n"), F.count(number).alias("numbers"), F.sum(number).alias("total"), F.avg(number).alias("average"),
        F.min(number).alias("min"), F.max(number).alias("max"), F.percentile(number, F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("q"))
    return per.select("path", "pos", "name", (F.col("n") == F.col("numbers")).alias("numeric"), "rows", "n", "total", "average", "min", "max", *[F.get("q", i).alias(q) for i, q in enumerate(("q1", "median", "q3"))])


def _finding(rows: DataFrame, kind: str, order: list[Column], subject: Column, value: Column, *said: Column) -> DataFrame:
    place = F.struct(*[c.cast("double").alias(f"by{i}") for i, c in enumerate([*order, *[F.lit(0)] * (3 - len(order))])])
    return rows.select("path", F.lit(_ORDER.index(kind)).alias("section"), place.alias("place"), F.lit(kind).alias("kind"), subject.cast("string").alias("subject"), value.cast("double").alias("value"), F.format_string(MESSAGES[kind], *said).alias("message"))


def file_insights(rows: DataFrame, top_k: int = 15, strong_r: float = 0.7, missing_pct: float = 20.0, large_rows: int = 200_000) -> DataFrame:
    """(path, rank, kind, subject, value, message): ranked findings about each file's own table.

    ``rows``: path, header, record_no and fields of all files, as uploads are
    read; record 0 is the header. The kinds, their order and thresholds are
    those of ``insights``; equal findings of one kind follow the header's order.
    A file without records or findings gives no rows.
    """
    shared_dir(rows.sparkSession)
    rows = rows.where("record_no > 0").select("path", "header", "fields")
    columns = file_columns(rows).checkpoint()
    numeric = columns.where("numeric and n > 0")
    money = F.lit(False)
    for word in KPI_WORDS:
        money = money | F.contains(F.lower("name"), F.lit(word))
    parts = [_finding(numeric.where(money), "kpi", [F.col("pos")], F.col("name"), F.col("total"), "name", "total", "average", "min", "max")]

    share = half_even(100.0 * (F.col("rows") - F.col("n")) / F.col("rows"), 2)
    gaps = columns.withColumn("share", share).where(F.col("share") >= missing_pct)
    parts.append(_finding(gaps, "missing", [F.col("n") - F.col("rows"), F.col("pos")], F.col("name"), F.col("share"), "name", "share"))

    copies = rows.groupBy("path", "fields").agg(F.count("*").alias("n")).groupBy("path").agg(F.sum(F.col("n") - 1).alias("n")).where("n > 0")
    parts.append(_finding(copies, "duplicates", [], F.lit(None), F.col("n"), "n"))

    by_file = numeric.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("pos", "name", "q1", "median", "q3"))).alias("columns"))
    values = rows.join(by_file, "path").select("path", "columns", F.transform("columns", lambda c: _number(F.get("fields", c["pos"]))).alias("values"))

    reach = 1.5 * (F.col("c.q3") - F.col("c.q1"))
    beyond = values.select("path", F.explode(F.arrays_zip(F.col("columns").alias("c"), F.col("values").alias("v"))).alias("x")).select("path", "x.c", "x.v")
    beyond = beyond.where((F.col("c.q3") > F.col("c.q1")) & ((F.col("v") < F.col("c.q1") - reach) | (F.col("v") > F.col("c.q3") + reach)))
    beyond = beyond.groupBy("path", "c.pos", "c.name").agg(F.count("*").alias("n"))
    parts.append(_finding(beyond, "outliers", [-F.col("n"), F.col("pos")], F.col("name"), F.col("n"), "name", "n"))

    centred = values.select(F.col("path").alias("key"), F.zip_with("values", "columns", lambda v, c: v - c["median"]).alias("values")).where(F.size("values") > 1)
    pairs = comoments(centred).where("a < b and n >= 2").withColumnRenamed("key", "path").withColumn("r", safe_corr(F.col("sxy"), F.col("sxx"), F.col("syy")))
    strong = pairs.where(F.abs("r") >= strong_r).join(by_file, "path")
    name = lambda place: F.get("columns", F.col(place))["name"]
    strong = strong.select("path", "r", "a", "b", name("a").alias("name_a"), name("b").alias("name_b"))
    strongest = F.row_number().over(Window.partitionBy("path").orderBy(F.abs("r").desc(), "a", "b"))
    strong = strong.withColumn("place", strongest).where("place <= 5")
    parts.append(_finding(strong, "correlation", [F.col("place")], F.concat_ws(" ~ ", "name_a", "name_b"), F.col("r"), "name_a", "name_b", "r"))

    large = columns.where(F.col("rows") > large_rows).select("path", "rows").distinct()
    parts.append(_finding(large, "size", [], F.lit(None), F.col("rows"), "rows"))

    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("path").orderBy("section", "place")))
    return ranked.where(F.col("rank") <= top_k).select("path", "rank", "kind", "subject", "value", "message")

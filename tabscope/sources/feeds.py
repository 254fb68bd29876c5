"""Recurring uploads of one feed put together, without the records that an earlier upload delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _values_of(columns: Column) -> Column:
    """Digest of a record's values in ``columns``; null differs from every text."""
    return F.sha2(F.to_json(F.transform(columns, lambda c: F.element_at("values", c))), 256)


def mark_resent(rows: DataFrame, files: DataFrame, feed: str = "feed_id", time: str = "modified_at") -> DataFrame:
    """(feed, path, record_no, values, resent): every record with its values by column name.

    ``rows``: headers and records of all files, as ``table_rows`` gives them.
    ``files``: path, feed and time. A record is resent if an earlier upload of
    its feed holds one with the same value in every column that both files have.
    Records that repeat only within one upload aren't resent.

    A feed has few different headers, so records are compared by pairs of
    headers: each pair fixes the columns to compare, and of equal earlier
    records only the first upload is kept.
    """
    in_turn = Window.partitionBy("feed").orderBy("time", "path")
    turns = files.select("path", F.col(feed).alias("feed"), F.col(time).alias("time")).select("feed", "path", F.row_number().over(in_turn).alias("turn"))
    names = F.coalesce("names", "header")
    records = rows.where("record_no > 0").join(turns, "path").select(
        "feed", "path", "turn", "record_no", F.map_from_arrays(names, "fields").alias("values"), F.array_sort(names).alias("columns"))
    records = records.withColumn("layout", F.sha2(F.to_json("columns"), 256))

    layouts = records.groupBy("feed", "layout").agg(F.any_value("columns").alias("columns"), F.min("turn").alias("first"), F.max("turn").alias("last"))
    earlier, later = (layouts.select("feed", F.col("layout").alias(side), F.col("columns").alias(f"{side}_columns"), when) for side, when in (("earlier", "first"), ("later", "last")))
    pairs = earlier.join(later, "feed").where("first < last").select("feed", "earlier", "later", F.array_intersect("earlier_columns", "later_columns").alias("shared")).where(F.size("shared") > 0)

    same = ["feed", "earlier", "later", "digest"]
    sent = records.withColumnRenamed("layout", "earlier").join(pairs, ["feed", "earlier"]).withColumn("digest", _values_of(F.col("shared"))).groupBy(same).agg(F.min("turn").alias("sent"))
    asked = records.withColumnRenamed("layout", "later").join(pairs, ["feed", "later"]).select("path", "record_no", "turn", "feed", "earlier", "later", _values_of(F.col("shared")).alias("digest"))
    resent = asked.join(sent, same).where("sent < turn").select("path", "record_no").distinct().withColumn("resent", F.lit(True))
    return records.join(resent, ["path", "record_no"], "left").select(
        F.col("feed").alias(feed), "path", "record_no", "values", F.coalesce("resent", F.lit(False)).alias("resent"))

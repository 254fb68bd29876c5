"""The append-only feedback log of votes on findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOTE_KINDS = ("up", "down")


def item_id(text: F.Column) -> F.Column:
    """First 12 lower-case hex digits of the MD5 of the text's UTF-8 bytes."""
    return F.substring(F.md5(F.encode(text, "UTF-8")), 1, 12)


def as_log_rows(votes: DataFrame) -> DataFrame:
    """Incoming votes (ts, kind, text, meta) as log rows with their item id; null meta is ''."""
    return votes.select(F.col("ts").cast("bigint").alias("ts"), "kind", item_id(F.col("text")).alias("item_id"), "text",
                        F.coalesce(F.col("meta"), F.lit("")).alias("meta"))


def valid_votes(log: DataFrame) -> F.Column:
    return F.col("kind").isin(*VOTE_KINDS) & F.col("item_id").isNotNull()


def feedback_tally(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tally, rejected): up and down votes per item id, and the rows that are not votes."""
    ok = valid_votes(log)
    tally = log.where(ok).groupBy("item_id").agg(
        F.count_if(F.col("kind") == "up").alias("up"), F.count_if(F.col("kind") == "down").alias("down"))
    rejected = log.where(~ok | ok.isNull()).withColumn(
        "reason", F.when(F.col("item_id").isNull(), "no_item_id").otherwise("unknown_kind"))
    return tally, rejected

"""Joining a large table to a table of unknown but usually small size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.session import shared_dir

BROADCAST_ROWS = 200_000


def _null_safe(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add join columns that match null to null: a null flag and a non-null stand-in per key."""
    extra = []
    for i, k in enumerate(keys):
        dt = df.schema[k].dataType
        filler = F.lit("") if dt.simpleString() == "string" else F.lit(0).cast(dt)
        extra += [F.col(k).isNull().alias(f"__nn{i}"), F.coalesce(F.col(k), filler).alias(f"__nk{i}")]
    return df.select("*", *extra)


def join_small(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
               max_rows: int = BROADCAST_ROWS, salts: int = 64, null_safe: bool = False) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys`` without letting a hot key gather in one task.

    The small side is written once to the shared checkpoint folder (so it is
    computed once, and survives the loss of an executor), then counted (one
    row reaches the driver); within ``max_rows`` rows it is broadcast. Beyond that, each big row gets one of
    ``salts`` salt values from a hash of its columns, the small side is copied
    once per salt, and the join runs on (keys, salt), so even a key held by a
    third of the big rows is spread over ``salts`` tasks.
    """
    if null_safe:
        b = _null_safe(big, keys)
        sm = _null_safe(small, keys).drop(*keys)
        jk = [c for i in range(len(keys)) for c in (f"__nn{i}", f"__nk{i}")]
        out = join_small(b, sm, jk, how, max_rows, salts)
        return out.drop(*jk)
    shared_dir(small.sparkSession)
    small = small.checkpoint(eager=True)
    n = small.count()
    if n <= max_rows:
        return big.join(F.broadcast(small), keys, how)
    salted_big = big.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)))
    salted_small = small.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))).alias("__salt"))
    return salted_big.join(salted_small, [*keys, "__salt"], how).drop("__salt")

"""Mixing sources to target weights by Pfair scheduling.

Each source's rows form blocks. Block i of a source with weight w out of W is
released at slot floor((i - 1) * W / w) and due by slot ceil(i * W / w);
serving the earliest deadline first keeps every source within one block of its
exact share at any point. With the weights as their smallest whole-number ratio,
the schedule repeats exactly after W slots, so one period is worked out from the
weights, and each block finds its slot by arithmetic.
"""

from __future__ import annotations

from fractions import Fraction
from heapq import heappop, heappush
from math import gcd, lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slots that a period may have; the driver works them out.
MOST_SLOTS = 1_000_000


def period_slots(weights: dict[str | None, int]) -> list[tuple[str | None, int, int]]:
    """(source, number of the block within the period, slot) for one period, earliest deadline first."""
    total = sum(weights.values())
    released: dict[int, list] = {}
    for source, w in weights.items():
        for i in range(w):
            released.setdefault(i * total // w, []).append((-(-(i + 1) * total // w), str(source), i, source))
    due: list = []
    slots = []
    for slot in range(total):
        for block in released.get(slot, ()):
            heappush(due, block)
        _, _, i, source = heappop(due)
        slots.append((source, i, slot))
    return slots


#: Parts that a source's rows are numbered in.
BUCKETS = 1024


def whole_weights(weights: dict[str | None, float]) -> dict[str | None, int]:
    """Positive weights as their smallest whole-number ratio. Each is taken as the simple fraction that it is the nearest float to, if there is one."""
    simple = {k: Fraction(v).limit_denominator(MOST_SLOTS) for k, v in weights.items()}
    exact = {k: f if float(f) == v else Fraction(v) for (k, v), f in zip(weights.items(), simple.values(), strict=True)}
    scale = lcm(*(f.denominator for f in exact.values()))
    whole = {k: int(f * scale) for k, f in exact.items()}
    shared = gcd(*whole.values())
    if sum(whole.values()) // shared > MOST_SLOTS:
        raise ValueError(f"the whole-number ratio of the weights adds up to more than {MOST_SLOTS}; give rounder weights")
    return {k: w // shared for k, w in whole.items()}


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source", order_by: str = "doc_id", block_rows: int = 8) -> DataFrame:
    """``docs`` with ``mix_slot``, the block's place in the mixture; rows sorted by it follow the target weights.

    Every row is kept. A column called ``mix_slot`` is replaced. Sources missing
    from ``weights`` get the smallest weight given; without ``weights`` all
    sources weigh the same. Weights are kept exactly; a ``ValueError`` tells if their
    whole-number ratio adds up to more than ``MOST_SLOTS``. A null source is a source of its own. Once a source
    has run out, its slots stay empty. Blocks take a source's rows in an order that follows
    from ``order_by`` alone, by hash and then by value, so the same rows give the same blocks
    whatever the session's settings; rows that tie there may fall on either side of a block's edge.
    The list of sources is collected, so it must be one of names, not of rows.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_slot")
    names = [r[0] for r in docs.select(source).distinct().collect()]
    given = weights or {}
    whole = whole_weights({n: given.get(n, min(given.values(), default=1.0)) for n in names}) if names else {}
    turns: dict = {}
    for name, _, slot in period_slots(whole):
        turns.setdefault(name, []).append(slot)
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))  # also a null source has a key
    slots = spark.createDataFrame(list(turns.items()), "_name string, _turns array<long>").select(key("_name").alias("_source"), "_turns")  # one row per source

    # Rows are numbered in two steps, so that no source needs a task of its own: within hash buckets, then by the buckets' sizes.
    keyed = docs.withColumn("_source", key(source)).withColumn("_bucket", F.pmod(F.xxhash64(order_by), F.lit(BUCKETS)))
    sizes = keyed.groupBy("_source", "_bucket").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_rows")
    sizes = sizes.select("_source", "_bucket", before.alias("_before"))
    placed = keyed.withColumn("_place", F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy(order_by)) - 1)
    block = F.floor((F.col("_before") + F.col("_place")) / block_rows)
    turn = F.element_at("_turns", (block % F.size("_turns") + 1).cast("int"))
    slot = F.floor(block / F.size("_turns")) * sum(whole.values()) + turn
    found = placed.join(sizes, ["_source", "_bucket"]).join(F.broadcast(slots), "_source")
    return found.select(*(F.col(f"`{c}`") for c in docs.columns), slot.alias("mix_slot"))

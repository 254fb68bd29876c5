"""Set-similarity join of documents on word n-grams: rare-first prefix filtering.

A document is its set of distinct n-grams. Ordered from rare to common, two
sets that are similar enough must share an n-gram within a short prefix, so
only prefixes are joined. N-grams that occur in one distinct text are the
rarest and match nothing: they fill up a prefix without being sent anywhere,
and most documents drop out here. Candidates pass length, positional and
suffix filters and are verified once.

Exact copies are one set. Groups of near copies are not expanded into pairs:
the sets that share an n-gram are first compared with one leader, and only sets
that are not yet connected are compared with each other afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.components import connected_components
from tabscope.llm.frames import PACKED, packed_rows, unpacked
from tabscope.llm.token_files import forget_encoder
from tabscope.llm.words import SPACED, find_words, mix, shingle_hashes, text_groups
from tabscope.session import shared_dir

#: n-grams that a task gathers before it hands them on.
_BUFFER = 1_000_000


def _text_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit key for each text's whole sequence of n-grams."""
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + mix(place * np.uint64(0xD6E8FEB86659FD93))))])
    return mix(sums[first[1:]] - sums[first[:-1]])


def _sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, set sizes and distinct n-grams (text after text) for runs of texts."""
    for _, _, data, offsets in text_groups(column):
        hashes, first = shingle_hashes(find_words(data, offsets, SPACED), size)
        distinct = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        yield _text_keys(hashes, first).view(np.int64), np.fromiter(map(len, distinct), np.int64, len(distinct)), np.concatenate(distinct)


def _shared_grams(parts: int) -> Callable[[pa.Table], Iterator[pa.RecordBatch]]:
    """Keeps the n-grams that at least two distinct texts hold, as ranks that sort from rare to common, and deals them out by text."""

    def reduce(table: pa.Table) -> pa.Table:
        keys, grams = unpacked(table)
        order = np.argsort(grams)
        keys, grams = keys[order], grams[order]
        same = grams[1:] == grams[:-1]
        repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        keys, grams = keys[repeated], grams[repeated]
        order = np.lexsort((keys, grams))
        keys, grams = keys[order], grams[order]
        new = (np.diff(grams, prepend=0) != 0) | (np.diff(keys, prepend=0) != 0)
        new[:1] = True
        keys, grams = keys[new], grams[new]  # copies of a text count once
        _, group, often = np.unique(grams, return_inverse=True, return_counts=True)
        often = often[group]
        keys, grams, often = keys[often > 1], grams[often > 1], often[often > 1]
        ranks = (np.minimum(often, 65535).astype(np.int64) << 47) | (grams.view(np.uint64) >> np.uint64(17)).astype(np.int64)
        return pa.Table.from_batches(packed_rows((keys.view(np.uint64) % np.uint64(parts)).astype(np.int32), keys, ranks), pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("grams", pa.binary())]))

    return reduce


def _by_text(table: pa.Table) -> pa.Table:
    keys, ranks = unpacked(table)
    order = np.lexsort((ranks, keys))
    keys, ranks = keys[order], ranks[order]
    at = np.concatenate([np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])), [len(keys)]])
    return pa.table({"key": keys[at[:-1]], "ranks": pa.LargeListArray.from_arrays(pa.array(at, pa.int64()), pa.array(ranks)).cast(pa.list_(pa.int64()))})


def _verified(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps pairs whose sets are similar enough; a split of both suffixes at one rank rules most others out first."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sizes = zip(batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), strict=True)
            for (n_a, n_b), x, y in zip(sizes, batch.column("ranks_a"), batch.column("ranks_b"), strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                needed = -(-percent * int(n_a + n_b) // (100 + percent))
                pivot = x[len(x) // 2]
                left, right = len(x) // 2, int(np.searchsorted(y, pivot))
                ok = min(left, right) + min(len(x) - left, len(y) - right) >= needed
                if ok:
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    ok = 100 * both >= percent * (int(n_a + n_b) - both)
                keep.append(ok)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
        forget_encoder()

    return check


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    A-Z is lower-cased; words end at ASCII white space. Two documents link when
    100 * shared n-grams >= percent * n-grams of either. A text of fewer words
    is one n-gram; a text without words (null, empty, blank) has none and
    links with nothing. ``component_id`` is the smallest id reachable by links,
    the document's own included. Rows that repeat an id are documents of their
    own with the same id; a row without an id takes part, and its component is
    null only when no linked document has an id.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # several to a task, so each is small
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, n) for k, n, _ in _sets(batch.column("text"), words)] or [(np.zeros(0, np.int64),) * 2]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(np.concatenate(x)) for x in zip(*found, strict=True))], ["doc_id", "key", "n"])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                keys, found = (np.concatenate(x) for x in zip(*held, strict=True))
                held.clear()
                yield from packed_rows(((found >> np.uint64(20)) % np.uint64(parts)).astype(np.int32), keys, found.view(np.int64))

        for batch in batches:
            for keys, n, found in _sets(batch.column("text"), words):
                held.append((np.repeat(keys, n), found))
                if sum(len(x[1]) for x in held) > _BUFFER:
                    yield from flush()
        yield from flush()
        forget_encoder()

    id_type = texts.schema["doc_id"].dataType.simpleString()
    known = texts.mapInArrow(sizes, f"doc_id {id_type}, key long, n long").checkpoint()
    counts = known.where("n > 0").groupBy("key").agg(F.first("n").alias("n"))
    shared = texts.select("text").mapInArrow(grams, PACKED).groupBy("part").applyInArrow(_shared_grams(parts // 4), PACKED)
    by_text = shared.groupBy("part").applyInArrow(_by_text, "key long, ranks array<long>")
    sets = by_text.join(counts, "key").where(100 * F.size("ranks") >= percent * F.col("n")).checkpoint()

    alone = F.col("n") - F.size("ranks")  # n-grams of no other text; they come first in the order
    length = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1 - alone
    prefixes = sets.where(length > 0).select("key", "n", alone.alias("alone"), F.posexplode(F.slice("ranks", F.lit(1), length.cast("int"))).alias("at", "rank")).select("rank", "key", "n", (F.col("alone") + F.col("at")).alias("at"))

    def possible(n_a: str, at_a: str, n_b: str, at_b: str) -> str:
        return f"100 * least({n_a}, {n_b}) >= {percent} * greatest({n_a}, {n_b}) and {100 + percent} * least({n_a} - {at_a}, {n_b} - {at_b}) >= {percent} * ({n_a} + {n_b})"

    def linked(pairs: DataFrame) -> DataFrame:
        side = lambda k: sets.select(F.col("key").alias(k), F.col("n").alias(f"n_{k}"), F.col("ranks").alias(f"ranks_{k}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "ranks_a", "ranks_b").mapInArrow(_verified(percent), "a long, b long")

    # The leader has the fewest rarer n-grams before the shared one: of near copies, the one closest to all others.
    leaders = prefixes.groupBy("rank").agg(F.min(F.struct("at", "key", "n")).alias("lead"), F.count("*").alias("members")).where("members > 1")
    first = prefixes.join(leaders, "rank").where("key != lead.key").where(possible("n", "at", "lead.n", "lead.at")).select(F.least("lead.key", "key").alias("a"), F.greatest("lead.key", "key").alias("b")).distinct().checkpoint()
    groups = connected_components(linked(first)).checkpoint()

    placed = prefixes.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    mixed = placed.groupBy("rank").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("rank")
    placed = placed.join(mixed, "rank").checkpoint()
    x, y = placed.alias("x"), placed.alias("y")
    rest = x.join(y, F.expr("x.rank = y.rank and x.component != y.component and x.key < y.key and " + possible("x.n", "x.at", "y.n", "y.at"))).select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()
    later = linked(rest.join(first, ["a", "b"], "left_anti"))
    of = lambda k: groups.select(F.col("node").alias(k), F.col("component").alias(f"c_{k}"))
    merged = connected_components(later.join(of("a"), "a", "left").join(of("b"), "b", "left").select(F.coalesce("c_a", "a").alias("a"), F.coalesce("c_b", "b").alias("b")))
    keys = known.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("low"))
    keys = keys.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    keys = keys.join(merged.select(F.col("node").alias("component"), F.col("component").alias("top")), "component", "left").withColumn("top", F.coalesce("top", "component")).select("key", "top", "low").checkpoint()
    lowest = keys.groupBy("top").agg(F.min("low").alias("component_id"))
    answer = keys.join(lowest, "top").select("key", "component_id")
    alone_docs = known.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return known.where("n > 0").join(answer, "key").select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(alone_docs)

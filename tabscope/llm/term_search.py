"""The best documents for each of many short items, searched the other way round.

Not the documents are indexed but the items: every task gets the inverted index
of the items' terms, streams its documents' term counts through it, and keeps
the best documents of each item so far. These short lists are merged at the end,
so the documents are never moved.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.llm.words import ALPHANUMERIC, Words, find_words, spread, text_groups
from tabscope.session import new_output_dir

#: Characters of item text in one index. More items are searched in several passes over the documents.
ITEM_CHARS = 4_000_000
#: Scores and their parts held at once.
_CELLS = 1 << 21


class TermIndex(NamedTuple):
    """Hashes of the items' terms in order, and for each term the items that hold it and how often."""

    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    times: np.ndarray
    names: list


def build_index(items: list[tuple]) -> TermIndex:
    """Index of (item id, text) rows; the same rows count once."""
    items = list(dict.fromkeys(items))
    found = [find_words(data, at, ALPHANUMERIC) for _, _, data, at in text_groups(pa.array([t for _, t in items], pa.string()))]
    counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(w.first) for w in found)])
    hashes = np.concatenate([np.zeros(0, np.uint64), *(w.hashes for w in found)])
    item = np.repeat(np.arange(len(items)), counts)
    order = np.lexsort((item, hashes))
    hashes, item = hashes[order], item[order]
    new = np.flatnonzero((np.diff(hashes, prepend=hashes[:1]) != 0) | (np.diff(item, prepend=-1) != 0))
    times = np.diff(new, append=len(hashes))
    terms, first = np.unique(hashes[new], return_index=True)
    return TermIndex(terms, np.append(first, len(new)), item[new], times, [i for i, _ in items])


def known_terms(index: TermIndex, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, occurrences) of the index's terms in some documents, in order of both."""
    document = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    term = np.searchsorted(index.terms, words.hashes)
    term[term == len(index.terms)] = 0
    known = index.terms[term] == words.hashes if len(index.terms) else np.zeros(len(term), bool)
    both, times = np.unique(document[known] * max(len(index.terms), 1) + term[known], return_counts=True)
    return *np.divmod(both, max(len(index.terms), 1)), times


def best_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``top`` highest-scoring documents with a score above 0.

    Terms are runs of ASCII letters and digits and characters beyond ASCII, with
    A-Z lower-cased. A term's weight falls with the number of documents that hold
    it; its occurrences count the less the more there are, and the longer the
    document is. All but the weight's logarithm is whole-number arithmetic, so
    scores don't depend on how the rows are spread. Equal scores rank by id.

    Null and empty texts have no terms. Rows that repeat an id rank one by one.
    A document without an id counts in the statistics, but can't be named and so
    has no rank. Items of the same id and text count once; those of one id with
    different texts share its ranks, and a document may match each of them.
    """
    spark = docs.sparkSession
    parts = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    shares = int((parts.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS + 1)
    share = F.pmod(F.xxhash64("text"), F.lit(shares))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type, item_type = texts.schema["doc_id"].dataType.simpleString(), parts.schema["item"].dataType.simpleString()
    schema = f"item {item_type}, doc_id {id_type}, score long"

    folder = new_output_dir(spark, "term_search")
    for k in range(shares):  # one bounded index after the other
        index = spark.sparkContext.broadcast(build_index([tuple(r) for r in parts.where(share == k).collect()]))

        def count(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            """Documents that hold each term; -1: documents with terms; -2: their terms."""
            holders, documents, terms = np.zeros(len(index.value.terms), np.int64), 0, 0
            for batch in batches:
                for _, _, data, at in text_groups(batch.column(0)):
                    words = find_words(data, at, ALPHANUMERIC)
                    holders += np.bincount(known_terms(index.value, words)[1], minlength=len(holders))
                    documents += int((np.diff(words.first) > 0).sum())
                    terms += len(words.hashes)
            held = np.flatnonzero(holders)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(holders[held], [documents, terms]))], ["term", "n"])

        totals = {r.term: r.n for r in texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one row per term of the items
        documents, length = totals.get(-1, 0), totals.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(index.value.terms))], np.int64)

        def search(batches: Iterator[pa.RecordBatch], index=index, weights=weights, documents=documents, length=length) -> Iterator[pa.RecordBatch]:
            known, types = index.value, None
            best: list[list[tuple]] = [[] for _ in known.names]
            least = np.ones(len(best), np.int64)  # below this a document can't enter the item's list
            for batch in batches:
                types = batch.column(0).type
                named = batch.filter(batch.column(0).is_valid())
                for low, _, data, at in text_groups(named.column(1)):
                    words = find_words(data, at, ALPHANUMERIC)
                    document, term, times = known_terms(known, words)
                    if not len(document):
                        continue
                    damping = 75 + np.array([25 * n * documents // length for n in np.diff(words.first).tolist()], np.int64)
                    worth = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * damping[document]))
                    size = np.cumsum(np.bincount(document, np.diff(known.first)[term], len(damping)) + len(best))
                    start = 0
                    while start < len(damping):
                        end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + _CELLS, "right")))
                        a, b = np.searchsorted(document, [start, end])
                        place, of = spread(known.first, term[a:b])
                        scores = np.zeros((end - start, len(best)), np.int64)
                        np.add.at(scores.reshape(-1), (document[a:b][of] - start) * len(best) + known.items[place], worth[a:b][of] * known.times[place])
                        rows, columns = np.nonzero(scores >= least)
                        order = np.argsort(columns, kind="stable")
                        rows, columns = rows[order], columns[order]
                        for c in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(columns)) + 1) if len(rows) else ():
                            item = columns[c[0]]
                            ids = named.column(0).take(pa.array(low + start + rows[c])).to_pylist()
                            best[item] = heapq.nsmallest(top, best[item] + list(zip((-scores[rows[c], item]).tolist(), ids, strict=True)))
                            if len(best[item]) == top:
                                least[item] = -best[item][-1][0]
                        start = end
            found = [(name, i, -s) for name, rows in zip(known.names, best, strict=True) for s, i in rows]
            if found:
                names, ids, scores = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(ids, types), pa.array(scores, pa.int64())], ["item", "doc_id", "score"])

        texts.mapInArrow(search, schema).write.mode("append").parquet(folder)
        index.unpersist()

    lists = spark.read.schema(schema).parquet(folder)
    order = [F.desc("score"), F.asc("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))  # first within parts, so that no task gets the lists of all tasks
    merged = lists.withColumn("place", F.row_number().over(Window.partitionBy("item", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias("item_id"), "rank", "doc_id", "score")

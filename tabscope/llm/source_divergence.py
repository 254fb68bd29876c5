"""How the word use of each source departs from the other sources of its language.

An index by term holds the sources that use it and how often. A task takes all
terms of one slice of it and goes through the sources: each looks up its terms
in the index and adds what they say about every other source to one array with
a place for each. So pairs of sources are never written out term by term. Terms
that a source lacks still have a small share there; they are counted for all
such terms together, and corrected where both sources have the term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.llm.words import LETTERS, find_words, spread, text_groups, word_texts
from tabscope.session import new_output_dir

#: Uses of terms by sources in one slice of the index.
SLICE_ENTRIES = 1_000_000
_SCALE = 1_000_000_000
_CELLS = 1 << 20


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) rows to (lang, source, term, n, documents) for each batch."""
    for batch in batches:
        pairs = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"])
        names: dict[tuple, int] = {}
        group = np.array([names.setdefault((p["lang"], p["source"]), len(names)) for p in pairs.to_pylist()], np.int64)
        found = []
        for low, high, data, at in text_groups(batch.column(2)):
            words = find_words(data, at, LETTERS)
            if not len(words.hashes):
                continue
            rows = np.argsort(group[low:high], kind="stable")  # texts of one group follow each other
            place = np.empty(high - low, np.int64)
            place[rows] = np.arange(high - low)
            row = np.repeat(place, np.diff(words.first))
            order = np.lexsort((row, words.hashes))
            hashes, row = words.hashes[order], row[order]
            of = group[low:high][rows][row]
            new_term = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            new_text, new_group = new_term | (np.diff(row, prepend=-1) != 0), np.flatnonzero(new_term | (np.diff(of, prepend=-1) != 0))
            found.append(pa.table({"group": of[new_group], "term": word_texts(data, words, order[new_group]), "n": np.diff(new_group, append=len(of)), "documents": np.add.reduceat(new_text.astype(np.int64), new_group)}))
        if not found:
            continue
        total = pa.concat_tables(found).group_by(["group", "term"], use_threads=False).aggregate([("n", "sum"), ("documents", "sum")])
        langs, sources = (pa.array([n[k] for n in names], pa.string()) for k in (0, 1))
        for part in total.combine_chunks().to_batches(max_chunksize=100_000):
            of = part.column("group")
            yield pa.RecordBatch.from_arrays([langs.take(of), sources.take(of), part.column("term").cast(pa.string()), part.column("n_sum"), part.column("documents_sum")], ["lang", "source", "term", "n", "documents"])


def _share(n: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + the whole part of a billion times (n + 2) / size, by long division in steps that fit 64 bits."""
    share, rest = np.zeros_like(n), n + 2
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // size, rest % size
    return share + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(index: pa.Table, groups: pa.Table, top: int) -> Iterator[tuple[str, str, list, list]]:
    """(source, part, items, values) from one slice of the index: for every source the distances to all others over these terms, and its ``top`` terms used more than in the language as a whole.

    ``index``: term, sources, n. ``groups``: source, size (its uses of kept terms), terms and total (kept terms and their uses in the language).
    """
    groups = groups.sort_by("source")
    names, kept = groups.column("source").combine_chunks(), groups.column("terms")[0].as_py()
    size = groups.column("size").to_numpy() + 2 * kept
    terms = len(index)
    if not kept:
        size = size + 1  # without terms no share is ever used
    none = _share(np.zeros(len(names), np.int64), size)
    if terms:
        index = index.take(pc.sort_indices(index.column("term").cast(pa.binary())))
        users, n = index.column("sources").combine_chunks(), index.column("n").combine_chunks().flatten().to_numpy()
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(users).to_numpy())]).astype(np.int64)
        source = pc.index_in(users.flatten(), value_set=names).to_numpy().astype(np.int64)
        term = np.repeat(np.arange(terms), np.diff(first))
        share = _share(n, size[source])
        overall = _share(np.add.reduceat(n, first[:-1]), np.int64(groups.column("total")[0].as_py() + 2 * kept))
    else:
        first, source, term, share = np.zeros(1, np.int64), *(np.zeros(0, np.int64) for _ in range(3))
    order = np.lexsort((share, source))
    bounds = np.searchsorted(source[order], np.arange(len(names) + 1))
    new = np.flatnonzero((np.diff(source[order], prepend=-1) != 0) | (np.diff(share[order], prepend=-1) != 0))
    with_source, with_share, times = source[order][new], share[order][new], np.diff(new, append=len(order))  # how many terms have this share in this source

    for g, name in enumerate(names.to_pylist()):
        own = order[bounds[g] : bounds[g + 1]]
        row = terms * _distance(none[g], none)
        a, b = np.searchsorted(with_source, [g, g + 1])
        step = max(1, _CELLS // len(names))
        for k in range(a, b, step):  # terms of this source, as if no other had them
            some = slice(k, min(k + step, b))
            row += times[some] @ (_distance(with_share[some, None], none) - _distance(none[g], none))
        np.add.at(row, with_source, times * (_distance(none[g], with_share) - _distance(none[g], none[with_source])))  # terms of the others, as if this one lacked them
        place, of = spread(first, term[own])
        p, q, other = share[own][of], share[place], source[place]
        np.add.at(row, other, _distance(p, q) - _distance(p, none[other]) - _distance(none[g], q) + _distance(none[g], none[other]))  # terms of both
        others = np.flatnonzero(np.arange(len(names)) != g)
        yield name, "pair", names.take(pa.array(others)).to_pylist(), row[others].tolist()
        if terms:
            more = own[share[own] > overall[term[own]]]
            value = _distance(share[more], overall[term[more]])
            best = np.lexsort((term[more], -value))[:top]
            yield name, "term", index.column("term").take(pa.array(term[more][best])).to_pylist(), value[best].tolist()


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): for each source of each language, all other sources by distance (part ``pair``), and the ``top`` terms that set it apart (part ``term``).

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z
    lower-cased; a language keeps those in at least ``least`` of its documents.
    Shares of terms are smoothed, so terms that a source lacks count too; all
    arithmetic is on whole numbers. A null language, source or text is an empty
    one. A source without terms is compared like any other; all distances of a
    language without kept terms are 0. Repeated rows count each time. Equal
    values rank by item.
    """
    spark = docs.sparkSession
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("lang", lang), ("source", source), ("text", text))))
    counted = rows.mapInArrow(term_counts, "lang string, source string, term string, n long, documents long")
    uses = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    index = uses.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("uses")).where(F.col("documents") >= least)
    folder = new_output_dir(spark, "term_index")
    index.select("lang", "term", F.col("uses.source").alias("sources"), F.col("uses.n").alias("n")).write.parquet(folder)
    index = spark.read.schema("lang string, term string, sources array<string>, n array<long>").parquet(folder)

    sizes = index.select("lang", F.explode(F.arrays_zip("sources", "n")).alias("use")).groupBy("lang", F.col("use.sources").alias("source")).agg(F.sum("use.n").alias("size"))
    kept = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    entries = index.agg(F.sum(F.size("n"))).first()[0] or 0
    slices = int(entries // SLICE_ENTRIES + 1)
    groups = rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0)
    groups = groups.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    sliced = index.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int"))

    def compare(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
        found = [pa.table({"source": pa.array([s] * len(items), pa.string()), "part": pa.array([part] * len(items), pa.string()), "item": pa.array(items, pa.string()), "value": pa.array(values, pa.int64())}) for s, part, items, values in compare_sources(terms, sources, top)]
        table = pa.concat_tables(found)
        return table.add_column(0, "lang", pa.array([key[0].as_py()] * len(table), pa.string()))

    found = sliced.groupBy("lang", "slice").cogroup(groups.groupBy("lang", "slice")).applyInArrow(compare, "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = summed.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item"))))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))

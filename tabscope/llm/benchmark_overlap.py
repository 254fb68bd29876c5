"""Passages of benchmark items inside documents, found with a suffix automaton over the items' words.

The automaton accepts every run of words of every item. Streaming a text's
words through it keeps the longest run that ends at each word; where that run
reaches the window length, the words are part of a benchmark passage.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.frames import schema_with
from tabscope.llm.token_files import forget_encoder
from tabscope.llm.words import ALPHANUMERIC, find_words, text_groups
from tabscope.session import new_output_dir

#: Characters of benchmark text in one automaton. A larger benchmark gets more automata, one for each pass over the documents.
ITEM_CHARS = 4_000_000


@dataclass
class PassageAutomaton:
    """Suffix automaton of word numbers. ``items``: per state, the items that hold its words; ``whole``: per state, (length, items) of short items that end there."""

    window: int
    vocabulary: np.ndarray
    least: int
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: list[frozenset] = field(default_factory=list)
    whole: dict[int, list[tuple[int, frozenset]]] = field(default_factory=dict)

    def extend(self, last: int, word: int) -> int:
        """Add a word after the state ``last``; returns the state of the longer run."""
        step, link, length = self.step, self.link, self.length
        if word in step[last]:
            known = step[last][word]
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        while last != -1 and word not in step[last]:
            step[last][word] = new
            last = link[last]
        if last != -1:
            known = step[last][word]
            link[new] = known if length[known] == length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of a state, up to those that continue ``last``, a state of their own."""
        copy = len(self.step)
        self.step.append(dict(self.step[known]))
        self.link.append(self.link[known])
        self.length.append(self.length[last] + 1)
        self.link[known] = copy
        while last != -1 and self.step[last].get(word) == known:
            self.step[last][word] = copy
            last = self.link[last]
        return copy

    def hits(self, numbers: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words inside passages, and the items they come from."""
        step, link, length, window = self.step, self.link, self.length, self.window
        state = run = 0
        spans: list[tuple[int, int]] = []
        found: set = set()
        for k, word in enumerate(numbers):
            while state and word not in step[state]:
                state = link[state]
                run = length[state]
            if word not in step[state]:
                continue
            state = step[state][word]
            run += 1
            if run >= window:
                at = state
                while length[link[at]] >= window:
                    at = link[at]
                found |= self.items[at]
                spans.append((k + 1 - window, k + 1))
            for size, items in self.whole.get(state, ()):
                if size <= run:
                    found |= items
                    spans.append((k + 1 - size, k + 1))
        return spans, found


def build_automaton(items: list[tuple[str | None, str | None]], window: int = 10) -> PassageAutomaton | None:
    """Automaton of (item id, text) rows; None if no item has a word. Items of fewer words than the window count only as a whole."""
    ids, texts = zip(*items, strict=True) if items else ((), ())
    found = [find_words(data, offsets, ALPHANUMERIC) for _, _, data, offsets in text_groups(pa.array(texts, pa.string()))]
    sequences = [w.hashes[a:b] for w in found for a, b in zip(w.first[:-1], w.first[1:], strict=True)]
    if not any(map(len, sequences)):
        return None
    out = PassageAutomaton(window, np.unique(np.concatenate(sequences)), min(min(len(s), window) for s in sequences if len(s)))
    ends: dict[int, set] = defaultdict(set)
    whole: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
    short = []
    for item, words in zip(ids, sequences, strict=True):
        numbers, state = np.searchsorted(out.vocabulary, words).tolist(), 0
        own = set() if item is None else {item}
        for word in numbers:
            state = out.extend(state, word)
        if 0 < len(numbers) < window:
            short.append((numbers, own))
    for item, words in zip(ids, sequences, strict=True):  # states are final only now
        state = 0
        for word in np.searchsorted(out.vocabulary, words).tolist():
            state = out.step[state][word]
            ends[state] |= set() if item is None else {item}
    for numbers, own in short:
        state = 0
        for word in numbers:
            state = out.step[state][word]
        whole[state][len(numbers)] |= own
    order = sorted(range(1, len(out.step)), key=out.length.__getitem__)
    for state in reversed(order):
        ends[out.link[state]] |= ends[state]
    out.items = [frozenset(ends[s]) if s and out.length[s] >= window else frozenset() for s in range(len(out.step))]
    for state in order:
        here = [(n, frozenset(i)) for n, i in whole[state].items()] if state in whole else []
        if both := here + out.whole.get(out.link[state], []):
            out.whole[state] = both
    return out


def _runs(known: np.ndarray, first: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(text, first word, end word) of stretches of known words that are long enough to hold a passage."""
    flags = np.zeros(len(known) + 1, bool)
    flags[:-1] = known
    opens, closes = flags[:-1].copy(), flags[:-1].copy()
    opens[1:] &= ~known[:-1]
    closes &= ~flags[1:]
    edges = first[(first > 0) & (first < len(known))]
    opens[edges] = known[edges]
    closes[edges - 1] = known[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    long = ends - starts >= least
    starts, ends = starts[long], ends[long]
    yield from zip((np.searchsorted(first, starts, "right") - 1).tolist(), starts.tolist(), ends.tolist(), strict=True)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [tuple(x) for x in out]


def _write_automata(benchmark: DataFrame, item_id: str, text: str, window: int, item_chars: int) -> DataFrame:
    """An automaton for each bounded share of the items, built by a task of its own and written to the shared folder: share, automaton."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    shares = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // item_chars + 1)

    def build(rows: pa.Table) -> pa.Table:
        made = build_automaton([(r["item"], r["text"]) for r in rows.to_pylist()], window)
        return pa.table({"share": rows["share"][: 1 if made else 0].cast(pa.int64()), "automaton": pa.array([pickle.dumps(made)] if made else [], pa.binary())})

    path = new_output_dir(benchmark.sparkSession, "benchmark_automata")
    dealt = items.withColumn("share", F.pmod(F.xxhash64("item", "text"), F.lit(shares)))
    dealt.groupBy("share").applyInArrow(build, "share long, automaton binary").write.parquet(path)
    return benchmark.sparkSession.read.parquet(path)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, remove: bool = False, item_chars: int = ITEM_CHARS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a passage), ``items`` (ids as sorted strings) and ``spans`` (byte offsets of the passages).

    Columns of these names are replaced. A-Z is lower-cased; words are runs of
    ASCII letters, digits and characters beyond ASCII. A passage is ``window``
    consecutive words of an item, or all of a shorter item. Null and empty
    texts have no words. Repeated items count once; an item without an id is
    found but not listed. With ``remove`` the text comes back without its
    passages; a text without hits stays as it is, null included.

    A benchmark of more than ``item_chars`` characters is searched share by
    share. Each share takes a pass over the documents, written in between, so
    that a task only ever holds one automaton.
    """
    spark = docs.sparkSession
    stored = _write_automata(benchmark, item_id, item_text, window, item_chars)
    shares = sorted(r.share for r in stored.select("share").collect())
    found = docs.drop("n_words", "n_hit", "items", "spans")
    for k in shares[:-1]:
        path = new_output_dir(spark, "benchmark_hits")
        _pass(found, text, stored.where(F.col("share") == k).first().automaton).write.parquet(path)
        found = spark.read.parquet(path)
    return _pass(found, text, stored.where(F.col("share") == shares[-1]).first().automaton if shares else None, last=True, remove=remove)


def _pass(docs: DataFrame, text: str, automaton: bytes | None, last: bool = False, remove: bool = False) -> DataFrame:
    """Adds one automaton's hits to those of earlier passes. ``spans`` counts in words up to the last pass, which turns it into bytes."""
    own = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", "spans")]
    schema = schema_with(docs.select(own), "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>")
    column, earlier = own.index(text), len(own) < len(docs.columns)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = pickle.loads(automaton) if automaton else None
        for batch in batches:
            texts = batch.column(column)
            n_words, n_hit, items, spans, cleaned = [], [], [], [], {}
            for low, high, data, offsets in text_groups(texts):
                words = find_words(data, offsets, ALPHANUMERIC)
                hit: dict[int, list] = defaultdict(list)
                found: dict[int, set] = defaultdict(set)
                if earlier:
                    for row, (ids, runs) in enumerate(zip(*(batch.column(len(own) + c).slice(low, high - low).to_pylist() for c in (2, 3)), strict=True)):
                        if runs:
                            found[row] |= set(ids)
                            hit[row] += [(int(words.first[row]) + r["start"], int(words.first[row]) + r["end"]) for r in runs]
                if a:
                    at = np.searchsorted(a.vocabulary, words.hashes)
                    at[at == len(a.vocabulary)] = 0
                    for row, start, end in _runs(a.vocabulary[at] == words.hashes, words.first, a.least):
                        some, ids = a.hits(at[start:end].tolist())
                        hit[row] += [(start + x, start + y) for x, y in some]
                        found[row] |= ids
                n_words += np.diff(words.first).tolist()
                for row in range(high - low):
                    runs = _merged(hit[row]) if row in hit else []
                    n_hit.append(sum(y - x for x, y in runs))
                    items.append(sorted(found[row]) if runs else [])
                    if last:
                        cuts = [(int(words.starts[x] - offsets[row]), int(words.ends[y - 1] - offsets[row])) for x, y in runs]
                    else:
                        cuts = [(int(x - words.first[row]), int(y - words.first[row])) for x, y in runs]
                    spans.append([{"start": x, "end": y} for x, y in cuts])
                    if remove and cuts:
                        whole = data[offsets[row] : offsets[row + 1]].tobytes()
                        edges = [0, *(e for cut in cuts for e in cut), len(whole)]
                        cleaned[low + row] = b"".join(whole[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)).decode()
            columns = list(batch.columns)[: len(own)]
            if cleaned:
                columns[column] = pa.array([cleaned.get(k, t) if k in cleaned else t.as_py() for k, t in enumerate(texts)], texts.type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, span_type)], schema.names)
        forget_encoder()

    return docs.mapInArrow(scan, schema)

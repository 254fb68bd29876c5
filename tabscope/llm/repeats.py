"""Removal of byte strings that already occur earlier in the corpus, by a distributed merge sort of suffixes.

Every string of LENGTH bytes has one anchor: the place of the smallest hash
among its short substrings. Equal strings have equal anchors, so only
suffixes at anchors are sorted, each for all strings that share it, and only
where the anchor's substring occurs more than once. Tasks sort their suffixes
into runs, keep of each only what differs from the one before, and exchange
the runs; a loser tree merges them and compares two suffixes only beyond the
prefix that they are known to share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.frames import PACKED, packed_rows, unpacked
from tabscope.llm.words import _BYTE_VALUES, _power_tables, mix, text_groups

#: Bytes of the strings that must not repeat, and of the substrings that anchor them.
LENGTH, ANCHOR = 100, 32
_PLACE_BITS = 26
_PIECE = 1 << 22


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of one text: their places and hashes, and the first and last start of the strings that each is the anchor of."""
    found = []
    for low in range(0, max(len(data) - LENGTH + 1, 0), _PIECE):
        piece = data[low : low + _PIECE + LENGTH - 1]
        power, back = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * power[: len(piece)], out=sums[1:])
        n = len(piece) - ANCHOR + 1
        hashes = mix((sums[ANCHOR:] - sums[:n]) * back[:n])
        least = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(n, dtype=np.uint64)
        width, span = 1, LENGTH - ANCHOR + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[: width - span], least[span - width :])
        at = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        found.append((at[first] + low, hashes[at[first]], first + low, last + low))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that are known to share ``known`` bytes."""
    high = min(len(a), len(b))
    if a[known:high] == b[known:high]:
        return high
    low = known
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_coded(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Of each sorted suffix, the length it shares with the one before, the length of the rest, and all rests joined."""
    shared, before = [], b""
    for s in suffixes:
        shared.append(shared_prefix(before, s, 0))
        before = s
    rests = [s[k:] for s, k in zip(suffixes, shared, strict=True)]
    return np.array(shared, np.uint8), np.fromiter(map(len, rests), np.uint8, len(rests)), b"".join(rests)


def decoded_run(shared: np.ndarray, rest: np.ndarray, joined: bytes) -> Iterator[tuple[int, bytes]]:
    at, before = 0, b""
    for k, n in zip(shared.tolist(), rest.tolist(), strict=True):
        before = before[:k] + joined[at : at + n]
        at += n
        yield k, before


def merged_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Loser tree: (run, length shared with the suffix before, suffix) in order. Each loser remembers what it shares with its winner."""
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[bytes | None] = [None] * size

    def advance(run: int) -> int:
        shared, heads[run] = next(runs[run], (0, None)) if run < len(runs) else (0, None)
        return shared

    losers: list[tuple[int, int]] = [(0, 0)] * size

    def play(node: int, a: tuple[int, int], b: tuple[int, int]) -> tuple[int, int]:
        """The winner moves up; the loser stays at the node."""
        (x, p), (y, q) = a, b
        if heads[y] is None or heads[x] is None:
            win = a if heads[y] is None else b
        elif p != q:
            win = a if p > q else b
        else:
            k = shared_prefix(heads[x], heads[y], p)
            if heads[x][k:] <= heads[y][k:]:
                win, b = a, (y, k)
            else:
                win, a = b, (x, k)
        losers[node] = b if win is a else a
        return win

    def build(node: int) -> tuple[int, int]:
        if node >= size:
            advance(node - size)
            return node - size, 0
        return play(node, build(2 * node), build(2 * node + 1))

    run, shared = build(1)
    while heads[run] is not None:
        yield run, shared, heads[run]
        now = (run, advance(run))
        node = (run + size) // 2
        while node:
            now = play(node, now, losers[node])
            node //= 2
        run, shared = now


def _repeated_anchors(parts: int) -> Callable[[pa.Table], pa.Table]:
    def reduce(table: pa.Table) -> pa.Table:
        keys, hashes = unpacked(table)
        order = np.argsort(hashes)
        keys, hashes = keys[order], hashes[order]
        same = hashes[1:] == hashes[:-1]
        more = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        keys, hashes = keys[more], hashes[more]
        return pa.Table.from_batches(packed_rows((keys.view(np.uint64) % np.uint64(parts)).astype(np.int32), keys, hashes), pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("grams", pa.binary())]))

    return reduce


def _by_text(table: pa.Table) -> pa.Table:
    keys, hashes = unpacked(table)
    order = np.argsort(keys, kind="stable")
    keys, hashes = keys[order], hashes[order]
    at = np.concatenate([np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])), [len(keys)]])
    return pa.table({"key": keys[at[:-1]], "repeated": pa.array([hashes[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())})


#: A suffix's places: the document's rank and key, the anchor, and the first and last start of its strings.
_PLACE = 5


def _sorted_runs(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A front-coded run for each part, with the places of every suffix."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: dict[int, dict[bytes, list]] = {}
            for rank, key, text, repeated in zip(*(batch.column(c).to_pylist() for c in ("rank", "key", "text", "repeated")), strict=True):
                data = text.encode()
                at, hashes, first, last = anchors(np.frombuffer(data, np.uint8))
                keep = np.isin(hashes, np.frombuffer(repeated, np.uint64))
                part = (hashes[keep] >> np.uint64(9)) % np.uint64(parts)
                for a, x, y, p in zip(at[keep].tolist(), first[keep].tolist(), last[keep].tolist(), part.tolist(), strict=True):
                    suffix = data[a : y + LENGTH] + data[x:a] + bytes([a - x])
                    runs.setdefault(p, {}).setdefault(suffix, []).append((rank, key, a, x, y))
            if runs:
                rows = []
                for found in runs.values():
                    order = sorted(found)
                    places = [found[s] for s in order]
                    rows.append((*(x if isinstance(x, bytes) else x.tobytes() for x in front_coded(order)), np.fromiter(map(len, places), np.int32, len(places)).tobytes(), np.array([p for some in places for p in some], np.int64).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(list(runs), pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*rows, strict=True))], ["part", "shared", "rest", "joined", "counts", "places"])

    return sort


def _group_spans(group: list[tuple[bytes, np.ndarray]]) -> Iterator[np.ndarray]:
    """(key, start, end) of repeated strings among suffixes of one anchor. A place repeats all of an equal suffix that starts earlier; first places are compared string by string."""
    first = []
    for suffix, places in group:
        places = places[np.lexsort(places.T[2::-1])]
        if len(places) > 1:
            yield np.column_stack([places[1:, 1], places[1:, 3], places[1:, 4] + LENGTH])
        if len(group) > 1:
            cut = len(suffix) - 1 - suffix[-1]
            first.append((tuple(places[0].tolist()), suffix[:cut], suffix[cut:-1]))
    first.sort()
    hits: list[tuple[int, int, int]] = []
    for before in range(LENGTH - ANCHOR + 1) if first else ():  # one distance between string and anchor at a time
        seen = set()
        for (_, key, a, x, y), right, left in first:
            if a - y <= before <= a - x:
                string = left[len(left) - before :] + right[: LENGTH - before]
                if string in seen:
                    hits.append((key, a - before, a - before + LENGTH))
                seen.add(string)
    if hits:
        yield np.array(hits, np.int64)


def _merge(table: pa.Table) -> pa.Table:
    runs, places = [], []
    for row in table.select(["shared", "rest", "joined", "counts", "places"]).to_pylist():
        runs.append(decoded_run(np.frombuffer(row["shared"], np.uint8), np.frombuffer(row["rest"], np.uint8), row["joined"]))
        cuts = np.cumsum(np.frombuffer(row["counts"], np.int32))[:-1]
        places.append(iter(np.split(np.frombuffer(row["places"], np.int64).reshape(-1, _PLACE), cuts)))
    number, spans = 0, []

    def suffixes() -> Iterator[tuple[int, bytes, np.ndarray]]:
        nonlocal number
        for run, shared, suffix in merged_runs(runs):
            number += shared < ANCHOR  # another anchor begins
            yield number, suffix, next(places[run])

    for _, same_anchor in groupby(suffixes(), key=lambda x: x[0]):
        group = [(s, np.concatenate([p for _, _, p in equal])) for s, equal in groupby(same_anchor, key=lambda x: x[1])]
        spans += _group_spans(group)
    found = np.concatenate(spans) if spans else np.zeros((0, 3), np.int64)
    return pa.table({"key": found[:, 0], "start": found[:, 1], "end": found[:, 2]})


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row, and with ``with_text`` what is left, as ``kept`` bytes.

    Texts are UTF-8 bytes, a null one is empty. A byte goes if any string of
    100 bytes around it also starts earlier: in a document with a smaller id, or
    further up in the same one; overlaps count, and all is judged on the whole
    input. Rows that repeat both id and text are one document and get the same
    answer; rows that repeat only the id are ordered by a hash of their text; those without an id come last.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    keyed = rows.withColumn("key", F.xxhash64("doc_id", "text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            keys = batch.column("key").to_pylist()
            for low, high, data, at in text_groups(batch.column("text")):
                for row in range(high - low):
                    hashes = anchors(data[at[row] : at[row + 1]])[1]
                    held.append((np.full(len(hashes), keys[low + row], np.int64), hashes))
            if held:
                keys, hashes = (np.concatenate(x) for x in zip(*held, strict=True))
                yield from packed_rows(((hashes >> np.uint64(9)) % np.uint64(parts)).astype(np.int32), keys, hashes.view(np.int64))

    # Both joins below need the texts dealt out by key; written alike, they share one exchange.
    repeated = keyed.select("key", "text").mapInArrow(find, PACKED).groupBy("part").applyInArrow(_repeated_anchors(parts // 4), PACKED).groupBy("part").applyInArrow(_by_text, "key long, repeated binary")
    chosen = keyed.join(repeated, "key").select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank"), "key", "text", "repeated")
    runs = chosen.mapInArrow(_sorted_runs(parts), "part int, shared binary, rest binary, joined binary, counts binary, places binary")
    spans = runs.groupBy("part").applyInArrow(_merge, "key long, start long, end long")
    by_text = spans.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, starts, ends in zip(batch.column("text"), batch.column("starts"), batch.column("ends"), strict=True):
                data = value.as_py().encode()
                gone = np.zeros(len(data) + 1, np.int32)
                if starts.is_valid:
                    np.add.at(gone, starts.values.to_numpy(), 1)
                    np.add.at(gone, ends.values.to_numpy(), -1)
                gone = np.cumsum(gone[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            columns = zip(*out, strict=True) if out else ((),) * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    found = keyed.join(by_text, "key", "left").select("doc_id", "text", "starts", "ends").mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return found if with_text else found.drop("kept")

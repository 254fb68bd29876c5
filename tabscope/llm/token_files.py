"""Token ids in compact files: canonical length-limited Huffman codes in blocks that decode on their own.

A folder of token files holds two Parquet tables. ``codebook`` has the length
of each id's code; canonical codes follow from the lengths. ``blocks`` has runs
of whole documents in order: their keys and token counts, the packed bits, and
the bit offset of every CHECKPOINTth id, from which a block decodes in many
lanes at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabscope.llm.words import SPACED, find_words, text_groups
from tabscope.session import new_output_dir

#: Ids in a block, at most, unless one document has more.
BLOCK_IDS = 1 << 20
CHECKPOINT = 256
#: Distinct words whose ids a worker remembers.
_REMEMBERED = 1_000_000


class WordEncoder:
    """Ids of texts, for tokenizers whose tokens never cross white space: each distinct word is encoded once."""

    def __init__(self, tokenizer_json: str) -> None:
        self.source = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros((1 << 16) + 1, np.int64)

    def _add(self, words: list[bytes], lengths: np.ndarray, ids: np.ndarray) -> None:
        n = len(self.places)
        used = self.starts[n]
        while len(self.starts) <= n + len(words) + 1:
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        while len(self.ids) < used + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[used : used + len(ids)] = ids
        self.starts[n + 1 : n + 1 + len(words)] = used + np.cumsum(lengths)
        self.places.update(zip(words, range(n, n + len(words)), strict=True))

    def _whole(self, words: list[bytes]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        self._add(words, np.fromiter(map(len, found), np.int64, len(found)), np.array([i for e in found for i in e], np.uint32))

    def _learn(self, words: set[bytes]) -> None:
        """Words of letters are encoded together and told apart by their end marks; a trailing stop or comma is a token of its own."""
        plain, joined, odd = set(), [], []
        for w in words:
            core = w.rstrip(b".,")
            if core and (s := core.decode()).isalpha() and s.lower().isalpha() and max(s) < "ɐ":  # others may decompose into marks
                plain.add(core)
                if len(core) < len(w):
                    joined.append((w, core, w[len(core) :]))
                    plain.add(w[len(core) :])
            else:
                odd.append(w)
        new = [w for w in plain if w not in self.places]
        letters = [w for w in new if w[0] not in b".,"]
        self._whole(list(dict.fromkeys([*(w for w in new if w[0] in b".,"), *(w for w in odd if w not in plain)])))
        for k in range(0, len(letters), 4096):
            some = letters[k : k + 4096]
            ids = np.array(self.tokenizer.encode(b" ".join(some).decode(), add_special_tokens=False).ids, np.uint32)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(some):
                self._add(some, np.diff(cuts, prepend=0), ids)
            else:
                self._whole(some)
        if joined:
            places, starts = self.places, self.starts
            pairs = np.array([(places[a], places[b]) for _, a, b in joined]).ravel()
            ids, lengths = self._gather(pairs)
            self._add([w for w, _, _ in joined], lengths.reshape(-1, 2).sum(axis=1), ids)

    def _gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, lengths = self.starts[places], self.starts[places + 1] - self.starts[places]
        ends = np.cumsum(lengths)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + lengths, lengths)], lengths

    def encode(self, data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """Ids of each text between the offsets ``at`` in ``data``, the same as the tokenizer gives for it. Each distinct word is looked up once."""
        if len(self.places) > _REMEMBERED:
            self.forget()
        whole = data.tobytes()
        if b"<|" in whole:  # the case of special tokens counts
            texts = [whole[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
            split = [(t if b"<|" in t else t.lower()).split() for t in texts]
            first = np.cumsum([0, *map(len, split)])
            distinct = list({w for words in split for w in words})
            number = {w: k for k, w in enumerate(distinct)}
            of = np.fromiter((number[w] for words in split for w in words), np.int64, first[-1])
        else:
            words, whole = find_words(data, at, SPACED), whole.lower()
            _, one, of = np.unique(words.hashes, return_index=True, return_inverse=True)
            distinct, first = [whole[a:b] for a, b in zip(words.starts[one].tolist(), words.ends[one].tolist(), strict=True)], words.first
        if new := {w for w in distinct if w not in self.places}:
            self._learn(new)
        ids, lengths = self._gather(np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[of])
        ends = np.concatenate([[0], np.cumsum(lengths)])[first]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


_encoders: list[WordEncoder] = []


def _encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder; it stays for later tasks."""
    if not _encoders or _encoders[0].source != tokenizer_json:
        _encoders[:] = [WordEncoder(tokenizer_json)]
    return _encoders[0]


def forget_encoder() -> None:
    """Free the memory of the worker's encoder and of Arrow data no longer in use, for tasks that encode nothing."""
    _encoders.clear()
    pa.default_memory_pool().release_unused()


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of an optimal prefix code with no code over ``limit`` bits (package-merge); 0 for ids that don't occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    merged, levels = leaves, []
    is_leaf = np.ones(len(leaves), bool)
    for _ in range(limit - 1):
        levels.append(is_leaf)
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        by_weight = np.argsort(both, kind="stable")
        merged, is_leaf = both[by_weight], by_weight < len(leaves)
    levels.append(is_leaf)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for i in order[lengths[order] > 0].tolist():
        code <<= int(lengths[i]) - last
        last = int(lengths[i])
        codes[i] = code
        code += 1
    return codes


def pack_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes as bits, high bits first, and the bit offset of every CHECKPOINTth id."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    word = at >> 5
    moved = codes[ids] << (np.uint64(64) - size.astype(np.uint64) - (at & 31).astype(np.uint64))
    words = int(word[-1]) + 3 if len(ids) else 2
    bits = np.bincount(word, (moved >> np.uint64(32)).astype(np.float64), words) + np.bincount(word + 1, (moved & np.uint64(0xFFFFFFFF)).astype(np.float64), words)
    return bits.astype(np.uint32).astype(">u4").tobytes(), at[::CHECKPOINT]


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each value of the next bits: the id and the length of its code; and the number of those bits."""
    width = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spread = 1 << (width - lengths[order].astype(np.int64))
    ids, sizes = np.zeros(1 << width, np.uint32), np.ones(1 << width, np.int64)
    ids[: spread.sum()] = np.repeat(order, spread)
    sizes[: spread.sum()] = np.repeat(lengths[order], spread)
    return ids, sizes, width


def unpack_ids(packed: bytes, starts: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ids of a block; every checkpoint is a lane of its own."""
    ids, sizes, width = table
    words = np.frombuffer(packed, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = starts.astype(np.int64)
    out = np.empty((CHECKPOINT, len(at)), np.uint32)
    mask = (1 << width) - 1
    for k in range(min(CHECKPOINT, n)):
        if k == (n - 1) % CHECKPOINT + 1:  # the last lane may be shorter
            at = at[:-1]
        value = (pairs[at >> 5] >> (64 - width - (at & 31)).astype(np.uint64)).astype(np.int64) & mask
        out[k, : len(at)] = ids[value]
        at = at + sizes[value]
    return out.T.reshape(-1)[:n]


def write_token_files(docs: DataFrame, tokenizer_json: str, order_by: list[Column], key: str = "doc_id", text: str = "text", end_id: int = 1) -> str:
    """Encode whole texts, append ``end_id`` to each, and write them in order; returns the new folder.

    Null and empty texts hold the end id alone. Rows with a null key or a key
    that occurs before are documents too; ties in ``order_by`` are ordered by their ids.
    The folder lies in the session's shared folder.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "token_files")
    source = spark.sparkContext.broadcast(tokenizer_json)
    size = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)
    kind = np.uint16 if max(size, end_id + 1) <= 1 << 16 else np.uint32
    named = docs.select(F.col(key).alias("key"), F.struct(*order_by).alias("place"), F.col(text).alias("text"))
    end = np.array([end_id], kind)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(source.value)
        for batch in batches:
            for low, high, data, at in text_groups(batch.column("text")):
                found = encoder.encode(data, at)
                ids = pa.array([np.concatenate([x.astype(kind), end]).tobytes() for x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([*(c.slice(low, high - low) for c in batch.columns[:2]), ids], ["key", "place", "ids"])

    schema = f"key {named.schema['key'].dataType.simpleString()}, place {named.schema['place'].dataType.simpleString()}, ids binary"
    named.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(f"{folder}/ids")
    ids = spark.read.schema(schema).parquet(f"{folder}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(max(size, end_id + 1), np.int64)
        for batch in batches:
            for x in batch.column(0):
                total += np.bincount(np.frombuffer(x.as_buffer(), kind), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counted = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # one row per id of the vocabulary
    counts = np.zeros(max(size, end_id + 1), np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts, max(16, len(counts).bit_length() + 1))
    codes = canonical_codes(lengths)
    spark.createDataFrame([(i, int(lengths[i])) for i in np.flatnonzero(lengths).tolist()], "id long, bits int").coalesce(1).write.parquet(f"{folder}/codebook")
    key_type = pa.list_(_arrow_type(ids, "key"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, size, keys, held = TaskContext.get().partitionId(), 0, 0, [], []

        def block() -> pa.RecordBatch:
            sizes, found = [len(x) for x in held], np.concatenate(held)
            packed, starts = pack_ids(found, codes, lengths)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([keys], key_type), pa.array([sizes], pa.list_(pa.int64())), pa.array([packed], pa.binary()), pa.array([starts], pa.list_(pa.int64()))],
                ["part", "before", "keys", "sizes", "packed", "starts"],
            )

        for batch in batches:
            for k, x in zip(batch.column("key").to_pylist(), batch.column("ids"), strict=True):
                x = np.frombuffer(x.as_buffer(), kind)
                if held and size + len(x) > BLOCK_IDS:
                    yield block()
                    before, size = before + size, 0
                    keys, held = [], []
                size += len(x)
                keys.append(k)
                held.append(x)
        if held:
            yield block()

    in_order = ids.repartitionByRange("place").sortWithinPartitions("place", "ids").select("key", "ids")
    in_order.mapInArrow(blocks, f"part int, before long, keys array<{ids.schema['key'].dataType.simpleString()}>, sizes array<long>, packed binary, starts array<long>").write.parquet(f"{folder}/blocks")
    return folder


def _arrow_type(table: DataFrame, column: str) -> pa.DataType:
    return table.limit(0).select(column).toArrow().schema.field(0).type


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids) per document: ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    book = spark.read.parquet(f"{folder}/codebook").toPandas()  # one row per id of the vocabulary
    lengths = np.zeros(int(book["id"].max() if len(book) else 0) + 1, np.uint8)
    lengths[book["id"]] = book["bits"]
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(lengths)
        for batch in batches:
            for k in range(len(batch)):
                part, before, keys, sizes, packed, starts = (c[k] for c in batch.columns)
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                ids = unpack_ids(packed.as_py(), starts.values.to_numpy(), int(ends[-1]), table).astype("<u4")
                rows = pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sizes), part.as_py()), pa.int32()), keys.values, pa.array(before.as_py() + ends - sizes), pa.array(sizes), rows], ["part", "key", "start", "n_tokens", "ids"])

    totals = [(r[0], r[1]) for r in blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).orderBy("part").collect()]  # one row per written part
    offsets = np.cumsum([0, *(n for _, n in totals)]).tolist()
    parts = spark.createDataFrame([(p, o) for (p, _), o in zip(totals, offsets, strict=False)], "part int, offset long")
    found = blocks.select("part", "before", "keys", "sizes", "packed", "starts").mapInArrow(decode, f"part int, key {key_type}, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(parts), "part").select(F.col("key").alias(key), (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")

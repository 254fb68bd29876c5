"""Language-model scores of documents, and a word-frequency baseline.

The model is one layer of causal self-attention over subword ids, written in
numpy. Every id has a vector of its own as context. The next id is predicted in
two steps, both from the context: its class among all classes, then the id among
those of its class; classes hold ids of similar frequency. All tasks train copies
on their own documents; the copies are averaged after each round. Long texts are
scored in overlapping windows that count each id once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.llm.token_files import _encoder, forget_encoder
from tabscope.llm.words import SPACED, Words, find_words, text_groups
from tabscope.session import new_output_dir, shared_dir

#: Ids that a window holds, and those at its start that only give context.
WINDOW, CONTEXT = 32, 8
#: Classes of ids, at most.
CLASSES = 64
WIDTH = 16
#: Words whose counts every task gets; the counts of all others are joined.
COMMON_WORDS = 1 << 18
#: Rows of weights that are averaged together.
_BLOCK = 4096
_LATER = np.tril(np.full((WINDOW, WINDOW), -1e9, np.float32), -1)


@dataclass
class Classes:
    """Ids by frequency, cut into classes. Weights and windows number ids by their ``rank``; ``first`` has the first rank of each class and the end."""

    rank: np.ndarray
    first: np.ndarray
    of: np.ndarray
    class_share: np.ndarray
    share: np.ndarray

    def members(self, ranks: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Each class of several ids that occurs: its ranks, and places in the sorted ``ranks`` that hold one of them."""
        cuts = np.searchsorted(ranks, self.first)
        for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.first) > 1)).tolist():
            ids = slice(int(self.first[k]), int(self.first[k + 1]))
            most = max((1 << 21) // (ids.stop - ids.start), 1)
            for a in range(int(cuts[k]), int(cuts[k + 1]), most):
                yield ids, slice(a, min(a + most, int(cuts[k + 1])))


def id_classes(counts: np.ndarray) -> Classes:
    """Classes in which the square roots of the ids' shares add up to about the same: that keeps the work for an average id least."""
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(counts), np.int64)
    rank[order] = np.arange(len(counts))
    smooth = counts[order] + 0.1
    size = np.sqrt(smooth / smooth.sum() + 0.01 / len(counts))
    _, of = np.unique(((np.cumsum(size) - size / 2) / size.sum() * CLASSES).astype(np.int64), return_inverse=True)
    sums = np.bincount(of, smooth)
    return Classes(rank, np.searchsorted(of, np.arange(len(sums) + 1)), of, np.log(sums / sums.sum()).astype(np.float32), np.log(smooth / sums[of]).astype(np.float32))


def initial_weights(classes: Classes) -> dict[str, np.ndarray]:
    """Weights that predict each id by its share of the corpus. The last row of ``embed`` stands for the start of a text."""
    rng = np.random.default_rng(11)
    n, k = len(classes.of), len(classes.class_share)
    shapes = {"embed": (n + 1, WIDTH), "place": (WINDOW, WIDTH)} | dict.fromkeys(("query", "key", "value", "hidden"), (WIDTH, WIDTH))
    weights = {name: (rng.normal(size=s) * 0.2).astype(np.float32) for name, s in shapes.items()}
    return weights | {"class": np.zeros((k, WIDTH), np.float32), "bias": classes.class_share[:, None].copy(), "member": np.zeros((n, WIDTH), np.float32)}


def _attend(w: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """What each place of each window knows of the ids up to it, last, and before it what the gradient needs.

    Attention is kept as (window, place attended to, place), so that sums over the former run along whole rows.
    """
    x = (w["embed"][inputs] + w["place"]).reshape(-1, WIDTH)
    q, k, v = ((x @ w[name]).reshape(*inputs.shape, WIDTH) for name in ("query", "key", "value"))
    q *= WIDTH**-0.5
    a = k @ q.transpose(0, 2, 1)
    a += _LATER
    a -= a.max(1, keepdims=True)
    np.exp(a, out=a)
    a /= a.sum(1, keepdims=True)
    return x, q, k, v, a, x + (a.transpose(0, 2, 1) @ v).reshape(-1, WIDTH)


def _by_target(targets: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places that count, in order of their targets, and these targets; so each class has a run of places."""
    at = np.flatnonzero(counted)
    wanted = targets.ravel()[at]
    order = np.argsort(wanted, kind="stable")
    return at[order], wanted[order]


def _choose(z: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Log probability of the wanted row of each column; ``z`` becomes the probabilities of all."""
    z -= z.max(0)
    raw = z[wanted, np.arange(len(wanted))]
    np.exp(z, out=z)
    sums = np.ones(len(z), z.dtype) @ z
    z /= sums
    return raw - np.log(sums)


def log_probabilities(w: dict[str, np.ndarray], classes: Classes, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Log probability of each target where it counts, else 0."""
    at, wanted = _by_target(targets, counted)
    y = _attend(w, inputs)[-1][at]
    y += np.tanh(y @ w["hidden"])
    some = _choose(w["class"] @ y.T + w["bias"], classes.of[wanted])
    for ids, run in classes.members(wanted):
        some[run] += _choose(w["member"][ids] @ y[run].T + classes.share[ids, None], wanted[run] - ids.start)
    found = np.zeros(targets.size, some.dtype)
    found[at] = some
    return found.reshape(targets.shape)


def gradient(w: dict[str, np.ndarray], classes: Classes, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> tuple[float, list[tuple]]:
    """Mean loss over the counted places, and its gradient as (name, rows, gradient of these rows, ids that it rests on)."""
    x, q, k, v, a, y = _attend(w, inputs)
    at, wanted = _by_target(targets, counted)
    n = max(len(at), 1)
    part = y[at]
    h = np.tanh(part @ w["hidden"])
    out = part + h
    mean = out / np.asarray(n, out.dtype)

    def choice(z: np.ndarray, row: np.ndarray) -> tuple[float, np.ndarray]:
        loss = -float(_choose(z, row).sum()) / n
        z[row, np.arange(len(row))] -= 1
        return loss, z

    loss, dz = choice(w["class"] @ out.T + w["bias"], classes.of[wanted])
    found = [("class", slice(None), dz @ mean, n), ("bias", slice(None), dz.sum(1, keepdims=True) / n, n)]
    d = dz.T @ w["class"]
    for ids, run in classes.members(wanted):
        member = w["member"][ids]
        more, dz = choice(member @ out[run].T + classes.share[ids, None], wanted[run] - ids.start)
        loss += more
        d[run] += dz.T @ member
        found.append(("member", ids, dz @ mean[run], run.stop - run.start))
    d /= n
    dh = d * (1 - h * h)
    found.append(("hidden", slice(None), part.T @ dh, n))
    dx = np.zeros_like(y)
    dx[at] = d + dh @ w["hidden"].T
    deep = dx.reshape(v.shape)
    ds = v @ deep.transpose(0, 2, 1)
    ds -= (ds * a).sum(1, keepdims=True)
    ds *= a
    for name, g in (("value", a @ deep), ("query", ds.transpose(0, 2, 1) @ k * np.asarray(WIDTH**-0.5, k.dtype)), ("key", ds @ q)):
        g = g.reshape(-1, WIDTH)
        found.append((name, slice(None), x.T @ g, n))
        dx += g @ w[name].T
    found.append(("place", slice(None), dx.reshape(v.shape).sum(0), n))
    order = np.argsort(inputs, axis=None, kind="stable")
    ids = inputs.ravel()[order]
    first = np.flatnonzero(np.diff(ids, prepend=-1))
    return loss, [*found, ("embed", ids[first], np.add.reduceat(dx[order], first), np.diff(first, append=len(ids)))]


class Trainer:
    """A copy of the weights that learns from texts given as ranks; ``seen`` counts for each row of weights the ids that it learnt from."""

    def __init__(self, weights: dict[str, np.ndarray], classes: Classes, seed: int) -> None:
        self.weights, self.classes, self.rng = {k: v.copy() for k, v in weights.items()}, classes, np.random.default_rng(seed)
        self.squares = {k: np.full(v.shape, 1e-6 if k not in ("embed", "member") else 1e-8, np.float32) for k, v in weights.items()}
        self.seen = {k: np.zeros(len(v)) for k, v in weights.items()}

    def learn(self, texts: list[np.ndarray]) -> None:
        """One pass over all windows of the texts, in mixed order."""
        inputs, targets, counted, _ = windows(texts, len(self.classes.of))
        mixed = self.rng.permutation(len(inputs))
        for k in range(0, len(mixed), 128):
            some = mixed[k : k + 128]
            for name, rows, g, n in gradient(self.weights, self.classes, inputs[some], targets[some], counted[some])[1]:
                squares = self.squares[name][rows] + g * g
                self.squares[name][rows] = squares
                g /= np.sqrt(squares, out=squares)
                g *= np.float32(0.05)
                self.weights[name][rows] -= g
                self.seen[name][rows] += n

    def blocks(self) -> Iterator[tuple[str, int, bytes, bytes, bytes]]:
        """(name, block, rows, times seen, values) of all weights that learnt something."""
        for name, seen in self.seen.items():
            rows = np.flatnonzero(seen)
            for some in np.split(rows, np.flatnonzero(np.diff(rows // _BLOCK)) + 1):
                if len(some):
                    yield name, int(some[0] // _BLOCK), some.tobytes(), seen[some].tobytes(), self.weights[name][some].tobytes()


def _average(table: pa.Table) -> pa.Table:
    """Mean of each row of weights over the copies, by how much each copy learnt for it."""
    rows, seen, values = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in table.column(c)]) for c, t in (("rows", np.int64), ("seen", np.float64), ("values", np.float32)))
    kept, of = np.unique(rows, return_inverse=True)
    sums = np.zeros((len(kept), len(values) // len(rows)))
    np.add.at(sums, of, values.reshape(len(rows), -1) * seen[:, None])
    sums /= np.bincount(of, seen)[:, None]
    return pa.table({"name": table.column("name")[:1], "rows": pa.array([kept.tobytes()], pa.binary()), "values": pa.array([sums.astype(np.float32).tobytes()], pa.binary())})


def windows(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets, which places count, and the text of each window; every id of every text counts once. ``start`` stands before each text."""
    sizes = np.array([len(t) for t in texts])
    step = WINDOW - CONTEXT
    number = np.maximum(-(-(sizes - CONTEXT) // step), 1)
    joined = np.concatenate([x for t in texts for x in ([start], t)] + [np.zeros(WINDOW + 1, np.int64)]).astype(np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    text = np.repeat(np.arange(len(texts)), number)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    place = turn[:, None] * step + np.arange(WINDOW)
    at = np.minimum((first[text])[:, None] + place, len(joined) - 2)
    counted = (place < sizes[text][:, None]) & ((turn == 0)[:, None] | (np.arange(WINDOW) >= CONTEXT))
    return joined[at], np.where(counted, joined[at + 1], 0), counted, text


def _common_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``COMMON_WORDS`` most frequent words in order, and log10(count + 0.1) of each."""
    found = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).orderBy("word").toPandas()
    return found["word"].to_numpy(np.int64), np.log10(found["n"].to_numpy(np.float64) + 0.1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) rows to (word, n), summed up over many texts at a time."""
    forget_encoder()

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        words, n = (np.concatenate(x) for x in zip(*held, strict=True))
        distinct, of = np.unique(words, return_inverse=True)
        return distinct, np.bincount(of, n, len(distinct)).astype(np.int64)

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for _, _, data, at in text_groups(batch.column(0)):
            held.append(np.unique(find_words(data, at, SPACED).hashes.view(np.int64), return_counts=True))
            if len(held) == 32:
                held = [merged(held)]
            if len(held[0][0]) > 1 << 19:
                yield pa.RecordBatch.from_arrays([*map(pa.array, merged(held))], ["word", "n"])
                held = []
    if held:
        yield pa.RecordBatch.from_arrays([*map(pa.array, merged(held))], ["word", "n"])


def _base_parts(found: Words, common: tuple[np.ndarray, np.ndarray]) -> list[pa.Array]:
    """For each text: the sum of the common words' logarithms, how many they are, and the other words with their counts."""
    texts, words = len(found.first) - 1, found.hashes.view(np.int64)
    text = np.repeat(np.arange(texts), np.diff(found.first))
    place = np.searchsorted(common[0], words)
    place[place == len(common[0])] = 0
    known = common[0][place] == words if len(common[0]) else np.zeros(len(words), bool)
    order = np.lexsort((words[~known], text[~known]))
    rare, of = words[~known][order], text[~known][order]
    new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(rare, prepend=rare[:1]) != 0))
    offsets = pa.array(np.searchsorted(of[new], np.arange(texts + 1)), pa.int32())
    lists = (pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (rare[new], np.diff(new, append=len(rare))))
    return [pa.array(np.bincount(text[known], common[1][place[known]], texts), pa.float64()), pa.array(np.bincount(text[known], minlength=texts)), *lists]


def score_documents(docs: DataFrame, learn: Column, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text", rounds: int = 3) -> DataFrame:
    """(doc_id, learn, n_tokens, n_known, train_tokens, base_score, score) for every row.

    ``learn`` tells which rows to learn from; null counts as no. Null texts are
    empty. ``score`` is the model's log10 probability of all subword ids of the text and its
    end. ``base_score`` adds log10((c + 0.1) / (N + 0.1 (V + 1))) over white-space separated words
    (A-Z lower-cased) and one end; ``n_tokens`` counts these, ``n_known`` those seen in learning texts, and ``train_tokens`` is N.
    Each round trains on every id of every learning text, in the windows that scoring uses. With nothing to learn from, all weights stay as they began.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    source = spark.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    words = rows.where("learn").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    common = spark.sparkContext.broadcast(_common_words(words))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = _encoder(source.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            for low, high, data, at in text_groups(batch.column("text")):
                part = batch.slice(low, high - low)
                ids = [x.astype(np.uint16 if len(encoder.ends) < 65536 else np.uint32).tobytes() for x in encoder.encode(data, at)]
                found = find_words(data, at, SPACED)
                columns = [part.column("doc_id"), part.column("learn"), pa.array(np.arange(row, row + len(part))), pa.array(np.diff(found.first) + 1), pa.array(ids, pa.binary()), *_base_parts(found, common.value)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "learn", "row", "n_tokens", "ids", "log_sum", "n_known", "rare", "times"])
                row += len(part)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, learn boolean, row long, n_tokens long, ids binary, log_sum double, n_known long, rare array<long>, times array<long>"
    folder = new_output_dir(spark, "model_ids")
    rows.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)

    counted, distinct = words.agg(F.sum("n"), F.count("*")).first()
    ends = stored.where("learn").count()
    total, vocabulary = (counted or 0) + ends, distinct + (ends > 0)

    size = int(max(_encoder(tokenizer_json).ends.shape[0], 1))
    kind, end = (np.uint16 if size < 65536 else np.uint32), size

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, np.int64)
        for batch in batches:
            for x in batch.column(0):
                found[:size] += np.bincount(np.frombuffer(x.as_buffer(), kind), minlength=size)
            found[end] += len(batch)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["id", "n"])

    id_counts = np.zeros(size + 1)
    totals = stored.where("learn").select("ids").mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # one row per id of the vocabulary
    id_counts[totals["id"]] = totals["n"]
    classes = id_classes(id_counts)
    layout = spark.sparkContext.broadcast(classes)

    def some_texts(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Row of the first text, and ranks of the ids of texts that together fit in memory many times."""
        rank, low, texts, held = layout.value.rank, 0, [], 0
        for row, x in enumerate(column):
            texts.append(rank[np.append(np.frombuffer(x.as_buffer(), kind).astype(np.int64), end)])
            held += len(texts[-1])
            if held >= 1 << 17 or row == len(column) - 1:
                yield low, texts
                low, texts, held = row + 1, [], 0

    weights = initial_weights(classes)
    for turn in range(rounds):
        start = spark.sparkContext.broadcast(weights)

        def train(batches: Iterator[pa.RecordBatch], start: Broadcast = start, turn: int = turn) -> Iterator[pa.RecordBatch]:
            forget_encoder()
            trainer = Trainer(start.value, layout.value, turn)
            for batch in batches:
                for _, texts in some_texts(batch.column(0)):
                    trainer.learn(texts)
            if found := list(trainer.blocks()):
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True), (pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)], ["name", "block", "rows", "seen", "values"])

        trained = stored.where("learn").select("ids").mapInArrow(train, "name string, block int, rows binary, seen binary, values binary")
        for name, rows, values in trained.groupBy("name", "block").applyInArrow(_average, "name string, rows binary, values binary").collect():  # a few vectors per id of the vocabulary
            at = np.frombuffer(rows, np.int64)
            weights[name][at] = np.frombuffer(values, np.float32).reshape(len(at), -1)
        start.unpersist()
    final = spark.sparkContext.broadcast(weights)

    given = ["doc_id", "learn", "row", "n_tokens", "log_sum", "n_known"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoder()
        for batch in batches:
            out = np.zeros(len(batch))
            for low, texts in some_texts(batch.column("ids")):
                row = low + len(texts)
                inputs, targets, counted, text_of = windows(texts, len(layout.value.of))
                for k in range(0, len(inputs), 512):
                    found = log_probabilities(final.value, layout.value, *(x[k : k + 512] for x in (inputs, targets, counted)))
                    out[low:row] += np.bincount(text_of[k : k + 512], found.sum(1, dtype=np.float64), row - low)
            yield pa.RecordBatch.from_arrays([*map(batch.column, given), pa.array(out / np.log(10))], [*given, "score"])

    scored = stored.select(*given, "ids").mapInArrow(score, f"doc_id {id_type}, learn boolean, row long, n_tokens long, log_sum double, n_known long, score double")
    rare = stored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), "w.times").join(words, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1) * F.col("times")).alias("rare_sum"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    log_sum = F.col("log_sum") + F.coalesce("rare_sum", F.lit(0.0))
    base = log_sum + float(np.log10(ends + 0.1)) - F.col("n_tokens") * float(np.log10(total + 0.1 * (vocabulary + 1)))
    known = F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)
    return scored.join(rare, "row", "left").select("doc_id", "learn", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")

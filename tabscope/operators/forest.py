"""Random forests for regression on numbers and on indicators of text columns.

Each row is kept as one byte per number (its bin) and per text column (its level).
For every depth, tasks add up weights and labels by tree, node and bin. One sum for each level
of a text column serves all its indicators, and the best split of a node follows from the sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscope.session import new_output_dir

#: Bins of a number, at most.
BINS = 32
#: Rows that one task reads, and rows that it works on at a time.
TASK_ROWS, _BLOCK = 1 << 20, 1 << 16
#: Nodes whose sums travel as one record.
_NODES = 64
#: A byte b goes right where b - start, which wraps round, is less than span. Leaves lead to themselves, and their span is 0.
_NODE = np.dtype([("input", np.int64), ("start", np.uint8), ("span", np.uint8), ("child", np.int64), ("value", np.float64), ("rows", np.float64), ("gain", np.float64), ("feature", np.int64)])
_SPLIT = np.dtype([("input", np.int64), ("cut", np.int64), ("gain", np.float64), ("rows", np.float64, 2), ("value", np.float64, 2)])
#: How often a row is drawn for a tree (Poisson, mean 1), by a random number of 16 bits.
_TIMES = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Inputs:
    """What the bytes of a row stand for: the features ``__f0 ...`` that each covers, and the thresholds of numbers.

    An input without thresholds covers indicators of which at most one is 1; its byte is the place of that one, from 1, or 0.
    """

    features: list[list[int]]
    thresholds: list[list[float] | None]

    def columns(self) -> list[Column]:
        place = lambda some: sum((F.col(f"__f{i}") * k for k, i in enumerate(some, 1)), F.lit(0)).cast("int")
        return [place(some) if t is None else F.col(f"__f{some[0]}").cast("double") for some, t in zip(self.features, self.thresholds, strict=True)]

    def to_bytes(self, columns: list[pa.Array]) -> np.ndarray:
        """One row of bytes for each input."""
        values = [x.to_numpy(zero_copy_only=False) for x in columns]
        return np.array([x if t is None else np.searchsorted(t, x) for x, t in zip(values, self.thresholds, strict=True)], np.uint8)

    def widths(self) -> list[int]:
        return [len(some if t is None else t) + 1 for some, t in zip(self.features, self.thresholds, strict=True)]


def _thresholds(df: DataFrame, numbers: list[str]) -> list[list[float]]:
    """Values between the bins of each number: between all values if they are few, else between bins of about as many rows."""
    found = []
    for q in df.approxQuantile(numbers, np.linspace(0, 1, 1025).tolist(), 0.0002) if numbers else []:
        values = np.unique(q)
        if len(values) > BINS:
            values = np.unique(np.array(q)[np.linspace(0, 1024, BINS).round().astype(int)])
        middle = values[:-1] / 2 + values[1:] / 2
        found.append(np.where(np.isfinite(middle), middle, values[:-1]).tolist())
    return found


def _leaves(tree: np.ndarray, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The node that each of the given rows reaches."""
    flat, first, node = data.ravel(), tree["input"] * data.shape[1], np.zeros(len(rows), np.int64)
    start, span, child = (np.ascontiguousarray(tree[x]) for x in ("start", "span", "child"))
    while True:
        after, place = child.take(node, mode="clip"), first.take(node, mode="clip")
        place += rows
        after += flat.take(place, mode="clip") - start.take(node, mode="clip") < span.take(node, mode="clip")
        if np.array_equal(after, node):
            return node
        node = after


def _sums(tree: np.ndarray, opened: np.ndarray, blocks: list[tuple], widths: list[int], seed: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each open node: how many drawn rows have each byte of each input, and the sum of their labels."""
    slot = np.full(len(tree), -1)
    slot[opened] = np.arange(len(opened))
    found = [[np.zeros((len(opened), w)) for w in widths] for _ in range(2)]
    for part, number, data, labels in blocks:
        times = _TIMES[np.random.default_rng((*seed, part, number)).integers(0, 1 << 16, len(labels), np.uint16)]
        rows = np.flatnonzero(times)
        at = slot[_leaves(tree, data, rows)]
        rows, at = rows[at >= 0], at[at >= 0]
        weight = times[rows].astype(np.float64)
        both = weight, weight * labels[rows]
        for j, w in enumerate(widths):
            cell = at * w
            cell += data[j].take(rows, mode="clip")
            for sums, x in zip(found, both, strict=True):
                sums[j] += np.bincount(cell, x, len(opened) * w).reshape(-1, w)
    return np.concatenate(found[0], 1), np.concatenate(found[1], 1)


def best_splits(n: np.ndarray, s: np.ndarray, inputs: Inputs) -> np.ndarray:
    """The split of each node that lowers the variance most, with rows and mean label of both sides; its gain is 0 where none does."""
    widths = inputs.widths()
    ends = np.cumsum(widths)
    whole = [x[:, : widths[0]].sum(1, keepdims=True) for x in (n, s)]
    left = [np.concatenate([total - x[:, e - w : e] if t is None else np.cumsum(x[:, e - w : e], 1) for e, w, t in zip(ends, widths, inputs.thresholds, strict=True)], 1) for x, total in zip((n, s), whole, strict=True)]
    right = [total - x for x, total in zip(left, whole, strict=True)]
    usable = (left[0] > 0.5) & (right[0] > 0.5)
    usable[:, [e - w for e, w, t in zip(ends, widths, inputs.thresholds, strict=True) if t is None]] = False  # byte 0 is no indicator
    before = whole[1] ** 2 / np.maximum(whole[0], 1)
    gain = np.where(usable, left[1] ** 2 / np.maximum(left[0], 1) + right[1] ** 2 / np.maximum(right[0], 1) - before, 0)
    best, node = gain.argmax(1), np.arange(len(n))
    found = np.zeros(len(n), _SPLIT)
    found["input"] = np.searchsorted(ends, best, "right")
    found["cut"] = best - (ends - widths)[found["input"]]
    found["gain"] = np.where(gain[node, best] > 1e-12 * before[:, 0], gain[node, best], 0)
    for side, (rows, labels) in enumerate((left, right)):
        found["rows"][:, side] = rows[node, best]
        found["value"][:, side] = labels[node, best] / np.maximum(rows[node, best], 1)
    return found


def _grown(tree: np.ndarray, opened: np.ndarray, splits: np.ndarray, inputs: Inputs) -> np.ndarray:
    """The tree with two new leaves below each open node that has a split."""
    opened, splits = opened[splits["gain"] > 0], splits[splits["gain"] > 0]
    number = np.array([t is not None for t in inputs.thresholds])[splits["input"]]
    tree = tree.copy()
    tree["input"][opened], tree["gain"][opened] = splits["input"], splits["gain"]
    tree["start"][opened], tree["span"][opened] = splits["cut"] + number, np.where(number, 255 - splits["cut"], 1)
    tree["feature"][opened] = [inputs.features[i][0 if t else cut - 1] for i, cut, t in zip(splits["input"], splits["cut"], number, strict=True)]
    tree["child"][opened] = len(tree) + 2 * np.arange(len(opened))
    new = np.zeros(2 * len(opened), _NODE)
    new["child"] = len(tree) + np.arange(len(new))
    new["rows"], new["value"] = splits["rows"].ravel(), splits["value"].ravel()
    return np.concatenate([tree, new])


class ForestModel(Model, MLReadable, MLWritable):
    """Adds ``prediction``, the mean over all trees, to a frame with the feature columns ``__f0 ...``."""

    def __init__(self, trees: list[np.ndarray], inputs: Inputs, mean: float) -> None:
        super().__init__()
        self.trees, self.inputs, self.mean = trees, inputs, mean

    @property
    def featureImportances(self) -> DenseVector:
        """How much each feature lowers the variance, averaged over the trees; adds up to 1."""
        total = np.zeros(max(i for some in self.inputs.features for i in some) + 1)
        for tree in self.trees:
            if tree["gain"].any():
                total += np.bincount(tree["feature"], tree["gain"], len(total)) / tree["gain"].sum()
        return Vectors.dense(total / (total.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = dataset.sparkSession.sparkContext.broadcast((self.trees, self.inputs, self.mean))

        @F.arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            trees, inputs, mean = model.value
            data = inputs.to_bytes(columns)
            rows = np.arange(data.shape[1])
            return pa.array(mean + sum(tree["value"][_leaves(tree, data, rows)] for tree in trees) / len(trees))

        return dataset.withColumn("prediction", predict(*self.inputs.columns()))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"inputs": asdict(self.model.inputs), "mean": self.model.mean})
        nodes = np.concatenate(self.model.trees)
        sizes = [len(tree) for tree in self.model.trees]
        place = {"tree": np.repeat(np.arange(len(sizes)), sizes), "node": np.concatenate([np.arange(n) for n in sizes])}
        columns = place | {x: nodes[x].astype(np.int64 if nodes[x].dtype == np.uint8 else nodes[x].dtype) for x in _NODE.names}
        self.sparkSession.createDataFrame(pa.table(columns)).write.parquet(f"{path}/nodes")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        found = self.sparkSession.read.parquet(f"{path}/nodes").orderBy("tree", "node").toPandas()
        nodes = np.zeros(len(found), _NODE)
        for x in _NODE.names:
            nodes[x] = found[x]
        model = ForestModel(np.split(nodes, np.flatnonzero(np.diff(found["tree"])) + 1), Inputs(**about["inputs"]), about["mean"])
        return model._resetUid(about["uid"])


def fit_forest(df: DataFrame, groups: list[list[int]], numbers: list[int], label: str, trees: int, seed: int, max_depth: int) -> ForestModel:
    """Fit to the feature columns ``__f0 ...`` of ``df``: ``groups`` of indicators of which at most one is 1, and ``numbers`` without nulls.

    Each tree draws as many rows as there are, with repeats, and tries all features at each split.
    """
    spark = df.sparkSession
    inputs = Inputs([*groups, *([i] for i in numbers)], [*([None] * len(groups)), *_thresholds(df, [f"__f{i}" for i in numbers])])
    rows, mean = df.agg(F.count(label), F.avg(label)).first()
    if not rows:
        raise ValueError("there are no rows to learn from")
    widths, parts = inputs.widths(), -(-rows // TASK_ROWS)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            data, labels = np.concatenate([x for x, _ in held], 1), np.concatenate([y for _, y in held])
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([number]), pa.array([data.tobytes()]), pa.array([labels.tobytes()])], ["part", "number", "data", "labels"])

        for batch in batches:
            held.append((inputs.to_bytes(batch.columns[:-1]), batch.column(batch.num_columns - 1).to_numpy() - mean))
            if sum(len(y) for _, y in held) >= _BLOCK:
                yield block()
                number, held = number + 1, []
        if held:
            yield block()

    folder, schema = new_output_dir(spark, "forest_rows"), "part long, number long, data binary, labels binary"
    named = [x.alias(f"c{i}") for i, x in enumerate(inputs.columns())]
    df.where(F.col(label).isNotNull()).select(*named, F.col(label).cast("double").alias("y")).repartition(parts).mapInArrow(to_blocks, schema).write.parquet(folder)
    shares = min(-(-2 * spark.sparkContext.defaultParallelism // parts), trees)  # of the trees, each for tasks of its own
    stored = spark.read.schema(schema).parquet(folder).select("*", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    stored = stored.repartitionById(parts * shares, (F.col("part") * shares + F.col("share")).cast("int"))

    def add_up(table: pa.Table) -> pa.Table:
        n, s = (sum(np.frombuffer(x.as_buffer(), t).astype(np.float64) for x in table.column(c)) for c, t in (("n", np.int32), ("s", np.float64)))
        splits = best_splits(n.reshape(-1, sum(widths)), s.reshape(-1, sum(widths)), inputs)
        return pa.table({"tree": table.column("tree")[:1], "first": table.column("first")[:1], "splits": pa.array([splits.tobytes()])})

    root = np.zeros(1, _NODE)
    root["rows"] = rows
    forest, begun = [root] * trees, [0] * trees
    for _ in range(max_depth):
        opened = [first + np.flatnonzero(tree["rows"][first:] > 1) for tree, first in zip(forest, begun, strict=True)]
        if not any(map(len, opened)):
            break
        state = spark.sparkContext.broadcast((forest, opened))

        def sums(batches: Iterator[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            blocks, share = [], 0
            for batch in batches:
                for part, number, data, labels, share in zip(*batch.columns, strict=True):
                    y = np.frombuffer(labels.as_buffer())
                    blocks.append((part.as_py(), number.as_py(), np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, len(y)), y))
                    share = share.as_py()
            for k in range(share, trees, shares) if blocks else ():
                tree, nodes = (x[k] for x in state.value)
                n, s = _sums(tree, nodes, sorted(blocks, key=lambda b: b[:2]), widths, (seed, k))
                for a in range(0, len(nodes), _NODES):
                    record = [k], [a], [n[a : a + _NODES].astype(np.int32).tobytes()], [s[a : a + _NODES].tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in record], ["tree", "first", "n", "s"])

        added = stored.mapInArrow(sums, "tree long, first long, n binary, s binary").groupBy("tree", "first").applyInArrow(add_up, "tree long, first long, splits binary")
        splits: list[list[np.ndarray]] = [[] for _ in range(trees)]
        for k, _, found in sorted(added.collect()):  # a few numbers per node
            splits[k].append(np.frombuffer(found, _SPLIT))
        begun = [len(tree) for tree in forest]
        forest = [_grown(tree, nodes, np.concatenate(some), inputs) if some else tree for tree, nodes, some in zip(forest, opened, splits, strict=True)]
        state.unpersist()
    return ForestModel(forest, inputs, mean)

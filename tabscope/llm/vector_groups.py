"""Groups of near-equal vectors by an epsilon grid order join.

Cosine similarity of at least s means a distance of at most sqrt(2 - 2 s)
between unit vectors. Vectors are projected on their leading principal axes,
sorted by the cells of a grid of that width, and cut into blocks. Blocks too far apart in
any of the axes are never compared; the others are joined by halving both
sequences, again leaving out what is provably too far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.components import connected_components
from tabscope.session import shared_dir

#: Vectors in a block, and the size at which halving stops.
BLOCK, LEAF = 1024, 128
#: Principal axes that order the grid, and those whose ranges rule blocks out.
ORDERED, BOUNDED = 4, 16


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(vectors).max(axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums and products of unit vectors, for each dimension that occurs."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = np.diff(batch.column("embedding").offsets.to_numpy())
        values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
        for d in np.unique(sizes).tolist():
            u = _units(values[np.repeat(sizes == d, sizes)].reshape(-1, d))
            u = np.hstack([np.ones((len(u), 1)), u])
            sums[d] = sums.get(d, 0) + u.T @ u
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.ravel().tolist() for s in sums.values()], pa.list_(pa.float64()))], ["d", "sums"])


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading axes by dimension; what is collected has the size of one covariance matrix for each."""
    parts = vectors.select("embedding").mapInArrow(_moments, "d int, sums array<double>")
    totals = parts.select("d", F.posexplode("sums").alias("k", "v")).groupBy("d", "k").agg(F.sum("v").alias("v")).toPandas()
    axes = {}
    for d, rows in totals.groupby("d"):
        m = np.zeros((d + 1) ** 2)
        m[rows["k"]] = rows["v"]
        m = m.reshape(d + 1, d + 1) / m[0]
        _, found = np.linalg.eigh(m[1:, 1:] - np.outer(m[0, 1:], m[0, 1:]))
        axes[int(d)] = found[:, ::-1][:, :BOUNDED]
    return axes


class _Links:
    """Links between two blocks: how many each vector has, and enough of them to keep what is connected connected."""

    def __init__(self, a: tuple, b: tuple, similarity: float, same: bool) -> None:
        (self.x, self.p, self.nx, self.wx), (self.y, self.q, self.ny, self.wy) = a, b
        self.similarity, self.same, self.far = similarity, same, 2 - 2 * similarity + 1e-9
        self.count = {}
        self.edges: list[tuple[int, int]] = []
        self.links_x, self.links_y = np.zeros(len(self.x), np.int64), np.zeros(len(self.y), np.int64)
        self.join(0, len(self.x), 0, len(self.y))

    def join(self, a: int, b: int, c: int, d: int) -> None:
        if self.same and c < a or a == b or c == d:
            return
        p, q = self.p[a:b], self.q[c:d]
        gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
        if gap @ gap > self.far:
            return
        if b - a > LEAF or d - c > LEAF:
            m, n = (a + b + 1) // 2, (c + d + 1) // 2
            for i, j in ((a, m), (m, b)):
                self.join(i, j, c, n)
                self.join(i, j, n, d)
            return
        near = self.x[a:b] @ self.y[c:d].T >= self.similarity
        if self.same and a == c:
            near = np.triu(near, 1)
        if not near.any():
            return
        self.links_x[a:b] += near @ self.wy[c:d]
        self.links_y[c:d] += near.T @ self.wx[a:b]
        rows, columns = np.nonzero(near.any(1))[0], np.nonzero(near.any(0))[0]
        near = near[np.ix_(rows, columns)]
        left, last = np.arange(len(rows)), None
        while last is None or (left != last).any():  # spread the lowest row to all that it reaches
            last = left
            top = np.where(near, left[:, None], len(rows)).min(0)
            left = np.minimum(left, np.where(near, top, len(rows)).min(1))
        heads = self.nx[a + rows[left]]
        self.edges += zip(self.nx[a + rows].tolist(), heads.tolist(), strict=True)
        self.edges += zip(self.ny[c + columns].tolist(), self.nx[a + rows[top]].tolist(), strict=True)


def near_equal_vectors(vectors: DataFrame, similarity: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Vectors link when their labels are equal and not null, they have as many
    components, and their cosine, in double precision, is at least
    ``similarity``. A vector that is null, empty, zero or holds a null or
    non-finite component links with nothing. ``n_links`` counts the other rows
    linked directly, copies of the same vector included; ``component_id`` is
    the smallest id reachable; ``kept`` marks the row with that id. Equal
    vectors are compared once for all their rows. A row without an id takes part and is never kept.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"), F.col(label).alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite, F.lit(False))
    distinct = rows.where(usable).groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("low"))
    distinct = distinct.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    axes = _principal_axes(distinct)
    width = float(np.sqrt(2 - 2 * similarity))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for v in batch.column("embedding"):
                v = v.values.to_numpy(zero_copy_only=False)
                places.append((_units(v[None]) @ axes[len(v)])[0].tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.list_(pa.float64()))], [*batch.schema.names, "place"])

    label_type = rows.schema["label"].dataType.simpleString()
    element = rows.schema["embedding"].dataType.simpleString()
    placed = distinct.select("label", "embedding", "copies", "node").mapInArrow(project, f"label {label_type}, embedding {element}, copies long, node long, place array<double>")
    cells = [F.floor(F.get("place", F.lit(k)) / width) for k in range(ORDERED)]
    order = [F.col("label"), F.size("embedding"), *cells, F.col("node")]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, kind = TaskContext.get().partitionId() << 33, [], None

        def block() -> pa.RecordBatch:
            labels, found, copies, nodes, places = zip(*held, strict=True)
            places = np.array(places)
            packed = [np.array(x, t).tobytes() for x, t in ((found, np.float64), (places, np.float64), (nodes, np.int64), (copies, np.int64))]
            arrays = [[number], [labels[0]], [len(found[0])], [places.min(0).tolist()], [places.max(0).tolist()], *([x] for x in packed)]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(arrays, types, strict=True)], names)

        for batch in batches:
            types = [pa.int64(), batch.schema.field("label").type, pa.int32(), *[pa.list_(pa.float64())] * 2, *[pa.binary()] * 4]
            names = ["block", "label", "d", "low", "high", "vectors", "places", "nodes", "copies"]
            columns = [batch.column(c) for c in ("label", "embedding", "copies", "node", "place")]
            for row in zip(columns[0].to_pylist(), (v.values.to_numpy(zero_copy_only=False) for v in columns[1]), *(c.to_pylist() for c in columns[2:]), strict=True):
                if held and (len(held) == BLOCK or kind != (row[0], len(row[1]))):
                    yield block()
                    number, held = number + 1, []
                kind = (row[0], len(row[1]))
                held.append(row)
        if held:
            yield block()

    stored = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(blocks, f"block long, label {label_type}, d int, low array<double>, high array<double>, vectors binary, places binary, nodes binary, copies binary").checkpoint()
    cell = lambda c, more: (F.floor(F.get(c, F.lit(0)) / width) + more).cast("long")
    ranges = stored.select("block", "label", "d", "low", "high")
    a = ranges.withColumn("cell", F.explode(F.sequence(cell("low", 0), cell("high", 0)))).alias("a")
    b = ranges.withColumn("cell", F.explode(F.sequence(cell("low", -1), cell("high", 1)))).alias("b")
    gap = F.expr("aggregate(zip_with(zip_with(a.low, b.high, (x, y) -> x - y), zip_with(b.low, a.high, (x, y) -> x - y), (x, y) -> greatest(x, y, 0D)), 0D, (s, x) -> s + x * x)")
    pairs = a.join(b, F.expr("a.label = b.label and a.d = b.d and a.cell = b.cell and a.block <= b.block")).where(gap <= width * width + 1e-9).select(F.col("a.block").alias("a"), F.col("b.block").alias("b")).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {n: batch.column(n)[k].as_py() for n in batch.schema.names}
                sides = []
                for s in "ab":
                    nodes = np.frombuffer(row[f"nodes_{s}"], np.int64)
                    sides.append((_units(np.frombuffer(row[f"vectors_{s}"]).reshape(len(nodes), -1)), np.frombuffer(row[f"places_{s}"]).reshape(len(nodes), -1), nodes, np.frombuffer(row[f"copies_{s}"], np.int64)))
                found = _Links(*sides, similarity, row["a"] == row["b"])
                counts = [(n, c, None) for nodes, links in ((found.nx, found.links_x), (found.ny, found.links_y)) for n, c in zip(nodes[links > 0].tolist(), links[links > 0].tolist(), strict=True)]
                out = [*counts, *((n, 0, m) for n, m in {e for e in found.edges if e[0] != e[1]})]
                nodes, links, others = zip(*out, strict=True) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (nodes, links, others)], ["node", "links", "other"])

    side = lambda s: stored.select(F.col("block").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("vectors", "places", "nodes", "copies")))
    found = pairs.join(side("a"), "a").join(side("b"), "b").repartition("a", "b").mapInArrow(compare, "node long, links long, other long").checkpoint()
    groups = connected_components(found.where("other is not null"), "node", "other")
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.join(groups, "node", "left").join(counted, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    lowest = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    answer = nodes.join(lowest, "component").select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where(usable).join(answer, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))

"""Sums behind the correlations of many column pairs, as matrix products over blocks of columns.

Each task multiplies the values of its rows, and the masks of those present,
block by block, so a row is never expanded into its column pairs. The resulting
matrices add up over tasks, and pairs keep their own counts where values are missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns in one block; a task holds six numbers for each pair of columns.
BLOCK = 128
#: Values multiplied at once.
_CELLS = 1 << 21
#: A spread below this share of the squares is rounding.
_ROUNDING = 1e-13


def _products(x: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(left block, right block, sums) over rows of values, where NaN is missing; sums: pairs, a, b, a², b², ab."""
    there = ~np.isnan(x)
    x, there = np.where(there, x, 0.0), there.astype(np.float64)
    blocks = [slice(k, k + BLOCK) for k in range(0, x.shape[1], BLOCK)]
    for i, left in enumerate(blocks):
        a, has_a = x[:, left].T, there[:, left].T
        for j, right in enumerate(blocks[i:], start=i):
            b, has_b = x[:, right], there[:, right]
            yield i, j, np.stack([has_a @ has_b, a @ has_b, has_a @ b, a**2 @ has_b, has_a @ b**2, a @ b])


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[int, int], np.ndarray] = {}
    current = None

    def flush() -> pa.RecordBatch:
        at, sums = zip(*held.items(), strict=True)
        return pa.RecordBatch.from_arrays([pa.array([current] * len(at), pa.string()), *(pa.array(x, pa.int32()) for x in zip(*at, strict=True)), pa.array([s.tobytes() for s in sums], pa.binary())], ["key", "left_block", "right_block", "sums"])

    for batch in batches:
        keys = batch.column(0).to_pylist()
        starts = [k for k in range(len(keys)) if k == 0 or keys[k] != keys[k - 1]]
        for low, high in zip(starts, [*starts[1:], len(keys)], strict=True):
            if keys[low] != current:
                if held:
                    yield flush()
                held, current = {}, keys[low]
            lists = batch.column(1).slice(low, high - low)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(high - low, -1)
            step = max(1, _CELLS // max(values.shape[1], 1))
            for k in range(0, len(values), step):
                for i, j, sums in _products(values[k : k + step]):
                    held[i, j] = held[i, j] + sums if (i, j) in held else sums
    if held:
        yield flush()


def _pair_rows(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for sums in batch.column("sums"):
            sums = np.frombuffer(sums.as_buffer(), np.float64)
            total = sums if total is None else total + sums
    left, right = key[1].as_py(), key[2].as_py()
    width = BLOCK if left < right else int(np.sqrt(len(total) // 6))
    total = total.reshape(6, width, -1)
    a, b = np.indices(total.shape[1:])
    upper = (a <= b) | (left < right)
    yield pa.RecordBatch.from_arrays(
        [pa.array([key[0].as_py()] * int(upper.sum()), pa.string()), pa.array((a + left * BLOCK)[upper], pa.int32()), pa.array((b + right * BLOCK)[upper], pa.int32()), *(pa.array(t[upper]) for t in total)],
        ["key", "a", "b", "n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"],
    )


def comoments(rows: DataFrame) -> DataFrame:
    """(key, a, b, n, mean_a, mean_b, sxx, syy, sxy) for each key and pair of places a <= b.

    ``rows``: key (text) and values, an array<double> of the same length for all
    rows of a key. Null and NaN are missing. Values should be taken from about
    their middle, so that sums of squares keep their digits.
    """
    partial = rows.select("key", "values").mapInArrow(_partial_sums, "key string, left_block int, right_block int, sums binary")
    pairs = partial.groupBy("key", "left_block", "right_block").applyInArrow(_pair_rows, "key string, a int, b int, n double, sum_a double, sum_b double, sum_aa double, sum_bb double, sum_ab double")
    n = F.nullif("n", F.lit(0.0))

    def spread(squares: str, total: str) -> F.Column:
        found = F.col(squares) - F.col(total) * F.col(total) / n
        return F.when(found > _ROUNDING * F.col(squares), found).otherwise(F.when(n.isNotNull(), 0.0))

    return pairs.select(
        "key", "a", "b", F.col("n").cast("bigint").alias("n"), (F.col("sum_a") / n).alias("mean_a"), (F.col("sum_b") / n).alias("mean_b"),
        spread("sum_aa", "sum_a").alias("sxx"), spread("sum_bb", "sum_b").alias("syy"), (F.col("sum_ab") - F.col("sum_a") * F.col("sum_b") / n).alias("sxy"))

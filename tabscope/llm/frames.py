"""Small helpers for DataFrames that pass through Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Many (key, number) pairs in one row for each part, so that a shuffle moves few large rows.
PACKED = "part int, keys binary, grams binary"


def schema_with(docs: DataFrame, added: str) -> StructType:
    """The schema of ``docs`` followed by the columns that ``added`` declares."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])


def packed_rows(part: np.ndarray, keys: np.ndarray, grams: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each part, holding its keys and numbers as bytes."""
    order = np.argsort(part, kind="stable")
    part, keys, grams = part[order], keys[order], grams[order]
    at = np.flatnonzero(np.diff(part, prepend=-1))
    for k in range(0, len(at), 64):
        cuts = [*at[k : k + 65], len(part)][: len(at[k : k + 64]) + 1]
        spans = list(zip(cuts[:-1], cuts[1:], strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[cuts[:-1]], pa.int32()), pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([grams[a:b].tobytes() for a, b in spans], pa.binary())],
            ["part", "keys", "grams"],
        )


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column(c)]) for c in ("keys", "grams"))

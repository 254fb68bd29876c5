"""Reshaping helpers: wide tables to long (column_name, value) form.

Per-column statistics are computed by unpivoting the columns of interest into
rows and grouping by column name. The unpivot and the partial aggregation run
in the same stage, so only one small partial row per column and task is
shuffled, however many rows the table has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.functions.columns import as_double, col, fields, schema_of


def ordinals(df: DataFrame) -> dict[str, int]:
    return {name: i for i, name, _ in fields(df)}


def numeric_long(df: DataFrame, cols: list[str], keep=()) -> DataFrame:
    """(keep..., column_name, ordinal, value) with value as double and NaN as null."""
    sch = schema_of(df)
    ords = ordinals(df)
    sel = df.select(*[col(k).alias(f"__k{j}") for j, k in enumerate(keep)],
                    *[as_double(c, sch[c]).alias(f"__v{i}") for i, c in enumerate(cols)])
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(ords[c]).alias("ordinal"), F.col(f"__v{i}").alias("value"))
        for i, c in enumerate(cols)
    ])
    out = sel.select(*[F.col(f"__k{j}").alias(k) for j, k in enumerate(keep)], F.inline(items))
    return out


def string_long(df: DataFrame, cols: list[str], keep=()) -> DataFrame:
    """(keep..., column_name, ordinal, value) with value cast to string."""
    ords = ordinals(df)
    sel = df.select(*[col(k).alias(f"__k{j}") for j, k in enumerate(keep)],
                    *[col(c).cast("string").alias(f"__v{i}") for i, c in enumerate(cols)])
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(ords[c]).alias("ordinal"), F.col(f"__v{i}").alias("value"))
        for i, c in enumerate(cols)
    ])
    return sel.select(*[F.col(f"__k{j}").alias(k) for j, k in enumerate(keep)], F.inline(items))


def rows_to_long(one_row: DataFrame, structs: list) -> DataFrame:
    """Turn a one-row aggregate into one row per struct in ``structs``."""
    return one_row.select(F.inline(F.array(*structs)))

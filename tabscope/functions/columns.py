"""Schema helpers: quoting, type families and missing-value handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
TEMPORAL_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)

# Money-like column names: a numeric column whose lower-cased name contains one
# of these words is treated as a KPI.
KPI_WORDS = ("revenue", "sales", "income", "profit", "amount", "cost", "price", "gmv", "margin")


def col(name: str) -> Column:
    """Reference a column by its exact name, even with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES)


def is_float(dt: T.DataType) -> bool:
    return isinstance(dt, FLOAT_TYPES)


def is_temporal(dt: T.DataType) -> bool:
    return isinstance(dt, TEMPORAL_TYPES)


def is_string(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def fields(df: DataFrame):
    """(ordinal, name, type) for every column, ordinal 1-based."""
    return [(i + 1, f.name, f.dataType) for i, f in enumerate(df.schema.fields)]


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType) and f.name not in exclude]


def kpi_columns(df: DataFrame) -> list[str]:
    """Numeric columns whose name marks them as money-like, in schema order."""
    return [
        f.name
        for f in df.schema.fields
        if is_numeric(f.dataType) and any(w in f.name.lower() for w in KPI_WORDS)
    ]


def clean(name: str, dt: T.DataType) -> Column:
    """The column with NaN turned into null, so NaN and null are one missing value."""
    c = col(name)
    if is_float(dt):
        return F.nanvl(c, F.lit(None).cast(dt))
    return c


def as_double(name: str, dt: T.DataType) -> Column:
    """A numeric column as double with NaN turned into null."""
    return F.nanvl(col(name).cast("double"), F.lit(None).cast("double"))


def present(name: str, dt: T.DataType) -> Column:
    """Neither null nor NaN, written so the null test is pushed into the scan."""
    c = col(name)
    if is_float(dt):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def is_missing(name: str, dt: T.DataType) -> Column:
    c = col(name)
    if is_float(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def schema_of(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}

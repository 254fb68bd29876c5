"""How far the values of each column move from one month's rows to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.columns import as_double, is_numeric, present, schema_of


def _range_of(value) -> F.Column:
    """Number of the range that a value lies in: ranges keep the order of values, 256 of them each time 1 + |value| doubles."""
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * 256).cast("long")


def monthly_drift(df: DataFrame, time: str, columns: list[str]) -> DataFrame:
    """Each month with rows against the latest one before it, column by column: rows, missing shares and ``distance``.

    The distance of text columns is half the summed difference between the
    values' shares in the two months, that of numbers the largest difference
    between their cumulative shares. It is null if a month has no values.

    Rows are counted per month and value first. Cumulative counts are then
    formed within narrow ranges of values and put together from the ranges'
    totals, so no task sorts a whole month.
    """
    types = schema_of(df)
    numbers = [c for c in columns if is_numeric(types[c])]
    month = F.to_date(F.trunc(time, "month")).alias("month")
    totals = df.groupBy(month).agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(present(c, types[c])).alias(f"present_{k}") for k, c in enumerate(columns)])
    by_month = Window.partitionBy("column_name").orderBy("month")
    months = totals.select("month", "rows", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"present_{k}").alias("present")) for k, c in enumerate(columns)])))
    months = months.select("*", F.lead("month").over(by_month).alias("next"), *[F.lag(c).over(by_month).alias(f"previous_{c}") for c in ("rows", "present")])

    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(c in numbers).alias("is_number"), (as_double(c, types[c]) if c in numbers else F.lit(None).cast("double")).alias("number"),
        (F.lit(None).cast("string") if c in numbers else F.col(c).cast("string")).alias("text")) for c in columns])
    counts = df.select(month, F.inline(cells)).where("number is not null or text is not null").groupBy("month", "column_name", "is_number", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    sides = F.array(F.struct(F.col("month").alias("m"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
                    F.struct(F.col("next").alias("m"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))
    value = ["column_name", "is_number", "number", "text"]
    both = counts.join(months.select("month", "column_name", "next"), ["month", "column_name"]).select(*value, F.inline(sides)).where("m is not null")
    both = both.groupBy(F.col("m").alias("month"), *value).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    both = both.join(months.where("present > 0 and previous_present > 0").select("month", "column_name", "present", "previous_present"), ["month", "column_name"])

    share = lambda now, before: F.col(now) / F.col("present") - F.col(before) / F.col("previous_present")
    pair = ["month", "column_name"]
    of_text = both.where("not is_number").groupBy(pair).agg((F.sum(F.abs(share("now", "before"))) / 2).alias("distance"))
    ranges = both.where("is_number").withColumn("range", _range_of(F.col("number")))
    upto = Window.partitionBy(*pair, "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.select("*", F.sum("now").over(upto).alias("sum_now"), F.sum("before").over(upto).alias("sum_before")).groupBy(*pair, "range", "present", "previous_present").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"), F.min(share("sum_now", "sum_before")).alias("low"), F.max(share("sum_now", "sum_before")).alias("high"))
    below = Window.partitionBy(*pair).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("*", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("now", "before")]).withColumn("start", share("now_below", "before_below"))
    of_numbers = ranges.groupBy(pair).agg(F.max(F.greatest(F.abs(F.col("start") + F.col("low")), F.abs(F.col("start") + F.col("high")))).alias("distance"))

    missing = lambda p: (100 * (F.col(f"{p}rows") - F.col(f"{p}present")) / F.col(f"{p}rows")).alias(f"{p}missing_pct")
    return months.where("previous_rows is not null").join(of_text.union(of_numbers), pair, "left").select(
        "month", "column_name", "rows", "previous_rows", missing(""), missing("previous_"), F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"))

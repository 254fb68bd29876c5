"""The numbers behind common charts: group means, rates, counts, crosstabs,
monthly trends, date counts, histograms, density curves, box plots and fits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.columns import as_double, col, is_numeric, is_temporal, present, schema_of
from tabscope.functions.stats import safe_corr
from tabscope.operators.longform import numeric_long
from tabscope.operators.ordering import with_rank
from tabscope.operators.profile import fence_pass, quartile_stats


def _value(df: DataFrame, name: str):
    return as_double(name, schema_of(df)[name])


def _present(df: DataFrame, name: str):
    return present(name, schema_of(df)[name])


def mean_by_group(df: DataFrame, group: str, value: str, top: int | None = None) -> DataFrame:
    """Mean of ``value`` per non-null group, highest first (ties by group)."""
    v = _value(df, value)
    base = df.where(col(group).isNotNull() & _present(df, value)).select(col(group).alias("group"), v.alias("v"))
    agg = base.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), F.avg("v").alias("mean"))
    order = [F.col("mean").desc(), F.col("group")]
    if top is not None:
        agg = agg.orderBy(*order).limit(top)
    return with_rank(agg, order).withColumnRenamed("group", group)


def rate_by_group(df: DataFrame, group: str, flag: str) -> DataFrame:
    """100 x the mean of a 0/1 column per non-null group, highest first."""
    v = _value(df, flag)
    base = df.where(col(group).isNotNull() & _present(df, flag)).select(col(group).alias("group"), v.alias("v"))
    agg = base.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), (100.0 * F.avg("v")).alias("rate_pct"))
    return with_rank(agg, [F.col("rate_pct").desc(), F.col("group")]).withColumnRenamed("group", group)


def count_by_group(df: DataFrame, group: str) -> DataFrame:
    """Rows per non-null group, most first (ties by group)."""
    agg = df.where(col(group).isNotNull()).groupBy(col(group).alias("group")).agg(F.count(F.lit(1)).alias("rows"))
    return with_rank(agg, [F.col("rows").desc(), F.col("group")]).withColumnRenamed("group", group)


def crosstab_top(df: DataFrame, x: str, y: str, k: int = 25) -> DataFrame:
    """Zero-filled counts of x by y for the k x-levels with most rows (nulls dropped).

    Only the k kept x-levels reach the driver; the grid is built by expanding
    every distinct y-level by those k levels and left-joining the counts.
    """
    base = df.where(col(x).isNotNull() & col(y).isNotNull()).select(col(x).alias("x"), col(y).alias("y"))
    cells = base.groupBy("x", "y").agg(F.count(F.lit(1)).alias("rows"))
    totals = cells.groupBy("x").agg(F.sum("rows").alias("t"))
    top = [r["x"] for r in totals.orderBy(F.col("t").desc(), F.col("x")).limit(k).collect()]
    if not top:
        return df.sparkSession.createDataFrame([], f"{x} string, {y} string, rows bigint").toDF(x, y, "rows")
    levels = cells.select("y").distinct()
    grid = levels.select(F.explode(F.array(*[F.lit(v) for v in top])).alias("x"), "y")
    out = grid.join(cells, ["x", "y"], "left").select("x", "y", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    return out.toDF(x, y, "rows")


def monthly_trend(df: DataFrame, time: str, value: str) -> DataFrame:
    """Mean per calendar month from the first to the last month with data; empty months are null."""
    v = _value(df, value)
    base = df.where(col(time).isNotNull() & _present(df, value)).select(F.trunc(F.to_date(col(time)), "month").alias("m"), v.alias("v"))
    per = base.groupBy("m").agg(F.count(F.lit(1)).alias("rows"), F.avg("v").alias("mean"))
    span = per.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    cal = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m"))
    out = cal.join(per, "m", "left")
    return out.select(F.last_day("m").alias("month_end"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.col("mean").alias("mean_revenue")).orderBy("month_end")


def date_counts(df: DataFrame, time: str, k: int = 20) -> DataFrame:
    """The k most frequent calendar dates (null is a value), ties by date, null last."""
    per = df.groupBy(F.to_date(col(time)).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col("day").asc_nulls_last())
    return per.select(F.row_number().over(w).cast("int").alias("rank"), "day", "rows").where(F.col("rank") <= k)


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins kept.

    A constant column spans value - 0.5 to value + 0.5. Bin edges come from a
    one-row aggregate used as scalar subqueries; counting is a partial
    aggregate over at most ``bins`` groups.
    """
    v = _value(df, value)
    vals = df.where(_present(df, value)).select(v.alias("v"))
    rng = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    rng = rng.select(F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    w = (hi - lo) / bins
    b0 = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col("v") - lo) / w).cast("int")))
    b1 = F.when(F.col("v") < lo + b0 * w, b0 - 1).when((F.col("v") >= lo + (b0 + 1) * w) & (b0 != bins - 1), b0 + 1).otherwise(b0)
    counts = vals.select(F.least(F.lit(bins - 1), F.greatest(F.lit(0), b1)).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = rng.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi")
    out = grid.join(counts, "bin", "left")
    width = (F.col("hi") - F.col("lo")) / bins
    return out.select(F.col("bin").cast("int").alias("bin"), (F.col("lo") + F.col("bin") * width).alias("lower"),
                      (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")).orderBy("bin")


#: Terms of the series behind the density curve.
_KDE_TERMS = 15


def kde_curve(df: DataFrame, value: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth h is Scott's rule, sample std x n^(-1/5). Values are summed up in
    cells half a bandwidth wide: the kernel of a value u bandwidths from its
    cell's middle is a series in u, with Hermite polynomials of the point's
    distance as coefficients, so a cell needs only the sums of the powers of u.
    After ``_KDE_TERMS`` terms the rest is below 1e-15 of the kernel's peak for
    every value (by Cramer's bound on Hermite functions, with u at most 1/4).
    The grid is then worked out from the cells, not from the values.
    """
    v = _value(df, value)
    vals = df.where(_present(df, value)).select(v.alias("v"))
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if st["n"] < 2 or not 0 < st["s"] < math.inf:
        return df.sparkSession.createDataFrame([], "point_no int, x double, density double, scaled double")
    n, lo, hi, h = st["n"], st["lo"], st["hi"], st["s"] * st["n"] ** -0.2
    cell = F.floor((F.col("v") - lo) / (h / 2))
    placed = vals.select(cell.alias("cell"), ((F.col("v") - lo) / h - (cell + 0.5) / 2).alias("u"))
    sums = placed.groupBy("cell").agg(*[(F.sum(F.pow("u", F.lit(k))) / math.factorial(k)).alias(f"s{k}") for k in range(_KDE_TERMS)])

    grid = sums.select("cell", F.array(*[f"s{k}" for k in range(_KDE_TERMS)]).alias("sums"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no"))
    x = lo + F.col("point_no") * ((hi - lo) / (points - 1))
    grid = grid.withColumn("z", (x - lo) / h - (F.col("cell") + 0.5) / 2)
    start = F.struct(F.lit(0.0).alias("last"), F.lit(1.0).alias("hermite"), F.lit(0.0).alias("k"), F.lit(0.0).alias("total"))
    series = F.aggregate("sums", start, lambda a, s: F.struct(
        a["hermite"].alias("last"), (F.col("z") * a["hermite"] - a["k"] * a["last"]).alias("hermite"), (a["k"] + 1).alias("k"), (a["total"] + s * a["hermite"]).alias("total")), lambda a: a["total"])
    near = F.abs("z") < 40  # further away, the kernel is 0 in double precision
    dens = grid.groupBy("point_no").agg(F.sum(F.when(near, F.exp(-0.5 * F.col("z") * F.col("z")) * series).otherwise(0.0)).alias("k"))
    density = F.greatest(F.col("k"), F.lit(0.0)) / (n * h * math.sqrt(2.0 * math.pi))
    return dens.select(F.col("point_no").cast("int").alias("point_no"), x.alias("x"), density.alias("density"), (density * n * (hi - lo) / bins).alias("scaled")).orderBy("point_no")


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the 1.5 IQR fences) and points beyond, per column."""
    long = numeric_long(df, cols)
    quart = quartile_stats(long, ["column_name", "ordinal"]).where(F.col("n") > 0)
    fp = fence_pass(long, quart, ["column_name", "ordinal"])
    return fp.orderBy("ordinal").select("column_name", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "beyond")


def box_stats_by_group(df: DataFrame, value: str, group: str) -> DataFrame:
    """Box-plot numbers of ``value`` per level of ``group``; null is its own level."""
    long = df.where(_present(df, value)).select(col(group).alias("grp"), _value(df, value).alias("value"))
    quart = quartile_stats(long, ["grp"], few_groups=False)
    fp = fence_pass(long, quart, ["grp"], null_safe=True)
    return fp.select(F.col("grp").alias(group), "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "beyond")


def scatter_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """r, least-squares line y = intercept + slope x and analytic standard errors."""
    xv, yv = _value(df, x), _value(df, y)
    one = df.where(_present(df, x) & _present(df, y)).agg(F.regr_count(yv, xv).alias("n"), F.regr_sxx(yv, xv).alias("sxx"), F.regr_syy(yv, xv).alias("syy"),
                 F.regr_sxy(yv, xv).alias("sxy"), F.regr_avgx(yv, xv).alias("mx"), F.regr_avgy(yv, xv).alias("my"))
    n = F.col("n")
    slope = F.when((n >= 2) & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx"))
    intercept = F.col("my") - slope * F.col("mx")
    s2 = F.when(n >= 3, F.greatest(F.lit(0.0), F.col("syy") - slope * F.col("sxy")) / (n - 2))
    slope_se = F.sqrt(s2 / F.col("sxx"))
    intercept_se = F.sqrt(s2 * (1.0 / n + F.col("mx") * F.col("mx") / F.col("sxx")))
    return one.select("n", safe_corr(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("r"), slope.alias("slope"),
                      intercept.alias("intercept"), F.when(slope.isNotNull(), slope_se).alias("slope_se"),
                      F.when(slope.isNotNull(), intercept_se).alias("intercept_se"))


def _role(dt) -> str:
    if is_temporal(dt):
        return "datetime"
    if is_numeric(dt):
        return "numeric"
    return "category"


def lit(s) -> F.Column:
    return F.lit(s).cast("string")


BIVARIATE_SCHEMA = "analysis string, x string, y string, series string, measure string, value double"


def bivariate_summary(df: DataFrame, x: str, y: str) -> DataFrame:
    """Run the aggregate that suits the two columns' roles, in one long shape.

    category x numeric: group means; two categories: crosstab of the top 25;
    two numerics: scatter fit; time x numeric: monthly means; numeric x
    category: box statistics per group. Output: analysis, x, y, series,
    measure, value.
    """
    sch = schema_of(df)
    rx, ry = _role(sch[x]), _role(sch[y])
    if rx == "category" and ry == "numeric":
        m = mean_by_group(df, x, y, top=20)
        return m.select(lit("mean_by_group").alias("analysis"), lit(x).alias("x"), lit(y).alias("y"), col(x).cast("string").alias("series"),
                        F.inline(F.array(F.struct(lit("mean").alias("measure"), F.col("mean").alias("value")),
                                         F.struct(lit("rows").alias("measure"), F.col("rows").cast("double").alias("value")))))
    if rx == "category" and ry == "category":
        c = crosstab_top(df, x, y)
        return c.select(lit("crosstab").alias("analysis"), lit(x).alias("x"), lit(y).alias("y"),
                        F.concat_ws(" | ", col(x).cast("string"), col(y).cast("string")).alias("series"),
                        lit("rows").alias("measure"), F.col("rows").cast("double").alias("value"))
    if rx == "numeric" and ry == "numeric":
        s = scatter_fit(df, x, y)
        ms = ["n", "r", "slope", "intercept", "slope_se", "intercept_se"]
        return s.select(lit("scatter_fit").alias("analysis"), lit(x).alias("x"), lit(y).alias("y"), lit(None).alias("series"),
                        F.inline(F.array(*[F.struct(lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in ms])))
    if rx == "datetime" and ry == "numeric":
        t = monthly_trend(df, x, y)
        return t.select(lit("monthly_trend").alias("analysis"), lit(x).alias("x"), lit(y).alias("y"),
                        F.col("month_end").cast("string").alias("series"),
                        F.inline(F.array(F.struct(lit("mean").alias("measure"), F.col("mean_revenue").alias("value")),
                                         F.struct(lit("rows").alias("measure"), F.col("rows").cast("double").alias("value")))))
    if rx == "numeric" and ry == "category":
        b = box_stats_by_group(df, x, y)
        ms = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "beyond"]
        return b.select(lit("box_by_group").alias("analysis"), lit(x).alias("x"), lit(y).alias("y"), col(y).cast("string").alias("series"),
                        F.inline(F.array(*[F.struct(lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in ms])))
    return df.sparkSession.createDataFrame([], BIVARIATE_SCHEMA)

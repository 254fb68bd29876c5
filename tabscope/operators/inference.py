"""Statistical tests as distributed reductions to sufficient statistics.

Each family is one aggregate over the data: co-moments for correlations,
count / mean / variance per group for t-tests and ANOVA, and cell counts for
chi-square. The test statistic and its p-value are then computed on the few
rows that result, still inside the plan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.functions.columns import col, fields, is_numeric, is_string, kpi_columns, numeric_columns, string_columns
from tabscope.functions.stats import (
    chi2_upper_p, dagostino_z_kurt, dagostino_z_skew, f_upper_p, pearson_p, stars, t_two_sided_p,
)
from tabscope.operators.columns import id_column_names
from tabscope.operators.longform import numeric_long
from tabscope.operators.profile import pair_comoments


# ---------------------------------------------------------------- correlation

def pearson_tests(df: DataFrame, pairs: list[tuple[str, str]], min_n: int = 10) -> DataFrame:
    """r and two-sided p on complete pairs; null below ``min_n`` pairs or for a constant side."""
    cm = pair_comoments(df, pairs)
    ok = F.col("n") >= min_n
    r = F.when(ok, F.col("r"))
    return cm.select(F.col("column_a").alias("x"), F.col("column_b").alias("y"), "n", r.alias("r"),
                     F.when(ok, pearson_p(F.col("r"), F.col("n"))).alias("p_value"))


def correlation_tests(df: DataFrame, cols: list[str] | None = None, min_n: int = 10) -> DataFrame:
    """Every pair i < j of numeric columns with at least ``min_n`` complete rows: r, p and stars."""
    cols = cols if cols is not None else numeric_columns(df)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, n bigint, r double, p_value double, stars string")
    t = pearson_tests(df, pairs, min_n).where(F.col("n") >= min_n)
    return t.select(F.col("x").alias("column_a"), F.col("y").alias("column_b"), "n", "r", "p_value",
                    stars(F.col("p_value")).alias("stars"))


# ---------------------------------------------------------------- group moments

def group_moments(df: DataFrame, values: list[str], groups: list[str], keep_null_level: bool = False) -> DataFrame:
    """Count, mean and variances of each value column per level of each group column.

    Output: group_column, level (text), level_key (the numeric level, for
    numeric group columns), value_column, n, mean, var_samp, var_pop. Group
    columns are stacked into (group_column, level) rows and all value columns
    are aggregated together, so one pass covers every (group, value) pair.
    """
    types = {n: d for _, n, d in fields(df)}
    stacked = F.array(*[
        F.struct(F.lit(g).alias("group_column"), col(g).cast("string").alias("level"),
                 (col(g).cast("double") if is_numeric(types[g]) else F.lit(None).cast("double")).alias("level_key"))
        for g in groups
    ])
    vals = [F.nanvl(col(v).cast("double"), F.lit(None).cast("double")).alias(f"__v{i}") for i, v in enumerate(values)]
    long = df.select(*vals, F.inline(stacked))
    if not keep_null_level:
        long = long.where(F.col("level").isNotNull())
    aggs = []
    for i in range(len(values)):
        v = F.col(f"__v{i}")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.var_samp(v).alias(f"vs{i}"), F.var_pop(v).alias(f"vp{i}")]
    agg = long.groupBy("group_column", "level", "level_key").agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(v).alias("value_column"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
                 F.col(f"vs{i}").alias("var_samp"), F.col(f"vp{i}").alias("var_pop"))
        for i, v in enumerate(values)
    ])
    return agg.select("group_column", "level", "level_key", F.inline(items)).where(F.col("n") > 0)


def welch_from_moments(gm: DataFrame) -> DataFrame:
    """Welch's unequal-variance t for each (group_column, value_column) with exactly two levels.

    Level 1 is the smaller level (numerically for numeric group columns).
    """
    order = F.struct(F.col("level_key"), F.col("level"))
    info = F.struct("level", "n", "mean", "var_samp")
    agg = gm.groupBy("group_column", "value_column").agg(
        F.count(F.lit(1)).alias("k"), F.min_by(info, order).alias("l1"), F.max_by(info, order).alias("l2"))
    a = F.col("l1.var_samp") / F.col("l1.n")
    b = F.col("l2.var_samp") / F.col("l2.n")
    se2 = a + b
    t = F.try_divide(F.col("l1.mean") - F.col("l2.mean"), F.sqrt(se2))
    dof = F.try_divide(se2 * se2, a * a / (F.col("l1.n") - 1) + b * b / (F.col("l2.n") - 1))
    t = F.when(se2 > 0, t)
    dof = F.when(se2 > 0, dof)
    return agg.where(F.col("k") == 2).select(
        "group_column", "value_column", F.col("l1.level").alias("level_1"), F.col("l2.level").alias("level_2"),
        F.col("l1.n").alias("n_1"), F.col("l2.n").alias("n_2"), F.col("l1.mean").alias("mean_1"),
        F.col("l2.mean").alias("mean_2"), t.alias("t"), dof.alias("dof"),
        t_two_sided_p(t, dof).alias("p_value"))


def anova_from_moments(gm: DataFrame) -> DataFrame:
    """One-way ANOVA per (group_column, value_column) from group moments.

    The grand mean is computed first and joined back, so SSB is a sum of
    squared deviations rather than a difference of large sums.
    """
    keys = ["group_column", "value_column"]
    tot = gm.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("N"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
        F.sum(F.col("n") * F.col("var_pop")).alias("ssw"))
    ssb = gm.join(tot.select(*keys, "grand"), keys).groupBy(*keys).agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("grand")) * (F.col("mean") - F.col("grand"))).alias("ssb"))
    j = tot.join(ssb, keys)
    d1 = F.col("groups") - 1
    d2 = F.col("N") - F.col("groups")
    f = F.when((d1 > 0) & (d2 > 0) & (F.col("ssw") > 0), (F.col("ssb") / d1) / (F.col("ssw") / d2))
    return j.select(*keys, F.col("groups").cast("bigint").alias("groups"), F.col("N").cast("bigint").alias("n"),
                    f.alias("f_stat"), d1.cast("bigint").alias("df1"), d2.cast("bigint").alias("df2"),
                    f_upper_p(f, d1, d2).alias("p_value"))


def welch_t_test(df: DataFrame, value: str, group: str) -> DataFrame:
    """Unequal-variance t-test of ``value`` between the two levels of ``group``."""
    gm = group_moments(df, [value], [group])
    return welch_from_moments(gm).drop("group_column", "value_column")


def anova_test(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way ANOVA of ``value`` across the levels of ``group``."""
    gm = group_moments(df, [value], [group])
    return anova_from_moments(gm).drop("group_column", "value_column")


# ---------------------------------------------------------------- chi-square

def chi_square_from_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Chi-square test of independence per ``keys`` from observed cells (keys, x, y, O).

    Expected counts use the full grid, empty cells included: the statistic is
    sum(O^2 / E) - N over observed cells. For 2 x 2 tables Yates' correction
    uses the fact that |O - E| is the same in every cell.
    """
    rows = cells.groupBy(*keys, "x").agg(F.sum("O").alias("R"))
    colsum = cells.groupBy(*keys, "y").agg(F.sum("O").alias("C"))
    rstat = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("r"), F.sum(1.0 / F.col("R")).alias("inv_r"), F.sum("R").alias("N"))
    cstat = colsum.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"), F.sum(1.0 / F.col("C")).alias("inv_c"))
    e = cells.join(rows, [*keys, "x"]).join(colsum, [*keys, "y"]).join(rstat.select(*keys, "N"), keys)
    e = e.withColumn("E", F.col("R").cast("double") * F.col("C") / F.col("N"))
    cstats = e.groupBy(*keys).agg(F.sum(F.col("O") * F.col("O") / F.col("E")).alias("s"),
                                  F.max(F.abs(F.col("O") - F.col("E"))).alias("dev"))
    j = rstat.join(cstat, keys).join(cstats, keys)
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    plain = F.greatest(F.lit(0.0), F.col("s") - F.col("N"))
    yates = F.pow(F.greatest(F.col("dev") - 0.5, F.lit(0.0)), 2) * F.col("N") * F.col("inv_r") * F.col("inv_c")
    valid = (F.col("r") >= 2) & (F.col("c") >= 2)
    chi2 = F.when(valid, F.when(dof == 1, yates).otherwise(plain))
    return j.select(*keys, F.col("N").cast("bigint").alias("n"), chi2.alias("chi2"),
                    F.when(valid, dof).cast("bigint").alias("dof"), chi2_upper_p(chi2, dof).alias("p_value"))


def pair_cells(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Observed counts (pair_id, x, y, O) for category pairs; values as text, null rows dropped."""
    items = F.array(*[
        F.struct(F.lit(i).alias("pair_id"), col(a).cast("string").alias("x"), col(b).cast("string").alias("y"))
        for i, (a, b) in enumerate(pairs)
    ])
    long = df.select(F.inline(items)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return long.groupBy("pair_id", "x", "y").agg(F.count(F.lit(1)).alias("O"))


def chi_square_tests(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Chi-square independence test for each pair of categorical columns."""
    spark = df.sparkSession
    names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair_id int, x_name string, y_name string")
    res = chi_square_from_cells(pair_cells(df, pairs), ["pair_id"])
    out = F.broadcast(names).join(res, "pair_id", "left")
    return out.orderBy("pair_id").select(F.col("x_name").alias("x"), F.col("y_name").alias("y"),
                                         F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "chi2", "dof", "p_value")


# ---------------------------------------------------------------- normality

def normality_test(df: DataFrame, cols: list[str], min_n: int = 8) -> DataFrame:
    """D'Agostino-Pearson K^2 on all non-null values of each column, at any size."""
    long = numeric_long(df, cols)
    v = F.col("value")
    agg = long.groupBy("column_name", "ordinal").agg(F.count(v).alias("n"), F.skewness(v).alias("g1"), F.kurtosis(v).alias("g2"))
    ok = F.col("n") >= min_n
    zs = F.when(ok, dagostino_z_skew(F.col("g1"), F.col("n")))
    zk = F.when(ok, dagostino_z_kurt(F.col("g2"), F.col("n")))
    k2 = zs * zs + zk * zk
    return agg.orderBy("ordinal").select(
        "column_name", "n", F.when(ok, F.col("g1")).alias("g1"), F.when(ok, F.col("g2")).alias("g2"),
        zs.alias("z_skew"), zk.alias("z_kurt"), k2.alias("k2"), F.exp(-k2 / 2.0).alias("p_value"))


# ---------------------------------------------------------------- hypothesis scan

def _pair_tests(df: DataFrame, cand: list[tuple[int, str, str]], types: dict) -> DataFrame:
    """(idx, x, y, test, statistic, p_value) for candidate pairs, one batched
    aggregate per test family."""
    spark = df.sparkSession

    def kind(c):
        if is_string(types[c]):
            return "cat"
        if is_numeric(types[c]):
            return "num"
        return None

    num_pairs, mixed, cat_pairs = [], [], []
    for idx, a, b in cand:
        ka, kb = kind(a), kind(b)
        if ka == "num" and kb == "num":
            num_pairs.append((idx, a, b))
        elif {ka, kb} == {"num", "cat"}:
            mixed.append((idx, a, b, a if ka == "num" else b, b if ka == "num" else a))
        elif ka == "cat" and kb == "cat":
            cat_pairs.append((idx, a, b))
    parts = []
    if num_pairs:
        pt = pearson_tests(df, [(a, b) for _, a, b in num_pairs])
        ids_df = spark.createDataFrame([(i, a, b) for i, a, b in num_pairs], "idx int, x string, y string")
        parts.append(ids_df.join(pt, ["x", "y"]).select("idx", "x", "y", F.lit("pearson").alias("test"),
                                                          F.col("r").alias("statistic"), "p_value"))
    if mixed:
        values = sorted({v for *_, v, _ in mixed})
        groups = sorted({g for *_, g in mixed})
        gm = group_moments(df, values, groups)
        wt = welch_from_moments(gm).select("group_column", "value_column", F.col("t").alias("w_stat"), F.col("p_value").alias("w_p"))
        an = anova_from_moments(gm).select("group_column", "value_column", "groups", F.col("f_stat").alias("a_stat"), F.col("p_value").alias("a_p"))
        res = an.join(wt, ["group_column", "value_column"], "left")
        ids_df = spark.createDataFrame([(i, a, b, v, g) for i, a, b, v, g in mixed],
                                       "idx int, x string, y string, value_column string, group_column string")
        j = ids_df.join(res, ["group_column", "value_column"])
        two = F.col("groups") == 2
        parts.append(j.where(F.col("groups") >= 2).select(
            "idx", "x", "y", F.when(two, "welch_t").otherwise("anova").alias("test"),
            F.when(two, F.col("w_stat")).otherwise(F.col("a_stat")).alias("statistic"),
            F.when(two, F.col("w_p")).otherwise(F.col("a_p")).alias("p_value")))
    if cat_pairs:
        ct = chi_square_from_cells(pair_cells(df, [(a, b) for _, a, b in cat_pairs]), ["pair_id"])
        ids_df = spark.createDataFrame([(k, i, a, b) for k, (i, a, b) in enumerate(cat_pairs)], "pair_id int, idx int, x string, y string")
        parts.append(ids_df.join(ct, "pair_id").select("idx", "x", "y", F.lit("chi_square").alias("test"),
                                                        F.col("chi2").alias("statistic"), "p_value"))
    out = parts[0] if parts else None
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


HYPOTHESIS_SCHEMA = "rank int, x string, y string, test string, statistic double, p_value double, reject boolean"


def hypothesis_scan(df: DataFrame, target: str, n: int = 5, alpha: float = 0.05, max_extra: int = 50) -> DataFrame:
    """Test the target against every other column, then up to ``max_extra`` other
    pairs, keeping the first ``n`` that give a statistic.

    Identifier-like columns are skipped (never the target). Two numerics use
    Pearson (10 or more pairs), numeric by category Welch's t (two levels) or
    ANOVA (more), two categories chi-square. Each phase is one batched
    aggregate per test family over all rows; the extra pairs are only tested
    when the target's pairs give fewer than ``n`` results. Only the per-pair
    results (at most one row per candidate pair) reach the driver.
    """
    spark = df.sparkSession
    types = {nm: d for _, nm, d in fields(df)}
    ids = set(id_column_names(df)) - {target}
    cols = [target] + [c for c in df.columns if c not in ids and c != target]
    phase1 = [(target, o) for o in cols[1:]]
    extra = []
    for i in range(1, len(cols)):
        for j in range(i + 1, len(cols)):
            if len(extra) < max_extra:
                extra.append((cols[i], cols[j]))
    found = []
    start = 0
    for phase in (phase1, extra):
        cand = [(start + k, a, b) for k, (a, b) in enumerate(phase)]
        start += len(phase)
        res = _pair_tests(df, cand, types) if cand else None
        if res is not None:
            rows = res.where(F.col("statistic").isNotNull() & ~F.isnan("statistic")).collect()
            found += [tuple(r) for r in rows]
        if len(found) >= n:
            break
    found.sort(key=lambda r: r[0])
    out = [(k + 1, x, y, test, float(stat), None if p is None else float(p), None if p is None else bool(p <= alpha))
           for k, (_, x, y, test, stat, p) in enumerate(found[:n])]
    return spark.createDataFrame(out, HYPOTHESIS_SCHEMA)


# ---------------------------------------------------------------- outcome drivers

def binary_target(df: DataFrame, target: str) -> F.Column:
    """The target as 0/1: numbers pass through; yes/no style text is mapped."""
    dt = {nm: d for _, nm, d in fields(df)}[target]
    if is_numeric(dt):
        return F.nanvl(col(target).cast("double"), F.lit(None).cast("double"))
    low = F.lower(col(target).cast("string"))
    return F.when(low.isin("yes", "y", "true", "1"), 1.0).when(low.isin("no", "n", "false", "0"), 0.0)


def segment_lift(df: DataFrame, target: str, features: list[str] | None = None, min_levels: int = 2, max_levels: int = 30) -> DataFrame:
    """Target rate and lift in points per level of each low-cardinality category,
    with the category's chi-square p-value against the target."""
    y = binary_target(df, target)
    base = df.withColumn("__y", y).where(F.col("__y").isNotNull())
    features = features if features is not None else [c for c in string_columns(df) if c != target]
    if not features:
        return df.sparkSession.createDataFrame([], "feature string, level string, rows bigint, rate_pct double, lift_pts double, p_value double, stars string")
    overall = base.select(100.0 * F.avg("__y")).scalar()
    items = F.array(*[F.struct(F.lit(f).alias("feature"), col(f).cast("string").alias("level")) for f in features])
    cells = base.select(F.col("__y").cast("string").alias("y"), F.inline(items)).groupBy("feature", "level", "y").agg(
        F.count(F.lit(1)).alias("O"))
    per_level = cells.groupBy("feature", "level").agg(
        F.sum("O").alias("rows"), (100.0 * F.sum(F.col("O") * F.col("y").cast("double")) / F.sum("O")).alias("rate"))
    nlev = per_level.groupBy("feature").agg(F.count(F.lit(1)).alias("levels"))
    chi = chi_square_from_cells(cells.where(F.col("level").isNotNull()).withColumnRenamed("level", "x"), ["feature"]).select("feature", "p_value")
    keep = nlev.where((F.col("levels") >= min_levels) & (F.col("levels") <= max_levels))
    out = per_level.where(F.col("level").isNotNull()).join(keep, "feature").join(chi, "feature", "left")
    return out.select(
        "feature", "level", F.col("rows").cast("bigint").alias("rows"), F.bround("rate", 2).alias("rate_pct"),
        F.bround(F.col("rate") - overall, 2).alias("lift_pts"), "p_value", stars(F.col("p_value")).alias("stars"),
    ).orderBy("feature", "level")


def combination_lift(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Target rate and lift in points for every combination of the features' levels.

    Rows without a target are left out. Rows lacking one of the features count
    only towards the overall rate. The chi-square test takes each combination
    as one level, so its p-value is the same in every row.
    """
    base = df.withColumn("__y", binary_target(df, target)).where(F.col("__y").isNotNull())
    overall = base.select(100.0 * F.avg("__y")).scalar()
    cells = base.select(F.struct(*[col(f).alias(f) for f in features]).alias("x"), F.col("__y").alias("y")).where(
        reduce(and_, [F.col("x")[f].isNotNull() for f in features])).groupBy("x", "y").agg(F.count(F.lit(1)).alias("O"))
    p = chi_square_from_cells(cells.withColumn("test", F.lit(1)), ["test"]).select("p_value").scalar()
    rate = 100.0 * F.sum(F.col("O") * F.col("y")) / F.sum("O")
    out = cells.groupBy("x").agg(F.sum("O").cast("bigint").alias("rows"), rate.alias("rate"))
    return out.select(*[F.col("x")[f].alias(f) for f in features], "rows", F.bround("rate", 2).alias("rate_pct"),
                      F.bround(F.col("rate") - overall, 2).alias("lift_pts"), p.alias("p_value")).withColumn("stars", stars(F.col("p_value")))


def numeric_drivers(df: DataFrame, target: str, features: list[str] | None = None, min_rows: int = 5) -> DataFrame:
    """Class means, difference, Cohen's d and Welch p of each numeric column between target classes."""
    y = binary_target(df, target)
    base = df.withColumn("__y", y).where(F.col("__y").isNotNull())
    features = features if features is not None else [c for c in numeric_columns(df) if c != target]
    if not features:
        return df.sparkSession.createDataFrame([], "feature string, n_1 bigint, n_0 bigint, mean_1 double, mean_0 double, diff double, cohens_d double, p_value double, stars string")
    aggs = []
    for i, f in enumerate(features):
        v = F.nanvl(col(f).cast("double"), F.lit(None).cast("double"))
        for cls, tag in ((1.0, "1"), (0.0, "0")):
            x = F.when(F.col("__y") == cls, v)
            aggs += [F.count(x).alias(f"n{tag}_{i}"), F.avg(x).alias(f"m{tag}_{i}"),
                     F.var_samp(x).alias(f"v{tag}_{i}")]
    one = base.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("ord"), F.col(f"n1_{i}").alias("n_1"), F.col(f"n0_{i}").alias("n_0"),
                 F.col(f"m1_{i}").alias("mean_1"), F.col(f"m0_{i}").alias("mean_0"),
                 F.col(f"v1_{i}").alias("s1"), F.col(f"v0_{i}").alias("s0"))
        for i, f in enumerate(features)
    ])
    long = one.select(F.inline(items)).where((F.col("n_1") >= min_rows) & (F.col("n_0") >= min_rows))
    diff = F.col("mean_1") - F.col("mean_0")
    pooled = F.sqrt(((F.col("n_1") - 1) * F.col("s1") + (F.col("n_0") - 1) * F.col("s0")) / (F.col("n_1") + F.col("n_0") - 2))
    d = F.when(pooled > 0, diff / pooled).otherwise(0.0)
    a = F.col("s1") / F.col("n_1")
    b = F.col("s0") / F.col("n_0")
    t = F.when(a + b > 0, diff / F.sqrt(a + b))
    dof = F.when(a + b > 0, (a + b) * (a + b) / (a * a / (F.col("n_1") - 1) + b * b / (F.col("n_0") - 1)))
    p = t_two_sided_p(t, dof)
    return long.orderBy("ord").select("feature", "n_1", "n_0", "mean_1", "mean_0", diff.alias("diff"), d.alias("cohens_d"),
                                      p.alias("p_value"), stars(p).alias("stars"))


def kpi_anova(df: DataFrame, kpis: list[str] | None = None, features: list[str] | None = None, max_kpis: int = 3, min_group_rows: int = 3) -> DataFrame:
    """Each of the first money-like columns against every text column by one-way
    ANOVA, with the level of highest mean. Pairs with fewer than two levels or
    any level under ``min_group_rows`` rows are skipped."""
    kpis = (kpis if kpis is not None else kpi_columns(df))[:max_kpis]
    features = features if features is not None else string_columns(df)
    if not kpis or not features:
        return df.sparkSession.createDataFrame([], "kpi string, feature string, top_level string, top_mean double, groups bigint, p_value double, stars string")
    gm = group_moments(df, kpis, features)
    keys = ["group_column", "value_column"]
    best = gm.groupBy(*keys).agg(
        F.min("n").alias("min_n"),
        F.min_by(F.struct("level", "mean"), F.struct(-F.col("mean"), F.col("level"))).alias("top"))
    an = anova_from_moments(gm)
    j = an.join(best, keys).where((F.col("groups") >= 2) & (F.col("min_n") >= min_group_rows))
    kord = F.array_position(F.array(*[F.lit(k) for k in kpis]), F.col("value_column"))
    ford = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("group_column"))
    return j.orderBy(kord, ford).select(
        F.col("value_column").alias("kpi"), F.col("group_column").alias("feature"), F.col("top.level").alias("top_level"),
        F.col("top.mean").alias("top_mean"), "groups", "p_value", stars(F.col("p_value")).alias("stars"))

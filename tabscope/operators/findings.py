"""Composite analyses: ranked findings, business findings, suggested analyses
and a stored report, all assembled from the other operators as DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscope.functions.columns import as_double, col, fields, is_missing, is_numeric, is_string, kpi_columns, numeric_columns, string_columns
from tabscope.functions.stats import half_even
from tabscope.operators import inference as I
from tabscope.operators import profile as P
from tabscope.operators import summaries as S
from tabscope.operators.columns import choose_targets, id_column_names

#: What a finding of each kind says.
MESSAGES = {
    "kpi": "Total %s is %.2f (average %.2f, range %.2f to %.2f).",
    "missing": "%s is missing in %.2f%% of rows.",
    "duplicates": "%d rows repeat an earlier row exactly.",
    "outliers": "%s has %d values outside the 1.5 IQR fences.",
    "correlation": "%s and %s are strongly correlated (r = %.3f).",
    "size": "The table has %d rows; every statistic here uses all of them.",
}


def identifiers(df: DataFrame, census: list | None = None) -> set[str]:
    """Identifier-like columns. Times and fractional measures are none, however distinct their values."""
    types = {n: d.simpleString() for _, n, d in fields(df)}
    return {n for n in id_column_names(df, census) if types[n] in ("string", "tinyint", "smallint", "int", "bigint")}


def _ranked(parts: list[DataFrame], top_k: int | None) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.orderBy("__sec", "__pos")
    out = out.select(F.row_number().over(w).cast("int").alias("rank"), "kind", "subject", "value", "message")
    return out.where(F.col("rank") <= top_k) if top_k else out


def _single_pass_findings(df: DataFrame, missing_pct: float, large_rows: int) -> DataFrame:
    """Findings on KPIs, heavy missingness and size, from one wide aggregate over the table."""
    columns, kpis = fields(df), set(kpi_columns(df))
    sums = [F.count(F.lit(1)).alias("rows"), *[F.count_if(is_missing(n, d)).alias(f"missing{i}") for i, n, d in columns]]
    for i, n, d in columns:
        if n in kpis:
            sums += [f(as_double(n, d)).alias(f"{name}{i}") for name, f in (("total", F.sum), ("average", F.avg), ("min", F.min), ("max", F.max))]

    def finding(holds: Column, section: int, place: Column, kind: str, subject: str | None, value: Column, *shown: Column) -> Column:
        return F.when(holds, F.struct(
            F.lit(section).alias("__sec"), place.cast("bigint").alias("__pos"), F.lit(kind).alias("kind"), F.lit(subject).cast("string").alias("subject"),
            value.cast("double").alias("value"), F.format_string(MESSAGES[kind], *shown).alias("message")))

    rows = F.col("rows")
    found = [finding(rows > large_rows, 6, F.lit(1), "size", None, rows, rows)]
    for i, n, _ in columns:
        missing = F.col(f"missing{i}")
        share = F.when(rows > 0, half_even(100.0 * missing / rows, 2)).otherwise(0.0)
        found.append(finding(share >= missing_pct, 2, i - missing * len(columns), "missing", n, share, F.lit(n), share))
        if n in kpis:
            shown = [F.col(f"{name}{i}") for name in ("total", "average", "min", "max")]
            found.append(finding(shown[0].isNotNull(), 1, F.lit(i), "kpi", n, shown[0], F.lit(n), *shown))
    return df.agg(*sums).select(F.inline(F.filter(F.array(*found), lambda x: x.isNotNull())))


def insights(df: DataFrame, top_k: int = 15, strong_r: float = 0.7, missing_pct: float = 20.0,
             large_rows: int = 200000) -> DataFrame:
    """Findings in a fixed order: KPIs, heavy missingness, duplicates, outliers,
    strong correlations and a size note; cut to ``top_k``."""
    parts = [_single_pass_findings(df, missing_pct, large_rows)]
    d = P.duplicate_count(df, "t").where(F.col("duplicates") > 0)
    parts.append(d.select(F.lit(3).alias("__sec"), F.lit(1).alias("__pos"), F.lit("duplicates").alias("kind"), F.lit(None).cast("string").alias("subject"),
                          F.col("duplicates").cast("double").alias("value"),
                          F.format_string(MESSAGES["duplicates"], "duplicates").alias("message")))
    nums = numeric_columns(df)
    if nums:
        o = P.iqr_outlier_counts(df, nums).where((F.col("q3") > F.col("q1")) & (F.col("outliers") > 0))
        parts.append(o.select(F.lit(4).alias("__sec"), F.col("rank").alias("__pos"), F.lit("outliers").alias("kind"), F.col("column_name").alias("subject"),
                              F.col("outliers").cast("double").alias("value"),
                              F.format_string(MESSAGES["outliers"], "column_name", "outliers").alias("message")))
        c = P.top_correlations(df, nums, 5).where(F.col("abs_r") >= strong_r)
        parts.append(c.select(F.lit(5).alias("__sec"), F.col("rank").alias("__pos"), F.lit("correlation").alias("kind"),
                              F.concat_ws(" ~ ", "column_a", "column_b").alias("subject"), F.col("r").alias("value"),
                              F.format_string(MESSAGES["correlation"], "column_a", "column_b", "r").alias("message")))
    return _ranked(parts, top_k)


BUSINESS_SCHEMA = "section string, rank int, subject string, value double, p_value double, stars string, message string"


def business_findings(accounts: DataFrame, target: str, kpi_table: DataFrame, corr_table: DataFrame) -> DataFrame:
    """The strongest 5 segment lifts, 5 numeric drivers, 3 KPI ANOVAs and 3 correlation
    tests, each with a short sentence. Identifiers take no part."""
    lift = I.segment_lift(accounts, target)
    w = Window.orderBy(F.col("p_value").asc_nulls_last(), F.abs("lift_pts").desc(), "feature", "level")
    lift = lift.select(F.lit("segment_lift").alias("section"), F.row_number().over(w).cast("int").alias("rank"),
                       F.concat_ws(" = ", "feature", "level").alias("subject"), F.col("lift_pts").alias("value"), "p_value", "stars",
                       F.format_string("%s = %s: %s rate %.2f%% (%+.2f points vs overall).", "feature", "level", F.lit(target), "rate_pct", "lift_pts").alias("message"))
    ids = identifiers(accounts) | {target}
    drv = I.numeric_drivers(accounts, target, [c for c in numeric_columns(accounts) if c not in ids])
    drv = drv.select(F.lit("numeric_driver").alias("section"), F.row_number().over(Window.orderBy(F.abs("cohens_d").desc(), "feature")).cast("int").alias("rank"),
                     F.col("feature").alias("subject"), F.col("cohens_d").alias("value"), "p_value", "stars",
                     F.format_string("%s averages %.2f when %s = 1 and %.2f otherwise (d = %.2f).", "feature", "mean_1", F.lit(target), "mean_0", "cohens_d").alias("message"))
    ka = I.kpi_anova(kpi_table)
    korder = F.array_position(F.array(*[F.lit(k) for k in kpi_columns(kpi_table)]), F.col("kpi"))
    forder = F.array_position(F.array(*[F.lit(c) for c in string_columns(kpi_table)]), F.col("feature"))
    ka = ka.select(F.lit("kpi_anova").alias("section"), F.row_number().over(Window.orderBy(F.col("p_value").asc_nulls_last(), korder, forder)).cast("int").alias("rank"),
                   F.concat_ws(" by ", "kpi", "feature").alias("subject"), F.col("top_mean").alias("value"), "p_value", "stars",
                   F.format_string("%s is highest for %s = %s (mean %.2f).", "kpi", "feature", "top_level", "top_mean").alias("message"))
    ids = identifiers(corr_table)
    ct = I.correlation_tests(corr_table, [c for c in numeric_columns(corr_table) if c not in ids])
    ct = ct.select(F.lit("correlation").alias("section"), F.row_number().over(Window.orderBy(F.abs("r").desc_nulls_last(), "column_a", "column_b")).cast("int").alias("rank"),
                   F.concat_ws(" ~ ", "column_a", "column_b").alias("subject"), F.col("r").alias("value"), "p_value", "stars",
                   F.format_string("%s and %s: r = %.3f.", "column_a", "column_b", "r").alias("message"))
    out = lift.where(F.col("rank") <= 5).unionByName(drv.where(F.col("rank") <= 5)).unionByName(
        ka.where(F.col("rank") <= 3)).unionByName(ct.where(F.col("rank") <= 3))
    return out


def positive_class(df: DataFrame, target: str) -> F.Column:
    """The target as 1.0 / 0.0: yes/no tokens for text, and for numbers the
    larger of the two values is the positive class (0/1 stay as they are)."""
    dt = {n: d for _, n, d in fields(df)}[target]
    if not is_numeric(dt):
        return I.binary_target(df, target)
    top = df.agg(F.max(col(target).cast("double"))).scalar()
    v = col(target).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(None).cast("double")).when(v == top, 1.0).otherwise(0.0)


def suggest_pairs(df: DataFrame, target: str | None, max_pairs: int = 12, max_cats: int = 10, max_nums: int = 10,
                  census: list | None = None) -> list[tuple[str, str, str]]:
    """(analysis, x, y) in suggestion order from column roles (bounded metadata only)."""
    census = census if census is not None else P.column_census(df)
    types = {n: d for _, n, d in fields(df)}
    roles = {r["column_name"]: P.role_of(r, types[r["column_name"]]) for r in census}
    ids = identifiers(df, census) - {target}
    names = [n for _, n, _ in fields(df) if n not in ids]
    times = [n for n in names if roles[n] == "datetime"]
    nums = [n for n in names if roles[n] == "numeric" and n != target][:max_nums]
    cats = [n for n in names if roles[n] == "categorical" and n != target][:max_cats]
    specs = []
    if times and nums:
        specs.append(("monthly_trend", times[0], nums[0]))
    if target:
        for c in cats:
            specs.append(("rate_by_group", c, target))
    for c in cats:
        for n in nums:
            specs.append(("box_by_group", n, c))
            specs.append(("mean_by_group", c, n))
    for i, a in enumerate(nums):
        for b in nums[i + 1:]:
            specs.append(("scatter_fit", a, b))
    for i, a in enumerate(cats):
        for b in cats[i + 1:]:
            specs.append(("crosstab", a, b))
    return specs[:max_pairs]


def suggested_analyses(df: DataFrame, target_hint: str | None = None, max_pairs: int = 12) -> DataFrame:
    """Pick up to ``max_pairs`` two-column analyses from column roles and the
    default target, and compute them, in one long table
    (suggestion, analysis, x, y, series, measure, value).

    Analyses of one kind are batched: every rate and group mean comes from
    one group-moment pass, every box plot from one quantile pipeline keyed by
    (feature, value column, level), every scatter fit from one co-moment pass
    and every crosstab from one cell count, so the number of scans does not
    grow with the number of suggestions.
    """
    spark = df.sparkSession
    census = P.column_census(df)
    target = choose_targets(df, target_hint, census)["suggest"]
    specs = suggest_pairs(df, target, max_pairs, census=census)
    if not specs:
        return spark.createDataFrame([], "suggestion int, " + S.BIVARIATE_SCHEMA)
    ids = spark.createDataFrame([(i, a, x, y) for i, (a, x, y) in enumerate(specs, start=1)],
                                "suggestion int, analysis string, x string, y string")
    lit = S.lit
    parts = []
    by_kind = {}
    for i, (a, x, y) in enumerate(specs, start=1):
        by_kind.setdefault(a, []).append((i, x, y))
    if "monthly_trend" in by_kind:
        for i, x, y in by_kind["monthly_trend"]:
            part = S.bivariate_summary(df, x, y)
            parts.append(part.select(F.lit(i).alias("suggestion"), *part.columns))
    grouped = [(x, y) for i, x, y in by_kind.get("mean_by_group", [])]
    rates = [(x, y) for i, x, y in by_kind.get("rate_by_group", [])]
    if grouped or rates:
        flag = "__positive"
        base = df.withColumn(flag, positive_class(df, target)) if rates else df
        values = sorted({y for _, y in grouped} | ({flag} if rates else set()))
        gm = I.group_moments(base, values, sorted({x for x, _ in grouped + rates}))
        gm = gm.withColumn("value_column", F.when(F.col("value_column") == flag, F.lit(target)).otherwise(F.col("value_column")))
        g = gm.select(F.col("group_column").alias("x"), F.col("value_column").alias("y"), "level", "n", "mean")
        rate = ids.where(F.col("analysis") == "rate_by_group").join(g, ["x", "y"]).select(
            "suggestion", "analysis", "x", "y", F.col("level").alias("series"), lit("rate_pct").alias("measure"),
            (100.0 * F.col("mean")).alias("value"))
        w = Window.partitionBy("suggestion").orderBy(F.col("mean").desc(), F.col("level"))
        mean = ids.where(F.col("analysis") == "mean_by_group").join(g, ["x", "y"]).withColumn("__r", F.row_number().over(w)).where(
            F.col("__r") <= 20)
        mean = mean.select("suggestion", "analysis", "x", "y", F.col("level").alias("series"), F.inline(F.array(
            F.struct(lit("mean").alias("measure"), F.col("mean").alias("value")),
            F.struct(lit("rows").alias("measure"), F.col("n").cast("double").alias("value")))))
        parts += [rate, mean]
    if "box_by_group" in by_kind:
        pairs = by_kind["box_by_group"]
        nums = sorted({x for _, x, _ in pairs})
        cats = sorted({y for _, _, y in pairs})
        stacked = F.array(*[F.struct(F.lit(c).alias("y"), col(c).cast("string").alias("level")) for c in cats])
        values = F.array(*[F.struct(F.lit(n).alias("x"), F.nanvl(col(n).cast("double"), F.lit(None).cast("double")).alias("value"))
                           for n in nums])
        long = df.select(F.inline(stacked), values.alias("__vals")).select("y", "level", F.inline("__vals")).where(
            F.col("value").isNotNull())
        keys = ["x", "y", "level"]
        quart = P.quartile_stats(long, keys, few_groups=False)
        fp = P.fence_pass(long, quart, keys, null_safe=True)
        ms = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "beyond"]
        box = ids.where(F.col("analysis") == "box_by_group").join(fp, ["x", "y"]).select(
            "suggestion", "analysis", "x", "y", F.col("level").alias("series"),
            F.inline(F.array(*[F.struct(lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in ms])))
        parts.append(box)
    if "scatter_fit" in by_kind:
        cm = P.pair_comoments(df, [(x, y) for _, x, y in by_kind["scatter_fit"]]).withColumnRenamed("column_a", "x").withColumnRenamed("column_b", "y")
        n = F.col("n")
        slope = F.when((n >= 2) & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx"))
        fit = ids.where(F.col("analysis") == "scatter_fit").join(cm, ["x", "y"]).select(
            "suggestion", "analysis", "x", "y", lit(None).alias("series"), F.inline(F.array(
                F.struct(lit("n").alias("measure"), n.cast("double").alias("value")),
                F.struct(lit("r").alias("measure"), F.col("r").alias("value")),
                F.struct(lit("slope").alias("measure"), slope.alias("value")),
                F.struct(lit("intercept").alias("measure"), (F.col("mean_b") - slope * F.col("mean_a")).alias("value")))))
        parts.append(fit)
    if "crosstab" in by_kind:
        pairs = by_kind["crosstab"]
        cells = I.pair_cells(df, [(x, y) for _, x, y in pairs])
        sugg = spark.createDataFrame([(k, i) for k, (i, _, _) in enumerate(pairs)], "pair_id int, suggestion int")
        tot = cells.groupBy("pair_id", "x").agg(F.sum("O").alias("t"))
        w = Window.partitionBy("pair_id").orderBy(F.col("t").desc(), F.col("x"))
        top = tot.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= 25).select("pair_id", "x")
        ylev = cells.select("pair_id", "y").distinct()
        grid = top.join(ylev, "pair_id").join(cells, ["pair_id", "x", "y"], "left").join(F.broadcast(sugg), "pair_id")
        names = ids.select("suggestion", "analysis", F.col("x").alias("xn"), F.col("y").alias("yn"))
        ct = grid.join(names, "suggestion").select(
            "suggestion", "analysis", F.col("xn").alias("x"), F.col("yn").alias("y"),
            F.concat_ws(" | ", F.col("x"), F.col("y")).alias("series"), lit("rows").alias("measure"),
            F.coalesce("O", F.lit(0)).cast("double").alias("value"))
        parts.append(ct)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPORT_SCHEMA = "section string, rank int, subject string, measure string, value double, text string"


def report_table(main: DataFrame, tests: DataFrame, test_target: str, n_moments: int = 3, n_tests: int = 3,
                 n_suggestions: int = 5, n_hist: int = 2, n_bars: int = 2) -> DataFrame:
    """An analysis report as one long table (section, rank, subject, measure, value, text):
    overview and moments of ``main``, hypotheses and suggestions on ``tests``,
    histogram data and top-5 bars of ``main``."""
    parts = []
    ov = P.dataset_overview(main)
    parts.append(ov.select(F.lit("overview").alias("section"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("subject"), F.inline(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
          for m in ("rows", "columns", "missing_cells", "missing_pct", "logical_bytes")]))))
    nums = [n for _, n, d in fields(main) if is_numeric(d)]
    lead = nums[:n_moments]
    if lead:
        mp = P.numeric_profile(main, lead)
        parts.append(mp.select(F.lit("moments").alias("section"), F.col("ordinal").cast("int").alias("rank"), F.col("column_name").alias("subject"),
                               F.inline(F.array(F.struct(F.lit("mean").alias("measure"), F.col("mean").alias("value"), F.lit(None).cast("string").alias("text")),
                                                F.struct(F.lit("std").alias("measure"), F.col("std").alias("value"), F.lit(None).cast("string").alias("text"))))))
    hs = I.hypothesis_scan(tests, test_target, n=n_tests)
    parts.append(hs.select(F.lit("hypotheses").alias("section"), "rank", F.concat_ws(" ~ ", "x", "y").alias("subject"), F.inline(F.array(
        F.struct(F.lit("statistic").alias("measure"), F.col("statistic").alias("value"), F.col("test").alias("text")),
        F.struct(F.lit("p_value").alias("measure"), F.col("p_value").alias("value"),
                 F.when(F.col("reject"), "reject H0").when(~F.col("reject"), "fail to reject H0").alias("text"))))))
    sg = suggested_analyses(tests, test_target, n_suggestions)
    parts.append(sg.select(F.lit("suggestions").alias("section"), F.col("suggestion").alias("rank"),
                           F.concat_ws(" ~ ", "x", "y").alias("subject"), F.concat_ws(":", "analysis", "measure").alias("measure"),
                           "value", F.col("series").alias("text")))
    for i, c in enumerate(nums[:n_hist], start=1):
        h = S.histogram(main, c, 30)
        parts.append(h.select(F.lit("histogram").alias("section"), F.lit(i).alias("rank"), F.lit(c).alias("subject"),
                              F.format_string("bin_%02d", "bin").alias("measure"), F.col("rows").cast("double").alias("value"),
                              F.format_string("%s to %s", F.col("lower").cast("string"), F.col("upper").cast("string")).alias("text")))
    cats = [n for _, n, d in fields(main) if is_string(d)][:n_bars]
    if cats:
        tc = P.top_categories(main, cats, 5)
        parts.append(tc.select(F.lit("bars").alias("section"), "rank", "column_name", F.lit("rows").alias("measure"),
                               F.col("rows").cast("double").alias("value"), F.col("value").alias("text")).withColumnRenamed("column_name", "subject"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

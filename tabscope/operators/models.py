"""Baseline random forests, and their scores."""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.functions.columns import col, fields, is_numeric, is_string, is_temporal
from tabscope.operators.features import indicator_columns, level_lists
from tabscope.operators.forest import fit_forest


WIDE_SLOTS = 32


def feature_exprs(types: dict, features: list[str], levels: dict[str, list[str]]) -> tuple[list, list[str], list[str]]:
    """Feature columns ``__f0 ...``: indicators for strings (first sorted level
    dropped), numbers as double, timestamps as epoch seconds. Returns the
    expressions, their display names and the numeric ones to impute.

    A string column with too many levels for a level list gets a fixed number
    of indicators, each shared by the levels that hash to it.
    """
    exprs, names, numeric = [], [], []
    for name, ind in indicator_columns(levels, drop_first=True):
        exprs.append(ind.alias(f"__f{len(names)}"))
        names.append(name)
    for c in features:
        dt = types[c]
        if is_numeric(dt):
            e = F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))
        elif is_temporal(dt):
            e = F.unix_seconds(col(c).cast("timestamp")).cast("double")
        else:
            if is_string(dt) and not levels.get(c):
                slot = F.pmod(F.xxhash64(col(c)), F.lit(WIDE_SLOTS))
                for k in range(WIDE_SLOTS):
                    exprs.append((col(c).isNotNull() & (slot == k)).cast("int").alias(f"__f{len(names)}"))
                    names.append(f"{c}#{k}")
            continue
        exprs.append(e.alias(f"__f{len(names)}"))
        numeric.append(f"__f{len(names)}")
        names.append(c)
    return exprs, names, numeric


def design_matrix(df: DataFrame, features: list[str], max_levels: int = 50) -> tuple[DataFrame, list[str], list[str], dict]:
    """The frame with feature columns added, their names, the numeric ones and the level lists."""
    types = {n: d for _, n, d in fields(df)}
    levels = level_lists(df, [c for c in features if is_string(types[c])], max_levels)
    exprs, names, numeric = feature_exprs(types, features, levels)
    return df.select("*", *exprs), names, numeric, levels


def _pipeline(n_features: int, numeric: list[str], estimator) -> Pipeline:
    stages = []
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=numeric, strategy="median"))
    stages.append(VectorAssembler(inputCols=[f"__f{i}" for i in range(n_features)], outputCol="features", handleInvalid="keep"))
    stages.append(estimator)
    return Pipeline(stages=stages)


def train_forest_classifier(train: DataFrame, features: list[str], label: str, trees: int = 300, seed: int = 42,
                            max_depth: int = 8) -> tuple[PipelineModel, list[str], dict]:
    """Fit a random-forest classifier; returns the pipeline model and feature names."""
    x, names, numeric, levels = design_matrix(train, features)
    x = x.withColumn("__label", col(label).cast("double"))
    rf = RandomForestClassifier(featuresCol="features", labelCol="__label", numTrees=trees, seed=seed,
                                featureSubsetStrategy="sqrt", maxDepth=max_depth)
    return _pipeline(len(names), numeric, rf).fit(x), names, levels


def train_forest_regressor(train: DataFrame, features: list[str], label: str, trees: int = 300, seed: int = 42,
                           max_depth: int = 10) -> tuple[PipelineModel, list[str], dict]:
    """Fit a random-forest regressor over all features at each split."""
    x, names, numeric, levels = design_matrix(train, features)
    x = x.withColumn("__label", col(label).cast("double"))
    stages = []
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=numeric, strategy="median").fit(x))
        x = stages[0].transform(x)
    numbers = [int(c.removeprefix("__f")) for c in numeric]
    stages.append(fit_forest(x, _indicator_groups(len(names), numbers, levels), numbers, "__label", trees, seed, max_depth))
    return PipelineModel(stages), names, levels


def _indicator_groups(n_features: int, numbers: list[int], levels: dict[str, list[str]]) -> list[list[int]]:
    """Places of the indicators of each string column, in the order of ``feature_exprs``."""
    sizes = [len(found) - 1 for found in levels.values() if len(found) > 1]
    places = [i for i in range(n_features) if i not in numbers]
    sizes += [WIDE_SLOTS] * ((len(places) - sum(sizes)) // WIDE_SLOTS)
    ends = list(accumulate(sizes))
    return [places[end - size:end] for size, end in zip(sizes, ends)]


def apply_model(model: PipelineModel, df: DataFrame, features: list[str], levels: dict[str, list[str]]) -> DataFrame:
    """Score ``df`` with the feature design (level lists) used in training."""
    types = {n: d for _, n, d in fields(df)}
    exprs, _, _ = feature_exprs(types, features, levels)
    return model.transform(df.select("*", *exprs))


def importances(spark, model: PipelineModel, names: list[str], k: int = 15) -> DataFrame:
    """The k largest impurity importances (normalised to sum to 1), ties by name."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)], "rank int, feature string, importance double")


def positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def classification_metrics(df: DataFrame, actual: str, predicted: str, places: int = 4, classes: tuple[str, ...] = ("0", "1")) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages.

    All ``classes`` have a row, also those that never occur. A null prediction is a miss, not a class. Only the confusion counts (classes x classes rows) are aggregated further.
    """
    base = df.where(col(actual).isNotNull()).select(col(actual).cast("string").alias("a"), col(predicted).cast("string").alias("p"))
    conf = base.groupBy("a", "p").agg(F.count(F.lit(1)).alias("n"))
    sup = conf.groupBy(F.col("a").alias("label")).agg(F.sum("n").alias("support"))
    pred = conf.where("p is not null").groupBy(F.col("p").alias("label")).agg(F.sum("n").alias("predicted"))
    tp = conf.where(F.col("a") == F.col("p")).select(F.col("a").alias("label"), F.col("n").alias("tp"))
    named = df.sparkSession.createDataFrame([(c,) for c in classes], "label string")
    per = sup.join(pred, "label", "full").join(named, "label", "full").join(tp, "label", "left").fillna(0, ["support", "predicted", "tp"])
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.select("label", prec.alias("precision"), rec.alias("recall"), "support", "tp")
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    tot = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("correct"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
                  (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
                  (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"))
    acc = F.col("correct") / F.col("total")
    summary = tot.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("total").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("total").alias("support")),
    )))
    out = per.select("label", "precision", "recall", "f1", "support").unionByName(summary)
    return out.select("label", F.bround("precision", places).alias("precision"), F.bround("recall", places).alias("recall"),
                      F.bround("f1", places).alias("f1"), F.col("support").cast("bigint").alias("support"))


def regression_metrics(df: DataFrame, actual: str, predicted: str, places: int = 4) -> DataFrame:
    """n, R^2, mean absolute error and root mean squared error."""
    y = col(actual).cast("double")
    p = col(predicted).cast("double")
    base = df.select(y.alias("y"), p.alias("p")).where(F.col("y").isNotNull() & F.col("p").isNotNull() & ~F.isnan("y"))
    one = base.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("y") - F.col("p")) ** 2).alias("sse"),
                   F.var_pop("y").alias("vy"), F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae"))
    r2 = 1.0 - F.col("sse") / (F.col("vy") * F.col("n"))
    return one.select("n", F.bround(F.when(F.col("vy") > 0, r2), places).alias("r2"), F.bround("mae", places).alias("mae"),
                      F.bround(F.sqrt(F.col("sse") / F.col("n")), places).alias("rmse"))

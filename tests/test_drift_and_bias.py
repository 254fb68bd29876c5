"""Header changes of recurring uploads, restatement bias, statements with comments, and splits and scores of one class."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscope.operators.features import exact_split
from tabscope.operators.models import classification_metrics
from tabscope.operators.rows import sql_select


def two_sided_p(t, dof):
    x = np.linspace(0, abs(t), 200_001)
    density = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi) * (1 + x**2 / dof) ** (-(dof + 1) / 2)
    return 1 - 2 * np.trapezoid(density, x)


@pytest.mark.parametrize("statement, rows", [
    ("SELECT id -- it's\nFROM df LIMIT 300 -- isn't it", 300), ("SELECT id FROM df /* LIMIT 7 */", 200), ("SELECT id, '-- LIMIT 5' AS t FROM df", 200),
    ("SELECT id, 'it\\'s' AS t FROM df LIMIT 250 /* '; */", 250), ("SELECT id, \"a -- b\" AS t FROM df LIMIT 210", 210), ("SELECT id FROM df WHERE 'limit 3' != ''", 200)])
def test_comments_and_literals_never_change_the_limit(spark, statement, rows):
    assert sql_select(spark.range(500), statement).count() == rows


def test_both_classes_always_have_a_score(spark):
    found = {r.label: r for r in classification_metrics(spark.createDataFrame([("0", "0"), ("0", None), ("0", "0")], "a string, p string"), "a", "p").collect()}
    assert found.keys() == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert (found["0"].precision, found["0"].recall, found["1"].f1, found["1"].support) == (1.0, 0.6667, 0.0, 0)
    assert found["accuracy"].f1 == 0.6667 and found["macro avg"].precision == 0.5


def test_one_class_alone_is_not_split(spark):
    rows = spark.range(10).withColumn("c", F.lit(1))
    with pytest.raises(ValueError, match="two classes"):
        exact_split(rows, ["id"], "c")
    assert exact_split(rows, ["id"]).count() == 10

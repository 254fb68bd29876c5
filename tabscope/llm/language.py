"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Trained with follow-the-regularised-leader and elastic-net penalties on a
bounded sample of labelled texts, then calibrated with one temperature.
Document frequencies are counted over all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.llm.frames import schema_with
from tabscope.llm.token_files import forget_encoder

#: n-grams of 1 to 3 characters are hashed to so many features.
FEATURES = 1 << 16
#: Returned for texts that are null or hold no letter.
UNDETERMINED = "und"
_CHARS = 1 << 21


@dataclass
class LanguageModel:
    """Labels, the inverse document frequency of each feature, a weight per feature and label, and a bias per label; the last two divided by the temperature."""

    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _grams(text: str) -> np.ndarray:
    """Feature of each 1-, 2- and 3-gram of a lower-cased text, with a space at either end."""
    c = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    one = c * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (one[2:] >> np.uint32(11))) * np.uint32(0xC2B2AE35)
    return np.concatenate([one >> np.uint32(16), two >> np.uint32(16), three >> np.uint32(16)])


def _pieces(text: str) -> Iterator[np.ndarray]:
    """Features of a whole text, a bounded number of characters at a time."""
    text = text.lower()
    for k in range(0, max(len(text), 1), _CHARS):
        yield _grams(text[k : k + _CHARS])


def _unit(x: np.ndarray) -> np.ndarray:
    """Scaled to length 1, so that long and short texts weigh the same."""
    return x / np.sqrt((x * x).sum())


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_encoder()
    found, seen, texts = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, bool), 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            for grams in _pieces(text):
                seen[grams] = True
            here = np.flatnonzero(seen)
            found[here] += 1
            seen[here] = False
            texts += 1
    yield pa.RecordBatch.from_arrays([pa.array([texts], pa.int64()), pa.array([found.tolist()], pa.list_(pa.int64()))], ["texts", "found"])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            counts = sum(np.bincount(g, minlength=FEATURES) for g in _pieces(text))
            at = np.flatnonzero(counts)
            rows.append((at.astype(np.uint16).tobytes(), counts[at].astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("h"), pa.array([a for a, _ in rows], pa.binary()), pa.array([c for _, c in rows], pa.binary())],
            ["lang", "h", "features", "counts"],
        )


def _ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], labels: int, passes: int, alpha: float, beta: float, l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Per-coordinate follow-the-regularised-leader; returns weights and biases."""
    z, n = np.zeros((FEATURES, labels)), np.zeros((FEATURES, labels))
    bias, bias_n = np.zeros(labels), np.ones(labels)
    order = np.random.default_rng(7)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, x, label = rows[k]
            zs, ns = z[at], n[at]
            w = weights(zs, ns)
            p = x @ w + bias
            p = np.exp(p - p.max())
            p /= p.sum()
            p[label] -= 1
            g = x[:, None] * p
            grown = ns + g * g
            z[at] = zs + g - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[at] = grown
            bias_n += p * p
            bias -= 0.1 * p / np.sqrt(bias_n)
    return weights(z, n), bias


def train_language_model(docs: DataFrame, sample_per_label: int = 800, passes: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002, l2: float = 0.01) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either are ignored.

    ``sample_per_label`` bounds the distinct texts per label that weights are
    fitted on (those with the smallest hashes); a fifth of them set the temperature. Document
    frequencies come from all rows. Without labelled rows the model knows no
    label and predicts ``und`` everywhere.
    """
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    sums = docs.select("text").mapInArrow(_document_frequencies, "texts long, found array<long>")
    totals = sums.select("texts", F.posexplode("found").alias("feature", "n")).groupBy("feature").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).toPandas()
    if not len(totals) or not totals["texts"].max():
        return LanguageModel([], np.zeros(FEATURES, np.float32), np.zeros((FEATURES, 0), np.float32), np.zeros(0, np.float32))
    idf = np.zeros(FEATURES)
    idf[totals["feature"]] = np.log((1 + totals["texts"]) / (1 + totals["n"])) + 1

    hashed = docs.select("lang", F.xxhash64("text").alias("h"), "text")
    ranked = hashed.select("lang", "h").distinct().withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("h")))
    cuts = ranked.where(F.col("place") <= sample_per_label).groupBy("lang").agg(F.max("h").alias("cut"))  # one row per label
    chosen = hashed.join(F.broadcast(cuts), "lang").where("h <= cut").select("lang", "h", "text")
    sample = chosen.mapInArrow(_feature_counts, "lang string, h long, features binary, counts binary").groupBy("lang", "h").agg(F.first("features").alias("features"), F.first("counts").alias("counts")).orderBy("h", "lang").toPandas()
    labels = sorted(set(sample["lang"]))
    rows = []
    for lang, features, counts in zip(sample["lang"], sample["features"], sample["counts"], strict=True):
        at, c = np.frombuffer(features, np.uint16).astype(np.int64), np.frombuffer(counts, np.float32)
        rows.append((at, _unit(c * idf[at]), labels.index(lang)))
    held = rows[::5] if len(rows) >= 50 else []
    weights, bias = _ftrl([r for k, r in enumerate(rows) if k % 5] if held else rows, len(labels), passes, alpha, beta, l1, l2)
    heat = 1.0
    if held:
        raw = np.array([x @ weights[at] + bias for at, x, _ in held])
        truth = np.array([label for _, _, label in held])

        def loss(t: float) -> float:
            s = raw / t
            top = s.max(axis=1)
            return float(np.mean(top + np.log(np.exp(s - top[:, None]).sum(axis=1)) - s[np.arange(len(s)), truth]))

        heat = min(np.geomspace(0.05, 5, 80), key=loss)
    return LanguageModel(labels, idf.astype(np.float32), (weights / heat).astype(np.float32), (bias / heat).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the calibrated probability); columns of these names are replaced.

    Whole texts count. Null texts and texts without a letter get ``und`` with
    score 0, as do all texts when the model knows no label.
    """
    docs = docs.drop("lang_pred", "score")
    schema = schema_with(docs, "lang_pred string, score double")
    column = docs.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for value in batch.column(column):
                value = value.as_py()
                if value is None or not model.labels or not any(map(str.isalpha, value)):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                counts = sum(np.bincount(g, minlength=FEATURES) for g in _pieces(value))
                at = np.flatnonzero(counts)
                p = _unit(counts[at] * model.idf[at]) @ model.weights[at] + model.bias
                p = np.exp(p - p.max())
                best = int(p.argmax())
                names.append(model.labels[best])
                scores.append(float(p[best] / p.sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], schema.names)
        forget_encoder()

    return docs.mapInArrow(predict, schema)

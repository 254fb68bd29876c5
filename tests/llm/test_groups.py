"""Near copies of texts and vectors against brute force, with odd rows."""

from __future__ import annotations

import math

import numpy as np

from tabscope.llm.components import connected_components
from tabscope.llm.jaccard import similar_documents
from tabscope.llm.vector_groups import near_equal_vectors


def lowest_reachable(ids, linked):
    """Smallest id that each row reaches, for a function that tells whether two rows link."""
    group = list(range(len(ids)))

    def top(a):
        while group[a] != a:
            a = group[a]
        return a

    links = [0] * len(ids)
    for a in range(len(ids)):
        for b in range(a):
            if linked(a, b):
                links[a] += 1
                links[b] += 1
                x, y = sorted((top(a), top(b)))
                group[y] = x
    low = {}
    for k, i in enumerate(ids):
        if i is not None:
            low[top(k)] = min(low.get(top(k), i), i)
    return [low.get(top(k)) for k in range(len(ids))], links


def key(row):
    return [(-1, 0) if x is None else (0, x) for x in row]


def test_components_of_a_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, 100 + k) for k in range(1, 60)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(21)}, **{k: 100 for k in range(100, 160)}}


def test_similar_documents_match_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(12):
        base = [f"w{x}" for x in rng.integers(0, 400, rng.integers(3, 120))]
        for _ in range(rng.integers(1, 14)):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 3)):
                copy[at] = f"w{rng.integers(0, 400)}"
            texts.append(" ".join(copy))
    texts += ["One  two\tTHREE", "one two three", "", None, " \n ", "é é é é é é é", "word " * 5000, "word " * 4000]
    rows = [(None if k % 41 == 40 else k, t) for k, t in enumerate(texts)] + [(2, texts[2])]

    def grams(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(t) for _, t in rows]
    similar = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    low, _ = lowest_reachable([i for i, _ in rows], similar)
    want = sorted(((i, len(s), c) for (i, _), s, c in zip(rows, sets, low, strict=True)), key=key)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    assert sorted(map(tuple, similar_documents(docs).collect()), key=key) == want


def test_empty_tables(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_equal_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for c in range(8):
        centre = rng.normal(size=12)
        for _ in range(60):
            rows.append((len(rows), (centre + rng.normal(size=12) * 0.05 * (c + 1)).astype(np.float32).tolist(), c % 3 if c else None))
    rows += [(900, rows[100][1], rows[100][2]), (901, rows[100][1], rows[100][2]), (None, rows[100][1], rows[100][2]), (100, rows[100][1], rows[100][2])]
    rows += [(910, None, 1), (911, [], 1), (912, [0.0] * 12, 1), (913, [math.nan] * 12, 1), (914, [None, 1.0], 1), (915, [1.0, 2.0], 1), (916, [2.0, 4.0], 1)]

    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v, float) / np.linalg.norm(np.array(v, float))

    units = [unit(v) for _, v, _ in rows]
    linked = lambda a, b: rows[a][2] is not None and rows[a][2] == rows[b][2] and units[a] is not None and units[b] is not None and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.93
    low, links = lowest_reachable([r[0] for r in rows], linked)
    want = sorted(((r[0], n, c, r[0] is not None and r[0] == c) for r, n, c in zip(rows, links, low, strict=True)), key=key)
    assert sum(links) > 5000
    found = near_equal_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(map(tuple, found.collect()), key=key) == want

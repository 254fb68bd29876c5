"""Personal data, ranked search and source differences against brute force, with odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscope.llm import personal_data, source_divergence, tagger, term_search

RNG = np.random.default_rng(11)
WORDS = [f"w{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}" for k in range(100)]
ODD = [None, "", "  \n", "é", "One", "Ünï çödé, ÀÉ. 12", "x\x00y", "Same words " * 4000]


def prose(n):
    return " ".join(RNG.choice(WORDS, n, p=np.arange(100, 0, -1) / 5050))


def terms(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_search(rows, items, top):
    split = [(i, Counter(terms(t, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))) for i, t in rows]
    n, length = sum(bool(c) for _, c in split), sum(c.total() for _, c in split)
    holders = Counter(t for _, c in split for t in c)
    for item, text in dict.fromkeys(items):
        scores = []
        for i, c in split:
            damping = 75 + 25 * c.total() * n // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * damping)) for t in terms(text, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+") if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1))


@pytest.mark.parametrize("cells", [1 << 21, 50])
def test_search_matches_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(term_search, "_CELLS", cells)
    texts = [*ODD, *(prose(int(n)) for n in RNG.integers(1, 80, 150)), *["same copy wak wbk"] * 40]
    rows = [(None if k == 50 else k, t) for k, t in enumerate(texts)] + [(60, texts[60])]
    items = [("a", prose(12)), ("b", "wak WBK, wak"), ("c", None), ("d", "..."), ("e", "nowhere"), ("f", "é same"), (None, prose(3))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(7)
    found = term_search.best_documents(docs, spark.createDataFrame([*items, items[0]], "item_id string, text string"), top=7)
    order = lambda r: (r[0] is None, str(r[0]), r[1])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(brute_search(rows, items, 7), key=order)


def test_search_in_shares_and_with_text_ids(spark, monkeypatch):
    monkeypatch.setattr(term_search, "ITEM_CHARS", 60)
    rows, items = [(f"d{k}", prose(30)) for k in range(60)], [(k, prose(10)) for k in range(12)]
    found = term_search.best_documents(spark.createDataFrame(rows, "doc_id string, text string"), spark.createDataFrame(items, "item_id long, text string"), top=3)
    assert sorted(map(tuple, found.collect())) == sorted(brute_search(rows, items, 3))


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert term_search.best_documents(docs.limit(0), items).count() == 0
    assert term_search.best_documents(docs, items.limit(0)).count() == 0


def brute_divergence(rows, least, top):
    rows = [[x or "" for x in r] for r in rows]
    split = [(lang, source, Counter(terms(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"))) for lang, source, text in rows]
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {r[0] for r in rows}:
        holders = Counter(t for la, _, c in split if la == lang for t in c)
        kept = sorted(t for t, n in holders.items() if n >= least)
        uses = {s: Counter() for la, s, _ in split if la == lang}
        for la, s, c in split:
            if la == lang:
                uses[s].update({t: c[t] for t in kept if t in c})
        uses_all = sum(uses.values(), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (c.total() + 2 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in uses.items()}, share(uses_all)
        for s in uses:
            pairs = [(-sum(distance(p[s][t], p[o][t]) for t in kept), o) for o in uses if o != s]
            some = [(-distance(p[s][t], q[t]), t) for t in kept if uses[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(some)[:top])):
                yield from ((lang, s, part, item, -v, rank) for rank, (v, item) in enumerate(found, 1))


@pytest.mark.parametrize("entries", [1_000_000, 40])
def test_differences_match_brute_force(spark, monkeypatch, entries):
    monkeypatch.setattr(source_divergence, "SLICE_ENTRIES", entries)
    rows = [(str(RNG.choice(["en", "de", ""])) or None, str(RNG.choice(["a", "b", "c", "é", ""], p=[0.6, 0.2, 0.1, 0.05, 0.05])) or None, prose(int(RNG.integers(0, 60)))) for _ in range(300)]
    rows += [("en", "blank", t) for t in ODD[:3]] + [("fr", s, "one two") for s in "xyz"] + [("it", "alone", "é " * 3)] * 12 + [("en", "a", t) for t in ODD]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, rank int").repartition(5)
    found = sorted(map(tuple, source_divergence.source_divergence(docs).collect()))
    assert found == sorted(brute_divergence(rows, 10, 10))
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    n, size = np.array([10**12 + 1, 7], np.int64), np.array([3 * 10**12 + 7, 9 * 10**14], np.int64)
    assert source_divergence._share(n, size).tolist() == [1 + 10**9 * (a + 2) // b for a, b in zip(n.tolist(), size.tolist(), strict=True)]


def brute_patterns(text):
    """The same rules, stated plainly and slowly."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(digits) <= 19 and sum(d if k % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for k, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(personal_data.KINDS[k], a, b) for a, k, b in sorted(found)]


def test_patterns_match_their_plain_form():
    # All data here are made up for the test, much of them malformed.
    pieces = ["a.b", "@", "x-1.org", ".", "..", "+1 (555) 010-2030", "+", "10.0.0.7", "256.1.1.1", "001.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "0", "12", " ", "-", "é", "٣", "\U0001f600", "@b@c.d", "(", "9" * 20]
    for _ in range(3000):
        text = "".join(RNG.choice(pieces, RNG.integers(1, 12)))
        assert personal_data.pattern_spans(text) == brute_patterns(text)


@pytest.mark.parametrize("piece", ["9", "a", "a@", "1.", "+1", "1 ", "@a.", "+1("])
def test_patterns_take_linear_time(piece):
    assert personal_data.pattern_spans(piece * 300_000 + "\n") is not None  # minutes, if each start scanned the rest again


def test_tagger_gradient():
    ids, tags = RNG.integers(0, 129, (3, 12)), np.array([[0, 1, 2, 2, 0, 3, 4, 1, 2, 0, 0, 0], [0] * 12, [2, 2, 0, 1, 1, 2, 0, 0, 3, 4, 4, 4]])
    weights = {k: v.astype(np.float64) * 3 for k, v in tagger.initial_weights(2).items()}
    loss, found = tagger.gradient(weights, ids, tags)
    for name, g in found.items():
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        moved = {k: v.copy() for k, v in weights.items()}
        moved[name][place] += 1e-5
        assert (tagger.gradient(moved, ids, tags)[0] - loss) / 1e-5 == pytest.approx(g[place], abs=1e-4)


def test_personal_data_in_known_and_other_spellings(spark):
    # All names and numbers are made up for the test.
    digits = lambda n: "".join(map(str, RNG.integers(0, 10, n)))
    made = [lambda: f"{RNG.choice(WORDS)}.{digits(2)}@mail.example.org", lambda: ".".join(str(x) for x in RNG.integers(0, 256, 4)), lambda: f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"4111 {digits(4)} {digits(4)} {digits(4)}", lambda: f"version {digits(1)}.{digits(1)}"]
    rows = [(k, f"{prose(12)} {made[k % 5]()} {prose(12)}") for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weights = personal_data.learn_finder(docs, per_kind=150)
    long = prose(3000)
    new = [f"{prose(9)} (415) 555-0134 {prose(9)}", f"{prose(9)} wak.wbk @ mail.example.org {prose(9)}", prose(40), *ODD, f"{long} wak.11@mail.example.org {long}", f"{prose(9)} version 3.1 {prose(9)}"]
    found = personal_data.find_personal_data(spark.createDataFrame([(k, t, "x") for k, t in enumerate(new)], "doc_id long, text string, personal string"), weights).orderBy("doc_id").collect()
    assert [(s.kind, s.pattern) for r in found[:2] for s in r.personal] == [("phone", False), ("email", False)]
    assert [len(r.personal) for r in found[2:]] == [0] * (1 + len(ODD)) + [1, 0]
    assert [(s.start, s.end, s.pattern) for s in found[-2].personal] == [(len(long) + 1, len(long) + 24, True)]


def test_spans_cross_windows():
    weights = tagger.initial_weights(1)
    for w in weights.values():
        w[:] = 0
    weights["input"][:, 48, 3 * tagger.HIDDEN :] = 5  # digits fill the memory, the rest clears it
    weights["input"][:, :48, tagger.HIDDEN : 2 * tagger.HIDDEN] = weights["input"][:, 49:, tagger.HIDDEN : 2 * tagger.HIDDEN] = -9
    weights["output"][:, 1:], weights["bias"][1:] = [0.9, 1], -4
    text = "a" * 130 + "1" * 700 + "b" * 90 + "22" + "c"
    ids = tagger.character_ids(text)
    assert tagger.tagged_spans(weights, [ids, ids[:0]], [ids == 48, ids[:0] == 48]) == [[(0, 130, 830), (0, 920, 922)], []]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "no numbers"), (2, None), (3, "in 1999")], "doc_id long, text string")
    assert personal_data.learn_finder(docs) == {} == personal_data.learn_finder(docs.limit(0))
    found = personal_data.find_personal_data(docs.withColumn("text", F.lit("a@b.example")), {})
    assert {len(r.personal) for r in found.collect()} == {1}
    assert personal_data.find_personal_data(docs.limit(0), {}).count() == 0

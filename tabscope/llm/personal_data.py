"""Personal data in text: fixed patterns, and what a character tagger that learnt from them finds in other spellings.

The patterns label a bounded sample of the corpus. The tagger learns from those
spans as they are and rewritten in other common spellings (a phone number
without its country code, an address with spaces around its @), beside numbers
that are nobody's, such as dates, prices and versions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscope.llm import tagger
from tabscope.llm.frames import schema_with

KINDS = ("email", "ip", "card", "phone")
#: Every kind of personal data holds a digit or an @; stretches without either are not searched.
_SIGN = re.compile("[0-9@]")

_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]++")
_ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def valid_card(digits: str) -> bool:
    """12 to 19 digits whose Luhn sum ends in 0."""
    if not 12 <= len(digits) <= 19:
        return False
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for host in _HOST.finditer(text):
        mailbox = _MAILBOX.match(text[done : host.start()][::-1])
        if mailbox:
            yield host.start() - mailbox.end(), host.end()
            done = host.end()


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, by start, then in the order of KINDS. Linear in the text's length."""
    if not _SIGN.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _ADDRESS.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.groups())]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if valid_card(re.sub("[^0-9]", "", m[0]))]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def _signs(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return ((points >= 48) & (points <= 57)) | (points == 64)


def labelled_passages(docs: DataFrame, text: str = "text", per_kind: int = 400) -> DataFrame:
    """(passage) of one window each: of the distinct passages whose first span has one kind, or that have none, the ``per_kind`` with the smallest hashes. Every text is looked through."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for whole in batch.column(0).filter(pc.match_substring_regex(batch.column(0), "[0-9@]")):
                whole = whole.as_py()
                spans, kinds, passages = pattern_spans(whole), [], []
                for start in tagger.text_windows(np.zeros(len(whole), np.int8), _signs(whole)).tolist():
                    while spans and spans[0][1] < start:
                        spans.pop(0)
                    passages.append(whole[start : start + tagger.WINDOW])
                    kinds.append(spans[0][0] if spans and spans[0][2] <= start + tagger.WINDOW else "none")
                yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(passages, pa.string())], ["kind", "passage"])

    found = docs.select(text).where(F.col(text).isNotNull()).mapInArrow(cut, "kind string, passage string").distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("passage"), "passage")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_kind).select("passage").distinct()


def _respelled(kind: str, value: str, rng: np.random.Generator) -> str:
    """The same data as people also write it, beyond the patterns."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        return value.replace("@", str(rng.choice([" @ ", "[@]", "(@)"])))
    if kind == "ip":
        return value.replace(".", str(rng.choice(["[.]", "(.)", " . "])))
    if kind == "card":
        return str(rng.choice([".", "/", "  "])).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return str(rng.choice([f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"{area} {first} {last}", f"00{digits[:-10]} {area} {first} {last}"]))


def _nobodys(rng: np.random.Generator) -> str:
    """A number that is no personal data: a date, time, price, version, range, code or measure."""
    n = [int(x) for x in rng.integers(1, 1000, 4)]
    return str(rng.choice([
        f"{1900 + n[0] % 200}-{n[1] % 12 + 1:02}-{n[2] % 28 + 1:02}", f"{n[1] % 28 + 1:02}.{n[2] % 12 + 1:02}.{1900 + n[0] % 200}", f"{n[0] % 24:02}:{n[1] % 60:02}:{n[2] % 60:02}",
        f"{n[0]},{n[1]:03}.{n[2] % 100:02}", f"{n[0]}.{n[1]:03}.{n[2]:03}", f"v{n[0] % 20}.{n[1] % 20}.{n[2] % 20}", f"{n[0]}-{n[0] + n[1]}", f"{1900 + n[0] % 200}/{n[1] % 100:02}",
        f"{n[0]:03}{n[1]:03}{n[2]:03}{n[3]:03}"[: 2 + n[3] % 9], f"{n[0]}%", f"#{n[0]}{n[1]}", f"{n[0]} {n[1]:03} {n[2]:03}", "".join(rng.choice(list("0123456789abcdef"), 8 + n[0] % 40)), f"@{''.join(rng.choice(list('abcdefghij'), 5))}",
    ]))


def train_finder(passages: list[str], seed: int = 1) -> dict[str, np.ndarray]:
    """Weights learnt from passages that the patterns label, each as it is, with its data respelled, and with other numbers in its place; empty without any spans."""
    rng = np.random.default_rng(seed)
    ids, tags = [], []
    for passage in passages:
        spans = pattern_spans(passage)
        for way in ("as it is", "respelled", "replaced") if spans else ("as it is",):
            text, done, row = "", 0, np.zeros(tagger.WINDOW, np.int64)
            for kind, a, b in spans:
                if a < done:
                    continue
                text += passage[done:a]
                value = passage[a:b] if way == "as it is" else _respelled(kind, passage[a:b], rng) if way == "respelled" else _nobodys(rng)
                if way != "replaced":
                    row[len(text) : len(text) + len(value)] = 2 * KINDS.index(kind) + 2
                    row[len(text) : len(text) + 1] = 2 * KINDS.index(kind) + 1
                text, done = text + value, b
            text += passage[done:]
            ids.append(tagger.window_ids(tagger.character_ids(text), np.zeros(1, np.int64))[0])
            tags.append(row)
    return tagger.train(np.array(ids), np.array(tags), len(KINDS), seed=seed) if np.any(tags) else {}


def learn_finder(docs: DataFrame, text: str = "text", per_kind: int = 400) -> dict[str, np.ndarray]:
    """The tagger's weights, learnt in one task from at most five times ``per_kind`` passages of the corpus."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = sorted(p for batch in batches for p in batch.column(0).to_pylist())
        weights = train_finder(passages)
        yield pa.RecordBatch.from_arrays([pa.array(list(weights), pa.string()), pa.array([[*w.shape] for w in weights.values()], pa.list_(pa.int32())), pa.array([w.tobytes() for w in weights.values()], pa.binary())], ["name", "shape", "weights"])

    learnt = labelled_passages(docs, text, per_kind).repartition(1).mapInArrow(learn, "name string, shape array<int>, weights binary")
    return {r.name: np.frombuffer(r.weights, np.float32).reshape(r["shape"]) for r in learnt.collect()}


def find_personal_data(docs: DataFrame, weights: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``personal``: array<struct<kind, start, end, pattern>> in code points, end exclusive, by start, then in the order of KINDS.

    ``pattern`` tells spans of the fixed patterns from those that only the tagger
    found; the latter never touch the former. A column named ``personal`` is
    replaced. Null and empty texts have none. Without weights only the patterns count.
    """
    docs = docs.drop("personal")
    schema = schema_with(docs, "personal array<struct<kind: string, start: long, end: long, pattern: boolean>>")
    column = docs.columns.index(text)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def spans_of(texts: list[str]) -> Iterator[list[dict]]:
        known = [pattern_spans(t) for t in texts]
        signs = [_signs(t) for t in texts]
        more = tagger.tagged_spans(model.value, [tagger.character_ids(t) for t in texts], signs) if model.value else [[] for _ in texts]
        for text_signs, sure, maybe in zip(signs, known, more, strict=True):
            taken = np.zeros(len(text_signs), bool)
            for _, a, b in sure:
                taken[a:b] = True
            new = [(KINDS[k], a, b, False) for k, a, b in maybe if text_signs[a:b].any() and not taken[a:b].any()]
            both = sorted([*((*s, True) for s in sure), *new], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
            yield [dict(zip(("kind", "start", "end", "pattern"), s, strict=True)) for s in both]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            rows = np.flatnonzero(pc.match_substring_regex(batch.column(column), "[0-9@]").fill_null(False).to_numpy(zero_copy_only=False)).tolist()
            for k in range(0, len(rows), 64):
                some = rows[k : k + 64]
                for row, spans in zip(some, spans_of([batch.column(column)[r].as_py() for r in some]), strict=True):
                    found[row] = spans
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], schema.names)

    return docs.mapInArrow(scan, schema)

"""Secrets in text: fixed patterns, and literals assigned to sensitive names.

Source and configuration syntax is read as (name, value) pairs. A value that is
itself a known name stands for the literal it was given, so a secret is found
where it is written even if it reaches its sensitive name through other names, defined
before or after their use.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from tabscope.llm.frames import schema_with

#: Pattern, group whose length counts, least length. Case counts except for the assigned names, which are ASCII.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Words in a name that make its value sensitive, and how much.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "secret": 3, "token": 2, "apikey": 3, "credential": 3, "credentials": 3, "private": 1, "access": 1, "auth": 1, "key": 1}
#: Values that stand for a secret without being one.
PLACEHOLDERS = re.compile(r"(?i)change_?me|example|placeholder|your[_-]|x{4,}|\*{3,}|<[^<>]*>|\$\{[^{}]*\}|none|null|true|false")

_HINT = re.compile(r"(?i)passw|pwd|secret|token|key|credential|auth")
_PAIR = re.compile(r"""([A-Za-z_][A-Za-z0-9_.-]{0,80}+)["']?[ \t]*(?::=|=>|[:=])[ \t]*(?:"([^"\n]*)"|'([^'\n]*)'|([A-Za-z0-9_$+/.=-]+))""")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")


def name_score(name: str) -> int:
    """How sensitive a name is, from the words in it: db_password, apiKey, AUTH-TOKEN."""
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    return sum(SENSITIVE.get(p, 0) for p in {*parts, *map("".join, zip(parts, parts[1:], strict=False))})


def literal_score(value: str) -> float:
    """How much a literal looks like a secret: bits per character, with a bonus for digits; 0 for short ones and placeholders."""
    if len(value) < 8 or " " in value or PLACEHOLDERS.search(value):
        return 0.0
    shares = [value.count(c) / len(value) for c in set(value)]
    return -sum(p * log2(p) for p in shares) + (0.5 if any(c.isdigit() for c in value) else -0.5)


def assigned_literals(text: str, least: float = 5.0) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name; ``least`` is the sum of both scores."""
    if not _HINT.search(text):
        return []
    pairs = list(_PAIR.finditer(text))
    names = {m[1] for m in pairs}
    given: dict[str, tuple[int, int]] = {}
    found: set[tuple[int, int]] = set()
    waiting: dict[str, list[tuple[str, tuple[int, int] | None]]] = {}  # by a name without a literal so far: names that refer to it, and what they stood for

    def give(name: str, span: tuple[int, int]) -> None:
        """From here on the name stands for the literal, and so do those that waited for it."""
        given[name] = span
        worth = literal_score(text[slice(*span)])
        reached = [name]
        while reached:
            name = reached.pop()
            if worth > 0 and (score := name_score(name)) >= 2 and score + worth >= least:
                found.add(span)
            for other, before in waiting.pop(name, ()):
                if given.get(other) == before:
                    given[other] = span
                reached.append(other)

    unsure = []
    for m in pairs:
        name, bare = m[1], m[4]
        if bare is not None and re.fullmatch(r"[A-Za-z_][A-Za-z_0-9.]*", bare) and (bare in names or not re.search(r"\d", bare)):
            if bare in given:
                give(name, given[bare])
            else:
                waiting.setdefault(bare, []).append((name, given.get(name)))
                if re.search(r"\d", bare):
                    unsure.append((name, bare, m.span(4)))
        else:
            give(name, m.span(2 if m[2] is not None else 3 if m[3] is not None else 4))
    for name, bare, span in unsure:
        if bare not in given:  # no name of a literal, so one itself
            give(name, span)
    return sorted(found)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in order of start, then kind; literals already inside a pattern's span aren't repeated."""
    spans = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        spans += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    covered = [(a, b) for a, _, b, _ in spans]
    spans += [(a, len(PATTERNS), b, "literal") for a, b in assigned_literals(text) if not any(x <= a and b <= y for x, y in covered)]
    return [(kind, a, b) for a, _, b, kind in sorted(spans)]


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: array<struct<kind, start, end>> in code points, end exclusive; a column of that name is replaced. Null and empty texts have none."""
    docs = docs.drop("secrets")
    schema = schema_with(docs, "secrets array<struct<kind: string, start: long, end: long>>")
    column = docs.columns.index(text)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t.as_py() or "")] for t in batch.column(column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], schema.names)

    return docs.mapInArrow(scan, schema)

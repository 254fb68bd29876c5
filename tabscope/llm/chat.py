r"""Chat records of several layouts as canonical turns, and one reversible text format for them.

The fields that a record fills are hashed to a fingerprint, which selects a
declared mapping to turns of (role, text). In the text format every mark
starts with ``<|``; inside texts a backslash goes between the characters of
anything that looks like a mark (``<|`` becomes ``<\|``), one more for each
time, so reading gives back the very text. Marks of other chat formats are
treated the same way, so no tokenizer sees them as its own.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_MARK = r"\||/?s>|/?INST\]|</?SYS>>"

#: Lists of messages: column, field of the role, field of the text.
LIST_LAYOUTS = [("messages", "role", "content"), ("messages", "role", "text"), ("conversations", "from", "value"), ("turns", "role", "text")]
#: Columns that hold one turn each, in order, and the role that speaks.
COLUMN_LAYOUTS = [
    [("system", "system"), ("prompt", "user"), ("response", "assistant")],
    [("system", "system"), ("prompt", "user"), ("completion", "assistant")],
    [("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")],
    [("question", "user"), ("answer", "assistant")],
]
#: Other names of the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _fingerprint(paths: list[str]) -> str:
    return ",".join(sorted(paths))


def _filled_paths(records: DataFrame) -> Column:
    """MD5 of the sorted paths of all mapped fields that a record fills."""
    known = {f"{c}.{x}" for c, *pair in LIST_LAYOUTS for x in pair} | {c for layout in COLUMN_LAYOUTS for c, _ in layout}
    found = {}
    for field in records.schema:
        element = getattr(field.dataType, "elementType", None)
        for path in [f"{field.name}.{x}" for x in element.names] if hasattr(element, "names") else [field.name]:
            if path in known:
                found[path] = F.when(F.col(f"`{field.name}`").isNotNull(), F.lit(path))
    return F.md5(F.concat_ws(",", *(found[p] for p in sorted(found)), F.lit(None).cast("string")))


def _message_turn(role: str, text: str) -> Callable[[Column], Column]:
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return lambda m: F.struct(F.coalesce(names[m[role]], m[role], F.lit("")).alias("role"), F.coalesce(m[text], F.lit("")).alias("text"))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``turns``: array<struct<role, text>>, replacing a column of that name only if it is the mapped source itself.

    A record whose filled fields fit no mapping gets null turns. Null roles and
    texts inside lists are empty strings; a null column is a turn that isn't there.
    """
    fingerprint, turns = _filled_paths(records), None
    cases: dict[str, Column] = {}
    have = {f.name: f.dataType for f in records.schema}
    for column, role, text in LIST_LAYOUTS:
        if {role, text} <= set(getattr(getattr(have.get(column), "elementType", None), "names", ())):
            cases[_fingerprint([f"{column}.{role}", f"{column}.{text}"])] = F.transform(column, _message_turn(role, text))
    for layout in COLUMN_LAYOUTS:
        there = [(c, r) for c, r in layout if c in have]
        for n in range(1, len(there) + 1):
            for some in combinations(there, n):
                cases.setdefault(_fingerprint([c for c, _ in some]), F.array(*(F.struct(F.lit(r).alias("role"), F.col(c).alias("text")) for c, r in some)))
    for paths, mapped in cases.items():
        match = fingerprint == F.md5(F.lit(paths))
        turns = F.when(match, mapped) if turns is None else turns.when(match, mapped)
    return records.withColumn("turns", turns if turns is not None else F.lit(None).cast("array<struct<role: string, text: string>>"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_MARK})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_MARK})", "$1$2$3")


def format_chat(records: DataFrame) -> DataFrame:
    """``records`` with ``formatted``, the text of all ``turns``, and ``loss``: the code point spans of the assistant's texts in it.

    Null or empty ``turns`` give an empty text and no spans.
    """
    safe = F.transform("turns", lambda t: F.struct(escaped(t["role"]).alias("role"), escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))
    span = "struct<start: long, end: long>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def advance(done: Column, t: Column) -> Column:
        first = done["at"] + len(TURN) + F.length(t["role"]) + len(TEXT)
        last = first + F.length(t["text"])
        here = F.array(F.struct(first.cast("long").alias("start"), last.cast("long").alias("end")))
        return F.struct((last + len(END)).cast("long").alias("at"), F.when(t["learn"], F.concat(done["spans"], here)).otherwise(done["spans"]).alias("spans"))

    parts = F.transform("_safe", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    out = records.withColumn("_safe", F.coalesce(safe, F.array().cast("array<struct<role: string, text: string, learn: boolean>>")))
    return out.withColumn("formatted", F.array_join(parts, "")).withColumn("loss", F.aggregate("_safe", start, advance, lambda x: x["spans"])).drop("_safe")


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted text: array<struct<role, text>>."""
    cut = F.split(formatted, r"<\|turn\|>")
    parts = F.slice(cut, F.lit(2), F.size(cut))
    body = lambda p: F.substring_index(F.split(p, r"<\|text\|>")[1], END, 1)
    return F.transform(parts, lambda p: F.struct(unescaped(F.substring_index(p, TEXT, 1)).alias("role"), unescaped(body(p)).alias("text")))


def chat_digest(rows: DataFrame) -> DataFrame:
    """Formats conversations stored as rows of (conv_id, turn, role, text) and digests what is read back from the texts.

    Rows with equal turns are ordered by role, then text; a null turn comes first. Rows without an id form one conversation.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    records = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages"))
    done = format_chat(canonical_turns(records)).select("conv_id", "formatted", "loss", read_chat(F.col("formatted")).alias("read"))
    learnt = F.array_join(F.transform("loss", lambda s: unescaped(F.substr("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    whole = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("learnt", learnt).select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

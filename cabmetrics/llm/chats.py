"""Chat records of different layouts as canonical turns, and as one training text with a loss mask.

A record's layout is told by the field paths that hold a value in it, such as
``messages[].role``. A hash of these paths selects a declared mapping, which says how to read turns
from such a record. Everything is a column expression, so records of many layouts can share a table.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


class Layout(NamedTuple):
    """Field paths that a record must and may have, and how to read its turns from those it has."""

    paths: tuple[str, ...]
    optional: tuple[str, ...]
    turns: Callable[[frozenset[str]], Column]


def _listed(column: str, role: str, text: str, names: dict[str, str] | None = None) -> Layout:
    """A list of messages that each hold a role and a text; ``names`` renames roles."""

    def turn(m: Column) -> Column:
        known = m[role].cast("string")
        renamed = F.coalesce(*[F.when(known == old, new) for old, new in (names or {}).items()], known)
        return F.struct(F.coalesce(renamed, F.lit("")).alias("role"), F.coalesce(m[text].cast("string"), F.lit("")).alias("text"))

    return Layout((f"{column}[].{role}", f"{column}[].{text}"), (), lambda _: F.transform(column, turn))


def _paired(asked: str, answered: str, *optional: str) -> Layout:
    """One question and one answer in columns of their own, with optional system text and input."""

    def turns(present: frozenset[str]) -> Column:
        question = F.concat_ws("\n\n", *[F.col(c).cast("string") for c in (asked, "input") if c in present])
        parts = [("system", F.col("system").cast("string"))] if "system" in present else []
        parts += [("user", question), ("assistant", F.col(answered).cast("string"))]
        return F.array(*[F.struct(F.lit(role).alias("role"), text.alias("text")) for role, text in parts])

    return Layout((asked, answered), optional, turns)


LAYOUTS = [
    _listed("messages", "role", "content"),
    _listed("turns", "role", "text"),
    _listed("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    _paired("instruction", "output", "input", "system"),
    _paired("prompt", "completion", "system"),
    _paired("prompt", "response", "system"),
    _paired("question", "answer", "system"),
]


def field_paths(schema: T.StructType) -> dict[str, list[str]]:
    """The paths of all leaf fields under each top-level column; ``[]`` stands for a list's elements."""

    def walk(kind: T.DataType, path: str) -> list[str]:
        if isinstance(kind, T.ArrayType):
            return walk(kind.elementType, f"{path}[]")
        if isinstance(kind, T.StructType):
            return [p for f in kind.fields for p in walk(f.dataType, f"{path}.{f.name}")]
        return [path]

    return {f.name: walk(f.dataType, f.name) for f in schema.fields}


def canonical_turns(records: DataFrame, into: str = "chat", layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """Add each record's turns as an array of ``role, text``.

    Columns that no layout names do not matter, nor do further fields inside messages. A record
    whose fields fit no layout, or that has none, gets null. Null roles and texts become empty. A
    column already named ``into`` is replaced.
    """
    records = records.drop(into)
    known = {p for layout in layouts for p in layout.paths + layout.optional}
    have = {c: sorted(known.intersection(paths)) for c, paths in field_paths(records.schema).items()}
    have = {c: paths for c, paths in have.items() if paths}
    join = lambda paths: ",".join(sorted(paths))
    held = [F.when(F.col(f"`{c}`").isNotNull(), join(paths)) for c, paths in sorted(have.items())]
    fingerprint = F.xxhash64(F.concat_ws(",", *held)) if held else F.lit(None).cast("long")
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for more in combinations(layout.optional, n):
                paths = frozenset(layout.paths + more)
                if paths <= {p for all_paths in have.values() for p in all_paths}:
                    turns = F.when(fingerprint == F.xxhash64(F.lit(join(paths))), layout.turns(paths).cast(TURNS)).otherwise(turns)
    return records.withColumn(into, turns)


def escape(text: Column) -> Column:
    """``text`` such that no turn mark can occur in it; ``unescape`` gives it back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(records: DataFrame, chat: str = "chat") -> DataFrame:
    """Add ``formatted``, the chat as one text, and ``loss``, the spans of it to learn from.

    Each turn is written as a mark, its role, a mark, its text and an end mark, with roles and texts
    escaped. ``loss`` lists ``start, end`` in code points (end exclusive) of each assistant text. A
    null chat gives null for both, one without turns an empty text.
    """
    write = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        begin = done["at"] + len(TURN) + F.length(escape(t["role"])) + len(TEXT)
        end = begin + F.length(escape(t["text"]))
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(t["role"] == LEARNED_ROLE, F.concat(done["spans"], own)).otherwise(done["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    return records.withColumns(
        {"formatted": F.when(F.col(chat).isNotNull(), F.array_join(F.transform(chat, write), "")), "loss": F.aggregate(chat, start, add, lambda done: done["spans"])}
    )


def read_chat(formatted: Column) -> Column:
    """The turns that a formatted text holds, as an array of ``role, text``."""
    marked = F.filter(F.split(formatted, END.replace("|", r"\|"), -1), lambda p: p != "")
    role = lambda p: F.substring_index(F.substring(p, len(TURN) + 1, F.length(p)), TEXT, 1)
    text = lambda p: F.substring_index(p, TEXT, -1)
    return F.transform(marked, lambda p: F.struct(unescape(role(p)).alias("role"), unescape(text(p)).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def turns_by_row(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Records with a list of ``turns`` from a table with one row per turn.

    Rows go by ``turn``, and by role and text where turns repeat. Rows without an id form one record.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy(id_column).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

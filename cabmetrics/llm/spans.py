"""Spans of regular-expression matches as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
BLOCK = 256  # items whose results are gathered in one array before all are joined


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of at most ``BLOCK`` items, one of them at least."""
    numbers = F.sequence(F.lit(0), F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / BLOCK).cast("int"))
    return F.transform(numbers, lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))


def running(items: Column, step: Callable[[Column, Column], Column], made: Callable[[Column, Column], Column], kind: str) -> Column:
    """``made(state, item)`` of type ``kind`` for each item; the state is 0 first, then ``step(state, item)``.

    A growing array is copied at every step, so results are gathered in blocks; that keeps the time
    nearly proportional to the number of items.
    """

    def one_block(block: Column, state: Column) -> Column:
        start = F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("made"))
        more = lambda done, item: F.struct(step(done["state"], item).alias("state"), F.concat(done["made"], F.array(made(done["state"], item))).alias("made"))
        return F.aggregate(block, start, more, lambda done: done["made"])

    def all_blocks(blocks: Column) -> Column:
        start = F.struct(F.lit(0).alias("state"), F.array().cast("array<int>").alias("states"))
        more = lambda done, block: F.struct(
            F.aggregate(block, done["state"], step).alias("state"), F.concat(done["states"], F.array(done["state"])).alias("states")
        )
        states = F.aggregate(blocks, start, more, lambda done: done["states"])
        return F.flatten(F.transform(F.arrays_zip(blocks.alias("block"), states.alias("state")), lambda b: one_block(b["block"], b["state"])))

    return _bound(items, lambda held: _bound(_blocks(held), all_blocks))


def located_matches(text: Column, pattern: str) -> Column:
    """Every leftmost, non-overlapping match in ``text`` as an array of structs.

    Fields: ``start`` and ``end`` in code points (end exclusive), ``found`` (the matched text), and
    ``before`` and ``after``, the text next to it up to the neighbouring matches. No match gives an
    empty array. Positions follow from the lengths of the matches and of the text between them.
    """
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    between = F.split(text, pattern, -1)
    pieces = F.arrays_zip(found.alias("found"), between.alias("gap"), F.slice(between, F.lit(2), F.greatest(F.size(between) - 1, F.lit(0))).alias("next"))
    spans = "array<struct<start:int,end:int,found:string,before:string,after:string>>"
    length = lambda piece: F.length(piece["gap"]) + F.length(piece["found"])

    def span(at: Column, piece: Column) -> Column:
        begin = at + F.length(piece["gap"])
        before, after = F.right(piece["gap"], F.lit(CONTEXT_CHARS)), F.left(piece["next"], F.lit(CONTEXT_CHARS))
        return F.struct(begin.alias("start"), (at + length(piece)).alias("end"), piece["found"].alias("found"), before.alias("before"), after.alias("after"))

    pairs = F.filter(pieces, lambda p: p["found"].isNotNull())
    located = running(pairs, lambda at, piece: at + length(piece), span, "struct<start:int,end:int,found:string,before:string,after:string>")
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast(spans))


def labelled(spans: Column, kind: str, rank: int, keep: Callable[[Column], Column], score: Callable[[Column], Column]) -> Column:
    """Those spans that ``keep`` accepts, with their kind and score, in fields that sort by position."""

    def label(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"), score(s).cast("double").alias("score"))

    return F.transform(F.filter(spans, keep), label)


def in_order(*kinds: Column) -> Column:
    """All spans of several kinds by start, then by the kinds' order."""
    return F.array_sort(F.flatten(F.array(*kinds)))


def listed(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced by ``mark``; of overlapping spans the first to start counts."""
    furthest = lambda at, s: F.greatest(at, s["end"])
    # the text that stays before each span, from the furthest end so far; none is left where it overlaps
    piece = lambda at, s: F.struct(at.alias("start"), s["start"].alias("end"), mark(s).alias("mark"))
    pieces = F.filter(running(spans, furthest, piece, "struct<start:int,end:int,mark:string>"), lambda p: p["end"] >= p["start"])

    def block_text(block: Column) -> Column:
        first = block[0]["start"]
        whole = F.substring(text, first + 1, F.element_at(block, -1)["end"] - first)
        join = lambda own: F.array_join(F.transform(block, lambda p: F.concat(F.substring(own, p["start"] - first + 1, p["end"] - p["start"]), p["mark"])), "")
        return _bound(whole, join)

    start = F.array_join(_bound(pieces, lambda held: F.transform(_blocks(held), block_text)), "")
    rest = F.substring(text, F.aggregate(spans, F.lit(0), furthest) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(start, rest)).otherwise(text)

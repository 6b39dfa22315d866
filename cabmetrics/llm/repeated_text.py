"""Removes every byte of a text that lies in a long string which also starts earlier in the corpus.

Suffix arrays of shards find the repeated strings. For a shard to hold all occurrences of a string, strings are dealt by
content: the smallest hash of ``ANCHOR`` bytes within a string is its anchor, the same wherever the string occurs.
Neighbouring strings mostly share their anchor and so form a run, which is handled as one stretch of text:

1. Runs are compared by hashes of their anchor and of all their text. A run that repeats an earlier one is removed. A run whose
   anchor occurs nowhere else holds no repeated string. Neither needs its text moved.
2. Only runs that share an anchor but not all their text remain, such as those at the edges of copied passages. Each goes
   with its text to its anchor's shard, where a suffix array with common prefixes finds the strings that repeat.

Each task first settles what it can among its own texts, so however often a passage occurs, a task
passes it on once. An anchor with more text than a shard should hold is cut into single strings, which are compared as
in the first step.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions.sizing import bounded_broadcast
from cabmetrics.llm.suffixes import common_prefixes, suffix_array
from cabmetrics.llm.words import in_small_batches, mix, release_memory, small_batches, text_bytes

ANCHOR = 32
PIECE_BYTES = 1 << 16  # small enough for a processor's cache
SHARD_BYTES = 1 << 19
LARGEST_ANCHOR = 1 << 22  # bytes of text under one anchor

# What is known of a run: to be compared by its hashes, repeats an earlier one, or needs its text compared.
ASKED, LATER, UNCLEAR = 0, 1, 2
RUN_BITS = 1 << 14  # a run's place is its start times this, plus its last string's distance times 4, plus its state

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(PIECE_BYTES + (1 << 13), _FACTOR))
_INVERSES = np.cumprod(np.full(PIECE_BYTES + (1 << 13), np.uint64(pow(int(_FACTOR), -1, 1 << 64))))
_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _FACTOR)


class Runs(NamedTuple):
    """Runs of strings with one anchor: their row, first and last start in it, and both hashes."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray

    def take(self, at: np.ndarray) -> Runs:
        return Runs(*(column[at] for column in self))


def string_runs(data: np.ndarray, bounds: np.ndarray, length: int, anchor: int = ANCHOR) -> Runs:
    """All strings of ``length`` bytes that lie within one row, in runs.

    Long data are read in pieces. A run may end with its piece; its other part then differs from
    runs with the same text elsewhere, which only sends it on to the shards.
    """
    found = []
    for low in range(0, max(len(data) - length + 1, 0), PIECE_BYTES):
        piece = data[low : low + PIECE_BYTES + length - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[piece] * _POWERS[: len(piece)])))
        least = mix((sums[anchor:] - sums[:-anchor]) * _INVERSES[: len(piece) - anchor + 1])
        hashes, place, covered = least, np.arange(len(least), dtype=np.int32), 1
        while covered < length - anchor + 1:  # the smallest of ever more neighbours, the leftmost of equals
            step = min(covered, length - anchor + 1 - covered)
            right = least[step:] < least[:-step]
            place = np.where(right, place[step:], place[:-step])
            least = np.where(right, least[step:], least[:-step])
            covered += step
        start = np.arange(low, low + len(place))
        row = np.searchsorted(bounds, start, "right") - 1
        inside = np.flatnonzero(start + length <= bounds[row + 1])
        place, row = place[inside], row[inside]
        edge = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
        if len(edge):
            a, b = inside[edge], inside[np.append(edge[1:], len(inside)) - 1]
            shape = mix(((b - a) * 4096 + place[edge] - a + 1).astype(np.uint64))
            content = mix((sums[b + length] - sums[a]) * _INVERSES[a]) ^ shape
            found.append(Runs(row[edge], a + low - bounds[row[edge]], b + low - bounds[row[edge]], hashes[place[edge]], content))
    none = np.zeros(0, np.int64)
    return Runs(*map(np.concatenate, zip(*found, strict=True))) if found else Runs(none, none, none, none.view(np.uint64), none.view(np.uint64))


def settle(runs: Runs, rank: np.ndarray) -> tuple[Runs, np.ndarray]:
    """Compare a batch's own runs. ``rank`` gives each row's place in the order of texts; equal rows share one.

    Returns runs with their states. Of runs with equal text the first stays, later ones are ``LATER``. Where an anchor has
    several texts here, all are ``UNCLEAR``, and the first two of them also stand for the anchor as ``ASKED``: two, so that
    a text that is the only one in its own batch is seen not to be the only one of its anchor.
    """
    order = np.lexsort((runs.first, rank[runs.row], runs.content, runs.anchor))
    runs = runs.take(order)
    if not len(order):
        return runs, order
    new_anchor = np.append(True, runs.anchor[1:] != runs.anchor[:-1])
    new_text = new_anchor | np.append(True, runs.content[1:] != runs.content[:-1])
    original = np.maximum.accumulate(np.where(new_text, np.arange(len(order)), 0))
    itself = (rank[runs.row] == rank[runs.row[original]]) & (runs.first == runs.first[original])
    group = np.cumsum(new_anchor) - 1
    several = np.bincount(group, weights=new_text)[group] > 1
    second = new_text & ~new_anchor & np.append(False, new_anchor[original[:-1]])
    parts = [np.flatnonzero(new_anchor | second), np.flatnonzero(~new_text & ~itself), np.flatnonzero(new_text & several)]
    return runs.take(np.concatenate(parts)), np.repeat([ASKED, LATER, UNCLEAR], [len(p) for p in parts])


def _ranked(batch: pa.RecordBatch) -> np.ndarray:
    """The order of a batch's rows by id and text hash, nulls first; equal rows share a rank."""
    keys = pa.table([batch.column("id"), batch.column("hash")], ["id", "hash"])
    order = pc.sort_indices(keys, sort_keys=[("id", "ascending"), ("hash", "ascending")], null_placement="at_start")
    ids, hashes = (keys[c].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)[order] for c in ("id", "hash"))
    rank = np.zeros(len(order), np.int64)
    rank[order.to_numpy()] = np.append(0, np.cumsum((np.diff(ids) != 0) | (np.diff(hashes) != 0)))[: len(order)]
    return rank


def _asked(texts: DataFrame, length: int, anchor: int, start: str | None = None) -> DataFrame:
    """Runs of all texts, each compared within its batch, as rows of ``key, content, id, hash, place``.

    ``start`` names a column with the place of a text within its document. Rows that need no comparison by hash get a key of
    their own; those still ``UNCLEAR`` carry their anchor as content.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, bounds = text_bytes(batch.column("text")) if pa.types.is_string(batch.schema.field("text").type) else _binary(batch.column("text"))
            runs = string_runs(data, bounds, length, anchor)
            if start is not None:
                shift = batch.column(start).to_numpy()[runs.row]
                runs = runs._replace(first=runs.first + shift, last=runs.last + shift)
            runs, state = settle(runs, _ranked(batch))
            place = runs.first * RUN_BITS + (runs.last - runs.first) * 4 + state
            key = np.where(state == ASKED, runs.anchor, mix(place.view(np.uint64) ^ runs.anchor ^ (runs.row.astype(np.uint64) << np.uint64(40))))
            content = np.where(state == UNCLEAR, runs.anchor, runs.content)
            rows = pa.array(runs.row)
            columns = [pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), batch.column("id").take(rows), batch.column("hash").take(rows), pa.array(place)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "content", "id", "hash", "place"])
        release_memory()

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(work, f"key long, content long, id {id_type}, hash long, place long")


def _binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), bounds


def _compare_hashes(asked: DataFrame) -> DataFrame:
    """Runs that repeat an earlier one or whose text must be compared: ``id, hash, first, last, anchor``; the anchor is null for the former.

    One sort by anchor and content serves all comparisons, and no step holds a whole group.
    """
    # rows that ask nothing have random keys and stay apart from the others
    sorted_runs = Window.partitionBy("key", F.col("place") % 4 == ASKED).orderBy("content", "id", "hash", "place")
    so_far = sorted_runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = {f"last_{c}": F.lag(c).over(sorted_runs) for c in ("content", "id", "hash", "place")}
    leader = {f"first_{c}": F.first(c).over(so_far) for c in ("id", "hash", "place")}
    # moved by the key alone, before the windows add columns
    seen = asked.repartition("key").select("*", *[value.alias(name) for name, value in {**before, **leader}.items()])
    state = F.col("place") % 4
    own = F.struct("id", "hash", "place")
    itself = F.col("last_id").eqNullSafe(F.col("id")) & (F.col("last_hash") == F.col("hash")) & (F.col("last_place") == F.col("place"))
    same_text = F.col("last_content") == F.col("content")
    repeats = (state == LATER) | ((state == ASKED) & same_text & ~itself)
    differs = (state == ASKED) & ~same_text
    first_doc = F.struct(*[F.col(f"first_{c}").alias(c) for c in ("id", "hash", "place")])
    no_anchor = F.lit(None).cast("long")
    item = lambda doc, anchor: F.struct(doc.alias("doc"), anchor.alias("anchor"))
    found = (
        F.when(repeats, F.array(item(own, no_anchor)))
        .when(state == UNCLEAR, F.array(item(own, F.col("content"))))
        .when(differs, F.array(item(own, F.col("key")), item(first_doc, F.col("key"))))
    )
    first, last = F.floor(F.col("doc.place") / RUN_BITS), F.floor(F.col("doc.place") % RUN_BITS / 4)
    return seen.select(F.inline(found)).select("doc.id", "doc.hash", first.alias("first"), (first + last).alias("last"), "anchor")


def _repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Runs of strings in a shard's texts that also start in an earlier text, by its suffix array."""
    keys = [("id", "ascending"), ("hash", "ascending"), ("first", "ascending")]
    shard = shard.take(pc.sort_indices(shard, sort_keys=keys, null_placement="at_start"))
    texts = shard["text"].to_pylist()
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    # each text ends with 1, all with 0
    letters = np.append(np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(np.uint16) + 2, 1) for t in texts]), 0).astype(np.uint16)
    order = suffix_array(letters)
    shared = common_prefixes(letters, order, 4 * length)[order]
    group = np.flatnonzero(shared < length)
    earliest = np.minimum.reduceat(order, group)
    later = np.sort(order[order != np.repeat(earliest, np.diff(group, append=len(order)))])
    row = np.searchsorted(bounds, later, "right") - 1
    inside = (row < len(texts)) & (later + length < bounds[np.minimum(row + 1, len(texts))])
    later, row = later[inside], row[inside]
    edge = np.flatnonzero((np.diff(later, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
    first = later[edge] - bounds[row[edge]] + shard["first"].to_numpy()[row[edge]]
    count = np.diff(edge, append=len(later))
    found = shard.select(["id", "hash"]).take(pa.array(row[edge]))
    return found.append_column("first", pa.array(first, pa.int64())).append_column("last", pa.array(first + count - 1, pa.int64()))


def repeated_strings(docs: DataFrame, length: int, anchor: int, largest: int = LARGEST_ANCHOR) -> DataFrame:
    """Runs of repeated strings in ``docs`` (``id, hash, text``): ``id, hash, first, last`` start of each."""
    runs = _compare_hashes(_asked(docs, length, anchor)).checkpoint()
    unclear = runs.where("anchor is not null").distinct()
    wanted = unclear.groupBy("id", "hash").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))
    same = [docs[c].eqNullSafe(F.col(f"wanted.{c}")) for c in ("id", "hash")]
    source = docs.join(bounded_broadcast(wanted).alias("wanted"), same[0] & same[1]).select(docs["id"], docs["hash"], F.col("text").cast("binary").alias("bytes"), "runs")
    # equal rows are one text
    cut = source.select("id", "hash", "bytes", F.explode("runs").alias("run")).select(
        "id", "hash", "run.anchor", "run.first", F.expr("substring(bytes, int(run.first) + 1, int(run.last - run.first) + %d)" % length).alias("text")
    )
    cut = cut.dropDuplicates(["id", "hash", "anchor", "first"]).checkpoint()
    sizes = cut.groupBy("anchor").agg(F.sum(F.octet_length("text")).alias("bytes"))
    large = sizes.where(F.col("bytes") > largest).select("anchor").checkpoint()
    shards = int((sizes.agg(F.sum("bytes")).first()[0] or 0) // SHARD_BYTES) + 1
    usual = cut.join(F.broadcast(large), "anchor", "left_anti").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    id_type = docs.schema["id"].dataType.simpleString()
    by_text = usual.select("shard", "id", "hash", "first", "text").groupBy("shard").applyInArrow(
        lambda shard: _repeats_in_shard(shard, length), f"id {id_type}, hash long, first long, last long"
    )
    # a string as its own anchor: equal ones are then equal runs
    singles = _compare_hashes(_asked(cut.join(F.broadcast(large), "anchor", "left_semi"), length, length, "first"))
    found = runs.where("anchor is null").unionByName(singles.where("anchor is null"))
    return found.drop("anchor").unionByName(by_text)


def covered(runs: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The stretches of bytes under runs of strings, given by first and last start, in order and apart."""
    stretches: list[list[int]] = []
    for first, last in sorted(runs):
        if stretches and first <= stretches[-1][1]:
            stretches[-1][1] = max(stretches[-1][1], last + length)
        else:
            stretches.append([first, last + length])
    return [(a, b) for a, b in stretches]


def remove_repeats(
    docs: DataFrame, length: int = 100, anchor: int = ANCHOR, id_column: str = "doc_id", text: str = "text", largest: int = LARGEST_ANCHOR
) -> DataFrame:
    """Remove each byte that is covered by a string of ``length`` bytes which also starts earlier.

    Earlier means in a text with a smaller id, or further to the front of the same text. Strings are
    judged on the whole input, may overlap, and never reach over the end of a text. Returns one row per row of ``docs``: the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the bytes left, which may cut a character.

    A null text is empty, and texts shorter than ``length`` stay. Rows without an id come before all others. Among rows
    that share an id the order is that of a hash of their texts, and rows that share both are one document. Other columns are ignored.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    unique = docs.groupBy(id_column).agg(F.count("*").alias("n")).where("n > 1").isEmpty()
    # a column of zeros takes no room, so texts are only hashed where ids don't tell them apart
    text_hash = F.lit(0).cast("long") if unique else F.xxhash64(whole)
    keyed = in_small_batches(docs).select(F.col(id_column).alias("id"), text_hash.alias("hash"), whole.alias("text"))
    found = repeated_strings(keyed.where(F.octet_length("text") >= length), length, anchor, largest)
    spans = found.groupBy("id", "hash").agg(F.collect_list(F.struct("first", "last")).alias("runs")).checkpoint()
    joined = keyed.join(bounded_broadcast(spans).alias("spans"), keyed["id"].eqNullSafe(F.col("spans.id")) & keyed["hash"].eqNullSafe(F.col("spans.hash")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            kept, numbers = [], []
            for value, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                own = value.encode()
                gone = covered([(r["first"], r["last"]) for r in runs or ()], length)
                ends = [0, *(x for stretch in gone for x in stretch), len(own)]
                kept.append(b"".join(own[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)))
                numbers.append((len(own), len(own) - len(kept[-1]), len(gone)))
            columns = [pa.array(column, pa.int64()) for column in zip(*numbers, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns, pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = keyed.schema["id"].dataType.simpleString()
    result = joined.select(keyed["id"], "text", "runs").mapInArrow(cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("id", id_column)

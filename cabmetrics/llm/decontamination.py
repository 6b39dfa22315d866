"""Benchmark passages in training documents, found with spaced seeds.

A seed is a hash of the words at fixed positions of a short window; the words between them are
ignored, so a window still matches where one of those was replaced. Seeds of documents and
benchmark items are joined, and around each hit the words of both are compared in place to find how
far a passage reaches, allowing for replaced words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.sizing import bounded_broadcast
from cabmetrics.llm.words import PUNCTUATION, in_small_batches, mix, small_batches, split_words

# Chosen together: however the replaced words of a passage lie, one of these fits between them.
MASKS = ("1111011", "1110100011", "10011111", "111101001")
FILTER_BITS = 22
MIN_WORDS = 12
MISMATCH_COST = 4


def seeds(hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the places where a window of one row starts, and their keys."""
    for number, mask in enumerate(MASKS):
        starts = np.arange(max(0, len(hashes) - len(mask) + 1))
        starts = starts[rows[starts] == rows[starts + len(mask) - 1]]
        key = np.full(len(starts), number + 1, np.uint64)
        for k in (k for k, used in enumerate(mask) if used == "1"):
            key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + k]
        yield starts, mix(key)


def filter_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bits that stand for each key in a filter of fixed size."""
    return (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64), (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Passages of benchmark items in documents.

    Returns ``doc_id, item_id, first_word, n_words, n_equal``: where in the document the longest
    passage of the item starts, its length, and how many of its words equal the item's. A passage
    has at least 12 equal words, four for each replaced one. Case and punctuation don't matter.
    A passage that a document repeats is reported at each place. Null, empty and short texts have
    none; documents without an id are left out.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("text")).where("item is not null and text is not null")

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"), PUNCTUATION)
            count = np.bincount(words.row, minlength=batch.num_rows)
            first = np.cumsum(count) - count
            own = [words.hash[a : a + n].tobytes() for a, n in zip(first, count, strict=True)]
            found = list(seeds(words.hash, words.row))
            starts, keys = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            order = np.argsort(starts, kind="stable")
            ends = np.searchsorted(starts[order], np.append(first, len(words.row)))
            places = [(starts[order[a:b]] - f).tolist() for f, a, b in zip(first, ends[:-1], ends[1:], strict=True)]
            values = [keys[order[a:b]].view(np.int64).tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(own, pa.binary()), pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.int64()))], ["item", "item_words", "at", "seed"])

    item_type = items.schema["item"].dataType.simpleString()
    prepared = items.mapInArrow(item_seeds, f"item {item_type}, item_words binary, at array<int>, seed array<long>").checkpoint()
    item_keys = prepared.select("item", F.explode(F.arrays_zip("at", "seed")).alias("s")).select("item", F.col("s.at").alias("item_at"), F.col("s.seed").alias("seed"))
    known = _filter(item_keys)
    around = (prepared.agg(F.max(F.octet_length("item_words"))).first()[0] or 0) // 8

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"), PUNCTUATION)
            places, keys = [], []
            for starts, key in seeds(words.hash, words.row):
                a, b = filter_places(key)
                hit = known[a] & known[b]
                places.append(starts[hit])
                keys.append(key[hit])
            yield _regions(batch.column("id"), words.row, words.hash, np.concatenate(places), np.concatenate(keys), around)

    id_type = docs.schema[id_column].dataType.simpleString()
    source = in_small_batches(docs).select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    near = source.mapInArrow(regions, f"id {id_type}, first_word long, words binary, at array<int>, seed array<long>")
    near = near.withColumn("region", F.monotonically_increasing_id()).checkpoint()
    hits = near.select("region", F.explode(F.arrays_zip("at", "seed")).alias("s")).select("region", "s.at", "s.seed")
    aligned = hits.join(bounded_broadcast(item_keys), "seed").select("region", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    compared = aligned.join(near.select("region", "id", "first_word", "words"), "region").join(bounded_broadcast(prepared.select("item", "item_words")), "item")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shift, first = batch.column("shift").to_pylist(), batch.column("first_word").to_pylist()
            found = []
            for i, (own, item) in enumerate(zip(batch.column("words").to_pylist(), batch.column("item_words").to_pylist(), strict=True)):
                start, length, equal = longest_passage(np.frombuffer(own, np.uint64), np.frombuffer(item, np.uint64), shift[i])
                if equal:
                    found.append((i, first[i] + start, length, equal))
            at = pa.array([f[0] for f in found], pa.int64())
            numbers = [pa.array([f[k] for f in found], pa.int64()) for k in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), batch.column("item").take(at), *numbers], ["id", "item", "first_word", "n_words", "n_equal"])

    wanted = compared.select("id", "item", "first_word", "words", "item_words", "shift")
    passages = wanted.mapInArrow(verify, f"id {id_type}, item {item_type}, first_word long, n_words long, n_equal long").distinct()
    return passages.withColumnsRenamed({"id": id_column, "item": item_column})


def _filter(item_keys: DataFrame) -> np.ndarray:
    """A filter that holds all keys of the benchmark; its size does not depend on theirs."""
    places = F.array(F.shiftrightunsigned("seed", 64 - FILTER_BITS), F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1))
    bits = item_keys.select(F.explode(places).alias("bit")).groupBy(F.shiftright("bit", 5).alias("word"))
    words = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toPandas()
    known = np.zeros((1 << (FILTER_BITS - 5), 32), bool)
    known[words["word"].to_numpy(np.int64)] = (words["bits"].to_numpy(np.int64)[:, None] >> np.arange(32)) & 1
    return known.ravel()


def _regions(ids: pa.Array, row: np.ndarray, hashes: np.ndarray, places: np.ndarray, keys: np.ndarray, around: int) -> pa.RecordBatch:
    """The hits of each row, cut where more than ``around`` words lie between, with as many on each side.

    With the length of the longest item, all of an item laid over a hit is in the hit's region.
    """
    order = np.argsort(places, kind="stable")
    places, keys = places[order], keys[order]
    far = np.flatnonzero((np.diff(places) > around) | (np.diff(row[places]) > 0)) + 1
    owners, firsts, words, at, seed = [], [], [], [], []
    for own, key in zip(np.split(places, far), np.split(keys, far), strict=True) if len(places) else ():
        r = row[own[0]]
        begin, end = np.searchsorted(row, [r, r + 1])
        low, high = max(begin, own[0] - around), min(end, own[-1] + around)
        owners.append(r)
        firsts.append(low - begin)
        words.append(hashes[low:high].tobytes())
        at.append((own - low).tolist())
        seed.append(key.view(np.int64).tolist())
    columns = [ids.take(pa.array(owners, pa.int64())), pa.array(firsts, pa.int64()), pa.array(words, pa.binary()), pa.array(at, pa.list_(pa.int32())), pa.array(seed, pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, ["id", "first_word", "words", "at", "seed"])


def longest_passage(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Start, length and equal words of the longest passage with ``item`` laid over ``words`` at ``shift``.

    It begins and ends with equal words. Without a passage, length and equal words are 0.
    """
    low, high = max(0, shift), min(len(words), shift + len(item))
    equal = words[low:high] == item[low - shift : high - shift]
    sums = np.concatenate(([0], np.cumsum(np.where(equal, 1, -MISMATCH_COST))))
    count = np.concatenate(([0], np.cumsum(equal)))
    lowest = np.minimum.accumulate(np.where(equal, sums[:-1], len(sums)))
    ends = np.flatnonzero(equal) + 1
    starts = np.searchsorted(-lowest, -sums[ends])  # the first from which equal words make up for replaced ones
    n_equal = count[ends] - count[starts]
    enough = np.flatnonzero(n_equal >= MIN_WORDS)
    if not len(enough):
        return low, 0, 0
    best = enough[np.lexsort((-n_equal[enough], starts[enough] - ends[enough]))[0]]
    return low + int(starts[best]), int(ends[best] - starts[best]), int(n_equal[best])


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Documents that hold no benchmark passage, as they are.

    Each is judged by its own text, so also without an id or with one that others share.
    """
    keyed = docs.withColumn("text key", F.sha2(F.col(text).cast("binary"), 256))
    found = find_passages(keyed, benchmark, "text key", text).select("text key").distinct().checkpoint()
    return keyed.join(bounded_broadcast(found), "text key", "left_anti").select(*docs.columns)

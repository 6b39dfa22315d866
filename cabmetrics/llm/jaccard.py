"""Groups of documents whose sets of word shingles are alike, found exactly and without all pairs.

Two sets can only reach a similarity t if their sizes do, so sets meet within size bands. All sizes
of a band limit how many elements two alike sets may differ in. Each set is cut by hash value into
more segments than that, so alike sets must agree on a whole segment; sets that share none are
never compared. Sets that do meet are compared in tiles of bounded size. There, each set has a
bitmap in which every element flips one bit. Bits that differ between two bitmaps count elements in
which the sets differ, which bounds their overlap from above; pairs that pass are intersected
exactly as sorted arrays. Sets that are equal count once throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.sizing import join_few
from cabmetrics.llm.graphs import Parts, connected_components, group_tiles, shortened_links
from cabmetrics.llm.words import SHINGLE_BITS, ShingleSets, in_small_batches, mix, shingle_sets, small_batches

SEGMENT_SIZE = 5
BITMAP_BITS = 1024
TILE_BYTES = 4 << 20
COMPARED_AT_ONCE = 1 << 16


class Bands:
    """Overlapping size bands for a similarity of ``percent`` / 100.

    With r = 100 / percent, band i holds the sizes from r^2i up to r^(2i + 3), so that any two sets
    of allowed sizes share a band.
    """

    def __init__(self, percent: int, largest: int):
        ratio = 100 / percent if percent < 100 else 2.0
        self.low, self.high, self.differ, self.segments = [], [], [], []
        i = 0
        while not self.low or self.low[-1] <= largest:
            self.low.append(max(1, math.floor(ratio ** (2 * i))))
            self.high.append(math.ceil(ratio ** (2 * i + 3)))
            self.differ.append((100 - percent) * 2 * self.high[-1] // (100 + percent))
            self.segments.append(max(self.differ[-1] + 3, math.ceil(self.high[-1] / SEGMENT_SIZE)))
            i += 1

    def of(self, size: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each band with the positions of its members; none where only equal sets are alike."""
        for band, (low, high) in enumerate(zip(self.low, self.high, strict=True)):
            members = np.flatnonzero((size >= low) & (size <= high))
            if len(members) and self.differ[band]:
                yield band, members


def alike(size_a, size_b, shared, percent: int):
    """Whether 100 * intersection >= percent * union."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def segment_keys(sets: ShingleSets, rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes under which the sets of ``rows`` meet: one per band, segment and content of the segment.

    A set gets keys for its segments of at least m elements, where m is as large as leaves more of
    them than the d elements in which an alike set may differ. So one of them holds no difference.
    The other set has the same content there, and a key for it too, unless its own m is larger; then
    the same holds the other way round. Where even the segments with one element are too few, m is
    0 and empty segments count. Large segments keep a widespread passage from making sets meet.
    """
    size = np.diff(sets.bounds)[rows]
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    bands = Bands(percent, int(size.max(initial=1)))
    for band, members in bands.of(size):
        segments, count = bands.segments[band], size[members]
        differ = (100 - percent) * (count + np.minimum(bands.high[band], count * 100 // percent)) // (100 + percent)
        first = np.cumsum(count) - count
        place = np.repeat(sets.bounds[rows[members]] - first, count) + np.arange(count.sum())
        value, owner = sets.values[place], np.repeat(np.arange(len(members)), count)
        slot = owner * segments + (value.astype(np.float64) * (segments / 2.0**SHINGLE_BITS)).astype(np.int64)
        start = np.flatnonzero(np.diff(slot, prepend=-1))
        owner, segment = np.divmod(slot[start], segments)
        held = np.diff(start, append=len(slot))
        least, tried = np.zeros(len(members), np.int64), 1
        while (enough := np.bincount(owner[held >= tried], minlength=len(members)) > differ).any():
            least[enough] = tried
            tried += 1
        content = np.add.reduceat(mix(value), start)
        used = held >= least[owner]
        owners.append(rows[members[owner[used]]])
        keys.append(mix(content[used] ^ mix((np.uint64(band) << np.uint64(32)) + segment[used].astype(np.uint64))))
        for i in np.flatnonzero(least == 0):
            a, b = np.searchsorted(owner, [i, i + 1])
            empty = np.setdiff1d(np.arange(segments), segment[a:b]).astype(np.uint64)
            owners.append(np.full(len(empty), rows[members[i]]))
            keys.append(mix(~mix((np.uint64(band) << np.uint64(32)) + empty)))
    return np.concatenate(owners), np.concatenate(keys)


def fingerprints(sets: ShingleSets) -> np.ndarray:
    """One 64-bit hash of each whole set; 0 for an empty set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets.values + np.uint64(1)))))
    return np.where(np.diff(sets.bounds) > 0, mix(sums[sets.bounds[1:]] - sums[sets.bounds[:-1]]), np.uint64(0))


def similar_groups(docs: DataFrame, percent: int = 80, n_words: int = 5, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links, itself included. A null, empty or blank
    text has an empty set and links with nothing. Rows that share an id each get the component of
    their own text. A row without an id links with nothing and has a null component. An empty table
    gives an empty result. Other columns are ignored.
    """
    source = in_small_batches(docs).select(F.col(id_column).alias("id"), F.col(text).alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch.column("text"), n_words)
            columns = [batch.column("id"), pa.array(np.diff(sets.bounds)), pa.array(fingerprints(sets).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_id"])

    id_type = source.schema["id"].dataType.simpleString()
    profiles = source.mapInArrow(profile, f"id {id_type}, n_shingles long, set_id long").checkpoint()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)  # a task hands on each set once
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch.column("text"), n_words)
            print_of = fingerprints(sets)
            found, rows = np.unique(print_of, return_index=True)
            new = ~np.isin(found, seen) & (found != 0)
            seen = np.union1d(seen, found)
            owner, key = segment_keys(sets, rows[new], percent)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(print_of[owner].view(np.int64))], ["key", "set_id"])

    met = source.where("id is not null").select("text").mapInArrow(keys, "key long, set_id long")
    meetings = met.selectExpr("set_id", "lag(set_id) over (partition by key order by set_id) as other").where("other != set_id")
    near = connected_components(shortened_links(meetings.select("set_id", "other")))

    first = profiles.where("id is not null and n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"))
    wanted = near.join(first, near.node == first.set_id).select("id", "set_id", F.col("component").alias("near_id")).checkpoint()
    texts = join_few(source, wanted, "id").select("set_id", "near_id", "text")
    same = connected_components(shortened_links(_verified_links(texts, percent, n_words)))

    ids = first.join(same, first.set_id == same.node, "left").select("id", "set_id", F.coalesce("component", "set_id").alias("class"))
    smallest = ids.groupBy("class").agg(F.min("id").alias("component_id"))
    by_set = ids.join(smallest, "class").select("set_id", "component_id")
    labelled = profiles.join(by_set, "set_id", "left")
    return labelled.select(F.col("id").alias(id_column), "n_shingles", F.expr("if(id is null, null, coalesce(component_id, id))").alias("component_id"))


def _verified_links(texts: DataFrame, percent: int, n_words: int) -> DataFrame:
    """Links between alike sets among the sets of each near group; enough of them to connect all."""

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch.column("text"), n_words)
            size = np.diff(sets.bounds)
            right = fingerprints(sets).view(np.int64) == batch.column("set_id").to_numpy()  # not another row with that id
            for band, rows in Bands(percent, int(size.max(initial=1))).of(np.where(right, size, 0)):
                values = [sets.values[sets.bounds[i] : sets.bounds[i + 1]].tobytes() for i in rows]
                at = pa.array(rows)
                columns = [batch.column("set_id").take(at), batch.column("near_id").take(at), pa.array([band] * len(rows), pa.int32()), pa.array(values, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "near_id", "band", "members"])

    sets = texts.mapInArrow(banded, "set_id long, near_id long, band int, members binary")
    tiles = group_tiles(sets, ["near_id", "band"], "set_id", F.octet_length("members"), TILE_BYTES)

    def compare(tile: pa.Table) -> pa.Table:
        ids = tile.column("set_id").to_numpy()
        members = [np.frombuffer(m, np.uint64) for m in tile.column("members").to_pylist()]
        links = [(ids[a], ids[b]) for a, b in alike_pairs(members, percent)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return tiles.select("tile", "set_id", "members").groupBy("tile").applyInArrow(compare, "a long, b long")


def alike_pairs(members: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Alike pairs among sorted arrays: those that connect parts not yet connected by earlier pairs."""
    size = np.fromiter(map(len, members), np.int64, len(members))
    order = np.argsort(size, kind="stable")
    size, members = size[order], [members[i] for i in order]
    bits = flipped_bits(members)
    parts, links = Parts(len(members)), []
    for i in range(len(members)):
        stop = np.searchsorted(size, size[i] * 100 // percent, "right")
        for low in range(i + 1, stop, COMPARED_AT_ONCE):
            high = min(stop, low + COMPARED_AT_ONCE)
            differ = np.bitwise_count(bits[low:high] ^ bits[i]).sum(1, dtype=np.int64)
            most = (size[low:high] + size[i] - differ) // 2
            for j in np.flatnonzero(alike(size[i], size[low:high], most, percent)) + low:
                if parts.find(i) != parts.find(int(j)):
                    shared = len(np.intersect1d(members[i], members[j], assume_unique=True))
                    if alike(size[i], size[j], shared, percent):
                        parts.union(i, int(j))
                        links.append((int(order[i]), int(order[j])))
    return links


def flipped_bits(members: list[np.ndarray]) -> np.ndarray:
    """A bitmap per set in which each element has flipped one bit."""
    bits = np.zeros((len(members), BITMAP_BITS // 64), np.uint64)
    for i, values in enumerate(members):
        odd = np.bincount((values % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS) & 1
        bits[i] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    return bits

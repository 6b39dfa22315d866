"""Words, word hashes and word shingles of whole texts, computed per Arrow batch with numpy.

Texts are handled as UTF-8 bytes. A word is a maximal run of bytes outside a set of break bytes,
so multi-byte characters are never cut. ASCII capitals count as their small letters. Work goes
through the batch in pieces of some hundred kilobytes, cut between words, so that a text of any length
needs little more memory than its own bytes and its word hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 18
LOOK_BYTES = 1 << 12
SHINGLE_BITS = 50  # room for a row number above the hash in one 64-bit sort key

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = WHITE_SPACE | np.isin(np.arange(256), list(range(0x00, 0x30)) + list(b":;<=>?@[\\]^_`{|}~\x7f"))

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


BATCH_BYTES = 4 << 20
BATCH_ROWS = 1000
ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(table: DataFrame) -> DataFrame:
    """``table``, after telling its session to hand at most ``BATCH_ROWS`` rows at once to Python.

    Whole texts are long, and an executor holds a batch several times on its way to Python and back.
    A smaller number that the session already has stays.
    """
    rows = int(table.sparkSession.conf.get(ROWS_SETTING))
    if rows <= 0 or rows > BATCH_ROWS:
        table.sparkSession.conf.set(ROWS_SETTING, str(BATCH_ROWS))
    return table


def release_memory() -> None:
    """Give freed memory back to the system at a task's end; idle Python workers would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``BATCH_BYTES`` of text, or a single longer text."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = int(size[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(size, done + BATCH_BYTES, "right")))
            yield batch.slice(at, stop - at)
            at = stop
    release_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint64)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + np.uint64(32), _BYTES)
_BYTE_VALUES = mix((_LOWER + np.uint64(1)) * _FACTOR)


def spelling_hashes(letters: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` bytes, capitals as small letters; one per start that has room."""
    values, total = _BYTE_VALUES[letters], np.full(max(0, len(letters) - size + 1), size, np.uint64)
    for k, factor in enumerate(np.cumprod(np.full(size, _FACTOR))):
        total += values[k : k + len(total)] * factor
    return mix(total)


class Words(NamedTuple):
    """Words of a batch in text order: row number, hash, and, if asked for, the bytes that each covers."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]] if len(data) else data, bounds - bounds[0]


def split_words(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE, places: bool = False) -> Words:
    """All words of all rows; with ``places`` also where they start and end in ``text_bytes``."""
    data, bounds = text_bytes(texts)
    rows, hashes, starts, ends = [], [], [], []
    at = 0
    powers = inverses = np.ones(1, np.uint64)
    while at < len(data):
        stop = _piece_end(data, bounds, at, breaks)
        piece = data[at:stop]
        solid = ~breaks[piece]
        edge = np.zeros(len(piece) + 1, bool)
        edge[0] = edge[-1] = True
        inner = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, stop, "right")]
        edge[inner - at] = True
        before = np.concatenate(([False], solid[:-1]))
        after = np.concatenate((solid[1:], [False]))
        start = np.flatnonzero(solid & (~before | edge[:-1]))
        end = np.flatnonzero(solid & (~after | edge[1:])) + 1
        if len(powers) <= len(piece):
            powers = np.cumprod(np.full(len(piece) + 1, _FACTOR))
            inverses = np.cumprod(np.full(len(piece) + 1, _INVERSE))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[piece] * powers[: len(piece)])))
        rows.append(np.searchsorted(bounds, start + at, "right") - 1)
        hashes.append(mix((sums[end] - sums[start]) * inverses[start]))
        if places:
            starts.append(start + at)
            ends.append(end + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return Words(join(rows, np.int64), join(hashes, np.uint64), join(starts, np.int64), join(ends, np.int64))


def _piece_end(data: np.ndarray, bounds: np.ndarray, at: int, breaks: np.ndarray) -> int:
    """Where the next piece ends: at a break byte or a row's end, never inside a word."""
    stop = at + PIECE_BYTES
    while stop < len(data):
        found = np.flatnonzero(breaks[data[stop : stop + LOOK_BYTES]])
        row_end = bounds[np.searchsorted(bounds, stop)]
        if len(found):
            return int(min(stop + found[0], row_end))
        if row_end <= stop + LOOK_BYTES:
            return int(row_end)
        stop += LOOK_BYTES
    return len(data)


class ShingleSets(NamedTuple):
    """Distinct shingles of each row, ascending: ``values[bounds[i]:bounds[i + 1]]`` is row i's set."""

    values: np.ndarray
    bounds: np.ndarray


def shingle_sets(texts: pa.Array, n_words: int) -> ShingleSets:
    """Each row's set of hashed ``n_words``-word shingles.

    A row with fewer words has its whole sequence as its one shingle; without words it has none.
    """
    words, rows = split_words(texts), len(texts)
    count = np.bincount(words.row, minlength=rows)
    first = np.cumsum(count) - count
    total = np.zeros(len(words.hash), np.uint64)
    steps = np.cumprod(np.full(n_words, _FACTOR))
    for k, step in enumerate(steps):  # words beyond a short row's end do not count
        there = np.flatnonzero(np.arange(len(total)) + k < (first + count)[words.row])
        total[there] += words.hash[there + k] * step
    place = np.arange(len(total)) - first[words.row]
    starts = (place <= count[words.row] - n_words) | ((place == 0) & (count[words.row] < n_words))
    row, value = words.row[starts], mix(total[starts]) >> np.uint64(64 - SHINGLE_BITS)
    values, owners = [], []
    block = 1 << (64 - SHINGLE_BITS)
    for low in range(0, rows, block):
        a, b = np.searchsorted(row, [low, low + block])
        keys = np.sort(((row[a:b] - low).astype(np.uint64) << np.uint64(SHINGLE_BITS)) | value[a:b])
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        values.append(keys & np.uint64((1 << SHINGLE_BITS) - 1))
        owners.append((keys >> np.uint64(SHINGLE_BITS)).astype(np.int64) + low)
    owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
    bounds = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=rows))))
    return ShingleSets(np.concatenate(values) if values else np.zeros(0, np.uint64), bounds)

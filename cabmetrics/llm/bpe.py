"""Byte-pair encoding of whole texts with a published vocabulary, and decoding back to its tokens.

The vocabulary is a tokenizer description in JSON whose BPE model marks word ends with a suffix:
text is normalized (canonical composition, white space, small letters), split into letters runs,
single digits, common contractions and runs of other signs, and each word is merged on its own.

Words repeat, so a task merges each distinct word once. A short word is a row of one contiguous
array of parts beside an array of the ranks of adjacent pairs. Each step finds every row's smallest
rank, joins that pair by deleting the boundary between its parts, and looks up the ranks beside it
again. Scanning such a row costs more the longer the word is, so long words use a heap of pairs.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.words import in_small_batches, release_memory

SHORT_WORD_BYTES = 40
MAX_CACHED_WORDS = 150_000
WORDS_AT_ONCE = 20_000  # new words merged together; bounds the lists and arrays that this needs
NO_PAIR = np.iinfo(np.int32).max

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

WHITE_SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in the vocabulary's token strings."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Vocabulary:
    """Token ids, merge ranks and special tokens of a tokenizer description."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        signs = _byte_signs()
        self.inner = np.array([ids[s] for s in signs], np.int64)
        self.last = np.array([ids[s + end] for s in signs], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs] or [0], np.int64)
        self.clear()

    def clear(self) -> None:
        """Forget the words merged so far."""
        self.numbers = _Numbers()
        self.flat, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each adjacent pair, or NO_PAIR."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR) if len(self.keys) else np.full(key.shape, NO_PAIR)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text has none."""
        if len(self.numbers) > MAX_CACHED_WORDS:
            self.clear()
        known, number = len(self.numbers), self.numbers.__getitem__
        found = []
        for text in texts:
            parts = self.split_special.split(text) if text and self.split_special else [text or ""]
            row: list[int] = []
            for part in parts:
                if part in self.special:
                    row.append(-1 - self.special[part])
                else:
                    row.extend(map(number, split_white_space(normalized(part))))
            found.append(np.array(row, np.int64))
        new = islice(self.numbers, known, None)
        while words := list(islice(new, WORDS_AT_ONCE)):
            self._learn(words)
        return [self._ids(row) for row in found]

    def _ids(self, row: np.ndarray) -> np.ndarray:
        """Ids of a sequence of word numbers; special tokens come as -1 - id."""
        special = row < 0
        word = np.where(special, 0, row)
        length = np.where(special, 1, self.lengths[word]) if len(self.lengths) else np.ones(len(row), np.int64)
        first = np.cumsum(length) - length
        within = np.arange(length.sum()) - np.repeat(first, length)
        if not special.any():
            return self.flat[np.repeat(self.starts[word], length) + within] if len(row) else np.zeros(0, np.uint32)
        ids = np.zeros(length.sum(), np.uint32)
        plain = np.repeat(~special, length)
        if plain.any():
            ids[plain] = self.flat[(np.repeat(np.where(special, 0, self.starts[word]), length) + within)[plain]]
        ids[~plain] = -1 - row[special]
        return ids

    def _learn(self, words: list[str]) -> None:
        """Merge the parts of new words and append their ids."""
        parts = [WORDS.findall(w) for w in words]
        raw = [p.encode() for word in parts for p in word]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        ids, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n in np.unique(size):
            rows = np.flatnonzero(size == n)
            if n <= SHORT_WORD_BYTES:
                data = np.frombuffer(b"".join([raw[i] for i in rows]), np.uint8).reshape(-1, n)
                merged = self._merge_short(rows, data)
            else:
                merged = ((np.array([i]), self._merge_long(raw[i])[None, :]) for i in rows)
            for done, tokens in merged:
                ids.append(tokens.ravel())
                owners.append(np.repeat(done, tokens.shape[1]))
        owner = np.concatenate(owners)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, parts), np.int64, len(words)))
        lengths = np.bincount(word[owner], minlength=len(words))
        self.starts = np.concatenate((self.starts, len(self.flat) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.flat = np.concatenate((self.flat, np.concatenate(ids)[np.argsort(owner, kind="stable")].astype(np.uint32)))

    def _merge_short(self, rows: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of equal length side by side; yields finished rows with their ids."""
        parts = self.inner[data]
        parts[:, -1] = self.last[data[:, -1]]
        ranks = self.pair_ranks(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1:
            best = ranks.argmin(1)
            rank = np.take_along_axis(ranks, best[:, None], 1)[:, 0]
            done = rank == NO_PAIR
            if done.any():
                yield rows[done], parts[done]
                rows, parts, ranks, best, rank = (x[~done] for x in (rows, parts, ranks, best, rank))
                if not len(rows):
                    return
            column, line = np.arange(parts.shape[1] - 1), np.arange(len(rows))
            parts = np.where(column <= best[:, None], parts[:, :-1], parts[:, 1:])
            parts[line, best] = self.merged[rank]
            ranks = np.where(column[:-1] < best[:, None], ranks[:, :-1], ranks[:, 1:])
            left, right = best > 0, best < parts.shape[1] - 1
            ranks[line[left], best[left] - 1] = self.pair_ranks(parts[line[left], best[left] - 1], parts[line[left], best[left]])
            ranks[line[right], best[right]] = self.pair_ranks(parts[line[right], best[right]], parts[line[right], best[right] + 1])
        yield rows, parts

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Merge one word of any length with a heap of pairs and links between neighbouring parts."""
        data = np.frombuffer(word, np.uint8)
        parts = [*self.inner[data[:-1]].tolist(), int(self.last[data[-1]])]
        after, before = [*range(1, len(parts)), -1], [-1, *range(len(parts) - 1)]
        ranks = self.pair_ranks(np.array(parts[:-1]), np.array(parts[1:]))
        heap = [(int(ranks[i]), int(i), parts[i], parts[i + 1]) for i in np.flatnonzero(ranks != NO_PAIR)]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0:
                    rank = int(self.pair_ranks(np.array([parts[left]]), np.array([parts[right]]))[0])
                    if rank != NO_PAIR:
                        heapq.heappush(heap, (rank, left, parts[left], parts[right]))
        return np.array([p for p in parts if p >= 0], np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` with a space between them, as the vocabulary spells them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def normalized(text: str) -> str:
    """Canonical composition and small letters, each letter on its own."""
    text = unicodedata.normalize("NFC", text)
    return text.lower() if text.isascii() or "Σ" not in text else text.replace("Σ", "σ").lower()


def split_white_space(text: str) -> list[str]:
    """The text between white space; unlike str.split, keeps the four separator control signs."""
    return text.split() if not SEPARATORS.search(text) else WHITE_SPACE.split(text)


@lru_cache(maxsize=2)
def _vocabulary(description: str) -> Vocabulary:
    return Vocabulary(description)


def read_vocabulary(path: str) -> str:
    """The tokenizer description at ``path``, to hand to ``encode`` and ``decode``."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _per_batch(work: Callable[[Vocabulary, pa.Array], pa.Array], description: str):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(description)
        for batch in batches:
            yield work(vocabulary, batch)
        vocabulary.clear()
        release_memory()

    return run


def encode(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens, so an empty binary. Other columns, rows and their order stay;
    a column already named ``into`` is replaced. Special tokens written out in a text become their ids.
    """

    def work(v: Vocabulary, batch: pa.Array) -> pa.Array:
        return pa.array([ids.astype("<u4").tobytes() for ids in v.encode(batch.to_pylist())], pa.binary())

    run = _per_batch(work, vocabulary)

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run(batches)

    return in_small_batches(docs).withColumn(into, token_ids(F.col(text)))


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids spell; null or empty ids give an empty text."""

    def work(v: Vocabulary, batch: pa.Array) -> pa.Array:
        return pa.array([v.decode(np.frombuffer(x or b"", "<u4")) for x in batch.to_pylist()], pa.string())

    run = _per_batch(work, vocabulary)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run(batches)

    return in_small_batches(docs).withColumn(into, decoded(F.col(ids)))

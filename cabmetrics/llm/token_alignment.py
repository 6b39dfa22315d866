"""Which tokens of two tokenizers stand for the same bytes of a text.

Both token sequences spell the same bytes. Offsets at which tokens of both end cut the text into groups; within a
group, tokens are linked where their bytes overlap. How often two ids are linked in all texts tells which id of
one vocabulary answers best to an id of the other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.words import in_small_batches, small_batches

# Pairs of ids that one broadcast holds; about 60 bytes each in a task.
PAIRS_AT_ONCE = 1_000_000
ID_RANGE = 1 << 16  # both vocabularies are smaller


def byte_signs() -> dict[str, int]:
    """The printable sign that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """A byte-level tokenizer from its JSON description. Special tokens inside texts are plain text.

    Its ids number the tokens in the order of their merges, so they serve as ranks for a faster encoder.
    """

    def __init__(self, description: str):
        signs, parts = byte_signs(), json.loads(description)
        special = {token["content"] for token in parts["added_tokens"]}
        ranks = {bytes(map(signs.__getitem__, token)): i for token, i in parts["model"]["vocab"].items() if token not in special}
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.spelled[i] = token
        self.size = np.array(list(map(len, self.spelled)))
        self.tokenizer = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_ordinary(text)


class PieceTokens:
    """A piece tokenizer with byte fallback from its model file. It puts a space before each text."""

    def __init__(self, model: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelled = [self._bytes(i) for i in range(self.tokenizer.get_piece_size())]
        self.size = np.array(list(map(len, self.spelled)))

    def _bytes(self, i: int) -> bytes:
        piece = self.tokenizer.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.tokenizer.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text)


def read_tokenizers(byte_path: str, piece_path: str) -> tuple[str, bytes]:
    """The contents of both tokenizers' files, to hand to :func:`align_tokens`."""
    with open(byte_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        return a.read(), b.read()


class Aligner:
    """Both tokenizers, and every id as text with the sign that follows it: a comma within a side, another at its end."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.written = [f"{i}{sign}" for side, signs in ((a, ",|"), (b, ",;")) for sign in signs for i in range(len(side.spelled))]

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """The number of tokens of both sides and of groups, the groups as text, and every link as one number made of both ids."""
        spelled = (" " + (text or "")).encode()
        ids_a, ids_b = (self.a.encode(" " + text), self.b.encode(text)) if text else ([], [])
        if any(b"".join(map(side.spelled.__getitem__, ids)) != spelled for side, ids in ((self.a, ids_a), (self.b, ids_b))):
            return 0, 0, 0, "", np.zeros(0, np.int64)
        own_a, own_b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.a.size[own_a]), np.cumsum(self.b.size[own_b])
        # the other side's token over the last byte of each token, and whether both end there
        over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
        last_a, last_b = ends_b[over_a] == ends_a, ends_a[over_b] == ends_b
        links = np.concatenate((own_a[over_b] * ID_RANGE + own_b, (own_a * ID_RANGE + own_b[over_a])[~last_a]))
        return len(ids_a), len(ids_b), int(last_a.sum()), self._written(own_a, own_b, last_a, last_b), links

    def _written(self, own_a: np.ndarray, own_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """All groups as text, given which tokens are the last of their group."""
        done_a, done_b = (np.concatenate(([0], np.flatnonzero(last) + 1)) for last in (last_a, last_b))
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(own_a) + len(own_b), np.int64)
        order[np.arange(len(own_a)) + done_b[group_a]] = own_a + last_a * len(self.a.spelled)
        order[np.arange(len(own_b)) + done_a[group_b + 1]] = own_b + last_b * len(self.b.spelled) + 2 * len(self.a.spelled)
        return "".join(map(self.written.__getitem__, order.tolist()))[:-1]


@lru_cache(maxsize=2)
def _aligner(description: str, model: bytes) -> Aligner:
    return Aligner(ByteTokens(description), PieceTokens(model))


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of every whole text, one row per row of ``docs``.

    Returns the id, ``n_a`` and ``n_b`` tokens, ``groups`` (text such as ``a1,a2|b1;a3|b2,b3``), ``n_groups``, ``n_links``
    and the links as ``pairs`` of ids (A's id times 65536 plus B's) with the ``times`` each occurs. A text that is
    null or empty, or that a tokenizer changes, has no tokens. Other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_tokenizer, piece_model)
        for batch in small_batches(batches, "text"):
            numbers, groups, pairs, times = [], [], [], []
            for value in batch.column("text"):
                n_a, n_b, n_groups, own, links = aligner.align(value.as_py())
                pair, count = np.unique(links, return_counts=True)
                numbers.append((n_a, n_b, n_groups, len(links)))
                groups.append(own)
                pairs.append(pair)
                times.append(count.astype(np.int32))
            counted = [pa.array(column, pa.int64()) for column in zip(*numbers, strict=True)]
            lists = [pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *counted, pa.array(groups), *lists], ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    source = in_small_batches(docs).select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    columns = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    return source.mapInArrow(align, f"id {id_type}, {columns}").withColumnRenamed("id", id_column)


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked in all texts, and whether no pair of its B id is more often."""
    counts = links.groupBy("pair").agg(F.sum("times").alias("n"))
    return counts.withColumn("best", F.expr(f"n = max(n) over (partition by pair % {ID_RANGE})"))


def score_alignment(aligned: DataFrame, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Add to each aligned text how common its links are in all of them.

    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties included; ``count_sum`` adds up
    the pairs' counts over all links. The table of pairs grows with the vocabularies, not with the texts. It is joined in slices that
    each fit a broadcast, so links are never shuffled. ``pairs`` and ``times`` are dropped.
    """
    kept = aligned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    links = kept.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times")))
    known = pair_counts(links).checkpoint()
    slices = -(-known.count() // pairs_at_once) or 1
    # hashed slices vary a little in size, so they are made a tenth smaller than allowed
    slices = slices if slices == 1 else int(slices * 1.1) + 1
    found = []
    for i in range(slices):
        own = known.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i)
        scores = links.join(F.broadcast(own), "pair").groupBy("row")
        found.append(scores.agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    scored = reduce(DataFrame.unionAll, found).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    sums = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")}
    return kept.drop("pairs", "times").join(scored, "row", "left").drop("row").withColumns(sums)

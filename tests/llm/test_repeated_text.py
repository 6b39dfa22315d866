"""Repeated strings and suffix arrays against brute force, on made-up texts with odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from cabmetrics.llm import repeated_text, suffixes


@pytest.mark.parametrize("small_alphabet", [0, 1024])
def test_suffix_array_equals_sorting(monkeypatch, small_alphabet):
    monkeypatch.setattr(suffixes, "SMALL_ALPHABET", small_alphabet)
    random = np.random.default_rng(3)
    for _ in range(400):
        text = np.append(random.integers(1, random.integers(2, 7), random.integers(0, 50)), 0).astype(np.uint16)
        order = suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = suffixes.common_prefixes(text, order, 100)
        for a, b in zip(order[:-1], order[1:]):
            length = next(k for k in range(len(text)) if text[a + k] != text[b + k])
            assert shared[b] == length


def test_long_common_prefixes_are_not_cut_short():
    """Two copies of a made-up text that is many times as long as the number of letters compared."""
    copy = np.random.default_rng(5).integers(1, 6, 900)
    text = np.concatenate((copy, [7], copy, [0])).astype(np.uint16)
    shared = suffixes.common_prefixes(text, suffixes.suffix_array(text), 100)
    later = np.maximum(shared[:900], shared[901:1801])  # one of both copies follows the other
    assert (later >= np.minimum(np.arange(900, 0, -1), 50)).all()


def brute_repeats(rows, length):
    """``rows`` in order; each byte under a string that was seen before goes."""
    seen, result = set(), []
    for text in rows:
        own = (text or "").encode()
        gone = np.zeros(len(own) + 1, bool)
        for i in range(len(own) - length + 1):
            if own[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(own[i : i + length])
        kept = bytes(b for b, g in zip(own, gone) if not g)
        result.append((len(own), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    return result


def made_up_texts():
    random = np.random.default_rng(8)
    prose = lambda n: "".join(random.choice(list("abcd éß"), n))
    passage, line = prose(300), prose(90)
    texts = [None, "", "short", passage, passage, passage[:-1], prose(50) + passage[40:220] + prose(70), "x" * 900, "ab" * 200, "x" * 150]
    texts += [prose(int(random.integers(40, 200))) + line + prose(60) for _ in range(25)]  # a common line, too short to count
    texts += [passage[:150] + "!" + passage[150:], passage * 3, prose(3000) + passage[100:250], "日本" * 60, "日本" * 60 + "語"]
    texts += [prose(30) + passage[60:200] + prose(30) for _ in range(20)]
    return texts


@pytest.mark.parametrize("largest", [repeated_text.LARGEST_ANCHOR, 500])
def test_repeats_equal_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", 1000)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, hash int, runs string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs, largest=largest).collect()}
    assert got == dict(enumerate(brute_repeats(texts, 100)))


def test_order_of_rows_does_not_matter(spark):
    """Text 2 repeats text 1 in part, and is read apart from it, while text 3 is as text 2 and read with text 1."""
    random = np.random.default_rng(6)
    prose = lambda n: "".join(random.choice(list("abcdefg "), n))
    passages = [prose(150) for _ in range(12)]
    first, second = ("".join(prose(120) + p for p in passages) for _ in range(2))
    rows = [(1, first), (3, second), (2, second), (4, "short")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == dict(enumerate(brute_repeats([text for _, text in sorted(rows)], 100), 1))


def test_rows_without_or_with_shared_ids(spark):
    passage = "".join(np.random.default_rng(2).choice(list("abcdef "), 250))
    rows = [(5, passage), (None, passage), (7, passage + "more"), (7, passage + "more"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeated_text.remove_repeats(docs).collect())
    assert got == [(0, 0), (5, 250), (7, 250), (7, 250), (8, 0)]
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_runs_hold_every_string_once(monkeypatch):
    """Also where the bytes are read in several pieces."""
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", 700)
    random = np.random.default_rng(4)
    sizes = [0, 99, 100, 1500, 3, 900]
    data, bounds = random.integers(97, 100, sum(sizes)).astype(np.uint8), np.cumsum([0, *sizes])
    runs = repeated_text.string_runs(data, bounds, 100)
    starts = [(r, i) for r, a, b in zip(runs.row, runs.first, runs.last) for i in range(a, b + 1)]
    assert sorted(starts) == [(r, i) for r, size in enumerate(sizes) for i in range(size - 99)]

"""Filter audits and token alignment against brute force, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter
from itertools import permutations

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cabmetrics.llm import filter_audit, queries, token_alignment

BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [  # (id, text, source)
    (1, BASE, "a"), (2, BASE, "a"), (3, BASE, "b"), (4, None, None), (5, "", "a"), (6, "", ""), (7, "few words", "a"),
    (8, "same " * 70, "b"), (9, "SHOUT " * 70, "a"), (10, BASE + " 50%", "a"), (11, BASE + "\n\v A B C D E F", "b"),
    (12, BASE + " ABCDEFGHIJKLMNOPQRSTUVWXYZ", "a"), (13, BASE + " 50%", "b"), (None, BASE, "a"), (15, "é" * 300_000, "b"), (2, BASE, "a"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (7, 1, None), (9, None, 1), (13, 1, 1), (99, 1, 1), (None, 1, 1)]


def brute_audit():
    good, toxic = {i for i, q, _ in LABELS if q == 1 and i}, {i for i, _, t in LABELS if t == 1 and i}
    docs = []
    for i, text, source in TEXTS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)}
        fails |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": any(j is not None and i is not None and j < i and (t or "") == text for j, t, _ in TEXTS)}
        docs.append((i, source or "", {f for f, failed in fails.items() if failed}))
    want = {}
    for part in {p for _, p, _ in docs}:
        own, shares = [(i, f) for i, p, f in docs if p == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[1]], [d for d in left if letter not in d[1]]
                failing = sum(letter in f for _, f in own)
                alone = sum(f == {letter} for _, f in own)
                want[part, order, step] = (len(left), len(gone), failing - len(gone), alone, sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
                shares[letter] += len(gone)
        for (p, order, step), row in want.items():
            if p == part:
                want[p, order, step] = (*row, shares[order[step - 1]])
    return want


def test_audit_equals_running_every_order(spark):
    docs = spark.createDataFrame([(*t, 1, "x") for t in TEXTS], "doc_id long, text string, source string, part int, digest string").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == brute_audit()
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_shapley_weights_are_those_of_all_orders():
    """The least-squares solution equals the mean gain of a player over all orders."""
    for players in (2, 3, 5):
        value = [(s * 37 + 11) % 23 if s else 0 for s in range(1 << players)]
        orders = list(permutations(range(players)))
        for i, row in enumerate(filter_audit.shapley_weights(players)):
            before = [sum(1 << j for j in order[: order.index(i)]) for order in orders]
            assert sum(w * v for w, v in zip(row, value)) * len(orders) == sum(value[b | 1 << i] - value[b] for b in before)


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


SAMPLES = [None, "", " ", "The quick brown fox's 1,234 naïve cafés", "日本語 🙂\n\n\ttabs  and   spaces ", "<|endoftext|> is text", "▁ changed", "a" * 5000, "zero\x00byte", "token " * 3000, "The quick fox", "ﬁ ligature\r\n"]


def brute_alignment(texts, files):
    """Every text's tokens as byte ranges, compared pair by pair."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    signs = token_alignment.byte_signs()
    rows, counts = [], Counter()
    for text in texts:
        spelled = [[], []]
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            spelled[0] = [(i, bytes(signs[c] for c in a.id_to_token(i))) for i in ids_a]
            spelled[1] = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p := b.id_to_piece(i)) else p.replace("▁", " ").encode()) for i in ids_b]
        if any(b"".join(t for _, t in side) != (" " + (text or "")).encode() for side in spelled):
            spelled = [[], []]
        ranges = []
        for side in spelled:
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at + len(token)))
                at += len(token)
            ranges.append(own)
        ends = sorted({e for _, _, e in ranges[0]} & {e for _, _, e in ranges[1]})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in ranges))
            start = end
        near = [(x, y) for x, s, e in ranges[0] for y, t, f in ranges[1] if s < f and t < e] if len(ranges[0]) < 4000 else None
        rows.append((len(ranges[0]), len(ranges[1]), groups, near))
        counts.update(near or ())
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(a, b, len(g), len(n), sum(counts[p] == best[p[1]] for p in n), sum(counts[p] for p in n), hashlib.sha256(";".join(g).encode()).hexdigest() if a else "") for a, b, g, n in rows]


def test_alignment_equals_comparing_all_tokens(spark, tokenizer_files, workdir):
    docs = spark.createDataFrame([(i if i != 4 else None, t, "x", 0) for i, t in enumerate(SAMPLES)], "doc_id long, text string, row string, pair int")
    docs.coalesce(1).write.parquet(f"{workdir}/documents.parquet")
    want = brute_alignment(SAMPLES, tokenizer_files)
    assert sum(w[0] > 0 for w in want) >= 7
    got = {r.doc_id: tuple(r)[1:] for r in queries.aligned_tokens(spark, workdir).collect()}
    assert got == {i if i != 4 else None: w for i, w in enumerate(want)}


def test_pairs_in_many_slices_score_alike(spark, tokenizer_files):
    docs = spark.createDataFrame(list(enumerate(SAMPLES)), "doc_id long, text string")
    aligned = token_alignment.align_tokens(docs, *token_alignment.read_tokenizers(*tokenizer_files))
    whole, cut = (sorted(map(tuple, token_alignment.score_alignment(aligned, n).drop("groups").collect())) for n in (1_000_000, 20))
    assert whole == cut
    assert token_alignment.score_alignment(aligned.limit(0)).count() == 0


def test_aligning_costs_less_than_encoding_again(tokenizer_files):
    """Beside both encoders, matching their tokens must stay the smaller part of the work."""
    description, model = token_alignment.read_tokenizers(*tokenizer_files)
    aligner = token_alignment.Aligner(token_alignment.ByteTokens(description), token_alignment.PieceTokens(model))
    text = " ".join(f"{word}{i % 97}, unverhofft" for i, word in enumerate(["Straßenbahn", "quickly", "naïve", "tokens"] * 2000))

    def seconds(work):
        spent = []
        for _ in range(7):
            start = time.process_time()
            work(text)
            spent.append(time.process_time() - start)
        return min(spent)

    encoding = seconds(aligner.a.encode) + seconds(aligner.b.encode)
    assert seconds(aligner.align) < 2 * encoding

"""Toxicity of whole texts by a bidirectional gated recurrent network over overlapping windows.

Each word enters as the sum of a vector for the word and vectors for all its short runs of characters,
its ends marked, all from one hashed table. A gated recurrent unit reads each window of words in both directions,
attention pools its states, and a text scores as its most toxic window. The network is trained
here, in numpy, on labels of whole texts: from each text it learns on the windows that look most
toxic so far, and it picks them anew between rounds.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.words import PUNCTUATION, in_small_batches, release_memory, spelling_hashes, split_words, text_bytes

TRAINING_ROWS = 4000
TRAINING_CHARS = 20_000
BUCKETS = 1 << 17
NOTHING = BUCKETS  # the table's last row, which stays zero
RUNS = (3, 5)
LETTERS_AT_ONCE = 1 << 18
WINDOW, STRIDE = 32, 16
INPUTS, STATES = 8, 8
ROUNDS, EPOCHS, BATCH, RATE = 3, 4, 128, 0.01
AT_ONCE = 2048
TEXTS_AT_ONCE = 500


class Windows(NamedTuple):
    """Different words of some texts, the texts as numbers of those words, and the windows over them.

    ``own`` holds the table row of each different word. ``spelling`` has a table row per letter and size
    of run, ``NOTHING`` where no run fits; those of word i are ``first[i]:first[i + 1]``. ``word`` numbers
    all words in text order. ``start`` and ``size`` give each window's words, and ``row`` the text that it
    is from. Every text has a window, if only an empty one.
    """

    own: np.ndarray
    spelling: np.ndarray
    first: np.ndarray
    word: np.ndarray
    start: np.ndarray
    size: np.ndarray
    row: np.ndarray


def _runs(lengths: np.ndarray, start: np.ndarray) -> np.ndarray:
    """``start[i]``, ``start[i] + 1`` and so on, ``lengths[i]`` numbers for each i."""
    return np.arange(lengths.sum()) + np.repeat(start - (np.cumsum(lengths) - lengths), lengths)


def _spellings(letters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Table rows of all runs of letters within words, which ``first`` marks off in ``letters``."""
    rows = np.full((len(letters), len(RUNS)), NOTHING, np.int32)
    for low in range(0, len(letters), LETTERS_AT_ONCE):
        at = np.arange(low, min(low + LETTERS_AT_ONCE, len(letters)))
        room = first[np.searchsorted(first, at, "right")] - at
        for k, size in enumerate(RUNS):
            hashes = spelling_hashes(letters[low : at[-1] + size], size)
            fits = np.flatnonzero(room >= size)
            rows[low + fits, k] = (hashes[fits] >> np.uint64(20)) % np.uint64(BUCKETS)
    return rows


def windows_of(texts: pa.Array) -> Windows:
    own, spelling, lengths, rows, numbers, known = [], [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], 0
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        some = texts.slice(at, TEXTS_AT_ONCE)
        words, (data, _) = split_words(some, PUNCTUATION, places=True), text_bytes(some)
        hashes, once, number = np.unique(words.hash, return_index=True, return_inverse=True)
        inner = words.end[once] - words.start[once]
        first = np.concatenate(([0], np.cumsum(inner + 2)))  # a zero byte on both sides marks a word's ends
        letters = np.zeros(first[-1], np.uint8)
        letters[_runs(inner, first[:-1] + 1)] = data[_runs(inner, words.start[once])]
        own.append(((hashes >> np.uint64(20)) % np.uint64(BUCKETS)).astype(np.int32))
        spelling.append(_spellings(letters, first))
        lengths.append(inner + 2)
        rows.append(words.row + at)
        numbers.append((number + known).astype(np.int32))
        known += len(hashes)
    row, join = np.concatenate(rows), lambda parts, empty: np.concatenate(parts) if parts else empty
    count = np.bincount(row, minlength=len(texts))
    windows = np.maximum(0, -(-(count - WINDOW) // STRIDE)) + 1
    row = np.repeat(np.arange(len(texts)), windows)
    place = (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE
    place = np.minimum(place, np.maximum(0, count - WINDOW)[row])  # the last window ends with the text
    first = np.concatenate(([0], np.cumsum(join(lengths, np.zeros(0, np.int64)))))
    own, spelling = join(own, np.zeros(0, np.int32)), join(spelling, np.zeros((0, len(RUNS)), np.int32))
    return Windows(own, spelling, first, np.concatenate(numbers), place + (np.cumsum(count) - count)[row], np.minimum(count[row], WINDOW), row)


def word_inputs(table: np.ndarray, windows: Windows) -> np.ndarray:
    """The input vector of each different word: its own, and those of its runs of letters."""
    inputs = table[windows.own]
    low = 0
    while low < len(inputs):
        high = max(low + 1, int(np.searchsorted(windows.first, windows.first[low] + LETTERS_AT_ONCE, "right")) - 1)
        a, b = windows.first[low], windows.first[high]
        letters = sum(table[windows.spelling[a:b, k]] for k in range(len(RUNS)))
        inputs[low:high] += np.add.reduceat(letters, windows.first[low:high] - a) * _share(np.diff(windows.first[low : high + 1]))
        low = high
    return inputs


def _share(letters: np.ndarray) -> np.ndarray:
    """The weight of each run in a word, so that long words don't drown short ones."""
    return (1 / np.sqrt(letters)).astype(np.float32)[:, None]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The network's weights by name, and its passes forward and back."""

    def __init__(self, table: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)
        self.weights = {"table": table}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = random.normal(0, 0.3, (INPUTS, 3 * STATES))
            self.weights[f"{way}_state"] = random.normal(0, 0.3, (STATES, 3 * STATES))
            self.weights[f"{way}_bias"] = np.zeros(3 * STATES)
        self.weights |= {"attention": random.normal(0, 0.3, 2 * STATES), "out": random.normal(0, 0.3, 2 * STATES), "out_bias": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def score(self, windows: Windows) -> np.ndarray:
        """The network's output for each window."""
        inputs, out = word_inputs(self.weights["table"], windows), np.zeros(len(windows.start), np.float32)
        for low in range(0, len(out), 4 * AT_ONCE):
            start, size = windows.start[low : low + 4 * AT_ONCE], windows.size[low : low + 4 * AT_ONCE]
            first = start[0]
            words = np.zeros((start[-1] + size[-1] - first + 1, INPUTS), np.float32)  # the last stands for no word
            words[:-1] = inputs[windows.word[first : first + len(words) - 1]]
            order = np.argsort(size, kind="stable")
            for some in np.array_split(order, range(AT_ONCE, len(order), AT_ONCE)):
                there = np.arange(WINDOW)[:, None] < size[some]
                x = words[np.where(there, start[some] - first + np.arange(WINDOW)[:, None], len(words) - 1)]
                out[low + some] = self.forward(x, there)[0]
        return out

    def forward(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Outputs for windows laid out as position, window, input; and what ``backward`` needs."""
        w, steps, full = self.weights, {}, there.all()
        states = np.zeros((*there.shape, 2 * STATES), np.float32)
        for way, order, own in (("ahead", range(WINDOW), slice(0, STATES)), ("back", range(WINDOW - 1, -1, -1), slice(STATES, None))):
            given = x @ w[f"{way}_in"] + w[f"{way}_bias"]
            h = np.zeros((there.shape[1], STATES), np.float32)
            for t in order:
                past = h @ w[f"{way}_state"]
                gates = sigmoid(given[t, :, : 2 * STATES] + past[:, : 2 * STATES])
                keep, reset = gates[:, :STATES], gates[:, STATES:]
                new = np.tanh(given[t, :, 2 * STATES :] + reset * past[:, 2 * STATES :])
                steps[way, t] = (h, keep, reset, new, past[:, 2 * STATES :])
                h = new + keep * (h - new) if full else np.where(there[t][:, None], new + keep * (h - new), h)
                states[t, :, own] = h
        weight = np.exp(np.where(there, np.clip(states @ w["attention"], -30, 30), -80))
        weight = weight * there / np.maximum(weight.sum(0), 1e-30)
        pooled = np.einsum("tn,tns->ns", weight, states)
        return pooled @ w["out"] + w["out_bias"][0], (x, there, states, steps, weight, pooled)

    def backward(self, error: np.ndarray, kept: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights and of the inputs, from the error of each output."""
        w, (x, there, states, steps, weight, pooled) = self.weights, kept
        grads = {"out": error @ pooled, "out_bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_weight = np.einsum("ns,tns->tn", to_pooled, states)
        to_attention = weight * (to_weight - (weight * to_weight).sum(0))
        grads["attention"] = np.einsum("tn,tns->s", to_attention, states)
        to_states = weight[..., None] * to_pooled + to_attention[..., None] * w["attention"]
        to_x = np.zeros_like(x)
        for way, order, own in (("ahead", range(WINDOW - 1, -1, -1), slice(0, STATES)), ("back", range(WINDOW), slice(STATES, None))):
            to_given = np.zeros((*there.shape, 3 * STATES), np.float32)
            to_h = np.zeros((there.shape[1], STATES), np.float32)
            grads[f"{way}_state"] = np.zeros_like(w[f"{way}_state"])
            for t in order:
                h, keep, reset, new, past_new = steps[way, t]
                to_h = to_h + to_states[t, :, own]
                used = to_h * there[t][:, None]
                d_new = used * (1 - keep) * (1 - new**2)
                d_keep = used * (h - new) * keep * (1 - keep)
                d_reset = d_new * past_new * reset * (1 - reset)
                to_given[t] = np.concatenate((d_keep, d_reset, d_new), 1)
                to_past = np.concatenate((d_keep, d_reset, d_new * reset), 1)
                grads[f"{way}_state"] += h.T @ to_past
                to_h = to_h - used + used * keep + to_past @ w[f"{way}_state"].T
            grads[f"{way}_in"] = np.einsum("tni,tng->ig", x, to_given)
            grads[f"{way}_bias"] = to_given.sum((0, 1))
            to_x += to_given @ w[f"{way}_in"].T
        return grads, to_x

    def learn(self, windows: Windows, some: np.ndarray, toxic: np.ndarray, random: np.random.Generator) -> None:
        """Some epochs of Adam over the windows numbered ``some``."""
        moments = getattr(self, "moments", None) or {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items() if k != "table"}
        self.moments, self.steps = moments, getattr(self, "steps", 0)
        table = self.weights["table"]
        for _ in range(EPOCHS):
            for batch in np.array_split(random.permutation(some), max(1, len(some) // BATCH)):
                step = np.arange(WINDOW)[:, None]
                there = step < windows.size[batch]
                used, number = np.unique(windows.word[(windows.start[batch] + step)[there]], return_inverse=True)
                letters = np.diff(windows.first)[used]
                spelling = windows.spelling[_runs(letters, windows.first[used])]
                part = Windows(windows.own[used], spelling, np.concatenate(([0], np.cumsum(letters))), *windows[3:])
                x = np.zeros((*there.shape, INPUTS), np.float32)
                x[there] = word_inputs(table, part)[number]
                out, kept = self.forward(x, there)
                grads, to_x = self.backward(((sigmoid(out) - toxic[batch]) / len(batch)).astype(np.float32), kept)
                self.steps += 1
                for name, grad in grads.items():
                    mean, square = moments[name]
                    mean += 0.1 * (grad - mean)
                    square += 0.001 * (grad**2 - square)
                    size = np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8
                    self.weights[name] -= RATE * mean / (1 - 0.9**self.steps) / size
                change = np.zeros((len(used), INPUTS), np.float32)
                np.add.at(change, number, -RATE * to_x[there])
                np.add.at(table, part.own, change)
                np.add.at(table, spelling, np.repeat(change * _share(letters), letters, 0)[:, None, :])
                table[NOTHING] = 0


class Model(NamedTuple):
    """A trained network, and the line that turns a text's highest output into its log odds."""

    network: Network | None
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The toxicity of each text, from 0 to 1."""
        if self.network is None or not len(texts):
            return np.full(len(texts), sigmoid(np.float64(self.offset)))
        windows = windows_of(texts)
        return sigmoid(self.slope * _highest(self.network.score(windows), windows.row, len(texts)) + self.offset)


def _highest(outputs: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    return np.maximum.reduceat(outputs.astype(np.float64), np.searchsorted(row, np.arange(rows)))


def starting_table(windows: Windows, toxic: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Input vectors whose first number tells how much oftener toxic texts hold a word or run of letters."""
    table = random.normal(0, 0.05, (BUCKETS + 1, INPUTS)).astype(np.float32)
    often, rare = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    ends = np.append(np.flatnonzero(np.diff(windows.row)), len(windows.row) - 1)
    first, letters = 0, np.diff(windows.first)
    for text, end in enumerate(windows.start[ends] + windows.size[ends]):
        held = np.unique(windows.word[first:end])
        runs = windows.spelling[_runs(letters[held], windows.first[held])]
        (often if toxic[text] else rare)[np.unique(np.append(runs, windows.own[held]))] += 1
        first = end
    share = toxic.mean()
    odds = np.log((often + 5 * share) / (rare + 5 * (1 - share)) * (1 - share) / share)
    table[:, 0] = np.where(often + rare >= 4, odds, 0) / 4
    table[NOTHING] = 0
    return table


def _evidence(table: np.ndarray, windows: Windows) -> np.ndarray:
    """For each word of the texts, the strongest sign of toxicity in it or its runs of letters."""
    signs = table[:, 0]
    if not len(windows.own):
        return np.zeros(0)
    return np.maximum(signs[windows.own], np.maximum.reduceat(signs[windows.spelling].max(1), windows.first[:-1]))[windows.word]


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 3) -> Model:
    """Train on texts and their labels (1: toxic); a quarter of them sets the line to the log odds.

    Without labels of both kinds every text scores their mean, or 0 if there are none.
    """
    toxic = np.asarray(labels, np.float32)
    if len(toxic) < 8 or toxic.min() == toxic.max():
        share = np.clip(toxic.mean() if len(toxic) else 0, 1e-6, 1 - 1e-6)
        return Model(None, 0.0, float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    aside = random.random(len(toxic)) < 0.25
    if toxic[~aside].min() == toxic[~aside].max() or toxic[aside].min(initial=1) == toxic[aside].max(initial=0):
        aside[:] = False
    learned = texts.take(pa.array(np.flatnonzero(~aside)))
    windows, own = windows_of(learned), toxic[~aside]
    network = Network(starting_table(windows, own, random), seed)
    evidence = _evidence(network.weights["table"], windows)
    sums = np.concatenate(([0], np.cumsum(np.maximum(evidence - 0.3, 0))))
    outlook = sums[windows.start + windows.size] - sums[windows.start]
    for _ in range(ROUNDS):
        order = np.lexsort((-outlook, windows.row))
        place = np.arange(len(order)) - np.searchsorted(windows.row[order], windows.row[order])
        clean = random.choice(np.flatnonzero(own[windows.row] == 0), len(own) // 2)
        some = np.concatenate((order[place < 2], clean))
        network.learn(windows, some, own[windows.row], random)
        outlook = network.score(windows)
    del network.moments
    judged = texts.take(pa.array(np.flatnonzero(aside))) if aside.any() else learned
    windows = windows_of(judged)
    slope, offset = _log_odds_line(_highest(network.score(windows), windows.row, len(judged)), toxic[aside] if aside.any() else own)
    return Model(network, slope, offset)


def _log_odds_line(outputs: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number by Newton's method, held near a slope of 1."""
    line, x = np.array([1.0, 0.0]), np.stack((outputs, np.ones(len(outputs))), 1)
    for _ in range(50):
        p = sigmoid(x @ line)
        slope = x.T @ (toxic - p) - 0.1 * (line - [1, 0])
        line += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return max(float(line[0]), 0.05), float(line[1])


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Fit a model on at most ``TRAINING_ROWS`` labelled texts, picked by the hash of their id.

    Of a longer clean text, ``TRAINING_CHARS`` characters from a place set by its id are learned; longer toxic
    ones are not picked, as a part of them may well be clean. Rows without an id or label don't count.
    One task trains, so the driver holds no more than the finished model.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull()).groupBy(id_column).agg(F.max(label).alias("label"))
    texts = docs.select(id_column, F.coalesce(F.col(text), F.lit("")).alias("whole"))
    spare = F.greatest(F.length("whole") - TRAINING_CHARS, F.lit(0))
    place = F.pmod(F.xxhash64(id_column, F.lit("place")), (spare + 1).cast("long")).cast("int")
    picked = known.orderBy(F.xxhash64(id_column), id_column).limit(2 * TRAINING_ROWS)
    labelled = texts.join(F.broadcast(picked), id_column).where((spare == 0) | (F.col("label") == 0))
    rows = labelled.select(id_column, "label", F.substring("whole", place + 1, F.lit(TRAINING_CHARS)).alias("body")).orderBy(F.xxhash64(id_column), "body").limit(TRAINING_ROWS)

    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        texts = pa.chunked_array([part.column("body") for part in parts], pa.string()).combine_chunks()
        model = fit(texts, pa.chunked_array([part.column("label") for part in parts], pa.int64()).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])
        release_memory()

    sample = rows.select(F.col("body"), F.col("label").cast("long")).repartition(1)
    trained = sample.mapInArrow(fit_rows, "model binary").first()
    return pickle.loads(trained[0]) if trained else fit(pa.array([], pa.string()), np.zeros(0))


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the toxicity of each whole text, from 0 to 1; a null text scores as an empty one.

    All rows and columns stay; a column already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [shared.value.scores(batch.slice(at, TEXTS_AT_ONCE)) for at in range(0, len(batch), TEXTS_AT_ONCE)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())
        release_memory()

    return in_small_batches(docs).withColumn(into, toxicity(F.col(text)))

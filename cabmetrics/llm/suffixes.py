"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them.

A suffix is small (S) if the next suffix is larger, and large (L) otherwise. The leftmost S suffix after an L one starts
a substring that ends at the next such place. Sorting these substrings, and recursively the text made of their names,
gives the order of their suffixes, from which one scan each way induces the order of all others.

The text is an array of numbers whose last one is 0 and occurs nowhere else.
"""

from __future__ import annotations

import numpy as np

SMALL_ALPHABET = 1024  # up to this many letters, whole buckets are handled at once


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in ascending order."""
    if len(text) < 2:
        return np.zeros(len(text), np.int32)
    small = _small_suffixes(text)
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    order = _induce(text, small, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    names = np.zeros(len(text), np.int32)
    names[order] = _names(text, order, leftmost)
    reduced = names[leftmost]
    if reduced.max() + 1 < len(leftmost):
        order = leftmost[suffix_array(reduced)]
    return _induce(text, small, order)


def _small_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one counts as small."""
    step = np.sign(np.diff(text.astype(np.int32)))
    place = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(place[::-1])[::-1]  # equal letters go by the next other one
    return np.append(step[following] > 0, True)


def _names(text: np.ndarray, order: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """A number for each substring in ``order``, the same for equal ones."""
    length = np.zeros(len(text), np.int32)
    length[leftmost] = np.append(np.diff(leftmost) + 1, 1)
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    at, k = np.flatnonzero(same), 0
    while len(at):
        equal = text[a[at] + k] == text[b[at] + k]
        same[at[~equal]] = False
        k += 1
        at = at[equal]
        at = at[length[a[at]] > k]
    return np.append(0, np.cumsum(~same))


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from the given order of the leftmost small ones."""
    sizes = np.bincount(text)
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    return (_induce_buckets if len(sizes) <= SMALL_ALPHABET else _induce_singly)(text, small, seeds, sizes)


def _induce_buckets(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    heads = ends - sizes
    large = np.bincount(text[~small], minlength=len(sizes))
    seed_ends = np.append(0, np.cumsum(np.bincount(text[seeds], minlength=len(sizes))))
    found = np.zeros(len(text), np.int32)
    letters = np.flatnonzero(sizes)

    def place(items: np.ndarray, kind: bool, free: np.ndarray, way: int) -> None:
        """Put the suffixes before ``items``, if of this kind, into the next free places of their buckets."""
        before = items[items > 0] - 1
        before = before[small[before] == kind]
        if not len(before):
            return
        letter = text[before]
        order = np.argsort(letter, kind="stable")
        count = np.bincount(letter, minlength=len(sizes))
        nth = np.arange(len(before)) - np.repeat(np.cumsum(count) - count, count)
        found[free[letter[order]] + way * nth] = before[order]
        free += way * count

    free = heads.copy()
    for c in letters:
        done = heads[c]
        while done < free[c]:
            items, done = found[done : free[c]], free[c]
            place(items, False, free, 1)
        place(seeds[seed_ends[c] : seed_ends[c + 1]], False, free, 1)
    free = ends - 1
    found[free[text[-1]]] = len(text) - 1
    free[text[-1]] -= 1
    for c in letters[::-1]:
        done = ends[c] - 1
        while done > free[c]:
            items, done = found[free[c] + 1 : done + 1][::-1], free[c]
            place(items, True, free, -1)
        place(found[heads[c] : heads[c] + large[c]][::-1], True, free, -1)
    return found


def _induce_singly(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    # the letter before each suffix if a suffix of that kind starts there, else -1; so also for "no suffix yet", at -1
    before_large, before_small = (np.append(-1, np.where(small[:-1] == kind, text[:-1].astype(np.int32), -1)).tolist() + [-1] for kind in (False, True))
    found = np.full(len(text), -1, np.int32)
    count = np.bincount(text[seeds], minlength=len(sizes))
    nth = np.arange(len(seeds)) - np.repeat(np.cumsum(count) - count, count)
    found[(ends - count)[text[seeds]] + nth] = seeds
    found, free = found.tolist(), (ends - sizes).tolist()
    for i in found:  # reads what the loop has placed further on
        c = before_large[i]
        if c >= 0:
            place = free[c]
            found[place] = i - 1
            free[c] = place + 1
    free = (ends - 1).tolist()
    free[text[-1]] -= 1
    for i in reversed(found):
        c = before_small[i]
        if c >= 0:
            place = free[c]
            found[place] = i - 1
            free[c] = place - 1
    return np.array(found, np.int32)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in the text, how many letters its suffix shares with the one before it in ``order``.

    Where the letters before both suffixes agree, the count is one less than at the place before, so only the
    others are compared; that stops at ``most`` letters. So that a longer prefix is not taken to end there, counting starts
    anew every half of ``most`` places: counts up to half of ``most`` are exact, larger ones are at least that half.
    """
    rival = np.full(len(text), -1, np.int32)
    rival[order[1:]] = order[:-1]
    known = np.arange(len(text))
    follows = (rival > 0) & (known % max(most // 2, 1) > 0)
    follows[follows] = text[known[follows] - 1] == text[rival[follows] - 1]
    starts = np.flatnonzero(~follows)
    shared = np.zeros(len(text), np.int32)
    at, k = starts[rival[starts] >= 0], 0
    while len(at) and k < most:
        inside = np.maximum(at, rival[at]) + k < len(text)
        at = at[inside]
        at = at[text[at + k] == text[rival[at] + k]]
        k += 1
        shared[at] = k
    last = np.maximum.accumulate(np.where(follows, 0, known))
    return np.maximum(shared[last] - (known - last), 0)

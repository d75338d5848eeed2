"""Suffix arrays by induced sorting, a bucket at a time in numpy."""

from __future__ import annotations

import numpy as np


def _rows(*parts: np.ndarray) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes, given the order of the leftmost smaller ones.

    A suffix is ``smaller`` if it sorts before the one that follows it. Walking
    up through the suffixes found so far places each larger suffix behind its
    successor; walking down then places the smaller ones. All suffixes of one
    first symbol are walked at once, with a round for each repeat of a symbol.
    """
    symbols = np.flatnonzero(np.bincount(text))
    first = text[seeds]
    seeds = seeds[np.argsort(first, kind="stable")]
    edge = np.searchsorted(np.sort(first, kind="stable"), np.arange(symbols[-1] + 2))

    def deal(walked: np.ndarray, waiting: dict[int, list], small: bool) -> None:
        before = walked[walked > 0] - 1
        before = before[smaller[before] == small]
        symbol = text[before]
        order = np.argsort(symbol, kind="stable")
        before, symbol = before[order], symbol[order]
        cuts = np.flatnonzero(np.diff(symbol)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[int(text[part[0]])].append(part)

    def repeats(found: np.ndarray, symbol: int, small: bool) -> np.ndarray:
        """Follow runs of the symbol to the left, a step each round."""
        rounds = [found]
        while len(found):
            found = found[found > 0] - 1
            found = found[(text[found] == symbol) & (smaller[found] == small)]
            rounds.append(found)
        return _rows(*rounds)

    up: dict[int, list] = {int(s): [] for s in symbols}
    larger = {}
    for s in map(int, symbols):
        larger[s] = repeats(_rows(*up.pop(s)), s, False)
        up[s] = []  # what follows from this bucket itself is already in place
        deal(_rows(larger[s], seeds[edge[s]:edge[s + 1]]), up, False)
    down: dict[int, list] = {int(s): [] for s in symbols}
    down[int(text[-1])].append(np.array([len(text) - 1]))  # follows from no other
    parts = []
    for s in map(int, symbols[::-1]):
        small = repeats(_rows(*down.pop(s)), s, True)
        down[s] = []
        deal(_rows(small, larger[s][::-1]), down, True)
        parts.append(_rows(larger[s], small[::-1]))
    return _rows(*parts[::-1])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The places of ``text`` in the order of the suffixes that begin there.

    ``text`` holds small non-negative integers and ends with a 0 that occurs
    nowhere else. Suffixes are classified, the leftmost smaller substrings are
    sorted by induction and named, their order is refined by naming ever longer
    runs of them, and the whole array is induced from it.
    """
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    following = change[np.searchsorted(change, np.arange(n - 1))] if n > 1 else change
    smaller = np.append(text[following] < text[following + 1], True) if n > 1 else np.ones(1, bool)
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(left):
        return _induce(text, smaller, np.array([n - 1]))
    order = _induce(text, smaller, left)
    place = np.full(n, -1)
    place[left] = np.arange(len(left))
    order = order[place[order] >= 0]
    # Name equal substrings alike: compare neighbours up to their next start.
    size = np.append(np.diff(left), 1)[place[order]]
    equal = np.flatnonzero(size[1:] == size[:-1])
    step = 0
    same = np.zeros(len(order), bool)
    while len(equal):
        a, b = order[equal] + step, order[equal + 1] + step
        equal = equal[text[a] == text[b]]
        done = size[equal] <= step
        same[equal[done] + 1] = True
        equal, step = equal[~done], step + 1
    # A name is the number of substrings before the first one that is equal.
    name = np.empty(len(left), np.int64)
    name[place[order]] = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    tied = place[order[same | np.append(same[1:], False)]]
    reach = 1
    while len(tied):
        # Names of neighbours together name runs of twice the length.
        second = np.where(tied + reach < len(name), name[np.minimum(tied + reach, len(name) - 1)] + 1, 0)
        pair = name[tied] * (len(name) + 1) + second
        by = np.argsort(pair)
        tied, pair = tied[by], pair[by]
        old = name[tied]
        new = np.append(True, pair[1:] != pair[:-1])
        at = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        name[tied] = old + np.maximum.accumulate(np.where(new, at, 0)) - group
        tied = tied[~new | np.append(~new[1:], False)]
        reach *= 2
    order = np.empty(len(left), np.int64)
    order[name] = left
    return _induce(text, smaller, order)


def permuted_repeats(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``text``, whether its suffix and the one before it in
    ``order`` have a common prefix of ``length`` symbols or more."""
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    place = np.flatnonzero((before >= 0) & (np.maximum(before, np.arange(len(text))) + length <= len(text)))
    if text.dtype == np.uint8 and 8 <= length <= len(text):  # eight symbols at once
        text = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))
        steps = [*range(0, length - 8, 8), length - 8]
    else:
        steps = range(length)
    for step in steps:
        place = place[text[place + step] == text[before[place] + step]]
    out = np.zeros(len(before), bool)
    out[place] = True
    return out

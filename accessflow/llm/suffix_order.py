"""Suffix arrays by induced sorting, on numpy arrays.

Suffixes are classified as smaller or larger than their right neighbour. The
leftmost smaller ones are sorted first: by their substrings, then by the names
of those, doubling the length until order is settled. All other suffixes
follow from them, one first character at a time.
"""

from __future__ import annotations

import numpy as np

LETTERS = 258  # a closing 0, a separator 1, and 256 byte values


def _push(buckets: list[list[np.ndarray]], found: np.ndarray, letter: np.ndarray) -> None:
    """Append each suffix to the bucket of its first letter, in order."""
    order = np.argsort(letter, kind="stable")
    found, letter = found[order], letter[order]
    edges = np.flatnonzero(np.diff(letter, prepend=-1, append=-1)) if len(letter) else letter
    for low, high in zip(edges[:-1], edges[1:]):
        buckets[letter[low]].append(found[low:high])


def _sweep(text: np.ndarray, wanted: np.ndarray, seeds: list[list[np.ndarray]], letters: range) -> list[np.ndarray]:
    """Induce the suffixes with ``wanted`` from the seeds, bucket after bucket."""
    buckets: list[list[np.ndarray]] = [[] for _ in range(LETTERS)]
    done = [np.zeros(0, np.int64)] * LETTERS
    for c in letters:
        parts, front = [], np.concatenate([np.zeros(0, np.int64), *buckets[c]])
        for source in (None, *seeds[c]):
            front = front if source is None else source
            while len(front):
                if source is None:
                    parts.append(front)
                before = front[front > 0] - 1
                before = before[wanted[before]]
                letter = text[before]
                own = letter == c
                _push(buckets, before[~own], letter[~own])
                front = before[own] if source is None else front[:0]
        if parts:
            done[c] = np.concatenate(parts)
    return done


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(LETTERS)]
    _push(seeds, leftmost, text[leftmost])
    larger = _sweep(text, ~smaller, seeds, range(LETTERS))
    low = _sweep(text, smaller, [[x[::-1]] for x in larger], range(LETTERS - 1, -1, -1))
    return np.concatenate([np.array([len(text) - 1]), *(x for c in range(LETTERS) for x in (larger[c], low[c][::-1]))])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` (int16, closed by its only 0), ordered by their first ``depth`` letters at least."""
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int32), append=1))
    turn = np.minimum.accumulate(np.where(step != 0, np.arange(n), n - 1)[::-1])[::-1]
    smaller = step[turn] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = _induce(text, smaller, leftmost)
    order = order[is_leftmost[order]]
    # Name the substrings between leftmost smaller suffixes by their order.
    number = np.zeros(n, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    end = np.append(leftmost[1:], n - 1)[number[order]]
    power = np.multiply.accumulate(np.full(n, 0x9E3779B97F4A7C15, np.uint64))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(7)) * power[::-1])))
    value = (total[end + 1] - total[order]) * power[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (np.diff(end - order) != 0)
    name = np.zeros(len(leftmost), np.int64)
    name[number[order]] = np.cumsum(fresh)
    reach = 1
    while 2 * reach <= depth and name.max(initial=0) < len(name):
        key = name * (len(name) + 1)
        key[:-reach] += name[reach:]
        by_key = np.argsort(key, kind="stable")
        name[by_key] = np.cumsum(np.diff(key[by_key], prepend=-1) > 0)
        reach *= 2
    return _induce(text, smaller, leftmost[np.argsort(name, kind="stable")])


def repeated_starts(pieces: list[bytes], length: int) -> np.ndarray:
    """Where, in the pieces joined by one separator each, a string of ``length`` bytes starts
    that also starts at another place.

    The common prefix of each suffix with the one before it in order is
    extended in text order, eight bytes at a time, up to ``length``.
    """
    joined = b"\0".join(pieces) + b"\0" * 9
    raw = np.frombuffer(joined, np.uint8)
    n = sum(map(len, pieces)) + len(pieces)
    text = raw[:n].astype(np.int16) + 2
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    text[ends] = 1
    text[-1] = 0
    order = suffix_array(text, length)
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    # A suffix is long enough when its piece does not end before.
    room = np.repeat(ends, [len(p) + 1 for p in pieces]) - np.arange(n)
    active = np.flatnonzero((previous >= 0) & (room >= length))
    active = active[room[previous[active]] >= length]
    eight = np.ndarray(len(raw) - 7, np.uint64, buffer=joined, strides=(1,))
    for at in [*range(0, length - 7, 8), length - 8]:
        active = active[eight[active + at] == eight[previous[active] + at]]
    found = np.zeros(n, bool)
    found[active] = True
    found[previous[active]] = True
    return found

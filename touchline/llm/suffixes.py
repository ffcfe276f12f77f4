"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them.

A suffix is "smaller" if it sorts before the one that starts a byte later. The
leftmost smaller suffix of each run of them is sorted first; all others follow
from these in two sweeps over the bytes' buckets. Each sweep takes a bucket at
a time, as arrays, so its steps don't grow with the text.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the next; the last doesn't, as the empty suffix is the least."""
    last = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # of each run of one byte
    rises = np.append(text[last[:-1] + 1] > text[last[:-1]], False)
    return np.repeat(rises, np.diff(last, prepend=-1))


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the given order of the leftmost smaller ones."""
    ends = np.cumsum(np.bincount(text, minlength=256))
    starts = np.append(0, ends[:-1])
    order = np.empty(len(text), np.int32)

    def put(before: np.ndarray, free: np.ndarray, step: int) -> None:
        """Add suffixes to their buckets, each at the next free place."""
        firsts = text[before]
        by_byte = np.argsort(firsts, kind="stable")
        counts = np.bincount(firsts, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[free[firsts[by_byte]] + step * rank] = before[by_byte]
        free += step * counts

    seeds = np.searchsorted(text[leftmost], np.arange(257))
    free = starts.copy()
    put(np.array([len(text) - 1], np.int32), free, 1)
    for byte in range(256):
        done = starts[byte]
        while done < free[byte]:
            found, done = order[done : free[byte]], free[byte]
            before = found[found > 0] - 1
            put(before[~smaller[before]], free, 1)
        if seeds[byte] < seeds[byte + 1]:
            found = leftmost[seeds[byte] : seeds[byte + 1]]
            put(found[found > 0] - 1, free, 1)
    larger_ends, free = free, ends - 1
    for byte in range(255, -1, -1):
        done = ends[byte] - 1
        while done > free[byte]:
            found, done = order[free[byte] + 1 : done + 1][::-1], free[byte]
            before = found[found > 0] - 1
            put(before[smaller[before]], free, -1)
        found = order[starts[byte] : larger_ends[byte]][::-1]
        before = found[found > 0] - 1
        put(before[smaller[before]], free, -1)
    return order


def _same(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)].copy().view(np.uint64).ravel()
    common, room = np.zeros(len(a), np.int32), len(text) - np.maximum(a, b)
    for step, parts in (8, eight), (1, text):
        left = np.arange(len(a))
        while len(left := left[common[left] + step <= room[left]]):
            left = left[parts[a[left] + common[left]] == parts[b[left] + common[left]]]
            common[left] += step
    return common


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array, in their order."""
    if not len(text):
        return np.empty(0, np.int32)
    smaller = _smaller(text)
    starts = np.flatnonzero(smaller & ~np.append(True, smaller[:-1])).astype(np.int32)
    if not len(starts):
        return _induce(text, smaller, starts)
    # The first sweep sorts them only as far as the start of the next.
    rough = _induce(text, smaller, starts[np.argsort(text[starts], kind="stable")])
    number = np.full(len(text), -1, np.int32)
    number[starts] = np.arange(len(starts))
    rough = number[rough]
    rough = rough[rough >= 0]
    size = np.diff(starts, append=len(text)) + 1
    a, b = rough[:-1], rough[1:]
    equal = (size[a] == size[b]) & (_same(text, starts[a], starts[b]) >= size[a])
    names = np.empty(len(starts), np.int64)
    names[rough] = np.cumsum(np.append(1, ~equal))
    # Names of one part, then of 2, 4, ... parts in a row, until all differ.
    width = 1
    while names.max() < len(names):
        following = np.append(names[width:], np.zeros(min(width, len(names)), np.int64))
        names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1] + 1
        width *= 2
    return _induce(text, smaller, starts[np.argsort(names)])


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """For each byte, whether the `length` bytes from it on also start elsewhere.

    The common prefix of a suffix and the one sorted before it is kept by place
    in the text. It falls by one from a byte to the next if equal bytes stand
    before the two suffixes, so only the first of each such run is compared.
    """
    found = np.zeros(len(text), bool)
    if len(text) < 2:
        return found
    order = suffix_array(text)
    before = np.empty(len(text), np.int32)
    before[order[1:]] = order[:-1]
    before[order[0]] = len(text)  # the empty suffix
    goes_on = (before[1:] > 0) & (before[1:] < len(text)) & (text[before[1:] - 1] == text[:-1])
    first = np.flatnonzero(np.append(True, ~goes_on)).astype(np.int32)
    common = _same(text, first, before[first])
    runs = np.diff(first, append=len(text))
    common = np.repeat(common + first, runs) - np.arange(len(text))
    same = common >= length
    found[same] = True
    found[before[same]] = True
    return found

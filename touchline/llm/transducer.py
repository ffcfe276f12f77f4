"""A sorted list of terms as a minimal acyclic transducer.

The automaton accepts exactly the terms. States with the same endings are
shared, and every edge says how many terms come before those that take it, so
the numbers met on a term's way add up to its place in the list.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np


class Transducer:
    """Terms to places and back. States are numbered; the last one is the start."""

    def __init__(self, first_edge: np.ndarray, ends: np.ndarray, labels: np.ndarray, targets: np.ndarray, before: np.ndarray):
        self.first_edge, self.ends, self.labels, self.targets, self.before = first_edge, ends, labels, targets, before
        states = np.repeat(np.arange(len(ends)), np.diff(first_edge))
        self.edges = states * 256 + labels  # rising, so an edge is found by binary search

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct terms in rising order; only the way of the newest term is still open to change."""
        closed: dict[tuple, int] = {}
        open_states: list[list] = [[False, bytearray(), []]]
        previous = b""

        def close(depth: int) -> None:
            while len(open_states) > depth + 1:
                ends, labels, targets = open_states.pop()
                state = closed.setdefault((ends, bytes(labels), tuple(targets)), len(closed))
                open_states[-1][2].append(state)

        for term in terms:
            shared = min(len(term), len(previous))
            if term[:shared] != previous[:shared]:
                shared = next(i for i in range(shared) if term[i] != previous[i])
            close(shared)
            for label in term[shared:]:
                open_states[-1][1].append(label)
                open_states.append([False, bytearray(), []])
            open_states[-1][0] = True
            previous = term
        close(0)
        ends, labels, targets = open_states[0]
        states = [*closed, (ends, bytes(labels), tuple(targets))]

        sizes: list[int] = []
        before: list[int] = []
        for ends, _, targets in states:
            size = int(ends)
            for target in targets:
                before.append(size)
                size += sizes[target]
            sizes.append(size)
        first_edge = np.concatenate([[0], np.cumsum([len(labels) for _, labels, _ in states])])
        return cls(
            first_edge.astype(np.uint32),
            np.array([ends for ends, _, _ in states], bool),
            np.frombuffer(b"".join(labels for _, labels, _ in states), np.uint8),
            np.array([target for _, _, targets in states for target in targets], np.uint32),
            np.array(before, np.uint32),
        )

    def dumps(self) -> bytes:
        return pickle.dumps((self.first_edge, self.ends, self.labels, self.targets, self.before))

    @classmethod
    def loads(cls, data: bytes) -> Transducer:
        return cls(*pickle.loads(data))

    def places(self, words: list[bytes]) -> np.ndarray:
        """The place of each word, or -1 if it isn't a term. All words take a step at a time."""
        found = np.full(len(words), -1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
        at = np.arange(len(words))
        state, place, depth = np.full(len(words), len(self.ends) - 1), np.zeros(len(words), np.int64), 0
        while len(at):
            over = lengths[at] == depth
            hit = over & self.ends[state]
            found[at[hit]] = place[hit]
            at, state, place = at[~over], state[~over], place[~over]
            wanted = state * 256 + letters[starts[at] + depth]
            edge = np.searchsorted(self.edges, wanted)
            known = np.flatnonzero(edge < len(self.edges))
            known = known[self.edges[edge[known]] == wanted[known]]
            at, edge = at[known], edge[known]
            state, place = self.targets[edge].astype(np.int64), place[known] + self.before[edge]
            depth += 1
        return found

    def terms(self) -> Iterator[bytes]:
        """All terms in order."""
        waiting = [(len(self.ends) - 1, b"")]
        while waiting:
            state, term = waiting.pop()
            if self.ends[state]:
                yield term
            edges = range(int(self.first_edge[state]), int(self.first_edge[state + 1]))
            waiting += [(int(self.targets[e]), term + bytes([self.labels[e]])) for e in reversed(edges)]

"""Byte-pair merges of many words at once."""

from __future__ import annotations

import numpy as np


class PairMerges:
    """The merges of a byte-pair tokenizer, in its order."""

    def __init__(self, vocabulary: dict[str, int], pairs: list[tuple[str, str]]):
        self._many = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self._many + vocabulary[b] for a, b in pairs])
        order = np.argsort(keys)
        self._pairs, self._ranks = np.append(keys[order], np.iinfo(np.int64).max), order
        self._merged = np.array([vocabulary[a + b] for a, b in pairs])

    def apply(self, ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each word) of words given as ``size`` ids each, one after another.

        Each round merges, in every word at once, all places of its earliest pair in the
        tokenizer's order, from left to right.
        """
        ids, word = ids.copy(), np.repeat(np.arange(len(size)), size)
        none = len(self._ranks)

        def rank_of(at: np.ndarray) -> np.ndarray:
            """The rank of the pairs that start at ``at``; ``none`` for those that never merge."""
            pair = ids[at] * self._many + ids[at + 1]
            found = np.searchsorted(self._pairs, pair)
            return np.where((self._pairs[found] == pair) & (word[at] == word[at + 1]), self._ranks[np.minimum(found, none - 1)], none)

        rank = np.append(rank_of(np.arange(len(ids) - 1)), none) if len(ids) else np.zeros(0, np.int64)
        final, live = np.full(len(ids), -1), np.arange(len(ids))
        while len(live):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            done = least == none
            final[live[done]] = ids[done]
            hit = (rank == least) & ~done
            # Of places that overlap, as in a row of equal letters, every second one.
            run = np.arange(len(hit)) - np.maximum.accumulate(np.where(hit, -1, np.arange(len(hit))))
            hit &= run % 2 == 1
            ids[hit] = self._merged[rank[hit]]
            keep = ~done
            keep[1:] &= ~hit[:-1]
            ids, word, live, rank, hit = (x[keep] for x in (ids, word, live, rank, hit))
            if len(live):
                hit[:-1] |= hit[1:]  # the pair before a merged one has changed too
                changed = np.flatnonzero(hit[:-1])
                rank[changed], rank[-1] = rank_of(changed), none
        owner = np.repeat(np.arange(len(size)), size)
        return final[final >= 0], np.bincount(owner[final >= 0], minlength=len(size))

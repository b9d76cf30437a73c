"""Longest common prefixes of any two suffixes of a word sequence, from a sorted sample of the suffixes.

Only suffixes that start at the members of a difference cover are sorted. For any two positions there is a
shift, shorter than the cover's cycle, that brings both onto the cover. So a query compares at most
that many words and then takes the least common prefix between two sorted neighbours from a sparse table.
"""

from __future__ import annotations

import numpy as np

#: Every distance modulo the cycle occurs between two members.
COVER, CYCLE = (1, 5, 11, 24, 25, 27), 31


def _shifts() -> np.ndarray:
    """For each distance modulo the cycle, the member from which another member is that far away."""
    first = np.zeros(CYCLE, np.int64)
    for a in COVER:
        for b in COVER:
            first[(b - a) % CYCLE] = a
    return first


_FIRST = _shifts()
_PLACE = np.full(CYCLE, -1)
_PLACE[list(COVER)] = np.arange(len(COVER))


def _names(keys: list[np.ndarray]) -> np.ndarray:
    """Numbers from 0 for the rows of some columns, equal for equal rows and in their order."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int64)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(new)
    return names


class CommonPrefixes:
    """Answers how many words from two positions on are equal.

    ``words`` holds small numbers from 0; the last one must occur only once, so that no two suffixes run past the end.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        self._words = np.concatenate([words, np.full(2 * CYCLE, -1)]) + 1
        starts = (np.arange(n // CYCLE + 1)[:, None] * CYCLE + np.array(COVER)).ravel()
        levels, reach = [_names(self._packed(starts))], CYCLE
        while reach < n and levels[-1].max() + 1 < len(starts):
            step = min(len(COVER) * (reach // CYCLE), len(starts))
            later = np.concatenate([levels[-1][step:] + 1, np.zeros(step, np.int64)])
            levels.append(_names([levels[-1], later]))
            reach *= 2
        order = np.argsort(levels[-1], kind="stable")
        self._rank = np.empty(len(order), np.int64)
        self._rank[order] = np.arange(len(order))
        self._least = [self._neighbours(starts, levels, order[:-1], order[1:])]
        while 1 << len(self._least) < len(order):
            width = 1 << (len(self._least) - 1)
            self._least.append(np.minimum(self._least[-1][:-width], self._least[-1][width:]))

    def _packed(self, starts: np.ndarray) -> list[np.ndarray]:
        """The words of one cycle from each start on, as many in a column as 63 bits hold."""
        bits = max(1, int(self._words.max()).bit_length())
        columns = []
        for at in range(0, CYCLE, 63 // bits):
            column = np.zeros(len(starts), np.int64)
            for i in range(at, min(at + 63 // bits, CYCLE)):
                column = column << bits | self._words[starts + i]
            columns.append(column)
        return columns

    def _neighbours(self, starts: np.ndarray, levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefixes of the sampled suffixes ``a`` and ``b``: whole cycles by their names, then single words."""
        cycles = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            at_a, at_b = (side + len(COVER) * cycles for side in (a, b))
            inside = np.flatnonzero(np.maximum(at_a, at_b) < len(starts))
            same = inside[levels[level][at_a[inside]] == levels[level][at_b[inside]]]
            cycles[same] += 1 << level
        length = cycles * CYCLE
        return length + self._compare(starts[a] + length, starts[b] + length, np.full(len(a), CYCLE))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, one by one, up to ``most``."""
        length, going, last = np.zeros(len(i), np.int64), np.flatnonzero(most > 0), len(self._words) - 1
        while len(going):
            at = length[going]
            same = self._words[np.minimum(i[going] + at, last)] == self._words[np.minimum(j[going] + at, last)]
            going = going[same]
            length[going] += 1
            going = going[length[going] < most[going]]
        return length

    def between(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The common prefix of the suffixes at ``i`` and ``j``, two arrays of positions that differ in every place."""
        shift = (_FIRST[(j - i) % CYCLE] - i) % CYCLE
        length = self._compare(i, j, shift)
        rest = np.flatnonzero(length == shift)
        ends = [self._rank[at // CYCLE * len(COVER) + _PLACE[at % CYCLE]] for at in (i[rest] + shift[rest], j[rest] + shift[rest])]
        low, high = np.minimum(*ends), np.maximum(*ends)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            now = level == k
            least = self._least[k]
            length[rest[now]] += np.minimum(least[low[now]], least[high[now] - (1 << int(k))])
        return length

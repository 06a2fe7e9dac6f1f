"""T-occurrence search: which sets of a block share enough elements with a given one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class Groups:
    """Disjoint sets of numbers."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return int(i)

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return up
            self.parent = up

    def join(self, i: int, j: int) -> None:
        a, b = sorted((self.find(i), self.find(j)))
        self.parent[b] = a


class InvertedLists:
    """Sorted lists of set numbers, one for each element of the indexed sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets  # each in ascending order
        self.sizes = np.array([len(s) for s in sets], np.int64)
        elements, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(elements, kind="stable")
        self.owners = owners[order]
        self.elements, self.starts = np.unique(elements[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))

    def search(self, probe: np.ndarray, percent: int, wanted: np.ndarray) -> Iterator[int]:
        """Numbers of the ``wanted`` sets whose Jaccard similarity with ``probe`` is at least ``percent`` / 100.

        A match shares at least T = percent * |probe| / 100 elements.  The T - 1 longest lists at most are set
        aside; a match must then occur in the short ones often enough, and those are merged into counts.  Only
        for sets that pass are the long lists' elements looked up, by binary search.  ``wanted`` is read again
        before each such look, so the caller may strike sets off meanwhile.
        """
        at = np.minimum(np.searchsorted(self.elements, probe), len(self.elements) - 1)
        at = at[self.elements[at] == probe]
        needed = -(-percent * len(probe) // 100)
        if len(at) < needed:
            return
        at = at[np.argsort(self.ends[at] - self.starts[at], kind="stable")]
        aside = max(0, needed - 1)
        short, long = at[:len(at) - aside], self.elements[at[len(at) - aside:]]
        shared = np.bincount(np.concatenate([self.owners[self.starts[i]:self.ends[i]] for i in short]), minlength=len(self.sizes))
        for i in np.flatnonzero((shared >= needed - len(long)) & wanted & (100 * self.sizes >= percent * len(probe))).tolist():
            if wanted[i]:
                own = self.sets[i]
                count = shared[i] + np.count_nonzero(own[np.minimum(np.searchsorted(own, long), len(own) - 1)] == long)
                if 100 * count >= percent * (len(own) + len(probe) - count):
                    yield i


def spanning_links(sets: list[np.ndarray], percent: int, probes: int | None = None, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets which chains of similar pairs connect, without listing every pair.

    With ``probes``, only the first so many sets are searched for among the others.  Sets of equal ``known`` labels
    count as connected from the start.
    """
    lists, groups, links = InvertedLists(sets), Groups(len(sets)), []
    if known is not None:
        _, first, label = np.unique(known, return_index=True, return_inverse=True)
        groups.parent = first[label]
    for i in range(len(sets) if probes is None else probes):
        other = groups.roots() != groups.find(i)
        if probes is not None:
            other[:probes] = False
        if other.any():
            for j in lists.search(sets[i], percent, other):
                groups.join(i, j)
                links.append((i, j))
                other &= groups.roots() != groups.find(i)
    return links

"""The overlaps of one set with many others at once, inside tasks."""

import numpy as np

from fundmill.llm.words import ranges


class InvertedIndex:
    """``count`` sets, given as entries in any order: the set, an element that it holds, and any weight but 1."""

    def __init__(
        self,
        count: int,
        sets: np.ndarray,
        elements: np.ndarray,
        weights: np.ndarray | None = None,
    ):
        by_set = sets.argsort(kind="stable")
        self._count = count
        self._starts = sets[by_set].searchsorted(np.arange(count + 1))
        self._weights = None if weights is None else weights[by_set]
        # An entry's key is the start of its element's list, plus its set.
        self._lists = np.unique(elements[by_set], return_inverse=True)[1] * count
        self._keys = np.sort(self._lists + sets[by_set])
        self._holders = self._keys % count

    def overlaps(self, probe: int, first: int) -> np.ndarray:
        """The weight that a set shares with each of the sets from ``first`` on."""
        own = slice(*self._starts[probe : probe + 2])
        starts = self._keys.searchsorted(self._lists[own] + first)
        lengths = self._keys.searchsorted(self._lists[own] + self._count) - starts
        weights = None if self._weights is None else self._weights[own].repeat(lengths)
        return np.bincount(
            self._holders[ranges(starts, lengths)], weights, self._count
        )[first:]

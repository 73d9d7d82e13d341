"""The per-task part of an exact Jaccard similarity join, with set-relation skipping.

Implements Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (PVLDB 2017), adapted to sets of weighted elements:

* Each inverted list is split into blocks of equal set size, and each block is sorted by the element's
  position in its set. A block scan stops at the first entry positioned too late to reach the threshold.
* Once a set is probed, its overlaps are known. The overlaps of a highly similar set are derived from
  them incrementally, by scanning only the few elements in which the two sets differ.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fundmill.llm.words import ranges, run_starts


@dataclass(frozen=True)
class SortedSets:
    """Sets sorted by size, with their shared elements concatenated into one array.

    Set ``s`` has ``lengths[s]`` entries in ``elements``. Element ids start at 0, rarest first.
    Any part of ``sizes[s]`` not covered by their ``weights`` is unique to the set and is ordered before them.
    """

    sizes: np.ndarray
    lengths: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


class SkipJoin:
    """Finds, for each set, the earlier sets with at least ``percent`` similarity.

    A pair is reported only if its rarest common element is ``owned``. Each element is owned by exactly one
    task, so each pair is reported once even if both sets are replicated to several tasks.
    """

    def __init__(self, sets: SortedSets, owned: np.ndarray, percent: int):
        self._sets = sets
        self._owned = owned
        self._percent = percent
        self._starts = sets.lengths.cumsum() - sets.lengths
        set_ids = np.arange(len(sets.sizes)).repeat(sets.lengths)
        sizes = sets.sizes[set_ids]
        weights = sets.weights[sets.elements]
        cumulative_weights = weights.cumsum()
        # Suffix weight of each entry within its set: an upper bound on any overlap that starts there.
        self._rests = (
            cumulative_weights[self._starts + sets.lengths - 1][set_ids]
            - cumulative_weights
            + weights
        )

        self._list_holders = set_ids[sets.elements.argsort(kind="stable")]
        self._list_lengths = np.bincount(sets.elements, minlength=len(sets.weights))
        self._list_starts = self._list_lengths.cumsum() - self._list_lengths

        prefix = (self._rests >= self._overlap_needed(2 * sizes)).nonzero()[0]
        self._span = int(sets.sizes[-1]) + 1
        block_keys = sets.elements[prefix] * self._span + sizes[prefix]
        positions = (sizes - self._rests)[prefix]
        order = np.lexsort((positions, block_keys))
        is_block_start = run_starts(block_keys[order])
        self._blocks = block_keys[order][is_block_start]
        self._block_starts = is_block_start.nonzero()[0]
        self._entries = (is_block_start.cumsum() - 1) * self._span + positions[order]
        self._entry_holders = set_ids[prefix[order]]

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with the indices of the earlier sets that match it."""
        is_pending = np.ones(len(self._sets.sizes), bool)
        for probe in reversed(range(1, len(is_pending))):
            if not is_pending[probe]:
                continue
            candidates = self._candidates(probe)
            matches = self._similar(
                probe, candidates, self._overlaps(probe, candidates)
            )
            yield probe, matches
            neighbors = matches[is_pending[matches]]
            if len(neighbors):
                is_pending[neighbors] = False
                yield from self._derived_links(probe, neighbors)

    def _derived_links(
        self, probe: int, neighbors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        probe_overlaps = self._scan(self._elements(probe), 1)
        probe_membership = self._membership(probe)
        for neighbor in neighbors:
            candidates = self._candidates(neighbor)
            delta = self._membership(neighbor) - probe_membership
            diff_elements = delta.nonzero()[0]
            if (
                self._list_lengths[diff_elements].sum()
                <= self._sets.lengths[candidates].sum()
            ):
                overlaps = (
                    probe_overlaps + self._scan(diff_elements, delta[diff_elements])
                )[candidates]
            else:
                overlaps = self._overlaps(neighbor, candidates)
            yield neighbor, self._similar(neighbor, candidates, overlaps)

    def _candidates(self, probe: int) -> np.ndarray:
        """Return the earlier sets that pass the prefix, length and position filters at an owned element."""
        size = self._sets.sizes[probe]
        entries = self._slice(probe)
        min_size = -(-self._percent * size // 100)
        in_prefix = self._rests[entries] >= min_size
        elements = self._sets.elements[entries][in_prefix]
        suffix_weights = self._rests[entries][in_prefix]
        max_sizes = np.minimum(
            size, suffix_weights * (100 + self._percent) // self._percent - size
        )
        first_blocks = self._blocks.searchsorted(elements * self._span + min_size)
        blocks = ranges(
            first_blocks,
            self._blocks.searchsorted(elements * self._span + max_sizes, "right")
            - first_blocks,
        )

        block_elements, block_sizes = np.divmod(self._blocks[blocks], self._span)
        max_positions = block_sizes - self._overlap_needed(size + block_sizes)
        lengths = (
            self._entries.searchsorted(blocks * self._span + max_positions, "right")
            - self._block_starts[blocks]
        )
        set_ids = self._entry_holders[ranges(self._block_starts[blocks], lengths)]

        rarest_common = np.full(len(self._sets.sizes), len(self._owned))
        np.minimum.at(rarest_common, set_ids, block_elements.repeat(lengths))
        candidates = (rarest_common[:probe] < len(self._owned)).nonzero()[0]
        return candidates[self._owned[rarest_common[candidates]]]

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Compute the probe's overlap with each candidate by scanning all of the candidate's elements."""
        lengths = self._sets.lengths[candidates]
        elements = self._sets.elements[ranges(self._starts[candidates], lengths)]
        return np.add.reduceat(
            (self._membership(probe) * self._sets.weights)[elements],
            lengths.cumsum() - lengths,
        )

    def _scan(self, elements: np.ndarray, signs: np.ndarray | int) -> np.ndarray:
        """Return, for each set, the total signed weight of the given elements that it contains."""
        lengths = self._list_lengths[elements]
        set_ids = self._list_holders[ranges(self._list_starts[elements], lengths)]
        return np.bincount(
            set_ids,
            (signs * self._sets.weights[elements]).repeat(lengths),
            len(self._sets.sizes),
        )

    def _similar(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps
            >= self._overlap_needed(
                self._sets.sizes[probe] + self._sets.sizes[candidates]
            )
        ]

    def _overlap_needed(self, size_sums: np.ndarray) -> np.ndarray:
        return -(-self._percent * size_sums // (100 + self._percent))

    def _slice(self, index: int) -> slice:
        return slice(
            self._starts[index], self._starts[index] + self._sets.lengths[index]
        )

    def _elements(self, index: int) -> np.ndarray:
        return self._sets.elements[self._slice(index)]

    def _membership(self, index: int) -> np.ndarray:
        membership = np.zeros(len(self._owned), np.int8)
        membership[self._elements(index)] = 1
        return membership

"""Batched SuperMinHash signatures and exact verification of candidate pairs, computed within tasks.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

import numpy as np
import pyarrow as pa

from fundmill.llm.inverted_lists import InvertedIndex
from fundmill.llm.words import mixed

_EMPTY_SLOT = np.iinfo(np.int64).max
_CHOICE_BITS, _FRACTION_BITS = 24, 40


def draw_permutation_step(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw one Fisher-Yates step per element: the swap index and a fixed-point value in [``rank``, ``rank`` + 1)."""
    random_bits = mixed(elements ^ mixed(np.array([rank + 1])))
    swap_indices = rank + (
        (random_bits & (1 << _CHOICE_BITS) - 1) * (num_slots - rank) >> _CHOICE_BITS
    )
    return (
        swap_indices,
        rank << _FRACTION_BITS
        | (random_bits >> _CHOICE_BITS) & (1 << _FRACTION_BITS) - 1,
    )


def signatures(elements: np.ndarray, sizes: np.ndarray, num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` values for each of the sets concatenated in ``elements``.

    Each element permutes the slots and draws a value between j and j + 1 for the slot of rank j. Each slot keeps
    its minimum value. Two sets match in a slot with the same probability as under MinHash, but the variance is
    lower because an element has exactly one slot of each rank. A set stops early after the rank that fills its
    last slot, since later values cannot be smaller; for a long text, that is the first rank.
    """
    values = np.full((len(sizes), num_slots), _EMPTY_SLOT)
    active_sets = sizes.nonzero()[0]
    swaps = np.empty((0, len(elements)), np.min_scalar_type(num_slots))
    for rank in range(num_slots):
        if not len(active_sets):
            break
        swap_indices, hash_values = draw_permutation_step(elements, rank, num_slots)
        swaps = np.vstack([swaps, swap_indices.astype(swaps.dtype)])
        # Undo the earlier swaps to find the slot at the swap index, which avoids storing full permutations.
        slot = swaps[rank].copy()
        for prev_rank in reversed(range(rank)):
            slot[slot == swaps[prev_rank]] = prev_rank
        np.minimum.at(
            values.ravel(),
            (active_sets * num_slots).repeat(sizes[active_sets]) + slot,
            hash_values,
        )
        if not (
            has_empty_slot := (values[active_sets] == _EMPTY_SLOT).any(axis=1)
        ).all():
            element_mask = has_empty_slot.repeat(sizes[active_sets])
            active_sets = active_sets[has_empty_slot]
            elements = elements[element_mask]
            swaps = swaps.compress(element_mask, axis=1)
    return values


def compute_band_hashes(signature_matrix: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature's equal-length LSH bands. Values are salted by position so different bands hash differently."""
    salted = mixed(
        signature_matrix + mixed(np.arange(1, signature_matrix.shape[1] + 1))
    )
    return salted.reshape(len(signature_matrix), num_bands, -1).sum(axis=2)


class _DeltaEncodedSets:
    """A column of sets, each stored as its difference from the *center*: the elements present in most of the sets.

    For two sets containing a and b of the c center elements, the overlap is a + b - c plus the overlap of their deltas.
    """

    def __init__(self, column: pa.ChunkedArray):
        lists = column.combine_chunks()
        self.sizes = lists.value_lengths().to_numpy().astype(np.int64)
        set_ids = lists.value_parent_indices().to_numpy()
        _, elements, frequencies = np.unique(
            lists.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        center = (2 * frequencies > len(lists)).nonzero()[0]
        in_center = 2 * frequencies[elements] > len(lists)
        membership = np.zeros((len(lists), len(center)), bool)
        membership[set_ids[in_center], center.searchsorted(elements[in_center])] = True
        (missing_set_ids, missing_indices), is_extra = (
            ~membership
        ).nonzero(), ~in_center & (frequencies[elements] > 1)
        deltas = np.append(missing_set_ids, set_ids[is_extra]), np.append(
            center[missing_indices], elements[is_extra]
        )
        self._held = membership.sum(axis=1)
        self._centre = len(center)
        self._lists = InvertedIndex(len(lists), *deltas)

    def overlaps(self, probe: int, start: int) -> np.ndarray:
        return (
            self._held[probe]
            + self._held[start:]
            - self._centre
            + self._lists.overlaps(probe, start)
        )


def build_verified_forest(bucket: pa.Table, percent: int) -> pa.Table:
    """Return edges from each ``node`` (``src``) in a candidate bucket to the first node of its connected component.

    Two sets are linked if they share one of their ``bands`` and their ``shingles`` reach ``percent`` similarity.
    If ``side`` has two values, only cross-side pairs are verified. Union-find skips any set already connected to all
    later ones. Sets are sorted by descending ``popularity``, so a cluster's central set merges most of it in one pass.
    """
    bucket = bucket.sort_by(
        [("side", "ascending"), ("popularity", "descending"), ("set_id", "descending")]
    )
    shingles = _DeltaEncodedSets(bucket["shingles"])
    bands = _DeltaEncodedSets(bucket["bands"])
    nodes = bucket["node"].to_numpy()
    sides = bucket["side"].to_numpy()
    roots = np.arange(len(bucket))
    second_side_start = sides.searchsorted(sides[-1])
    for probe in range(second_side_start or len(bucket) - 1):
        start = second_side_start or probe + 1
        if (is_match := roots[start:] != roots[probe]).any():
            is_match &= bands.overlaps(probe, start) > 0
        if is_match.any():
            size_sums = shingles.sizes[probe] + shingles.sizes[start:]
            is_match &= (100 + percent) * shingles.overlaps(
                probe, start
            ) >= percent * size_sums
        if is_match.any():
            roots_to_merge = np.append(roots[start:][is_match], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"src": nodes, "dst": nodes[roots]}).filter(nodes != nodes[roots])

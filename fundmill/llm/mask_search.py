"""Top-k search within one shard of an inverted index, using presence-mask grouping.

Every term has a bitmap of the shard's documents. A document's *mask* records which query terms it
contains. Summing those terms' maximum scores in the shard gives an upper bound on its score. Documents are
grouped by mask, and groups are scored in descending order of upper bound until none can enter the top k.
"""

import numpy as np

from fundmill.llm.words import ranges, run_starts

# Limit on query terms times documents when building one batch of masks.
_MAX_MASK_BITS = 1 << 22


class TopKResults:
    """The running top-k documents for one query. Each row of ``entries`` is (score, null-id flag, id).

    Scores below ``floor`` are rejected, even when there are fewer than k entries.
    """

    def __init__(self, k: int, floor: int = 1):
        self._length = k
        self._floor = floor
        self.entries = np.empty((0, 3), np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score that can still enter the top k. It is inclusive because ties are broken by id."""
        return self.entries[-1, 0] if len(self.entries) == self._length else self._floor

    def offer(self, scores: np.ndarray, doc_keys: np.ndarray) -> None:
        """Merge scored documents into the top k. Each row of ``doc_keys`` is (null-id flag, id)."""
        if (meets_threshold := scores >= self.threshold).any():
            entries = np.vstack(
                [
                    self.entries,
                    np.column_stack(
                        [scores[meets_threshold], doc_keys[meets_threshold]]
                    ),
                ]
            )
            self.entries = entries[
                np.lexsort((entries[:, 2], entries[:, 1], -entries[:, 0]))[
                    : self._length
                ]
            ]


class IndexShard:
    """Posting lists: a document frequency per term (``holders``), and a document index (``places``) and score per posting."""

    def __init__(
        self,
        doc_keys: np.ndarray,
        holders: np.ndarray,
        places: np.ndarray,
        term_scores: np.ndarray,
    ):
        self._identities = doc_keys
        self._gains = term_scores
        self._width = -(-len(doc_keys) // 8) * 8
        self._best_gains = np.maximum.reduceat(term_scores, holders.cumsum() - holders)
        self._bits = np.arange(len(holders)).repeat(holders) * self._width + places
        self._bitmaps = np.zeros((len(holders), self._width // 8), np.uint8)
        np.add.at(
            self._bitmaps.ravel(),
            self._bits >> 3,
            (128 >> (self._bits & 7)).astype(np.uint8),
        )

    def search(self, terms: np.ndarray, weights: np.ndarray, top_k: TopKResults) -> int:
        """Update ``top_k`` with every document that can qualify, and return the number of documents scored."""
        max_score_order = (weights * self._best_gains[terms]).argsort()
        terms, weights = terms[max_score_order], weights[max_score_order]
        # MaxScore pruning: the lowest-scoring terms combined cannot reach the threshold, so a document needs another term.
        essential_terms = terms[
            (weights * self._best_gains[terms]).cumsum() >= top_k.threshold
        ]
        candidates = np.unpackbits(
            np.bitwise_or.reduce(self._bitmaps[essential_terms])
        ).nonzero()[0]
        step = max(_MAX_MASK_BITS // max(len(terms), 1), 1)
        return sum(
            self._by_masks(candidates[i : i + step], terms, weights, top_k)
            for i in range(0, len(candidates), step)
        )

    def _by_masks(
        self,
        places: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        top_k: TopKResults,
    ) -> int:
        has_term = np.zeros((len(places), -(-len(terms) // 64) * 64), bool)
        has_term[:, : len(terms)] = (
            self._bitmaps[terms, (places >> 3)[:, None]]
            & np.uint8(128 >> (places & 7))[:, None]
        )
        masks = np.packbits(has_term, axis=1).view(np.uint64)
        mask_order = np.lexsort(masks.T)
        group_starts = np.append(
            0,
            1
            + (masks[mask_order[1:]] != masks[mask_order[:-1]])
            .any(axis=1)
            .nonzero()[0],
        )
        group_sizes = np.diff(group_starts, append=len(places))
        upper_bounds = has_term[mask_order[group_starts], : len(terms)] @ (
            weights * self._best_gains[terms]
        )

        queue = (-upper_bounds).argsort()
        batch_size = 16
        num_scored = 0
        while len(queue := queue[upper_bounds[queue] >= top_k.threshold]):
            batch_docs = mask_order[
                ranges(
                    group_starts[queue[:batch_size]], group_sizes[queue[:batch_size]]
                )
            ]
            doc_idx, term_idx = has_term[batch_docs].nonzero()
            term_scores = self._gains[
                self._bits.searchsorted(
                    terms[term_idx] * self._width + places[batch_docs][doc_idx]
                )
            ]
            scores = np.add.reduceat(
                term_scores * weights[term_idx], run_starts(doc_idx).nonzero()[0]
            )
            top_k.offer(scores, self._identities[places[batch_docs]])
            queue = queue[batch_size:]
            batch_size = 2 * batch_size
            num_scored = num_scored + len(batch_docs)
        return num_scored

"""Exact nearest-neighbor search over sparse vectors using a block-max inverted index."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ticketlake.llm.arrays import ranges

# Upper bounds and dot products are summed in different orders, so they can round differently.
_ROUNDING_TOLERANCE = 1e-9


class SparseVector(NamedTuple):
    """Distinct term IDs and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Posting lists split into blocks of `block_size` vectors, with each term's maximum weight per block.

    Multiplying the query weights by these maxima gives an upper bound on the dot product with any vector
    in a block. Blocks are scanned in descending bound order until no remaining block can change the result.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], term_count: int, block_size: int = 64
    ) -> None:
        self._block_count = -(-len(vectors) // block_size)
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector.weights for vector in vectors)])
        order = np.lexsort((vector_ids, terms))
        self._places = vector_ids[order]
        self._weights = weights[order]
        # A segment is the part of a term's posting list that falls within one block.
        segment_keys, segment_starts = np.unique(
            terms[order] * self._block_count + self._places // block_size,
            return_index=True,
        )
        self._postings = np.append(segment_starts, len(order))
        self._maxima = np.maximum.reduceat(self._weights, segment_starts)
        self._blocks = self._places[segment_starts] // block_size
        self._segments = segment_keys.searchsorted(
            np.arange(term_count + 1) * self._block_count
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors by positive dot product. Ties go to the lower index."""
        starts = self._segments[query.terms]
        ends = self._segments[query.terms + 1]
        segments = ranges(starts, ends)
        query_weights = np.repeat(query.weights, ends - starts)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments], self._block_count
        )
        block_ranks = np.argsort(np.argsort(-upper_bounds))[blocks]
        vector_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        rank_start, rank_end = 0, 4
        while True:
            min_score = scores[-1] - _ROUNDING_TOLERANCE if len(scores) == k else 0
            batch_mask = (
                (block_ranks >= rank_start)
                & (block_ranks < rank_end)
                & (upper_bounds[blocks] >= min_score)
            )
            if not batch_mask.any():
                return vector_ids, scores
            batch_ids, batch_scores = self._products(
                segments[batch_mask], query_weights[batch_mask]
            )
            vector_ids = np.append(vector_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((vector_ids, -scores))[:k]
            vector_ids = vector_ids[top_k]
            scores = scores[top_k]
            rank_start = rank_end
            rank_end = 3 * rank_end

    def _products(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._postings[segments]
        ends = self._postings[segments + 1]
        postings = ranges(starts, ends)
        vector_ids, inverse = np.unique(self._places[postings], return_inverse=True)
        return vector_ids, np.bincount(
            inverse, self._weights[postings] * np.repeat(query_weights, ends - starts)
        )

"""An inverted index for exact top-k dot products of sparse, non-negative vectors.

All posting lists are split into blocks at the same row boundaries, and each (term, block) cell
stores its maximum weight. Their query-weighted sum is an upper bound on the score of any row in a
block, so blocks are scored in descending bound order and pruned once they cannot reach the top k
(Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillwater.llm.tasks import lengths_to_offsets

# A sparse vector as (term IDs, weights).
type Vector = tuple[np.ndarray, np.ndarray]

# Round scores to this many decimals so that ties don't depend on floating-point summation order.
_DECIMALS = 12
_FIRST_BLOCKS, _GROWTH = 4, 4


class BlockMaxIndex:
    """Block-max index over ``vectors``. Each must be non-empty, with term IDs below ``n_terms``."""

    def __init__(self, vectors: Sequence[Vector], n_terms: int, block_rows: int = 32):
        # Cluster vectors by their highest-weight term to tighten the upper bounds.
        sort_keys = [
            (terms[weights.argmax()], weights.max()) for terms, weights in vectors
        ]
        order = sorted(range(len(vectors)), key=sort_keys.__getitem__)
        terms = np.concatenate([np.empty(0, np.int64), *(vectors[i][0] for i in order)])
        weights = np.concatenate([np.empty(0), *(vectors[i][1] for i in order)])
        rows = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])

        term_order = np.argsort(terms, kind="stable")
        self._n_blocks = len(order) // block_rows + 1
        self._vectors = np.array(order, np.int64)[rows[term_order]]
        self._weights = weights[term_order]
        cells = (terms * self._n_blocks + rows // block_rows)[term_order]
        cells, starts = np.unique(cells, return_index=True)
        self._cell_starts = np.append(starts, len(rows))
        self._cell_blocks = cells % self._n_blocks
        self._cell_peaks = np.maximum.reduceat(self._weights, starts)
        self._term_starts = np.searchsorted(
            cells // self._n_blocks, np.arange(n_terms + 1)
        )

    def top(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` vectors that share a term with ``query``.

        Results are sorted by descending score, with ties broken by lowest index.
        """
        cells, query_weights = _expand_ranges(self._term_starts, *query)
        blocks = self._cell_blocks[cells]
        upper_bounds = np.bincount(
            blocks, query_weights * self._cell_peaks[cells], self._n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _FIRST_BLOCKS
        while len(pending):
            mask = np.isin(blocks, pending[:batch_size], kind="table")
            batch_ids, batch_scores = self._score(cells[mask], query_weights[mask])
            top_ids = np.append(top_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids, scores = top_ids[top_k], scores[top_k]
            pending = pending[batch_size:]
            batch_size = batch_size * _GROWTH
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] + 10.0**-_DECIMALS >= scores[-1]
                ]
        return top_ids, scores

    def _score(
        self, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings, query_weights = _expand_ranges(
            self._cell_starts, cells, query_weights
        )
        ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        return ids, np.bincount(inverse, query_weights * self._weights[postings]).round(
            _DECIMALS
        )


def _expand_ranges(starts: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> Vector:
    """Expand each ID ``i`` to ``range(starts[i], starts[i + 1])``, repeating its weight to match."""
    lengths = starts[ids + 1] - starts[ids]
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts[ids] - offsets[:-1], lengths) + np.arange(offsets[-1])
    return indices, np.repeat(weights, lengths)

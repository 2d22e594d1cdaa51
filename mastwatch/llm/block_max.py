"""Exact k-NN search over sparse vectors using a block-max index (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from mastwatch.llm.words import owners, concat_ranges

# A rank key packs the similarity into the high bits and the inverted vector ID into the low bits.
_VECTOR_ID_BITS = 24
_MAX_VECTOR_ID = 2**_VECTOR_ID_BITS - 1
_SIMILARITY_SCALE = 2.0**36


@dataclass(frozen=True)
class SparseRows:
    """``height`` sparse vectors in coordinate (COO) format, with entries sorted by ``rows``."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def normalised(self, implicit_value: float = 0.0) -> "SparseRows":
        """L2-normalise each vector, including an unstored entry ``implicit_value`` in its norm."""
        norms = np.sqrt(
            np.bincount(self.rows, self.values**2, self.height) + implicit_value**2
        )
        return SparseRows(
            self.height, self.rows, self.columns, self.values / norms[self.rows]
        )

    def only(self, row_mask: np.ndarray) -> "SparseRows":
        """Filter the vectors by ``row_mask`` and reindex them from zero."""
        entry_mask = row_mask[self.rows]
        new_row_ids = np.cumsum(row_mask) - 1
        rows = new_row_ids[self.rows[entry_mask]]
        return SparseRows(
            int(row_mask.sum()), rows, self.columns[entry_mask], self.values[entry_mask]
        )


class BlockMaxIndex:
    """Inverted index over non-negative vectors, split into blocks with per-term maximum weights.

    The maxima give an upper bound on a query's similarity to any vector in a block. Each query
    scans blocks in descending bound order and stops once none can improve its top k, so pruning
    never changes the result. Vectors are grouped by highest-weighted term to tighten the bounds.
    """

    def __init__(self, vectors: SparseRows, terms: int, block_size: int = 128):
        if vectors.height > _MAX_VECTOR_ID:
            raise ValueError(f"an index holds at most {_MAX_VECTOR_ID} vectors")
        weight_order = np.lexsort((-vectors.values, vectors.rows))
        vector_ids, first_indices = np.unique(
            vectors.rows[weight_order], return_index=True
        )
        top_entries = weight_order[first_indices]
        order = vector_ids[
            np.lexsort((-vectors.values[top_entries], vectors.columns[top_entries]))
        ]
        self._blocks = -(-len(order) // block_size)
        self._numbers = np.resize(order, (self._blocks, block_size))

        positions = np.zeros(vectors.height, np.int64)
        positions[order] = np.arange(len(order))
        block, slot = np.divmod(positions[vectors.rows], block_size)
        segment = vectors.columns * self._blocks + block
        postings = np.argsort(segment, kind="stable")
        self._slots = slot[postings]
        self._weights = vectors.values[postings]
        self._starts = np.searchsorted(
            segment[postings], np.arange(terms * self._blocks + 1)
        )
        self._maxima = np.zeros((self._blocks, terms))
        np.maximum.at(self._maxima, (block, vectors.columns), vectors.values)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and inner products of each query's top ``k`` vectors, highest first.

        Ties go to the lower ID. If fewer than ``k`` vectors share a term with the query, the result
        is padded with ID -1 and score 0.
        """
        upper_bounds = np.zeros((queries.height, self._blocks))
        for block, maxima in enumerate(self._maxima):
            max_term_scores = queries.values * maxima[queries.columns]
            upper_bounds[:, block] = np.bincount(
                queries.rows, max_term_scores, queries.height
            )
        offsets = np.searchsorted(queries.rows, np.arange(queries.height + 1))
        top_keys = np.full((queries.height, k), _MAX_VECTOR_ID, np.int64)
        active = np.arange(queries.height)
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            bound_keys = _encode_rank_keys(upper_bounds[active, blocks[active]], 0)
            active = active[bound_keys > top_keys[active].min(axis=1)]
            if not len(active):
                break
            scores = self._scores(
                queries, offsets[active], offsets[active + 1], blocks[active]
            )
            rank_keys = np.hstack(
                [
                    top_keys[active],
                    _encode_rank_keys(scores, self._numbers[blocks[active]]),
                ]
            )
            top_keys[active] = np.partition(rank_keys, -k, axis=1)[:, -k:]
        top_keys = np.sort(top_keys, axis=1)[:, ::-1]
        similarities = (top_keys >> _VECTOR_ID_BITS) / _SIMILARITY_SCALE
        return (
            np.where(
                similarities > 0, _MAX_VECTOR_ID - (top_keys & _MAX_VECTOR_ID), -1
            ),
            similarities,
        )

    def _scores(
        self,
        queries: SparseRows,
        starts: np.ndarray,
        ends: np.ndarray,
        blocks: np.ndarray,
    ) -> np.ndarray:
        """Compute the inner products of each selected query with all vectors in its given block."""
        block_size = self._numbers.shape[1]
        entry_idx = concat_ranges(starts, ends)
        query_idx = owners(np.append(0, np.cumsum(ends - starts)))
        segment = queries.columns[entry_idx] * self._blocks + blocks[query_idx]
        seg_starts = self._starts[segment]
        seg_ends = self._starts[segment + 1]
        posting_idx = concat_ranges(seg_starts, seg_ends)
        score_idx = (
            np.repeat(query_idx * block_size, seg_ends - seg_starts)
            + self._slots[posting_idx]
        )
        products = (
            np.repeat(queries.values[entry_idx], seg_ends - seg_starts)
            * self._weights[posting_idx]
        )
        return np.bincount(score_idx, products, len(blocks) * block_size).reshape(
            -1, block_size
        )


def _encode_rank_keys(
    similarities: np.ndarray, vector_ids: np.ndarray | int
) -> np.ndarray:
    quantized_scores = np.rint(similarities * _SIMILARITY_SCALE).astype(np.int64)
    return quantized_scores << _VECTOR_ID_BITS | (_MAX_VECTOR_ID - vector_ids)

"""A KD-tree for batched maximum inner product search."""

from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np

from viewmart.llm.arrays import run_starts

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


class _Node(NamedTuple):
    """A tree node: a tight bounding box (maxima, then minima), the minimum id, and two children or leaf row indices."""

    box: np.ndarray
    least_id: int
    children: tuple["_Node", ...]
    rows: np.ndarray | None


class TopKMatches:
    """The running top ``k`` matches per query, best first. Empty slots hold its minimum score and a sentinel id."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, HIGHEST)
        self.taken = np.zeros(self.scores.shape, bool)

    def beaten(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the candidates whose score and id would displace their query's k-th match."""
        kth_scores = self.scores[query_indices, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids <= self.ids[query_indices, -1])
        )

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge new matches into the top k. The matches must be sorted by query index."""
        k = self.scores.shape[1]
        updated = query_indices[run_starts(query_indices)]
        all_query_indices = np.concatenate([query_indices, np.repeat(updated, k)])
        filled = np.concatenate(
            [np.ones(len(query_indices), bool), self.taken[updated].ravel()]
        )
        scores = np.concatenate([scores, self.scores[updated].ravel()])
        ids = np.concatenate([ids, self.ids[updated].ravel()])
        sort_indices = np.lexsort((ids, ~scores, all_query_indices))
        top_k = sort_indices[
            run_starts(all_query_indices[sort_indices])[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated], self.taken[updated] = (
            scores[top_k],
            ids[top_k],
            filled[top_k],
        )


class KdTree:
    """A KD-tree over integer ``vectors``, split at the median of the widest dimension down to ``leaf_size`` rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 256):
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> _Node:
        points = self._vectors[rows]
        high, low = points.max(axis=0), points.min(axis=0)
        box = np.concatenate([high, low])
        min_id = self._ids[rows].min()
        if len(rows) <= self._leaf_size:
            return _Node(box, min_id, (), rows)
        # Split identical vectors by id, so a search visits only the first few regardless of the number of duplicates.
        split_values = (
            points[:, np.argmax(high - low)] if (high > low).any() else self._ids[rows]
        )
        halves = np.split(
            rows[np.argpartition(split_values, len(rows) // 2)], [len(rows) // 2]
        )
        return _Node(box, min_id, tuple(map(self._grow, halves)), None)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> TopKMatches:
        """Return each query's top ``k`` matches that meet its minimum score, excluding the vector with the same id.

        Uses best-first branch and bound. The best corner of a node's bounding box gives an upper bound on its scores,
        and each node is visited only for the queries whose current k-th score it can still beat.
        """
        top_k = TopKMatches(min_scores, k)
        tiebreaker = count()
        signed_parts = np.concatenate(
            [np.maximum(queries, 0), np.minimum(queries, 0)], axis=1
        ).astype(np.float64)
        # Floating point is much faster, and exact as long as no sum can reach 2 ** 53.
        max_abs_score = (
            np.abs(signed_parts)
            @ np.full(signed_parts.shape[1], np.abs(self._root.box).max(), np.float64)
        ).max()
        dtype, tolerance = (
            (np.float64, 0)
            if max_abs_score < 2**53
            else (np.int64, max_abs_score * 1e-9)
        )
        queries = queries.astype(dtype)

        heap = [
            (
                0,
                next(tiebreaker),
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), HIGHEST),
            )
        ]
        while heap:
            _, _, node, active, bounds = heappop(heap)
            active = active[top_k.beaten(active, bounds, node.least_id)]
            if not len(active):
                continue
            for child in node.children:
                bounds = np.clip(
                    signed_parts[active] @ child.box + tolerance, -(2**62), 2**62
                ).astype(np.int64)
                heappush(heap, (-bounds.max(), next(tiebreaker), child, active, bounds))
            if not node.children:
                ids = self._ids[node.rows]
                scores = (
                    queries[active] @ self._vectors[node.rows].astype(dtype).T
                ).astype(np.int64)
                is_better = top_k.beaten(active[:, None], scores, ids) & (
                    query_ids[active, None] != ids
                )
                rows, columns = np.nonzero(is_better)
                top_k.admit(active[rows], scores[rows, columns], ids[columns])
        return top_k

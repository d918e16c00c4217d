"""Ball tree over one shard of integer vectors, with branch-and-bound inner product search (Ram and Gray, 2012).

Scores within a ball are bounded above by ``dot(query, centre) + radius * |query|``. The tree is complete and implicit:
node ``n`` has children ``2n`` and ``2n + 1``, each holding half of its rows.
"""

from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# Bounds are computed in floating point and widened by this relative tolerance so rounding never prunes a result.
_ROUNDING_TOLERANCE = 1e-9


class BallTree(NamedTuple):
    """Vectors in leaf order, sorted by id within each leaf, and each node's centre and radius (root at index 1)."""

    ids: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> BallTree:
    """Recursively split rows at the median along the axis between two distant pivots, down to ``leaf_rows`` per leaf."""
    num_nodes = 2 << ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()
    centres = np.zeros((num_nodes, vectors.shape[1]))
    radii = np.zeros(num_nodes)
    order = np.argsort(ids)

    def build_subtree(node: int, indices: np.ndarray) -> None:
        points = vectors[indices].astype(np.float64)
        centres[node] = points.mean(axis=0)
        distances = np.linalg.norm(points - centres[node], axis=1)
        radii[node] = distances.max() + _ROUNDING_TOLERANCE * (
            distances.max() + np.linalg.norm(centres[node])
        )
        if 2 * node >= num_nodes:
            indices[:] = indices[np.argsort(ids[indices])]
            return
        left_pivot = points[distances.argmax()]
        right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
        indices[:] = indices[
            np.argsort(points @ (right_pivot - left_pivot), kind="stable")
        ]
        build_subtree(2 * node, indices[: len(indices) // 2])
        build_subtree(2 * node + 1, indices[len(indices) // 2 :])

    build_subtree(1, order)
    return BallTree(ids[order], vectors[order], centres, radii)


class TopKSearch:
    """Find the top ``k`` ``scores`` and ``ids`` in one tree for a batch of queries, excluding self-matches.

    ``thresholds`` are the k-th best scores already found elsewhere, and rise as results are found. Each query visits the
    child with the higher bound first and prunes nodes whose bound is below its threshold. Empty slots hold ``NO_SCORE``.
    """

    def __init__(
        self,
        tree: BallTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ):
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0
        self._tree = tree
        self._query_ids = query_ids
        self._floors = thresholds.copy()
        self._norms = np.linalg.norm(queries, axis=1)
        # Floating-point products are much faster, and exact as long as every sum stays below 2 ** 53.
        max_abs_score = self._norms.max() * (
            np.linalg.norm(tree.centres[1]) + tree.radii[1]
        )
        dtype = np.float64 if max_abs_score < 2**52 else np.int64
        self._queries = queries.astype(dtype)
        self._vectors = tree.vectors.astype(dtype)
        query_idx = np.arange(len(queries))
        self._visit(1, 0, len(tree.ids), query_idx, self._bounds(1, query_idx))

    def _bounds(self, node: int, query_idx: np.ndarray) -> np.ndarray:
        return (
            self._queries[query_idx] @ self._tree.centres[node]
            + self._tree.radii[node] * self._norms[query_idx]
        )

    def _visit(
        self, node: int, start: int, end: int, query_idx: np.ndarray, bounds: np.ndarray
    ) -> None:
        query_idx = query_idx[bounds >= self._floors[query_idx]]
        if not len(query_idx):
            return
        if 2 * node >= len(self._tree.radii):
            self._scan(start, end, query_idx)
            return
        middle = (start + end) // 2
        left_bounds = self._bounds(2 * node, query_idx)
        right_bounds = self._bounds(2 * node + 1, query_idx)
        left_first = left_bounds >= right_bounds
        self._visit(
            2 * node, start, middle, query_idx[left_first], left_bounds[left_first]
        )
        self._visit(2 * node + 1, middle, end, query_idx, right_bounds)
        self._visit(
            2 * node, start, middle, query_idx[~left_first], left_bounds[~left_first]
        )

    def _scan(self, start: int, end: int, query_idx: np.ndarray) -> None:
        ids = self._tree.ids[start:end]
        k = self.scores.shape[1]
        scores = (self._queries[query_idx] @ self._vectors[start:end].T).astype(
            np.int64
        )
        self.compared += scores.size
        scores[
            (scores < self._floors[query_idx, None])
            | (ids == self._query_ids[query_idx, None])
        ] = NO_SCORE
        has_candidates = scores.max(axis=1) > NO_SCORE
        query_idx = query_idx[has_candidates]
        scores = scores[has_candidates]
        top_k = np.argsort(~scores, axis=1, kind="stable")[:, :k]
        scores = np.hstack(
            [self.scores[query_idx], np.take_along_axis(scores, top_k, axis=1)]
        )
        ids = np.hstack([self.ids[query_idx], ids[top_k]])
        top_k = np.lexsort((ids, ~scores))[:, :k]
        self.scores[query_idx], self.ids[query_idx] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        self._floors[query_idx] = np.maximum(
            self._floors[query_idx], self.scores[query_idx, -1]
        )

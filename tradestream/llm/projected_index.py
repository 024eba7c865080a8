"""Per-task search index for `neighbours`, based on 2-stable projections (Sun et al., 2014).

Vectors are augmented with one component that equalises their norms, which reduces maximum inner
product search to nearest-neighbour search. A Gaussian projection to m dimensions turns a squared
distance d into d times a chi-square variable with m degrees of freedom. Candidates are retrieved
from a kd-tree over the projections, nearest leaves first, and verified on the original vectors. A
query stops once, under that distribution, any point nearer than its k-th best would already have
been retrieved with high probability.
"""

import math
from itertools import count

import numpy as np

_LEAF_SIZE = 128
_PAIR_BATCH_SIZE = 1 << 13
_ROUNDING_TOLERANCE = 1e-9


def chi_square_quantile(degrees_of_freedom: int, probability: float) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        half = value / 2
        shapes = np.arange(200 + 2 * value) + degrees_of_freedom / 2
        return sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree split at the median of the widest axis into ``leaves`` with bounding boxes."""

    def __init__(self, points: np.ndarray):
        self.leaves, nodes = [], [np.arange(len(points))]
        while nodes:
            node = nodes.pop()
            if len(node) <= _LEAF_SIZE:
                self.leaves.append(node)
            else:
                coords = points[node, np.ptp(points[node], axis=0).argmax()]
                nodes += np.split(
                    node[np.argpartition(coords, len(node) // 2)], [len(node) // 2]
                )
        self._boxes = [
            (points[leaf].min(axis=0), points[leaf].max(axis=0)) for leaf in self.leaves
        ]

    def leaf_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each of ``points`` to each leaf's bounding box."""
        deltas = (points - np.clip(points, low, high) for low, high in self._boxes)
        return np.stack(
            [np.einsum("ij,ij->i", delta, delta) for delta in deltas], axis=1
        )


class ProjectedIndex:
    """An index of non-zero ``vectors`` with distinct, ascending ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, num_projections: int):
        self._ids, self._vectors = ids, vectors
        self._scale = _l2_norms(vectors).max()
        self._scaled = vectors / self._scale
        extra_component = np.sqrt(np.maximum(1 - (self._scaled**2).sum(axis=1), 0))
        self._matrix = np.random.default_rng(0).normal(
            size=(vectors.shape[1] + 1, num_projections)
        )
        self._points = np.column_stack([self._scaled, extra_component]) @ self._matrix
        self._tree = KdTree(self._points)

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, quantile: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbour ids and inner products for each query's top ``k`` matches.

        ``quantile`` is the chi-square quantile that scales the squared search radius. All queries
        advance together, each in its own leaf order, doubling the number of leaves every iteration.
        """
        norms = _l2_norms(vectors)
        unit_vectors = vectors / norms[:, None]
        points = unit_vectors @ self._matrix[:-1]
        distances = self._tree.leaf_distances(points)
        leaf_ranks = np.argsort(np.argsort(distances, axis=1), axis=1)
        # Each query's k-th best inner product so far, between unit-norm vectors.
        thresholds = np.full(len(ids), -np.inf)
        top_k = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

        for iteration in count():
            squared_radii = quantile * (2 - 2 * thresholds) + _ROUNDING_TOLERANCE
            should_visit = ((leaf_ranks + 1) >> iteration == 1) & (
                distances <= squared_radii[:, None]
            )
            if not should_visit.any():
                return ids[top_k[0]], self._ids[top_k[1]], top_k[2]
            candidates = [top_k]
            for leaf, leaf_queries in zip(
                self._tree.leaves, map(np.flatnonzero, should_visit.T)
            ):
                projected_distances = _squared_distances(
                    points[leaf_queries], self._points[leaf]
                )
                is_candidate = projected_distances <= squared_radii[leaf_queries, None]
                is_candidate &= ids[leaf_queries, None] != self._ids[leaf]
                meets_threshold = (
                    unit_vectors[leaf_queries] @ self._scaled[leaf].T
                    >= thresholds[leaf_queries, None] - _ROUNDING_TOLERANCE
                )
                queries, rows = np.nonzero(is_candidate & meets_threshold)
                queries, rows = leaf_queries[queries], leaf[rows]
                candidates.append(
                    (queries, rows, self._inner_products(vectors, queries, rows))
                )

            queries, rows, scores = map(np.concatenate, zip(*candidates))
            order = np.lexsort((rows, -scores, queries))
            ranks = np.arange(len(order)) - np.searchsorted(
                queries[order], queries[order]
            )
            top_indices = order[ranks < k]
            kth_indices = order[ranks == k - 1]
            top_k = queries[top_indices], rows[top_indices], scores[top_indices]
            thresholds[queries[kth_indices]] = (
                unit_vectors[queries[kth_indices]] * self._scaled[rows[kth_indices]]
            ).sum(axis=1)

    def _inner_products(
        self, vectors: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ):
        """Sum products left to right, so identical vectors tie exactly regardless of position."""
        scores = np.empty(len(rows))
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            products = vectors[queries[batch]] * self._vectors[rows[batch]]
            scores[batch] = products.cumsum(axis=1)[:, -1]
        return scores


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T

"""A vantage-point tree (Yianilos, SODA 1993) for batched top-k search over one shard of vectors.

The inner product is not a metric. Dividing the shard by its maximum norm and appending one coordinate maps it onto a
unit sphere, where maximum inner product search becomes nearest neighbour search (Bachrach et al., RecSys 2014).

The tree is stored implicitly as a permutation of the vectors. Each non-leaf subtree is a contiguous range: its vantage
point, then the nearer half of the remaining points, then the farther half. The vantage point's radius separates them.
"""

from collections.abc import Iterator

import numpy as np

from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LEAF_SIZE = 96
# Rounding tolerances: absolute for distances on the unit sphere, and relative to the largest possible inner product.
_DISTANCE_ERROR, _SCORE_ERROR = 1e-6, 1e-11
_MAX_VALUES_PER_BATCH = 2**18
_SENTINEL_ID = np.iinfo(np.int64).max


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that puts the vectors in tree order, and the radius at each position (0 in leaves)."""
    scaled = vectors / np.linalg.norm(vectors, axis=1).max()
    points = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, stop = stack.pop()
        if stop - start <= _LEAF_SIZE:
            continue
        # Pick the point farthest from the parent's vantage point, since distances from the boundary discriminate best.
        order[[start, stop - 1]] = order[[stop - 1, start]]
        remaining = order[start + 1 : stop]
        middle = _split_index(start, stop)
        distances = _chord_distance(points[remaining] @ points[order[start]])
        by_distance = np.argsort(distances, kind="stable")
        order[start + 1 : stop], radii[start] = (
            remaining[by_distance],
            distances[by_distance[middle - start - 1]],
        )
        stack += [(start + 1, middle), (middle, stop)]
    return order, radii


class TopKSearch:
    """Finds each query's top ``count`` vectors in a tree by inner product, breaking ties by smaller id."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, radii: np.ndarray, count: int
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.radii = radii
        self.count = count
        self.longest = np.linalg.norm(vectors, axis=1).max()
        self.comparisons = 0

    def _exact_scores(
        self, query_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Sum inner products sequentially, as a matrix product may round equal vectors differently and break a tie."""
        batch_size = max(_MAX_VALUES_PER_BATCH // self.vectors.shape[1], 1)
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(query_indices), batch_size)
        )
        products = (
            self.queries[query_indices[batch]] * self.vectors[positions[batch]]
            for batch in batches
        )
        return np.concatenate(
            [product.cumsum(axis=1)[:, -1].copy() for product in products]
        )

    def _offer(self, active: np.ndarray, start: int, stop: int) -> None:
        """Score the vectors in ``[start, stop)`` and merge them into each active query's top-k results."""
        approx_scores = self.queries[active] @ self.vectors[start:stop].T
        self.comparisons += approx_scores.size
        rows, columns = np.nonzero(
            approx_scores
            >= (self.scores[active, -1] - _SCORE_ERROR * self.scale[active])[:, None]
        )
        if not len(rows):
            return
        query_indices = active[rows]
        ids = self.ids[start + columns]
        scores = self._exact_scores(query_indices, start + columns)
        kth_scores = self.scores[query_indices, -1]
        is_better = (scores > kth_scores) | (scores == kth_scores) & (
            ids < self.found[query_indices, -1]
        )
        is_better &= ids != self.query_ids[query_indices]
        changed = np.unique(query_indices[is_better])
        query_indices = np.concatenate(
            [np.repeat(changed, self.count), query_indices[is_better]]
        )
        ids = np.concatenate([self.found[changed].ravel(), ids[is_better]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[is_better]])
        ranking = np.lexsort((ids, -scores, query_indices))
        top_k = ranking[
            np.searchsorted(query_indices[ranking], changed)[:, None]
            + np.arange(self.count)
        ]
        self.found[changed], self.scores[changed] = ids[top_k], scores[top_k]

    def _beyond_radius(self, active: np.ndarray, vantage: int) -> np.ndarray:
        return (
            _chord_distance(
                self.queries[active] @ self.vectors[vantage] / self.scale[active]
            )
            - self.radii[vantage]
        )

    def _home_leaves(
        self, active: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        if stop - start <= _LEAF_SIZE:
            yield active, start, stop
        elif len(active):
            inside = self._beyond_radius(active, start) < 0
            yield from self._home_leaves(
                active[inside], start + 1, _split_index(start, stop)
            )
            yield from self._home_leaves(
                active[~inside], _split_index(start, stop), stop
            )

    def _visit(
        self, active: np.ndarray, lower_bounds: np.ndarray, start: int, stop: int
    ) -> None:
        """Search a subtree, given a lower bound on each active query's distance to any of its vectors."""
        search_radius = (
            _chord_distance(self.scores[active, -1] / self.scale[active])
            + _DISTANCE_ERROR
        )
        unpruned = ~((lower_bounds - _DISTANCE_ERROR) * self.relaxation > search_radius)
        active = active[unpruned]
        lower_bounds = lower_bounds[unpruned]
        if stop - start <= _LEAF_SIZE:
            self._offer(active[self.homes[active] != start], start, stop)
        elif len(active):
            self._offer(active, start, start + 1)
            signed_distance = self._beyond_radius(active, start)
            self._visit(
                active,
                np.maximum(lower_bounds, signed_distance),
                start + 1,
                _split_index(start, stop),
            )
            self._visit(
                active,
                np.maximum(lower_bounds, -signed_distance),
                _split_index(start, stop),
                stop,
            )

    def run(
        self, query_ids: np.ndarray, queries: np.ndarray, relaxation: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query id, vector id and score of every result, excluding vectors with the query's own id.

        Each query first searches the leaf it falls into. A subtree is then pruned if, by the triangle inequality, it
        cannot contain a vector ``relaxation`` times nearer than the query's k-th result. At 1 the search is exact.
        """
        self.query_ids, self.queries, self.relaxation = query_ids, queries, relaxation
        self.scale = np.linalg.norm(queries, axis=1) * self.longest
        shape = (len(queries), self.count)
        query_indices = np.arange(len(queries))
        self.found, self.scores, self.homes = (
            np.full(shape, _SENTINEL_ID),
            np.full(shape, -np.inf),
            np.zeros_like(query_indices),
        )
        for active, start, stop in self._home_leaves(query_indices, 0, len(self.ids)):
            self.homes[active] = start
            self._offer(active, start, stop)
        self._visit(query_indices, np.zeros(len(queries)), 0, len(self.ids))
        rows, ranks = np.nonzero(self.scores > -np.inf)
        return query_ids[rows], self.found[rows, ranks], self.scores[rows, ranks]

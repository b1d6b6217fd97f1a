"""Exact Shapley values of a forest's path length (path-dependent Tree SHAP; Lundberg et al., 2020).

A feature outside the coalition follows both branches, weighted by their training row counts. A leaf's weight is
therefore a product with one factor per feature on its path: ``indicator`` (1 if the point meets all conditions on that
feature, else 0) when the feature is in the coalition, and ``share`` (the fraction of training rows that meet them)
when it is not. For such a product, a feature's Shapley value is ``indicator - share`` times the integral over t in
[0, 1] of the product of the other features' ``share + t * (indicator - share)``. The integrand is a polynomial, so
Gauss-Legendre quadrature is exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kerbside.ml.forest import LEAF, Forest
from kerbside.ml.vectors import FEATURES_COL, as_matrix
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Default (lower bound, upper bound, share) for a feature that a path does not split on.
_UNBOUNDED_CONDITION = (-np.inf, np.inf, 1.0)
_LEAF_BATCH_SIZE = 16


def _iter_leaves(
    forest: Forest, tree: int, node: int, conditions: dict
) -> Iterator[tuple[int, int, dict]]:
    feature = forest.feature[tree, node]
    threshold = forest.threshold[tree, node]
    if feature == LEAF:
        yield tree, node, conditions
        return
    low, high, share = conditions.get(feature, _UNBOUNDED_CONDITION)
    for child, bounds in (
        (2 * node + 1, (low, threshold)),
        (2 * node + 2, (threshold, high)),
    ):
        child_share = share * forest.rows[tree, child] / forest.rows[tree, node]
        yield from _iter_leaves(
            forest, tree, child, conditions | {feature: (*bounds, child_share)}
        )


class Explainer:
    """Decomposes path lengths into ``base_value`` (the expected path length) and one SHAP value per feature."""

    def __init__(self, forest: Forest):
        trees, nodes, paths = zip(
            *[
                leaf
                for tree in range(len(forest.rows))
                for leaf in _iter_leaves(forest, tree, 0, {})
            ]
        )
        width = max(1, *map(len, paths))
        padded_paths = [
            [(f, *condition) for f, condition in path.items()]
            + [(0, *_UNBOUNDED_CONDITION)] * (width - len(path))
            for path in paths
        ]
        feature, self._low, self._high, self._share = np.ascontiguousarray(
            np.array(padded_paths).T
        )
        self._feature = feature.astype(np.intp)
        self._length = forest.leaf_lengths()[trees, nodes] / len(forest.rows)
        roots, weights = np.polynomial.legendre.leggauss((width + 1) // 2)
        self._quadrature = list(zip((roots + 1) / 2, weights / 2))
        self.base_value = float(self._length @ self._share.prod(axis=0))

    def _table(self, leaves: slice) -> np.ndarray:
        """Build a lookup table of each leaf's contributions to its path features, per bitmask of met conditions."""
        width = len(self._share)
        share = self._share[:, leaves, None]
        delta = (np.arange(2**width) >> np.arange(width)[:, None, None] & 1) - share
        integral = np.zeros_like(delta)
        for t, weight in self._quadrature:
            factors = share + t * delta
            integral += weight * factors.prod(axis=0) / factors
        return (delta * integral * self._length[leaves, None]).reshape(width, -1)

    def explain(self, points: np.ndarray) -> np.ndarray:
        """Return the Shapley values of one point or of each row of a matrix, using a bitmask lookup per leaf."""
        columns = np.ascontiguousarray(np.atleast_2d(points).T)
        shap_values = np.zeros_like(columns)
        for start in range(0, len(self._length), _LEAF_BATCH_SIZE):
            leaves = slice(start, start + _LEAF_BATCH_SIZE)
            features = self._feature[:, leaves]
            bitmasks = np.uint16(0)
            for bit, (feature_idx, low, high) in enumerate(
                zip(features, self._low[:, leaves], self._high[:, leaves])
            ):
                values = columns[feature_idx]
                bitmasks = bitmasks | (
                    (values > low[:, None]) & (values <= high[:, None])
                ) * np.uint16(1 << bit)
            lookup_idx = (np.arange(len(bitmasks))[:, None] << len(features)) + bitmasks
            for feature_idx, contributions in zip(features, self._table(leaves)):
                shap_values += np.eye(len(columns))[
                    :, feature_idx
                ] @ contributions.take(lookup_idx)
        return shap_values.T.reshape(np.shape(points))

    def contributions(self) -> Column:
        """Return the Shapley value of each element of ``features``. Negative values make the point more anomalous."""

        def explain_batch(vectors: pa.Array) -> pa.Array:
            shap_values = self.explain(as_matrix(vectors))
            return pa.FixedSizeListArray.from_arrays(
                shap_values.ravel(), shap_values.shape[1]
            ).cast(pa.list_(pa.float64()))

        return arrow_udf(explain_batch, "array<double>")(FEATURES_COL)

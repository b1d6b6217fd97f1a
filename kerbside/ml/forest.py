"""Isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Each tree is built within a task from a small sample of the full dataset. The resulting fixed-size forest scores rows
without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from kerbside.ml.vectors import (
    FEATURES_COL,
    as_matrix,
    draw_sample_candidates,
    repartition_and_group,
    build_sample_matrix,
)
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF = -1

_EMPTY_TREE_PARAMS = {"feature": [[LEAF]], "threshold": [[0.0]], "rows": [[0]]}


def expected_depth(num_rows: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``num_rows`` points."""
    return (
        float(num_rows == 2)
        if num_rows <= 2
        else 2 * (math.log(num_rows - 1) + np.euler_gamma)
        - 2 * (num_rows - 1) / num_rows
    )


@dataclass(frozen=True)
class Forest:
    """Isolation trees stored as arrays with one row per tree and one column per node.

    The children of node ``n`` are ``2n + 1`` and ``2n + 2``. A point goes right if its ``feature`` exceeds the
    ``threshold``. ``rows`` holds the training row count of each node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    rows: np.ndarray

    @classmethod
    def from_lists(cls, trees: dict[str, list]) -> "Forest":
        return cls(**{name: np.array(values) for name, values in trees.items()})

    def to_lists(self) -> dict[str, list]:
        return {name: values.tolist() for name, values in vars(self).items()}

    def leaf_lengths(self) -> np.ndarray:
        """Return, for each node, the path length of a point that terminates there."""
        depths = np.floor(np.log2(np.arange(self.rows.shape[1]) + 1))
        return (
            depths
            + np.array(
                [expected_depth(num_rows) for num_rows in range(self.rows.max() + 1)]
            )[self.rows]
        )

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's mean path length. Traversal is vectorized over points, one tree level at a time."""
        nodes = np.arange(self.rows.shape[1])
        is_leaf = self.feature == LEAF
        left_child = np.where(is_leaf, nodes, 2 * nodes + 1)
        thresholds = np.where(is_leaf, np.inf, self.threshold)
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total = np.zeros(len(points))
        for tree, lengths in enumerate(self.leaf_lengths()):
            node_ids = np.zeros(len(points), np.intp)
            for _ in range(len(nodes).bit_length() - 1):
                node_ids = left_child[tree][node_ids] + (
                    values[row_offsets + self.feature[tree][node_ids]]
                    > thresholds[tree][node_ids]
                )
            total += lengths[node_ids]
        return total / len(self.rows)

    def path_length(self) -> Column:
        """Return a column with the mean path length of ``features``."""

        def compute_path_lengths(vectors: pa.Array) -> pa.Array:
            return pa.array(self.path_lengths(as_matrix(vectors)))

        return arrow_udf(compute_path_lengths, "double")(FEATURES_COL)

    def anomaly(self, path_length: Column) -> Column:
        """Return the anomaly score in [0, 1]; higher is easier to isolate. It is 0.5 if trained on under two rows."""
        expected_length = expected_depth(int(self.rows[0, 0]))
        return (
            F.pow(2.0, -path_length / expected_length) if expected_length else lit(0.5)
        )


def _build_tree(
    points: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    num_nodes = 2 ** (max_depth + 1) - 1
    feature = np.full(num_nodes, LEAF)
    threshold = np.zeros(num_nodes)
    row_counts = np.zeros(num_nodes, np.int64)
    stack = [(0, points)]
    while stack:
        node, node_points = stack.pop()
        row_counts[node] = len(node_points)
        if len(node_points) < 2 or 2 * node + 1 >= num_nodes:
            continue
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if len(splittable_features):
            feature[node] = split_feature = splittable_features[
                rng.integers(len(splittable_features))
            ]
            threshold[node] = min(
                rng.uniform(low[split_feature], high[split_feature]),
                np.nextafter(high[split_feature], -np.inf),
            )
            right_mask = node_points[:, split_feature] > threshold[node]
            stack += [
                (2 * node + 1, node_points[~right_mask]),
                (2 * node + 2, node_points[right_mask]),
            ]
    return {"feature": feature, "threshold": threshold, "rows": row_counts}


def fit_forest(
    points: DataFrame,
    key_col: str,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> Forest:
    """Fit an isolation forest, independently of row order. ``points`` needs a unique ``key_col`` and ``features``."""
    max_depth = math.ceil(math.log2(sample_size))

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["sample"][0].as_py()
        tree = _build_tree(
            build_sample_matrix(candidates, sample_size),
            max_depth,
            np.random.default_rng([seed, tree_id]),
        )
        return pa.Table.from_pylist([{"tree": tree_id, **tree}])

    samples = repartition_and_group(
        draw_sample_candidates(points, key_col, trees, sample_size, seed),
        "sample",
        trees,
    )
    trees_df = samples.applyInArrow(
        fit_tree,
        "tree long, feature array<long>, threshold array<double>, rows array<long>",
    )
    table = trees_df.toArrow().sort_by("tree").drop_columns("tree")
    return Forest.from_lists(table.to_pydict() if len(table) else _EMPTY_TREE_PARAMS)

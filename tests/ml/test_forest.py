"""Tests for the isolation forest and its Shapley values against naive reference implementations."""

from itertools import combinations
from math import comb

import numpy as np
import pytest

from kerbside.ml.forest import LEAF, expected_depth, fit_forest
from kerbside.ml.shapley import Explainer
from kerbside.ml.vectors import FEATURES_COL
from tests.support.compare import as_values
from tests.support.rows import columns

CONSTANT_FEATURE_INDEX = 4


def make_points_df(spark, matrix):
    return columns(spark, id=range(len(matrix)), **{FEATURES_COL: matrix.tolist()})


@pytest.fixture(scope="module")
def cloud():
    """Return points with three continuous features, one low-cardinality feature and one constant feature."""
    rng = np.random.default_rng(0)
    return np.column_stack(
        [rng.normal(size=(3000, 3)), rng.integers(3, size=3000), np.ones(3000)]
    )


@pytest.fixture(scope="module")
def forest(spark, cloud):
    return fit_forest(make_points_df(spark, cloud), "id", trees=20)


def compute_expected_path_length(forest, point, known_features):
    """Return the mean path length. Splits outside ``known_features`` weight both branches by training row count."""

    def traverse(tree, node, depth):
        feature = forest.feature[tree, node]
        row_counts = forest.rows[tree]
        if feature == LEAF:
            return depth + expected_depth(row_counts[node])
        left, right = 2 * node + 1, 2 * node + 2
        if feature in known_features:
            return traverse(
                tree,
                right if point[feature] > forest.threshold[tree, node] else left,
                depth + 1,
            )
        return sum(
            row_counts[child] / row_counts[node] * traverse(tree, child, depth + 1)
            for child in (left, right)
        )

    return np.mean([traverse(tree, 0, 0) for tree in range(len(forest.rows))])


def test_each_tree_uses_its_own_full_size_subsample(forest):
    assert forest.rows.shape == (20, 2**9 - 1)
    assert set(forest.rows[:, 0]) == {256}
    assert set(np.where(forest.feature == LEAF, forest.rows, 0).sum(axis=1)) == {256}
    assert len(set(forest.threshold[:, 0])) == 20


def test_row_order_and_partitioning_do_not_change_the_forest(spark, cloud, forest):
    shuffled_df = (
        make_points_df(spark, cloud).repartition(5).sortWithinPartitions(FEATURES_COL)
    )
    assert fit_forest(shuffled_df, "id", trees=20).to_lists() == forest.to_lists()


def test_path_lengths_match_per_point_traversal(cloud, forest):
    points = np.vstack([cloud[:20], 9 * cloud[:5]])
    assert forest.path_lengths(points) == pytest.approx(
        [compute_expected_path_length(forest, point, range(5)) for point in points]
    )


def test_unseen_outliers_score_higher_than_unseen_inliers(spark, forest):
    rng = np.random.default_rng(1)
    inliers, outliers = (
        np.hstack([points, np.ones((200, 2))])
        for points in (rng.normal(size=(200, 3)), np.full((200, 3), 4))
    )
    outliers[:, :3] *= rng.choice([-1, 1], size=(200, 3))
    inlier_scores, outlier_scores = (
        as_values(
            make_points_df(spark, points).select(
                forest.anomaly(forest.path_length()).alias("anomaly")
            ),
            "anomaly",
        )
        for points in (inliers, outliers)
    )
    assert (
        0
        < np.quantile(inlier_scores, 0.98)
        < min(outlier_scores)
        <= max(outlier_scores)
        < 1
    )


def test_contributions_match_brute_force_shapley_values(cloud, forest):
    explainer = Explainer(forest)
    subsets = [
        frozenset(subset)
        for size in range(6)
        for subset in combinations(range(5), size)
    ]
    for point in (cloud[0], np.array([5.0, 0, 0, 1, 7])):
        subset_values = {
            subset: compute_expected_path_length(forest, point, subset)
            for subset in subsets
        }
        shapley_values = [
            sum(
                (subset_values[s | {feature}] - subset_values[s])
                / (5 * comb(4, len(s)))
                for s in subsets
                if feature not in s
            )
            for feature in range(5)
        ]
        assert explainer.base_value == pytest.approx(subset_values[frozenset()])
        assert explainer.explain(point) == pytest.approx(shapley_values, abs=1e-10)
        assert explainer.explain(point)[CONSTANT_FEATURE_INDEX] == 0


def test_batch_explanations_match_single_point_and_sum_to_path_lengths(cloud, forest):
    explainer = Explainer(forest)
    batch_contributions = explainer.explain(cloud[:300])
    assert batch_contributions[7] == pytest.approx(explainer.explain(cloud[7]))
    assert explainer.base_value + batch_contributions.sum(axis=1) == pytest.approx(
        forest.path_lengths(cloud[:300])
    )


@pytest.mark.parametrize("rows", [1, 50])
def test_identical_points_are_not_anomalous(spark, rows):
    points_df = make_points_df(spark, np.ones((rows, 2)))
    forest = fit_forest(points_df, "id", trees=3)
    assert set(
        as_values(
            points_df.select(forest.anomaly(forest.path_length()).alias("anomaly")),
            "anomaly",
        )
    ) == {0.5}

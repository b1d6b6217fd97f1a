"""Tests for k-means and silhouette scores against synthetic clusters and brute-force pairwise distances."""

import numpy as np
import pytest

from kerbside.ml import kmeans
from kerbside.ml.vectors import FEATURES_COL
from tests.support.rows import columns

TRUE_CENTROIDS = np.array([[0.0, 0.0], [12.0, 0.0], [24.0, 9.0]])


def make_points_df(spark, matrix):
    return columns(spark, id=range(len(matrix)), **{FEATURES_COL: matrix.tolist()})


def nearest(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def test_recovers_synthetic_clusters_and_assigns_unseen_points(spark):
    rng = np.random.default_rng(0)
    labels = rng.choice(3, size=21_000, p=[0.8, 0.15, 0.05])
    points = TRUE_CENTROIDS[labels] + rng.normal(size=(21_000, 2))
    clustering = kmeans.fit_kmeans(
        make_points_df(spark, points[:20_000]), "id", [3], starts=3
    )[3].ordered_by(0)
    assert list(clustering.sizes) == list(np.bincount(labels[:20_000]))
    assert list(nearest(points[20_000:], clustering.centres)) == list(labels[20_000:])


def test_centroids_converge_to_means_of_full_dataset(spark):
    points = np.random.default_rng(1).normal(size=(25_000, 3))
    clustering = kmeans.fit_kmeans(make_points_df(spark, points), "id", [4], starts=2)[
        4
    ]
    labels = nearest(points, clustering.centres)
    means = np.array([points[labels == cluster].mean(axis=0) for cluster in range(4)])
    assert clustering.inertia == pytest.approx(
        ((points - clustering.centres[labels]) ** 2).sum()
    )
    assert clustering.inertia == pytest.approx(
        ((points - means[labels]) ** 2).sum(), rel=2 * kmeans.TOLERANCE
    )
    assert (nearest(points, means) == labels).mean() > 0.99


def test_selects_lowest_inertia_of_ten_starts_converged_on_full_dataset(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(16, 8))[rng.integers(16, size=21_000)] * 1.5 + rng.normal(
        size=(21_000, 8)
    )
    points_df = make_points_df(spark, points)
    candidates = kmeans.run_until_convergence(
        points_df, kmeans.init_centres(points_df, "id", [5], starts=10, seed=42)
    )
    for candidate in candidates:
        labels = nearest(points, candidate.centres)
        means = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(5)]
        )
        assert candidate.inertia == pytest.approx(
            ((points - means[labels]) ** 2).sum(), rel=2 * kmeans.TOLERANCE
        )
    inertias = sorted(candidate.inertia for candidate in candidates)
    assert len(inertias) == 10 and inertias[-1] > 1.001 * inertias[0]
    assert kmeans.fit_kmeans(points_df.repartition(3), "id", [5])[
        5
    ].inertia == pytest.approx(inertias[0])


def test_unique_points_among_duplicates_get_their_own_clusters(spark):
    points = np.zeros((165_000, 1))
    points[:3, 0] = 1, 2, 3
    clusterings = kmeans.fit_kmeans(
        make_points_df(spark, points), "id", [4, 5], starts=1
    )
    assert [list(clusterings[k].ordered_by(0).means.ravel()) for k in (4, 5)] == [
        [0, 1, 2, 3]
    ] * 2


def test_silhouette_scores_match_pairwise_computation(spark):
    points = np.vstack([np.random.default_rng(2).normal(size=(150, 3)), [[50, 0, 0]]])
    distances = ((points[:, None] - points) ** 2).sum(axis=2)

    def compute_mean_silhouette(labels):
        def compute_point_silhouette(index, label):
            if (labels == label).sum() == 1:
                return 0
            within = distances[index, labels == label].sum() / (
                (labels == label).sum() - 1
            )
            between = min(
                distances[index, labels == other].mean()
                for other in set(labels) - {label}
            )
            return (between - within) / max(between, within)

        return np.mean(
            [
                compute_point_silhouette(index, label)
                for index, label in enumerate(labels)
            ]
        )

    points_df = make_points_df(spark, points)
    clusterings = list(kmeans.fit_kmeans(points_df, "id", [2, 3, 6], starts=2).values())
    expected = [
        compute_mean_silhouette(nearest(points, clustering.centres))
        for clustering in clusterings
    ]
    assert kmeans.compute_silhouette_scores(points_df, clusterings) == pytest.approx(
        expected
    )


def test_single_outlier_in_large_dataset_gets_its_own_cluster(spark):
    points = np.random.default_rng(3).normal(size=(250_000, 2))
    points[7] = 5000, 0
    clustering = kmeans.fit_kmeans(make_points_df(spark, points), "id", [2], starts=2)[
        2
    ].ordered_by(0)
    assert list(clustering.sizes) == [len(points) - 1, 1]

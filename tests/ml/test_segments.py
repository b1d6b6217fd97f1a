"""Tests for the segmentation jobs against NumPy computations on the scaled features."""

import numpy as np
import pytest

from kerbside.ml.segments import SEGMENT_NAMES, USER_FEATURES, score_cluster_counts
from kerbside.plans.outliers.jobs import train_ride_outlier_model
from kerbside.plans.riders import jobs
from kerbside.sources.tables import Tables
from tests.support.compare import (
    as_mapping,
    as_tuples,
    as_values,
    assert_same_rows,
    get_single_row,
)


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    """Return one row per user, with ``raw_value`` and ``scaled_value`` columns for each feature."""
    return (
        jobs.scaled_user_features(spark, sample_dir)
        .toPandas()
        .pivot(index="user_id", columns="feature")
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def trained(spark, sample_dir, model_dir):
    return (
        jobs.train_user_segments(spark, sample_dir, model_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )


def compute_squared_distances(points, centroids):
    return ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)


def test_score_weights_silhouette_and_inertia_drop_equally():
    assert score_cluster_counts([100, 60, 50], [0.5, 0.3, 0.1]) == pytest.approx(
        [0.5, 0.75, 0.125]
    )


def test_each_user_is_assigned_to_nearest_centroid(features, trained):
    distances = compute_squared_distances(
        features.scaled_value, features.scaled_value.groupby(trained.cluster).mean()
    )
    assert set(trained.cluster) == set(range(trained.k.iloc[0]))
    assert list(trained.cluster) == list(distances.argmin(axis=1))
    assert trained.distance.to_numpy() ** 2 == pytest.approx(distances.min(axis=1))


def test_training_selects_best_k_and_saves_model_tables(
    spark, sample_dir, trained, model_dir
):
    scores = jobs.select_cluster_count(spark, sample_dir)
    assert as_values(scores, "k") == list(range(2, 10))
    best = get_single_row(scores.where("is_best"))
    assert (best["k"], best["score"]) == (
        trained.k.iloc[0],
        max(as_values(scores, "score")),
    )
    assert best["inertia"] == pytest.approx((trained.distance**2).sum())
    assert_same_rows(spark.read.parquet(f"{model_dir}/scores"), scores)
    sizes = (
        spark.read.parquet(f"{model_dir}/centres")
        .select("cluster", "user_count")
        .distinct()
    )
    assert (
        as_mapping(sizes, "cluster", "user_count")
        == trained.cluster.value_counts().to_dict()
    )


def test_unscaled_centroids_reproduce_clusters(spark, sample_dir, features):
    result_pdf = jobs.cluster_centroids(spark, sample_dir).toPandas()
    assert len(result_pdf) == 4 * len(USER_FEATURES)
    centroids = result_pdf.pivot(index="cluster", columns="feature", values="centre")
    sizes = result_pdf.groupby("cluster").user_count
    raw = features.raw_value
    assert centroids.total_rides.is_monotonic_increasing
    assert np.average(centroids, axis=0, weights=sizes.max()) == pytest.approx(
        raw.mean().to_numpy()
    )
    assignments = compute_squared_distances(
        features.scaled_value, (centroids - raw.mean()) / raw.std(ddof=0)
    ).argmin(axis=1)
    assert list(np.bincount(assignments)) == list(sizes.min())


def test_report_covers_all_users_and_matches_outlier_model(spark, odd_dir, tmp_path):
    report = jobs.segment_and_outlier_report(spark, odd_dir, str(tmp_path))
    events = Tables(spark, odd_dir).events()
    users = Tables(spark, odd_dir).read("users_static")
    assert as_values(report, "user_id") == sorted(
        {*as_values(events, "user_id"), *as_values(users, "user_id")}
    )
    assert set(as_tuples(report, "cluster", "segment")) == set(enumerate(SEGMENT_NAMES))

    outliers_df = events.join(
        train_ride_outlier_model(spark, odd_dir).where("is_outlier"),
        "event_id",
        "left_semi",
    )
    outlier_counts = as_tuples(
        report.where("outlier_ride_count > 0"), "user_id", "outlier_ride_count"
    )
    assert outlier_counts == as_tuples(outliers_df.groupBy("user_id").count())

    output_tables = ("scored_events", "outlier_share", "segments")
    scored_df, outlier_share_df, segments_df = (
        spark.read.parquet(str(tmp_path / table)) for table in output_tables
    )
    assert set(
        as_values(
            scored_df.where("outlier_score IS NOT NULL OR is_outlier"), "event_type"
        )
    ) == {"RIDE_COMPLETED"}
    assert as_tuples(outlier_share_df, "events", "outliers") == [
        (events.count(), outliers_df.count())
    ]
    assert as_tuples(segments_df, "segment", "user_count") == as_tuples(
        report.groupBy("segment").count()
    )


def test_report_uses_saved_model_and_custom_segment_names(
    spark, sample_dir, trained, model_dir
):
    report = jobs.segment_and_outlier_report(
        spark, sample_dir, model_dir=model_dir, segment_names=["Rare"]
    )
    assert (
        as_mapping(report, "user_id", "cluster").items()
        >= trained.cluster.to_dict().items()
    )
    assert {(0, "Rare"), (1, "Segment 1")} <= set(
        as_tuples(report, "cluster", "segment")
    )

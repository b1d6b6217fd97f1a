"""Jobs for rider demographics, feature engineering and segmentation."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.ml import segments
from kerbside.ml.anomalies import EVENT_SUMMARY_COLUMNS, OutlierModel
from kerbside.ml.segments import FeatureSpace, SegmentModel
from kerbside.operators import distributions, outliers, people, riders
from kerbside.operators.frames import union_batches
from kerbside.operators.prepare import ALL_TIME, Period
from kerbside.scratch import materialize, resolve_output_dir
from kerbside.session import run_concurrently
from kerbside.sources.files import export_json, snapshot_parquet, write_report
from kerbside.sources.tables import Tables

log = logging.getLogger(__name__)

SegmentMethod = Literal["clusters", "rules"]
OutlierMethod = Literal["forest", "fences"]

_COUNTER_COLUMNS = {"users": people.USER_COUNTERS, "drivers": people.DRIVER_COUNTERS}


def _load_populations(tables: Tables) -> dict[str, DataFrame]:
    return {
        name: people.build_entity_profiles(
            tables.read(f"{name}_static"), tables.read(f"{name}_dynamic"), join_key
        )
        for name, join_key in (("users", "user_id"), ("drivers", "driver_id"))
    }


def _build_user_profiles(tables: Tables, join_type: str) -> DataFrame:
    """Join ride features with demographics for all users (``full``) or registered users with rides (``inner``)."""
    features_df = riders.user_features(tables.events(), tables.venues())
    return materialize(
        riders.merge_profiles(features_df, tables.read("users_static"), join_type)
    )


def population_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Export a single JSON record summarising users, drivers, their lifetime averages and event volume."""
    tables = Tables(spark, data_dir, period)
    summary_df = people.summarize_population(
        users=tables.read("users_static"),
        user_counters=tables.read("users_dynamic"),
        drivers=tables.read("drivers_static"),
        driver_counters=tables.read("drivers_dynamic"),
        events=tables.events(),
        special_events=[tables.read("venue_events"), tables.read("disruptions")],
    )
    return export_json(
        summary_df, f"{resolve_output_dir(spark, output_dir, 'population')}/summary"
    )


def demographics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report age statistics and gender distribution for users and drivers."""
    return people.summarize_demographics(**_load_populations(Tables(spark, data_dir)))


def age_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Estimate the age density curves of users and drivers for a comparison plot."""
    demographics_df = people.union_population_demographics(
        **_load_populations(Tables(spark, data_dir))
    )
    return distributions.density(demographics_df, ["population"], "age", points)


def age_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age quartiles, whiskers and outliers by gender for users and drivers."""
    demographics_df = people.union_population_demographics(
        **_load_populations(Tables(spark, data_dir))
    )
    return distributions.compute_box_plot_stats(
        demographics_df, ["population", "gender"], "age"
    )


def age_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate age with each lifetime counter, for users and for drivers."""
    correlation_dfs = [
        people.compute_age_correlations(profiles_df, _COUNTER_COLUMNS[name]).select(
            lit(name).alias("population"), "*"
        )
        for name, profiles_df in _load_populations(Tables(spark, data_dir)).items()
    ]
    return union_batches(*correlation_dfs)


def user_features(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute 15 features per rider, covering distance, location, time and venue visits."""
    tables = Tables(spark, data_dir, period)
    return riders.user_features(tables.events(), tables.venues())


def user_profile_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Overwrite the profile snapshot with one row per rider or registered user, filling numeric nulls with -1."""
    profiles_df = _build_user_profiles(Tables(spark, data_dir, period), "full")
    log.info(
        "%d profiles, %d of them without a known age",
        *riders.compute_profile_coverage(profiles_df).first(),
    )
    return snapshot_parquet(
        riders.fill_missing(profiles_df),
        f"{resolve_output_dir(spark, output_dir, 'profiles')}/profiles",
    )


def _build_rule_segments(tables: Tables) -> DataFrame:
    return riders.assign_rule_segments(
        riders.with_user_ride_frequency(tables.read("users_static"), tables.events())
    )


def user_rule_segments(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute ride frequency and distance for each registered user and assign a rule-based segment."""
    segments_df = _build_rule_segments(Tables(spark, data_dir, period))
    return segments_df.select(
        "user_id", "total_rides", "avg_distance", "avg_duration", "frequency", "segment"
    )


def segment_deviation(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report each rule-based segment's size and its deviation from the user average in distance, duration and fare."""
    return riders.compute_segment_deviation(
        _build_rule_segments(Tables(spark, data_dir, period))
    )


def scaled_user_features(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the 18 encoded, imputed and standardised features used to cluster riders."""
    profiles_df = _build_user_profiles(Tables(spark, data_dir, period), "inner")
    return segments.unpivot_features(FeatureSpace.fit(profiles_df).points(profiles_df))


def select_cluster_count(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compare inertia and silhouette scores for 2 to 9 rider clusters and flag the best k."""
    return segments.select_model(
        _build_user_profiles(Tables(spark, data_dir, period), "inner")
    ).scores


def cluster_centroids(
    spark: SparkSession, data_dir: str, k: int = 4, period: Period = ALL_TIME
) -> DataFrame:
    """Cluster riders and return each cluster's size and centroid in original units."""
    profiles_df = _build_user_profiles(Tables(spark, data_dir, period), "inner")
    return segments.compute_cluster_centroids(
        SegmentModel.fit(profiles_df, k).assign(profiles_df)
    )


def train_user_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Select the best k, save the model with its scores and centroids, and return each rider's cluster assignment."""
    output_path = resolve_output_dir(spark, output_dir, "user-segments")
    profiles_df = _build_user_profiles(Tables(spark, data_dir, period), "inner")
    k, model, scores_df = segments.select_model(profiles_df)
    assignments_df = materialize(model.assign(profiles_df))
    run_concurrently(
        spark,
        lambda: model.save(spark, output_path),
        lambda: snapshot_parquet(scores_df, f"{output_path}/scores"),
        lambda: snapshot_parquet(
            segments.compute_cluster_centroids(assignments_df), f"{output_path}/centres"
        ),
    )
    return assignments_df.select("user_id", lit(k).alias("k"), "cluster", "distance")


def _flag_outlier_events(
    tables: Tables, method: OutlierMethod, model_dir: str | None
) -> DataFrame:
    events_df = tables.events()
    if method == "fences":
        return outliers.flag_iqr_outliers(events_df).select(
            *EVENT_SUMMARY_COLUMNS, *outliers.RIDE_OUTLIER_FLAGS.values(), "is_outlier"
        )
    model = OutlierModel.find(tables.spark, model_dir) or OutlierModel.fit(events_df)[0]
    return model.score_events(events_df)


def _segment_users(
    tables: Tables,
    method: SegmentMethod,
    model_dir: str | None,
    segment_names: Sequence[str],
) -> DataFrame:
    if method == "rules":
        activity_df = riders.with_user_ride_frequency(
            tables.read("users_static"), tables.events(), how="full"
        )
        return riders.assign_rule_segments(activity_df).select("user_id", "segment")
    profiles_df = _build_user_profiles(tables, "full")
    model = SegmentModel.find(tables.spark, model_dir) or SegmentModel.fit(profiles_df)
    return segments.assign_segment_names(
        model.assign(profiles_df).select("user_id", "cluster"), segment_names
    )


def segment_and_outlier_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    segment_names: Sequence[str] = segments.SEGMENT_NAMES,
    segment_by: SegmentMethod = "clusters",
    flag_by: OutlierMethod = "forest",
    period: Period = ALL_TIME,
) -> DataFrame:
    """Overwrite the segmentation dashboard tables and return each user's segment and outlier rate.

    Models saved in ``model_dir`` by the training jobs are reused without retraining; a missing model is fitted.
    Segmenting by ``rules`` and flagging by interquartile ``fences`` do not require a model.
    """
    tables = Tables(spark, data_dir, period)
    events_df = tables.events()
    report_dir = resolve_output_dir(spark, output_dir, "segment-report")
    scored_df, segments_df = run_concurrently(
        spark,
        lambda: snapshot_parquet(
            _flag_outlier_events(tables, flag_by, model_dir),
            f"{report_dir}/scored_events",
        ),
        lambda: materialize(
            _segment_users(tables, segment_by, model_dir, segment_names)
        ),
    )
    report = write_report(
        spark,
        report_dir,
        users=lambda: outliers.user_outlier_rates(scored_df, segments_df).join(
            segments_df, "user_id"
        ),
        segments=lambda: riders.compute_segment_deviation(
            segments_df.join(riders.compute_user_measures(events_df), "user_id", "left")
        ),
        outlier_share=lambda: outliers.compute_outlier_rate(scored_df),
    )
    return report["users"]

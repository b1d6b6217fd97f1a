"""Jobs that detect and explain outlier rides."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbside.ml import anomalies
from kerbside.ml.anomalies import OutlierModel
from kerbside.operators import outliers
from kerbside.operators.outliers import RIDE_OUTLIER_FLAGS
from kerbside.operators.prepare import ALL_TIME, Period
from kerbside.scratch import resolve_output_dir
from kerbside.sources.tables import Tables

log = logging.getLogger(__name__)


def ride_iqr_outliers(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Flag events whose distance, duration or fare is outside the interquartile range (IQR) fences."""
    flagged = outliers.flag_iqr_outliers(Tables(spark, data_dir, period).events())
    return flagged.select("event_id", *RIDE_OUTLIER_FLAGS.values(), "is_outlier")


def outlier_share(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute exact IQR fences for distance, duration and fare, and the percentage of events outside each."""
    events = Tables(spark, data_dir, period).events()
    summary = outliers.summarize_iqr_outliers(
        events, outliers.compute_exact_fences(events, list(RIDE_OUTLIER_FLAGS))
    )
    return summary.select(
        "metric", "lower_bound", "upper_bound", "outliers", "outlier_pct", "overall_pct"
    )


def approx_outlier_bounds(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Approximate the quartiles and IQR fences for distance, duration and fare in one pass, and count the outliers."""
    events = Tables(spark, data_dir, period).events()
    summary = outliers.summarize_iqr_outliers(
        events, outliers.compute_approx_fences(events, list(RIDE_OUTLIER_FLAGS))
    )
    return summary.select(
        "metric", "value_count", "q1", "q3", "lower_bound", "upper_bound", "outliers"
    )


def ride_zscore_outliers(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 3.0,
    period: Period = ALL_TIME,
) -> DataFrame:
    """List the distances, durations and fares more than ``threshold`` standard deviations from their mean."""
    zscore_outliers = outliers.detect_zscore_outliers(
        Tables(spark, data_dir, period).events(), list(RIDE_OUTLIER_FLAGS), threshold
    )
    return zscore_outliers.select("event_id", "metric", "metric_value", "zscore")


def user_outlier_rates(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute the count and percentage of each user's events that are outside the IQR fences."""
    tables = Tables(spark, data_dir, period)
    return outliers.user_outlier_rates(
        outliers.flag_iqr_outliers(tables.events()), tables.read("users_static")
    )


def ride_features(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Build the outlier model's fourteen numeric features for completed rides."""
    return anomalies.build_ride_features(Tables(spark, data_dir, period).events())


def train_ride_outlier_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contamination: float = anomalies.CONTAMINATION,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Fit an isolation forest on completed rides, save it, and return the rides' scores and outlier flags."""
    model, scored = OutlierModel.fit(
        Tables(spark, data_dir, period).events(), contamination
    )
    model.save(spark, resolve_output_dir(spark, output_dir, "outlier-model"))
    log.info(
        "Of %d completed rides, %d are flagged (%.2f%%)",
        *outliers.compute_outlier_rate(scored).first()
    )
    return scored.select(
        "event_id", "ride_id", "anomaly", "outlier_score", "is_outlier"
    )


def _score_completed_rides(
    events: DataFrame, model_dir: str | None
) -> tuple[OutlierModel, DataFrame]:
    model = OutlierModel.find(events.sparkSession, model_dir)
    return (
        (model, model.score_completions(events)) if model else OutlierModel.fit(events)
    )


def top_outlier_rides(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    count: int = 10,
    period: Period = ALL_TIME,
) -> DataFrame:
    """List the most anomalous completed rides for review, using the model in ``model_dir`` or fitting a new one."""
    _, scored = _score_completed_rides(
        Tables(spark, data_dir, period).events(), model_dir
    )
    return anomalies.get_top_outliers(scored, count)


def explain_outlier_rides(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    ride_id: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Compute each feature's contribution to the isolation path length for all flagged rides, or only ``ride_id``."""
    model, scored = _score_completed_rides(
        Tables(spark, data_dir, period).events(), model_dir
    )
    return model.explain(
        scored if ride_id is None else scored.filter(scored.ride_id == ride_id)
    )


def outlier_causes(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Summarize which features cause rides to be flagged, and how often the cause is only a missing value."""
    return anomalies.summarize_outlier_causes(
        explain_outlier_rides(spark, data_dir, model_dir, period=period)
    )

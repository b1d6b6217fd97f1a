"""Jobs that compute service health metrics."""

from pyspark.sql import DataFrame, SparkSession

from kerbside import steps
from kerbside.operators import lifecycle, operations
from kerbside.operators.prepare import ALL_TIME, Period, with_calendar_columns
from kerbside.plans.dashboards import write_operations_report
from kerbside.scratch import resolve_output_dir
from kerbside.sources.files import snapshot_parquet
from kerbside.sources.tables import Tables


def operations_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Overwrite all operations dashboard tables and return the KPIs."""
    events = Tables(spark, data_dir, period).events()
    return write_operations_report(
        events, resolve_output_dir(spark, output_dir, "operations-report")
    )


def ride_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Overwrite the ride fact table: one row per ride with its user, driver, lifecycle timestamps, fare and ratings."""
    facts = lifecycle.ride_facts(Tables(spark, data_dir, period).events())
    return snapshot_parquet(
        facts, f"{resolve_output_dir(spark, output_dir, 'ride-facts')}/ride_facts"
    )


def ride_status_counts(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Count pending, active, completed and cancelled rides, with the acceptance and cancellation rates."""
    return lifecycle.ride_status_counts(
        lifecycle.compute_ride_milestones(Tables(spark, data_dir, period).events())
    )


def open_rides(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """List the rides that were requested or started and have not ended."""
    return lifecycle.open_rides(Tables(spark, data_dir, period).events())


def terminal_rides(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """List the rides in a terminal state: completed, or cancelled by the user or driver."""
    return lifecycle.get_terminal_ride_ids(Tables(spark, data_dir, period).events())


def cancelled_requests(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """List the requested rides cancelled by the user or driver, which count towards the cancellation rate."""
    return lifecycle.get_requested_ride_ids_with_events(
        Tables(spark, data_dir, period).events(), steps.CANCELED
    )


def ride_step_pairs(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """List each ride's response, trip and payment durations, one row per event pair."""
    return lifecycle.pair_leg_events(Tables(spark, data_dir, period).events())


def service_speed(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute the mean driver assignment, trip and payment durations."""
    return lifecycle.service_speed(
        lifecycle.compute_ride_progress(Tables(spark, data_dir, period).events())
    )


def satisfaction_score(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute a weighted score from ratings, punctuality and cancellations, and return it with its components."""
    return operations.compute_satisfaction_score(
        Tables(spark, data_dir, period).events()
    )


def ride_metrics(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate the event log into eleven metrics covering volumes, rates, ratings, duration, distance and wait time."""
    return operations.compute_ride_metrics(Tables(spark, data_dir, period).events())


def rolling_efficiency(
    spark: SparkSession, data_dir: str, minutes: int = 15, period: Period = ALL_TIME
) -> DataFrame:
    """Compare actual with estimated trip duration, per minute and over a rolling window."""
    return operations.rolling_efficiency(
        Tables(spark, data_dir, period).events(), minutes
    )


def ordered_event_log(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Add global and per-ride sequence numbers in timestamp order, plus calendar columns, to all events."""
    events = (
        Tables(spark, data_dir, period)
        .events()
        .select("event_id", "ride_id", "timestamp")
    )
    return with_calendar_columns(lifecycle.with_event_positions(events))


def hourly_requests(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Build an hourly time series of ride requests, including hours with no requests."""
    return operations.hourly_requests(Tables(spark, data_dir, period).events())


def request_peaks(
    spark: SparkSession, data_dir: str, top: int = 3, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate requests by hour of day and by day of week, and rank the busiest hours and days."""
    return operations.request_peaks(Tables(spark, data_dir, period).events(), top)

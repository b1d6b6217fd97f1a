"""Geospatial and venue analytics jobs."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import geography, venues
from kerbside.operators.prepare import ALL_TIME, Period
from kerbside.sources.tables import Tables

log = logging.getLogger(__name__)


def venue_direction(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Label each ride event with its direction (to or from a venue) and the venue event type."""
    tables = Tables(spark, data_dir, period)
    labelled_df = venues.venue_direction(
        tables.events(), venues.deduplicate_venues(tables.venues())
    )
    return labelled_df.select("event_id", "event_direction", "venue_type")


def venue_timeline(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 22, 18, 30, tzinfo=UTC),
) -> DataFrame:
    """Rank venue events by arrival start time and flag those active, starting soon or ending soon at ``as_of``."""
    schedule_df = venues.build_venue_schedule(Tables(spark, data_dir).venues(), as_of)
    log.info(
        "%d venue events are active at %s",
        venues.count_active_venue_events(schedule_df).first()[0],
        as_of,
    )
    return venues.venue_timeline(
        schedule_df.withColumnRenamed("event_name", "name")
    ).select(
        "timeline_rank",
        "name",
        "venue_zone",
        *venues.TIME_COLUMNS,
        "arrival_rides",
        "departure_rides",
        "conversion_ratio",
        "is_active",
        "starts_soon",
        "ends_soon",
    )


def venue_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate venue event count, attendance and duration by type and by zone."""
    return venues.summarize_venue_events(Tables(spark, data_dir).venues())


def venue_observed_rides(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compare each venue event's planned rides with the requests observed in its arrival and departure windows."""
    tables = Tables(spark, data_dir, period)
    return venues.count_observed_rides(
        tables.events(), tables.venues()
    ).withColumnRenamed("event_name", "name")


def trip_geometry(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute the straight-line trip distance, vehicle-to-pickup distance and bearing for each event."""
    geometry_df = geography.with_trip_geometry(Tables(spark, data_dir, period).events())
    return geometry_df.select("event_id", "trip_km", "approach_km", "bearing")


def zone_flows(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Count the requested rides between each pair of city zones."""
    tables = Tables(spark, data_dir, period)
    return geography.compute_zone_flows(tables.events(), tables.read("city_zones"))

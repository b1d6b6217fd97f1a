"""Build the operations and carbon dashboard tables, and refresh both from the first available sources."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from kerbside.operators import carbon, drivers, lifecycle, operations
from kerbside.operators.frames import cross_join_summaries
from kerbside.operators.prepare import ALL_AREAS, ALL_RIDES, RideFilter, filter_rides
from kerbside.schemas import DRIVER_STATIC
from kerbside.scratch import materialize
from kerbside.session import run_concurrently
from kerbside.sources.files import scan_files, scan_ride_files, write_report

log = logging.getLogger(__name__)

_CARBON_INPUT_COLUMNS = (
    "timestamp",
    "pickup_latitude",
    "pickup_longitude",
    "traffic_level",
    "estimated_delay_minutes",
    "powertrain",
    "total_emissions",
)
# These columns are unused by the dashboards and account for most of the row size.
_FREE_TEXT_COLUMNS = (
    "pickup_address",
    "dropoff_address",
    "user_comment",
    "driver_comment",
    "cancellation_reason",
)


def write_operations_report(events: DataFrame, report_dir: str) -> DataFrame:
    """Overwrite all operations dashboard tables in ``report_dir`` and return the KPIs."""
    spark = events.sparkSession
    rides = materialize(lifecycle.compute_ride_progress(events))
    chart_tables = write_report(
        spark,
        report_dir,
        ride_status_counts=lambda: lifecycle.ride_status_counts(rides),
        hourly_requests=lambda: operations.hourly_requests(events),
        request_profile=lambda: operations.request_peaks(events),
        driver_tiers=lambda: drivers.summarize_tiers(
            drivers.build_driver_scorecard(events, rides)
        ),
        service_speed=lambda: lifecycle.service_speed(rides),
        rolling_efficiency=lambda: operations.rolling_efficiency(events),
    )
    kpis = operations.compute_operations_kpis(
        events, chart_tables["ride_status_counts"]
    )
    summary_tables = write_report(
        spark,
        report_dir,
        indicators=lambda: cross_join_summaries(
            kpis, operations.summarize_hourly_requests(chart_tables["hourly_requests"])
        ),
        peak_hours=lambda: operations.peak_hours(chart_tables["request_profile"]),
        busiest_days=lambda: operations.busiest_days(chart_tables["request_profile"]),
    )
    return summary_tables["indicators"]


def write_carbon_report(
    emissions: DataFrame, report_dir: str, ride_filter: RideFilter = ALL_RIDES
) -> DataFrame:
    """Overwrite all carbon dashboard tables in ``report_dir`` and return the totals per area."""
    unfiltered = materialize(emissions.select(*_CARBON_INPUT_COLUMNS))
    filtered = filter_rides(unfiltered, ride_filter)
    report = write_report(
        emissions.sparkSession,
        report_dir,
        area_totals=lambda: carbon.area_totals(filtered),
        filter_choices=lambda: carbon.filter_choices(unfiltered),
        by_traffic_and_delay=lambda: carbon.emissions_by_traffic_delay(filtered),
        by_hour_of_day=lambda: carbon.emissions_by_hour_of_day(filtered),
        by_weekday=lambda: carbon.emissions_by_weekday(filtered),
        hotspots=lambda: carbon.emission_hotspots(filtered),
    )
    return report["area_totals"]


def _unpivot_indicators(report_name: str, area_kpis: DataFrame) -> DataFrame:
    value_cols = [
        col(name).cast("double").alias(name)
        for name in area_kpis.columns
        if name != "area"
    ]
    return area_kpis.unpivot("area", value_cols, "indicator", "value").select(
        lit(report_name).alias("report"), "*"
    )


def refresh_dashboards(
    spark: SparkSession,
    output_dir: str,
    ride_sources: Sequence[str],
    driver_sources: Sequence[str] = (),
) -> DataFrame:
    """Rebuild both dashboards from the first ride and driver sources that contain files, and return their KPIs.

    Sources are files, directories or glob patterns of Parquet, Avro or JSON arrays, listed in priority order. Rides may
    have a flat or nested schema. The reports overwrite ``operations`` and ``carbon`` in ``output_dir``. If no ride files
    are found, this raises ``FileNotFoundError`` and leaves existing reports unchanged. If no driver files are found, it
    logs a warning and falls back to the default emission factor.
    """
    ride_scan = scan_ride_files(spark, ride_sources)
    if ride_scan.source is None:
        raise FileNotFoundError(
            f"None of the ride sources has files: {', '.join(ride_sources)}"
        )
    log.info("Reading rides from %s", ride_scan.source)
    driver_scan = scan_files(
        spark,
        driver_sources,
        StructType([DRIVER_STATIC["driver_id"], DRIVER_STATIC["vehicle"]]),
    )
    if driver_scan.source is None:
        log.warning(
            "There are no drivers, so every ride counts %d g per km",
            carbon.DEFAULT_GRAMS_PER_KM,
        )
    else:
        log.info("Reading drivers from %s", driver_scan.source)
    events = materialize(ride_scan.rows.drop("source_format", *_FREE_TEXT_COLUMNS))
    kpis, area_totals = run_concurrently(
        spark,
        lambda: write_operations_report(events, f"{output_dir}/operations"),
        lambda: write_carbon_report(
            carbon.compute_ride_emissions(events, driver_scan.rows),
            f"{output_dir}/carbon",
        ),
    )
    citywide_kpis = kpis.withColumn("area", lit(ALL_AREAS))
    return _unpivot_indicators("operations", citywide_kpis).union(
        _unpivot_indicators("carbon", area_totals)
    )

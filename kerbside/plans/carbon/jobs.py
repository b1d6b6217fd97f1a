"""Emissions jobs. The driver table is optional for all of them except the driver emission factor export."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import carbon
from kerbside.operators.prepare import (
    ALL_RIDES,
    ALL_TIME,
    SUBURBS,
    Period,
    RideFilter,
    filter_rides,
)
from kerbside.plans.dashboards import write_carbon_report
from kerbside.scratch import resolve_output_dir
from kerbside.sources.files import export_csv, export_json
from kerbside.sources.tables import Tables

_EXPORT_COLUMNS = (
    "ride_id",
    "timestamp",
    "total_emissions",
    "vehicle_emissions_type",
    "traffic_level",
)

# Applied to the export when the caller does not pass a filter.
DEFAULT_EXPORT_FILTER = RideFilter(
    first_day=date(2025, 3, 8),
    last_day=date(2025, 4, 10),
    powertrain="Gas",
    traffic_level="MEDIUM",
    area=SUBURBS,
)


def _load_ride_emissions(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    tables = Tables(spark, data_dir, period)
    return carbon.compute_ride_emissions(
        tables.events(), tables.read_if_present("drivers_static")
    )


def carbon_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rides: RideFilter = ALL_RIDES,
) -> DataFrame:
    """Overwrite all carbon dashboard tables and return the totals per area.

    The tables are restricted by the ``rides`` filter, except the filter choices, which cover all rides in its date range.
    """
    output_path = resolve_output_dir(spark, output_dir, "carbon-report")
    return write_carbon_report(
        _load_ride_emissions(spark, data_dir, rides), output_path, rides
    )


def ride_emissions(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute grams of CO2 per completed ride from its distance and vehicle powertrain."""
    columns = (
        "event_id",
        "ride_id",
        "driver_id",
        "distance_km",
        "powertrain",
        "grams_per_km",
        "total_emissions",
    )
    return _load_ride_emissions(spark, data_dir, period).select(*columns)


def class_emissions(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Estimate kilograms of CO2 for each event from the vehicle's class and registered powertrain."""
    tables = Tables(spark, data_dir, period)
    estimates = carbon.class_emissions(
        tables.events(), tables.read_if_present("drivers_static")
    )
    return estimates.select("event_id", "vehicle_type", "powertrain", "emissions_kg")


def emissions_by_traffic_delay(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute mean ride emissions by delay bucket and traffic level."""
    return carbon.emissions_by_traffic_delay(
        _load_ride_emissions(spark, data_dir, period)
    )


def emissions_by_hour_of_day(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute mean ride emissions by hour of day."""
    return carbon.emissions_by_hour_of_day(
        _load_ride_emissions(spark, data_dir, period)
    )


def hourly_emissions_per_ride(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Build an hourly time series of emissions per ride, including hours with no rides."""
    return carbon.compute_hourly_emissions_per_ride(
        _load_ride_emissions(spark, data_dir, period)
    )


def emissions_by_weekday(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute total and mean daily emissions by day of week."""
    return carbon.emissions_by_weekday(_load_ride_emissions(spark, data_dir, period))


def emission_hotspots(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: int = 200,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Sum emissions by pickup grid cell for a heat map."""
    return carbon.emission_hotspots(
        _load_ride_emissions(spark, data_dir, period), cells_per_degree
    )


def emission_sessions(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Sessionize citywide ride completions and flag sessions with an emissions spike."""
    return carbon.sessionize_emissions(_load_ride_emissions(spark, data_dir, period))


def emission_vehicle_totals(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Roll up emissions by vehicle class and powertrain, with subtotals, for a treemap."""
    return carbon.rollup_vehicle_emissions(
        _load_ride_emissions(spark, data_dir, period)
    )


def delay_emissions_regression(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Fit a regression of ride emissions on traffic delay."""
    return carbon.fit_delay_regression(_load_ride_emissions(spark, data_dir, period))


def emission_filter_choices(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """List the available emission filter values: the date range, powertrains and traffic levels."""
    return carbon.filter_choices(_load_ride_emissions(spark, data_dir, period))


def export_filtered_emissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rides: RideFilter = DEFAULT_EXPORT_FILTER,
) -> DataFrame:
    """Export emissions for rides matching the ``rides`` filter as CSV."""
    tables = Tables(spark, data_dir, rides)
    # Push all filters below the driver join except powertrain, which is only available after it.
    candidates = filter_rides(tables.events(), replace(rides, powertrain=None))
    filtered = filter_rides(
        carbon.compute_ride_emissions(
            candidates, tables.read_if_present("drivers_static")
        ),
        rides,
    )
    path = f"{resolve_output_dir(spark, output_dir, 'emissions-export')}/emissions"
    return export_csv(
        filtered.withColumnRenamed("powertrain", "vehicle_emissions_type"),
        path,
        _EXPORT_COLUMNS,
    )


def export_driver_emission_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all drivers as JSON Lines, with the powertrain and emission factor derived from the vehicle description."""
    enriched = carbon.add_driver_emission_factors(
        Tables(spark, data_dir).read("drivers_static")
    )
    exported = export_json(
        enriched, f"{resolve_output_dir(spark, output_dir, 'emission-factors')}/drivers"
    )
    return exported.select(
        "driver_id", "vehicle", "vehicle_emissions_type", "emissions_value"
    )

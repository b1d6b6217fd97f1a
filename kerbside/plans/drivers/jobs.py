"""Driver and vehicle analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import distributions, drivers, people
from kerbside.operators.prepare import ALL_TIME, Period
from kerbside.sources.tables import Tables


def driver_scorecard(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Build a scorecard for each rated driver: tier, response time, completed rides and trip length."""
    return drivers.build_driver_scorecard(Tables(spark, data_dir, period).events())


def driver_tier_summary(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Summarize driver counts and scorecard metrics for the Gold, Silver and Bronze tiers."""
    return drivers.summarize_tiers(driver_scorecard(spark, data_dir, period))


def weekly_tier_change(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Count drivers per rating tier and week, with the week-over-week change."""
    return drivers.compute_weekly_tier_change(Tables(spark, data_dir, period).events())


def driver_activity(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute each driver's activity, rating, revenue and cancellation rate using only the event log."""
    return drivers.summarize_driver_activity(Tables(spark, data_dir, period).events())


def driver_rule_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify drivers as Gold, Silver or Bronze by lifetime rating, ride count and cancellation rate."""
    driver_stats = Tables(spark, data_dir).read("drivers_dynamic")
    return drivers.assign_driver_rule_tiers(
        driver_stats.select("driver_id", "rating", "no_of_rides", "cancellation_rate")
    )


def _load_driver_profiles(tables: Tables) -> DataFrame:
    return people.build_entity_profiles(
        tables.read("drivers_static"), tables.read("drivers_dynamic"), "driver_id"
    )


def fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fleet by vehicle class and powertrain, with ratings and earnings."""
    return people.summarize_fleet_mix(_load_driver_profiles(Tables(spark, data_dir)))


def powertrain_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outliers of driver ratings and earnings per powertrain."""
    profiles = _load_driver_profiles(Tables(spark, data_dir))
    measures = profiles.unpivot(
        "vehicle_powertrain", ["rating", "money_earned"], "measure", "value"
    )
    return distributions.compute_box_plot_stats(
        measures, ["vehicle_powertrain", "measure"], "value"
    )

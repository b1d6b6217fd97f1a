"""Jobs that compare the event log with planning forecasts."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import planning
from kerbside.operators.prepare import ALL_TIME, Period
from kerbside.sources.tables import Tables


def disruption_impact(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report requests and cancellations during each weather disruption and outage."""
    tables = Tables(spark, data_dir, period)
    return planning.compute_disruption_impact(
        tables.events(), tables.read("disruptions")
    )


def expected_surge(
    spark: SparkSession,
    data_dir: str,
    base_demand: int | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Compare the actual hourly surge multiplier with the value expected from demand and available drivers."""
    tables = Tables(spark, data_dir, period)
    return planning.expected_surge(
        tables.events(), tables.read("drivers_static"), base_demand
    )


def demand_vs_baseline(
    spark: SparkSession,
    data_dir: str,
    base_demand: int | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Compare hourly requests with the baseline demand expected from calendar curves, holidays and weather."""
    tables = Tables(spark, data_dir, period)
    factors_df, holidays_df, disruptions_df = map(
        tables.read, ("calendar_factors", "holidays", "disruptions")
    )
    return planning.compare_demand_to_baseline(
        tables.events(), factors_df, holidays_df, disruptions_df, base_demand
    )


def duration_vs_traffic(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compare each ride's duration with an estimate based on distance, traffic curves, weather and venue events."""
    tables = Tables(spark, data_dir, period)
    factors_df = tables.read("calendar_factors")
    disruptions_df = tables.read("disruptions")
    return planning.compare_duration_to_expected(
        tables.events(), factors_df, disruptions_df, tables.venues()
    )

"""Jobs that check rides for data quality issues and fraud."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import audit, fraud
from kerbside.operators.prepare import ALL_TIME, Period
from kerbside.sources.tables import Tables


def fare_audit(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Recompute each completed ride's fare from the tariff and flag mismatches with the charged fare."""
    return audit.audit_fares(Tables(spark, data_dir, period).events())


def rating_residuals(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compare each rating with the value predicted from delay, traffic, surge and driver history."""
    tables = Tables(spark, data_dir, period)
    return audit.compute_rating_residuals(
        tables.events(), tables.read("drivers_dynamic")
    )


def lifecycle_violations(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find unknown event types, rides whose first event is not a request, and out-of-order events."""
    return audit.lifecycle_violations(Tables(spark, data_dir, period).events())


def circular_rides(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find completed rides that end at their pickup location and have a high surge multiplier."""
    return fraud.detect_circular_rides(Tables(spark, data_dir, period).events())


def colluding_pairs(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find users and drivers who are repeatedly matched at once and rate each other perfectly."""
    return fraud.detect_colluding_pairs(Tables(spark, data_dir, period).events())


def impossible_trips(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find completed rides requested before, or within three minutes after, the end of the user's previous ride."""
    return fraud.impossible_trips(Tables(spark, data_dir, period).events())


def fake_surge_bursts(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find bursts of user-cancelled requests from one location, which may indicate surge manipulation."""
    return fraud.detect_fake_surge_bursts(Tables(spark, data_dir, period).events())


def rating_manipulation(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find users whose rides mostly end with the user and driver giving the same extreme rating."""
    return fraud.detect_rating_manipulation(Tables(spark, data_dir, period).events())

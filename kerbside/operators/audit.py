"""Validate individual rides against business rules for fares, ratings and event order.

Duplicate rows are counted once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, rint, try_divide, when

from kerbside import steps
from kerbside.functions.numeric import clip, lookup, fill_null
from kerbside.functions.rides import is_event_type
from kerbside.operators.frames import named
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordering import with_previous_row
from kerbside.operators.prepare import deduplicate_events, filter_event_types

# Multiplier applied to the standard fare for each vehicle class.
CLASS_FACTORS = {"Economy": 1.0, "Comfort": 1.5, "Premium": 2.2, "XL": 1.8}

# Expected rating penalty, in stars, for each traffic level.
TRAFFIC_PENALTIES = {"MEDIUM": 0.5, "HIGH": 1.0, "SEVERE": 1.5}
# Lifetime driver rating at which the expected rating is not adjusted.
NEUTRAL_DRIVER_RATING = 4.5


@dataclass(frozen=True)
class Tariff:
    base_fare: float = 5.0
    per_km: float = 1.2
    class_factors: Mapping[str, float] = field(default_factory=CLASS_FACTORS.copy)
    # Half a cent for rounding, plus one cent.
    tolerance: float = 0.015


STANDARD_TARIFF = Tariff()


def audit_fares(events: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compare the charged and expected fare of each completion event.

    ``verdict`` is ``ok``, ``overcharged``, ``undercharged`` or ``unchecked``.
    """
    standard_fare = tariff.base_fare + tariff.per_km * col("distance_km")
    expected_fare = (
        standard_fare
        * lookup("vehicle_type", tariff.class_factors, 1.0)
        * col("surge_multiplier")
    )
    fares_df = filter_event_types(events, steps.COMPLETED).withColumns(
        {"charged_fare": col("total_fare"), "expected_fare": expected_fare}
    )
    fare_diff = col("charged_fare") - col("expected_fare")
    verdict = (
        when(fare_diff.isNull(), "unchecked")
        .when(fare_diff > tariff.tolerance, "overcharged")
        .when(fare_diff < -tariff.tolerance, "undercharged")
        .otherwise("ok")
    )
    return deduplicate_events(
        fares_df, "ride_id", "charged_fare", "expected_fare"
    ).withColumn("verdict", verdict)


def _expected_rating() -> Column:
    """Return the expected rating, rounded to the nearest half star.

    Starts from five stars, subtracts lateness, traffic and surge penalties, and adjusts for the driver's lifetime
    rating. Every term is a whole number of 1/200 stars, so floating-point error cannot affect rounding ties.
    """

    def to_hundredths(value: Column) -> Column:
        return rint(F.round(value, 2) * 100)

    estimated_minutes = col("estimated_duration_minutes")
    duration_ratio = when(
        estimated_minutes > 0, try_divide("actual_duration_minutes", estimated_minutes)
    )
    lateness_penalty = (
        when(duration_ratio > 1.3, 1.0).when(duration_ratio > 1.1, 0.5).otherwise(0.0)
    )
    scaled_rating = (
        200 * (5 - lateness_penalty - lookup("traffic_level", TRAFFIC_PENALTIES, 0.0))
        - fill_null(to_hundredths(col("surge_multiplier")) - 100, 0)
        + fill_null(to_hundredths(col("rating")) - 100 * NEUTRAL_DRIVER_RATING, 0)
    )
    return rint(clip(scaled_rating, 200, 1000) / 100) / 2


def compute_rating_residuals(
    events: DataFrame, driver_counters: DataFrame
) -> DataFrame:
    """Return the actual rating, expected rating and residual for each user-to-driver rating event."""
    ratings_df = filter_event_types(events, steps.USER_RATED).filter(
        col("user_to_driver_rating").isNotNull()
    )
    enriched_df = lookup_join(
        ratings_df, driver_counters.select("driver_id", "rating"), ["driver_id"]
    )
    scored_df = enriched_df.withColumns(
        {
            "actual_rating": col("user_to_driver_rating"),
            "expected_rating": _expected_rating(),
        }
    )
    residual = col("actual_rating") - col("expected_rating")
    return deduplicate_events(
        scored_df, "driver_id", "actual_rating", "expected_rating"
    ).withColumn("residual", residual)


def lifecycle_violations(
    events: DataFrame,
    transitions: Mapping[str, Sequence[str]] = steps.VALID_TRANSITIONS,
) -> DataFrame:
    """Return the events that violate the ride lifecycle, labelled with a ``violation`` type.

    ``unknown_type`` events are reported but excluded from transition checks. ``no_request`` marks a first event that
    is not a request, and ``bad_transition`` an event that is not allowed after ``previous_type``. An incomplete ride
    is not a violation.
    """
    timeline_df = events.select(
        "event_id",
        "ride_id",
        "event_type",
        "timestamp",
        is_event_type(*transitions).alias("is_known"),
    )
    lagged_df = with_previous_row(
        timeline_df,
        ["event_type"],
        keys=["ride_id", "is_known"],
        order=["timestamp", "event_id"],
    )
    # Duplicate events are adjacent in this sort order, so deduplicating them needs no extra shuffle.
    deduped_df = lagged_df.filter(~col("previous.event_id").eqNullSafe(col("event_id")))

    previous_type = col("previous.event_type")
    allowed_pairs = [
        f"{from_type} {to_type}"
        for from_type, to_types in transitions.items()
        for to_type in to_types
    ]
    violation = (
        when(~col("is_known"), "unknown_type")
        .when(
            previous_type.isNull(), when(~is_event_type(steps.REQUESTED), "no_request")
        )
        .when(
            ~concat_ws(" ", previous_type, "event_type").isin(allowed_pairs),
            "bad_transition",
        )
    )
    violation_cols = named(
        violation=violation, previous_type=when(col("is_known"), previous_type)
    )
    return deduped_df.select(
        "event_id", "ride_id", "event_type", *violation_cols
    ).filter(col("violation").isNotNull())

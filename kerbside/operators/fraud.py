"""Fraud detection rules. Duplicate rows are counted once, and only a ride's first event of each type is used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from kerbside import steps
from kerbside.functions import clock
from kerbside.functions.geo import Point, CoordinateTolerance
from kerbside.functions.rides import first_event, first_event_time, has_event_type
from kerbside.operators.frames import named
from kerbside.operators.ordering import with_previous_row
from kerbside.operators.prepare import deduplicate_events, filter_event_types
from kerbside.operators.series import merge_sessions
from kerbside.scratch import materialize

MAX_RATING = 5
MIN_RATING = 1


def _first_rating_aggs() -> list[Column]:
    """Return aggregate expressions for a ride's first rating event from the user and from the driver."""
    return named(
        by_user=first_event(steps.USER_RATED, "user_to_driver_rating", "user_id"),
        by_driver=first_event(steps.DRIVER_RATED, "driver_to_user_rating"),
    )


def _both_ratings_equal(rating: int) -> Column:
    return (col("by_user.user_to_driver_rating") == rating) & (
        col("by_driver.driver_to_user_rating") == rating
    )


def detect_circular_rides(
    events: DataFrame, max_degrees: float = 0.001, min_surge: float = 1.8
) -> DataFrame:
    """Find completed rides with a high surge multiplier whose dropoff is within ``max_degrees`` of the pickup."""
    is_circular = CoordinateTolerance(max_degrees, max_degrees).covers(
        Point.named("pickup"), Point.named("dropoff")
    )
    # Round before comparing: the multiplier is stored as float32, where 1.8 is slightly less than the double 1.8.
    is_high_surge = F.round("surge_multiplier", 2) >= min_surge
    suspicious_df = filter_event_types(events, steps.COMPLETED).filter(
        is_circular & is_high_surge
    )
    return deduplicate_events(
        suspicious_df,
        "ride_id",
        "user_id",
        "driver_id",
        "surge_multiplier",
        "total_fare",
    )


def detect_colluding_pairs(
    events: DataFrame, max_match_seconds: int = 8, min_rides: int = 3
) -> DataFrame:
    """Find user-driver pairs that repeatedly match within ``max_match_seconds`` and give each other the top rating."""
    rides_df = (
        filter_event_types(
            events,
            steps.REQUESTED,
            steps.ASSIGNED,
            steps.USER_RATED,
            steps.DRIVER_RATED,
        )
        .groupBy("ride_id")
        .agg(
            first_event_time(steps.REQUESTED).alias("requested_at"),
            first_event(steps.ASSIGNED, "user_id", "driver_id").alias("match"),
            *_first_rating_aggs(),
        )
        .filter(col("match.driver_id").isNotNull())
    )
    is_fast_match = clock.seconds_between("requested_at", "match.timestamp").between(
        0, max_match_seconds
    )
    suspicious_at = when(
        is_fast_match & _both_ratings_equal(MAX_RATING), col("requested_at")
    )
    pairs_df = rides_df.groupBy("match.user_id", "match.driver_id").agg(
        count(suspicious_at).alias("suspicious_rides"),
        count("*").alias("shared_rides"),
        F.min(suspicious_at).alias("first_at"),
        F.max(suspicious_at).alias("last_at"),
    )
    return pairs_df.filter(col("suspicious_rides") >= min_rides)


def impossible_trips(events: DataFrame, max_gap_seconds: int = 180) -> DataFrame:
    """Find completed rides requested before, or at most ``max_gap_seconds`` after, the user's previous ride ended."""
    rides_df = materialize(
        filter_event_types(events, steps.REQUESTED, steps.COMPLETED)
        .groupBy("ride_id")
        .agg(
            *named(
                request=first_event(steps.REQUESTED, "user_id"),
                completed_at=first_event_time(steps.COMPLETED),
            )
        )
        .dropna(subset=["request", "completed_at"])
        .select(
            "ride_id",
            "request.user_id",
            col("request.timestamp").alias("requested_at"),
            "completed_at",
        )
    )
    gap = clock.seconds_between("previous.completed_at", "requested_at")
    return (
        with_previous_row(
            rides_df,
            ["completed_at"],
            keys=["user_id"],
            order=["requested_at", "ride_id"],
        )
        .select(
            "ride_id",
            "user_id",
            *named(previous_ride_id=col("previous.ride_id"), gap_seconds=gap),
        )
        .filter(col("gap_seconds") <= max_gap_seconds)
    )


def detect_fake_surge_bursts(
    events: DataFrame,
    gap_seconds: int = 180,
    min_requests: int = 3,
    max_spread_degrees: float = 0.004,
) -> DataFrame:
    """Find bursts of requests from one location where the user cancels all of them, or all but one.

    Requests are sessionized per user, and the thresholds apply to each session as a whole.
    """
    first_request = first_event(
        steps.REQUESTED, "user_id", "pickup_latitude", "pickup_longitude"
    )
    rides_df = (
        filter_event_types(events, steps.REQUESTED, steps.USER_CANCELED)
        .groupBy("ride_id")
        .agg(
            *named(
                request=first_request,
                cancelled=has_event_type(steps.USER_CANCELED).cast("long"),
            )
        )
        .filter(col("request").isNotNull())
        .select("request.*", "cancelled")
    )
    timestamp, (latitude, longitude) = col("timestamp"), Point.named("pickup")
    intervals_df = rides_df.select(
        "user_id",
        "cancelled",
        *named(first_at=timestamp, last_at=timestamp, requests=lit(1)),
        *named(south=latitude, north=latitude, west=longitude, east=longitude),
    )
    agg_funcs = {
        "requests": F.sum,
        "cancelled": F.sum,
        "south": F.min,
        "north": F.max,
        "west": F.min,
        "east": F.max,
    }
    bursts_df = merge_sessions(
        intervals_df, ["user_id"], gap_seconds, agg_funcs
    ).filter(
        (col("requests") >= min_requests)
        & (col("requests") - col("cancelled") <= 1)
        & (col("north") - col("south") <= max_spread_degrees)
        & (col("east") - col("west") <= max_spread_degrees)
    )
    time_range_cols = named(burst_start=col("first_at"), burst_end=col("last_at"))
    return bursts_df.select("user_id", *time_range_cols, "requests", "cancelled")


def detect_rating_manipulation(
    events: DataFrame, min_rides: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Find users with a high share of mutually rated rides where both parties gave the same extreme rating."""
    rides_df = (
        filter_event_types(events, steps.USER_RATED, steps.DRIVER_RATED)
        .groupBy("ride_id")
        .agg(*_first_rating_aggs())
    )
    has_both_ratings = (
        col("by_user.user_to_driver_rating").isNotNull()
        & col("by_driver.driver_to_user_rating").isNotNull()
    )
    count_aggs = named(
        rated_rides=count("*"),
        both_five=count_if(_both_ratings_equal(MAX_RATING)),
        both_one=count_if(_both_ratings_equal(MIN_RATING)),
    )
    extreme_count = col("both_five") + col("both_one")
    users_df = (
        rides_df.filter(has_both_ratings).groupBy("by_user.user_id").agg(*count_aggs)
    )
    users_df = users_df.withColumn("extreme_share", extreme_count / col("rated_rides"))
    return users_df.filter(
        (extreme_count >= min_rides) & (col("extreme_share") >= min_share)
    )

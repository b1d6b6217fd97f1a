"""Driver performance: rating tiers, scorecards and activity. Rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    nullif,
    when,
)

from kerbside import steps
from kerbside.functions import clock
from kerbside.functions.numeric import fill_null, fraction_where, total
from kerbside.functions.rides import TIERS, is_cancellation, is_event_type, rating_tier
from kerbside.operators.frames import named, reindex_by_labels
from kerbside.operators.joins import salted_join
from kerbside.operators.lifecycle import (
    RESPONSE_LEG,
    TRIP_LEG,
    mean_leg_seconds,
    compute_ride_progress,
    step_time,
)
from kerbside.operators.prepare import filter_event_types

# Thresholds per tier, highest tier first: (minimum rating, minimum rides, maximum cancellation rate).
TIER_RULES = {"Gold": (4.5, 1000, 0.05), "Silver": (4.0, 500, 0.1)}


def _filter_non_null_drivers(events: DataFrame) -> DataFrame:
    return events.filter(col("driver_id").isNotNull())


def compute_driver_rating_tiers(events: DataFrame, *periods: Column) -> DataFrame:
    """Compute ``avg_rating`` and ``tier`` for each rated driver, optionally grouped by ``periods``.

    The average is over event rows, so a ride carries more weight if its rating appears on several events.
    """
    rated_df = _filter_non_null_drivers(events).filter(
        col("user_to_driver_rating").isNotNull()
    )
    avg_ratings_df = rated_df.groupBy(*periods, "driver_id").agg(
        avg("user_to_driver_rating").alias("avg_rating")
    )
    return avg_ratings_df.withColumn("tier", rating_tier("avg_rating"))


def _compute_avg_leg_durations(events: DataFrame, rides: DataFrame) -> DataFrame:
    """Compute each driver's mean response time and trip duration over all event pairs within each ride.

    Each assignment or start event joins to a single pre-aggregated row for its ride, so the join never fans out.
    """
    driver_steps = RESPONSE_LEG.driver_step, TRIP_LEG.driver_step
    driver_events_df = filter_event_types(
        _filter_non_null_drivers(events), *driver_steps
    )
    ride_steps_df = rides.select("ride_id", RESPONSE_LEG.from_step, TRIP_LEG.to_step)
    joined_df = salted_join(
        driver_events_df, ride_steps_df, ["ride_id"], spread_by=["timestamp"]
    ).select("*", *map(step_time, driver_steps))
    return joined_df.groupBy("driver_id").agg(
        mean_leg_seconds(RESPONSE_LEG).alias("avg_response_seconds"),
        (mean_leg_seconds(TRIP_LEG) / clock.MINUTE).alias("avg_trip_minutes"),
    )


def build_driver_scorecard(
    events: DataFrame, rides: DataFrame | None = None
) -> DataFrame:
    """Return each rated driver's tier, response time, completed rides and trip duration. Metrics without data are null.

    To avoid a shuffle, pass a precomputed :func:`lifecycle.compute_ride_progress` of ``events`` as ``rides``.
    """
    if rides is None:
        rides = compute_ride_progress(
            filter_event_types(events, RESPONSE_LEG.from_step, TRIP_LEG.to_step)
        )
    rating = col("user_to_driver_rating")
    is_completed = is_event_type(steps.COMPLETED)
    completed_rides = nullif(count_distinct(when(is_completed, col("ride_id"))), lit(0))
    return (
        _filter_non_null_drivers(events.filter(is_completed | rating.isNotNull()))
        .groupBy("driver_id")
        .agg(
            *named(
                avg_rating=avg(rating),
                tier=rating_tier(avg(rating)),
                completed_rides=completed_rides,
            )
        )
        .filter(col("avg_rating").isNotNull())
        .join(_compute_avg_leg_durations(events, rides), "driver_id", "left")
        .select(
            "driver_id",
            "avg_rating",
            "tier",
            "avg_response_seconds",
            "completed_rides",
            "avg_trip_minutes",
        )
    )


def summarize_tiers(scorecard: DataFrame) -> DataFrame:
    """Return the driver count and unweighted mean scorecard metrics for each of the three tiers."""
    summary_df = scorecard.groupBy("tier").agg(
        *named(
            drivers=count("*"),
            avg_response_seconds=avg("avg_response_seconds"),
            avg_completed_rides=avg("completed_rides"),
            avg_trip_minutes=avg("avg_trip_minutes"),
        )
    )
    return reindex_by_labels(summary_df, "tier", TIERS).fillna({"drivers": 0})


def compute_weekly_tier_change(events: DataFrame) -> DataFrame:
    """Return weekly (Monday to Sunday) driver counts per tier and their change, skipping weeks without ratings."""
    tiers_df = compute_driver_rating_tiers(
        events, clock.week_start("timestamp").alias("week_start")
    )
    tier_counts = {tier.lower(): count_if(col("tier") == tier) for tier in TIERS}
    weekly_df = tiers_df.groupBy("week_start").agg(*named(**tier_counts))
    # An unpartitioned window is safe here: there is only one row per calendar week, regardless of input size.
    week_window = Window.orderBy("week_start")
    change_cols = {
        f"{name}_change": fill_null(col(name) - lag(name).over(week_window), 0)
        for name in tier_counts
    }
    return weekly_df.withColumns(
        change_cols | {"is_latest": lead("week_start").over(week_window).isNull()}
    )


def summarize_driver_activity(events: DataFrame) -> DataFrame:
    """Aggregate rating, total fare and cancellation rate per driver. ``no_of_rides`` counts events, not distinct rides."""
    activity_aggs = named(
        no_of_rides=count("*"),
        rating=fill_null(avg("user_to_driver_rating"), 0.0),
        total_fare=total(when(is_event_type(steps.COMPLETED), col("total_fare"))),
        cancellation_rate=fraction_where(is_cancellation()),
    )
    return _filter_non_null_drivers(events).groupBy("driver_id").agg(*activity_aggs)


def assign_driver_rule_tiers(counters: DataFrame) -> DataFrame:
    """Add ``category`` based on ``TIER_RULES`` to lifetime counters or the output of :func:`summarize_driver_activity`."""
    rating, ride_count, cancellation_rate = map(
        col, ("rating", "no_of_rides", "cancellation_rate")
    )
    tier_cases = [
        when(
            (rating >= min_rating)
            & (ride_count >= min_rides)
            & (cancellation_rate <= max_rate),
            tier,
        )
        for tier, (min_rating, min_rides, max_rate) in TIER_RULES.items()
    ]
    return counters.withColumn("category", coalesce(*tier_cases, lit(TIERS[-1])))

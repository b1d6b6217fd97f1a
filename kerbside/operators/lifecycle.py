"""Ride-level aggregations of events: step timestamps, ride status and durations between steps."""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from kerbside import steps
from kerbside.functions import clock
from kerbside.functions.numeric import ratio, total
from kerbside.functions.rides import (
    first_event,
    first_event_time,
    has_event_type,
    is_event_type,
)
from kerbside.operators.frames import named
from kerbside.operators.joins import many_to_many_join
from kerbside.operators.ordering import (
    with_preceding_max,
    with_global_row_number,
    with_preceding_sum,
)
from kerbside.operators.prepare import filter_event_types


class Leg(NamedTuple):
    """A segment of a ride between two steps. ``driver_step`` is the step whose event supplies the driver ID."""

    name: str
    from_step: str
    to_step: str
    driver_step: str


RESPONSE_LEG = Leg(
    "response", steps.REQUESTED, steps.ASSIGNED, driver_step=steps.ASSIGNED
)
TRIP_LEG = Leg("trip", steps.STARTED, steps.COMPLETED, driver_step=steps.STARTED)
PAYMENT_LEG = Leg("payment", steps.STARTED, steps.PAID, driver_step=steps.STARTED)

# Maps each ride milestone to the event types that indicate it was reached.
MILESTONES = {
    "requested": (steps.REQUESTED,),
    "accepted": (steps.ASSIGNED, steps.STARTED),
    "started": (steps.STARTED,),
    "completed": (steps.COMPLETED,),
    "cancelled": steps.CANCELED,
}


def ride_facts(events: DataFrame) -> DataFrame:
    """Return one row per ride with its user, driver, first time of each step, fare and ratings.

    Duplicate events are counted once.
    """
    sort_key = struct("timestamp", "event_id")
    completion = first_event(steps.COMPLETED, "distance_km", "total_fare")
    rating_steps = {
        "user_to_driver_rating": steps.USER_RATED,
        "driver_to_user_rating": steps.DRIVER_RATED,
    }
    agg_exprs = named(
        user_id=min_by("user_id", sort_key),
        driver_id=max_by("driver_id", when(col("driver_id").isNotNull(), sort_key)),
        requested_at=first_event_time(steps.REQUESTED),
        assigned_at=first_event_time(steps.ASSIGNED),
        arrived_at=first_event_time(steps.ARRIVED),
        started_at=first_event_time(steps.STARTED),
        completed_at=first_event_time(steps.COMPLETED),
        paid_at=first_event_time(steps.PAID),
        canceled_at=first_event_time(*steps.CANCELED),
        distance_km=completion["distance_km"],
        total_fare=completion["total_fare"],
        **{
            rating_col: first_event(step, rating_col)[rating_col]
            for rating_col, step in rating_steps.items()
        },
    )
    # Duplicates affect only the count, so only the IDs are shuffled per event. The join needs no additional shuffle.
    by_ride = events.groupBy("ride_id")
    return by_ride.agg(count_distinct("event_id").alias("event_count")).join(
        by_ride.agg(*agg_exprs), "ride_id"
    )


def _milestone_flags() -> list[Column]:
    return [
        has_event_type(*event_types).alias(name)
        for name, event_types in MILESTONES.items()
    ]


def compute_ride_milestones(events: DataFrame) -> DataFrame:
    """Return one row per ride with a flag for each of the ``MILESTONES`` and its first and last event times."""
    time_bounds = named(
        first_event_at=F.min("timestamp"), last_event_at=F.max("timestamp")
    )
    return events.groupBy("ride_id").agg(*_milestone_flags(), *time_bounds)


def merge_milestones(milestones: DataFrame) -> DataFrame:
    """Merge partial :func:`compute_ride_milestones` results from several batches of the event log."""
    max_exprs = [F.max(name).alias(name) for name in (*MILESTONES, "last_event_at")]
    return milestones.groupBy("ride_id").agg(
        F.min("first_event_at").alias("first_event_at"), *max_exprs
    )


def derive_ride_status(milestones: DataFrame) -> DataFrame:
    """Return each ride's most advanced status. Event order is ignored, so a late request cannot reopen a ride."""
    status = (
        when(col("completed"), "completed")
        .when(col("cancelled"), "cancelled")
        .when(col("started"), "active")
        .when(col("requested"), "pending")
        .otherwise("unknown")
    )
    return milestones.select(
        "ride_id", status.alias("status"), "first_event_at", "last_event_at"
    )


def _is_open() -> Column:
    return ~col("completed") & ~col("cancelled")


def step_times(step: str) -> Column:
    """Aggregate a step's events into a struct, named after the step, with their ``count`` and the sum of their times.

    The sum is ``whole`` plus ``fraction`` seconds, with each time measured from ``origin``, the start of the group's
    first day. Summing days and seconds separately preserves precision, avoids overflow and is faster than decimal
    arithmetic.
    """
    day = clock.period_index("timestamp", clock.DAY).cast("double")
    time_parts = (
        day,
        pmod(unix_seconds("timestamp"), clock.DAY),
        clock.fraction_of_second("timestamp"),
    )
    matches_step = is_event_type(step)
    first_day = F.min(day)
    count, (days, seconds, fraction) = count_if(matches_step), (
        F.sum(when(matches_step, part)) for part in time_parts
    )
    whole_seconds = (days - count * first_day) * clock.DAY + seconds
    return struct(
        *named(
            count=count,
            origin=first_day * clock.DAY,
            whole=whole_seconds,
            fraction=fraction,
        )
    ).alias(step)


def step_time(step: str) -> Column:
    """Return the single-event equivalent of :func:`step_times`, or null if the event belongs to another step."""
    time_fields = named(
        origin=unix_seconds("timestamp"),
        whole=lit(0),
        fraction=clock.fraction_of_second("timestamp"),
    )
    return when(is_event_type(step), struct(lit(1).alias("count"), *time_fields)).alias(
        step
    )


def compute_ride_progress(events: DataFrame) -> DataFrame:
    """Return one row per ride with a flag for each of the ``MILESTONES`` and the :func:`step_times` for its legs.

    Status counts, service speed and scorecards share this single shuffle. Spark prunes any unused columns.
    """
    leg_steps = get_leg_steps([RESPONSE_LEG, TRIP_LEG, PAYMENT_LEG])
    relevant_events = filter_event_types(
        events, *sorted({*leg_steps, *chain.from_iterable(MILESTONES.values())})
    )
    return relevant_events.groupBy("ride_id").agg(
        *_milestone_flags(), *map(step_times, leg_steps)
    )


def ride_status_counts(rides: DataFrame) -> DataFrame:
    """Count distinct rides by status in one row, from :func:`compute_ride_milestones` or :func:`compute_ride_progress`.

    The pending count covers all requested rides that have not ended, including active ones.
    """
    is_requested = col("requested")
    return rides.agg(
        *named(
            requested=count_if(is_requested),
            pending=count_if(is_requested & _is_open()),
            active=count_if(col("started") & _is_open()),
            completed=count_if("completed"),
            cancelled=count_if("cancelled"),
            acceptance_rate=try_divide(
                count_if(is_requested & col("accepted")), count_if(is_requested)
            ),
            cancellation_rate=ratio(
                count_if(is_requested & col("cancelled")), count_if(is_requested)
            ),
        )
    )


def cancellation_rate(events: DataFrame) -> DataFrame:
    """Return one row with the fraction of requested rides that a user or driver cancelled."""
    rides = compute_ride_milestones(
        filter_event_types(events, steps.REQUESTED, *steps.CANCELED)
    )
    return ride_status_counts(rides).select("cancellation_rate")


def get_terminal_ride_ids(
    events: DataFrame, terminal_steps: Sequence[str] = steps.TERMINAL_EVENT_TYPES
) -> DataFrame:
    """Return the distinct IDs of rides that have a terminal event."""
    return filter_event_types(events, *terminal_steps).select("ride_id").distinct()


def get_requested_ride_ids_with_events(
    events: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Return the IDs of requested rides that also have an event of one of the ``event_types``."""
    has_both = has_event_type(steps.REQUESTED) & has_event_type(*event_types)
    rides = (
        filter_event_types(events, steps.REQUESTED, *event_types)
        .groupBy("ride_id")
        .agg(has_both.alias("has_both"))
    )
    return rides.filter("has_both").select("ride_id")


def open_rides(events: DataFrame) -> DataFrame:
    """Return the rides that were requested or started but have not ended."""
    rides = compute_ride_milestones(events).filter(
        (col("requested") | col("started")) & _is_open()
    )
    return rides.select(
        "ride_id",
        *named(is_pending=col("requested"), is_active=col("started")),
        "last_event_at",
    )


def get_leg_steps(legs: Sequence[Leg]) -> list[str]:
    return sorted({step for leg in legs for step in (leg.from_step, leg.to_step)})


def extract_leg_endpoints(
    events: DataFrame, legs: Sequence[Leg], side: str, *extra_cols: str
) -> DataFrame:
    """Return one row per event and leg that it starts (``side`` is ``from``) or ends (``to``).

    The event's columns are prefixed with ``side``.
    """
    step_by_leg = {
        leg: leg.from_step if side == "from" else leg.to_step for leg in legs
    }
    legs_with_driver = [
        leg.name for leg, step in step_by_leg.items() if step == leg.driver_step
    ]
    matching_legs = array(
        *[when(is_event_type(step), leg.name) for leg, step in step_by_leg.items()]
    )
    return (
        filter_event_types(events, *step_by_leg.values())
        .withColumn("leg", explode(matching_legs))
        .filter(col("leg").isNotNull())
        .select(
            "leg",
            "ride_id",
            col("event_id").alias(f"{side}_event_id"),
            col("timestamp").alias(f"{side}_time"),
            when(col("leg").isin(legs_with_driver), col("driver_id")).alias(
                f"{side}_driver_id"
            ),
            *[col(name).alias(f"{side}_{name}") for name in extra_cols],
        )
    )


def join_leg_endpoints(
    leg_starts: DataFrame, leg_ends: DataFrame, within_seconds: int | None = None
) -> DataFrame:
    """Join the start and end rows from :func:`extract_leg_endpoints`.

    If ``within_seconds`` is set, keep only pairs where the end follows the start within that many seconds.
    """
    keys = ["leg", "ride_id"]
    is_within_limit = lit(True)
    if within_seconds is not None:
        # Add a time bucket to the join key to avoid a Cartesian product of all events for a long-lived ride ID.
        period_seconds = max(within_seconds, 1)
        end_period = clock.period_index("to_time", period_seconds)
        leg_starts = leg_starts.withColumn(
            "period", clock.period_index("from_time", period_seconds)
        )
        leg_ends = leg_ends.withColumn(
            "period", explode(array(end_period - 1, end_period))
        )
        keys.append("period")
        is_within_limit = clock.seconds_between("from_time", "to_time").between(
            0, within_seconds
        )
    return (
        many_to_many_join(leg_starts, leg_ends, keys)
        .filter(is_within_limit)
        .drop("period")
    )


def pair_leg_events(
    events: DataFrame, legs: Sequence[Leg] = (RESPONSE_LEG, TRIP_LEG, PAYMENT_LEG)
) -> DataFrame:
    """Return one row per leg and matching pair of a ride's start and end events, with ``elapsed_seconds``.

    Repeated steps fan out into multiple pairs. To average over pairs without generating them, use :func:`service_speed`.
    """
    pairs = join_leg_endpoints(
        extract_leg_endpoints(events, legs, "from"),
        extract_leg_endpoints(events, legs, "to"),
    )
    driver_id = coalesce("from_driver_id", "to_driver_id")
    elapsed_seconds = clock.seconds_between("from_time", "to_time")
    derived_cols = named(driver_id=driver_id, elapsed_seconds=elapsed_seconds)
    return pairs.select("leg", "ride_id", "from_event_id", "to_event_id", *derived_cols)


def _pair_count(leg: Leg) -> Column:
    return col(leg.from_step)["count"] * col(leg.to_step)["count"]


def mean_leg_seconds(leg: Leg, whole_only: bool = False) -> Column:
    """Aggregate the :func:`step_times` of a leg's two steps into its mean duration over all start/end event pairs.

    The pairs are never generated. A ride with ``a`` start events and ``b`` end events has ``a * b`` pairs whose
    durations sum to ``a * sum(end times) - b * sum(start times)``. ``whole_only`` truncates each time to whole seconds.
    """
    start = col(leg.from_step)
    end = col(leg.to_step)
    total_seconds = _pair_count(leg) * (end["origin"] - start["origin"])
    for part in ["whole"] if whole_only else ["whole", "fraction"]:
        total_seconds += start["count"] * end[part] - end["count"] * start[part]
    return try_divide(F.sum(total_seconds), F.sum(_pair_count(leg)))


def service_speed(rides: DataFrame) -> DataFrame:
    """Summarize :func:`compute_ride_progress` in one row with each leg's mean duration.

    Means are taken over all the pairs that :func:`pair_leg_events` would produce.
    """
    return rides.agg(
        *named(
            response_pairs=total(_pair_count(RESPONSE_LEG)),
            avg_response_seconds=mean_leg_seconds(RESPONSE_LEG),
            avg_response_whole_seconds=mean_leg_seconds(RESPONSE_LEG, whole_only=True),
            trip_pairs=total(_pair_count(TRIP_LEG)),
            avg_trip_minutes=mean_leg_seconds(TRIP_LEG) / clock.MINUTE,
            payment_pairs=total(_pair_count(PAYMENT_LEG)),
            avg_payment_whole_seconds=mean_leg_seconds(PAYMENT_LEG, whole_only=True),
        )
    )


def compute_pickup_waits(events: DataFrame) -> DataFrame:
    """Return ``wait_minutes`` per start event since the ride's latest request at or before it, or null if none."""
    timeline = filter_event_types(events, steps.REQUESTED, steps.STARTED).select(
        "ride_id", "timestamp", is_event_type(steps.STARTED).alias("is_start")
    )
    request_time = when(~col("is_start"), col("timestamp"))
    matched_df = with_preceding_max(
        timeline,
        "requested_at",
        request_time,
        keys=["ride_id"],
        order=["timestamp", "is_start"],
    )
    wait_minutes = clock.seconds_between("requested_at", "timestamp") / clock.MINUTE
    return matched_df.filter("is_start").select(
        "ride_id", "timestamp", wait_minutes.alias("wait_minutes")
    )


def with_event_positions(events: DataFrame) -> DataFrame:
    """Add the 1-based row numbers ``log_position`` and ``ride_position``, ordered by timestamp and ``event_id``."""
    numbered_df = with_global_row_number(
        events, "log_position", ["timestamp", "event_id"]
    )
    running_count_df = with_preceding_sum(
        numbered_df, "earlier", lit(1), keys=["ride_id"], order=["log_position"]
    )
    return running_count_df.select(
        "log_position", (col("earlier") + 1).alias("ride_position"), *events.columns
    )

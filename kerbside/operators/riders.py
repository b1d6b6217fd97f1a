"""Rider behavior features, profiles and rule-based segments. Input rows are not deduplicated.

All aggregates support partial aggregation, so a user with a large share of the log is reduced map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lit,
    size,
    struct,
    try_divide,
    when,
    year,
)

from kerbside import steps
from kerbside.functions import clock
from kerbside.functions.numeric import (
    mean_where,
    most_common,
    fill_null,
    ratio,
    sample_variance,
    fraction_where,
)
from kerbside.functions.rides import has_event_type, is_event_type
from kerbside.operators import venues as venue_ops
from kerbside.operators.frames import (
    collect_distinct_values,
    named,
    with_global_aggregates,
)
from kerbside.operators.joins import Lookup
from kerbside.operators.prepare import clean_values
from kerbside.session import run_concurrently

NO_EVENT = "no_event"
# Sentinel for missing numeric values in a profile.
MISSING_VALUE = -1

COORDINATE_COLUMNS = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
DEMOGRAPHIC_COLUMNS = ("age", "gender", "signup_date")

# Measures used to compare segments, each mapped to the event column it averages.
SEGMENT_MEASURES = {
    "distance": "distance_km",
    "duration": "actual_duration_minutes",
    "fare": "total_fare",
}

_MAX_COUNTED_VENUE_TYPES = 16
_TIME_SLOTS = {"hour": range(24), "day": range(1, 8)}


def _ride_volume_aggs() -> list[Column]:
    return named(
        total_rides=count("*"),
        avg_distance_km=avg("distance_km"),
        max_distance_km=F.max("distance_km"),
    )


def _ride_ratio_aggs(is_to_event: Column, is_from_event: Column) -> list[Column]:
    return named(
        weekend_ride_ratio=fraction_where(clock.is_weekend("timestamp")),
        to_event_ratio=fraction_where(is_to_event),
        from_event_ratio=fraction_where(is_from_event),
    )


def user_features(events: DataFrame, venues: DataFrame) -> DataFrame:
    """Compute 15 distance, location, time and venue type features per user. Weekdays start at 0 for Monday.

    ``total_rides`` counts events; to count rides, filter to one event per ride first.
    """
    is_to_event, is_from_event = (
        col("event_direction") == label
        for label in (venue_ops.COMING, venue_ops.LEAVING)
    )
    labelled_events, venue_types = run_concurrently(
        events.sparkSession,
        lambda: venue_ops.venue_direction(events, venues),
        lambda: collect_distinct_values(venues, "event_type", _MAX_COUNTED_VENUE_TYPES),
    )
    enriched = labelled_events.withColumns(
        {"hour": clock.utc_hour("timestamp"), "weekday": clock.weekday("timestamp")}
    )
    return enriched.groupBy("user_id").agg(
        *_ride_volume_aggs(),
        *[avg(name).alias(f"avg_{name}") for name in COORDINATE_COLUMNS],
        most_common("hour", range(24)).alias("most_common_hour"),
        most_common("weekday", range(7)).alias("most_common_day_of_week"),
        *_ride_ratio_aggs(is_to_event, is_from_event),
        fill_null(most_common("venue_type", venue_types), NO_EVENT).alias(
            "most_common_event"
        ),
        sample_variance("distance_km").alias("distance_variance"),
        sample_variance("hour").alias("hour_variance"),
    )


def compute_user_partial_aggregates(labelled_events: DataFrame) -> DataFrame:
    """Compute partial aggregates per user and ``visited`` venue that can be merged across batches.

    The input events must already be labelled with their venue relation.
    """
    is_to_event, is_from_event = (
        col("event_relation") == label
        for label in (venue_ops.TO_EVENT, venue_ops.FROM_EVENT)
    )
    time_cols = {
        "hour": clock.utc_hour("timestamp"),
        "day": clock.day_of_week("timestamp"),
    }
    visited = when(is_to_event | is_from_event, col("event_name")).alias("visited")
    by_user_venue = labelled_events.withColumns(time_cols).groupBy("user_id", visited)
    return by_user_venue.agg(
        *named(
            rides=count("*"),
            going=count_if(is_to_event),
            leaving=count_if(is_from_event),
        ),
        *named(
            km=F.sum("distance_km"),
            measured=count("distance_km"),
            max_km=F.max("distance_km"),
        ),
        *[
            count_if(col(unit) == slot).alias(f"{unit}_{slot}")
            for unit, slots in _TIME_SLOTS.items()
            for slot in slots
        ],
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    slot_cols = [
        f"{unit}_{slot}" for unit, slots in _TIME_SLOTS.items() for slot in slots
    ]
    sums = [
        F.sum(name).alias(name)
        for name in ("rides", "going", "leaving", "km", "measured", *slot_cols)
    ]
    return tallies.groupBy("user_id", "visited").agg(
        *sums, F.max("max_km").alias("max_km")
    )


def build_features_from_aggregates(tallies: DataFrame) -> DataFrame:
    """Build the live profile features from merged partial aggregates.

    Venues are identified by name, and weekdays start at 1 for Sunday.
    """

    def most_common_slot(unit: str) -> Column:
        counts = array(*[F.sum(f"{unit}_{slot}") for slot in _TIME_SLOTS[unit]])
        return (
            array_position(counts, array_max(counts)) - 1 + _TIME_SLOTS[unit].start
        ).cast("int")

    total_rides = F.sum("rides")
    top_venue = F.min(
        when(col("visited").isNotNull(), struct(-col("rides"), "visited"))
    )["visited"]
    features = named(
        total_rides=total_rides,
        avg_distance_km=try_divide(F.sum("km"), F.sum("measured")),
        max_distance_km=F.max("max_km"),
        most_common_hour=most_common_slot("hour"),
        most_common_day_of_week=most_common_slot("day"),
        weekend_ride_ratio=(F.sum("day_1") + F.sum("day_7")) / total_rides,
        to_event_ratio=F.sum("going") / total_rides,
        from_event_ratio=F.sum("leaving") / total_rides,
        most_common_event=fill_null(top_venue, NO_EVENT),
    )
    return tallies.groupBy("user_id").agg(*features)


def demographics_lookup(users: DataFrame) -> Lookup:
    return Lookup.of(users.select("user_id", *DEMOGRAPHIC_COLUMNS), ["user_id"])


def with_demographics(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``age``, ``gender`` and ``signup_date``, which are null for rows with no match in ``users``."""
    return demographics_lookup(users).join(df)


def merge_profiles(
    features: DataFrame, users: DataFrame, how: str = "full"
) -> DataFrame:
    """Join features with ``age``, ``gender`` and ``signup_year``. On a name conflict, the feature column is kept."""
    demographics = users.select(
        "user_id",
        "age",
        "gender",
        year(clock.parse_date("signup_date")).alias("signup_year"),
    )
    return features.join(
        demographics.drop(*set(features.columns) - {"user_id"}), "user_id", how
    )


def fill_missing(profiles: DataFrame) -> DataFrame:
    """Replace missing numeric values with ``MISSING_VALUE``."""
    return clean_values(
        profiles,
        [name for name, dtype in profiles.dtypes if dtype != "string"],
        MISSING_VALUE,
    )


def compute_profile_coverage(profiles: DataFrame) -> DataFrame:
    """Return a single row with the total number of profiles and the number with a null age."""
    return profiles.agg(
        *named(profiles=count("*"), without_age=count_if(col("age").isNull()))
    )


def _segment_measure_aggs() -> list[Column]:
    return [avg(column).alias(name) for name, column in SEGMENT_MEASURES.items()]


def compute_user_measures(events: DataFrame) -> DataFrame:
    """Compute ``SEGMENT_MEASURES`` per user across all event types."""
    return events.groupBy("user_id").agg(*_segment_measure_aggs())


def with_user_ride_frequency(
    users: DataFrame, events: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each user's distinct ride count, completed-trip averages, weekly ``frequency`` and ``SEGMENT_MEASURES``.

    Set ``how`` to ``full`` to include riders who are not in ``users``.
    """

    def completed_mean(column: str) -> Column:
        return mean_where(is_event_type(steps.COMPLETED), column)

    span_days = floor(
        clock.seconds_between(F.min("timestamp"), F.max("timestamp")) / clock.DAY
    )
    activity = events.groupBy("user_id").agg(
        *named(
            total_rides=count_distinct("ride_id"),
            avg_distance=completed_mean("distance_km"),
            avg_duration=completed_mean("actual_duration_minutes"),
            has_completed=has_event_type(steps.COMPLETED),
            weeks=when(count("*") > 1, greatest(lit(1.0), (span_days + 1) / 7)),
        ),
        *_segment_measure_aggs(),
    )
    has_completed = col("has_completed")
    means = {
        name: when(has_completed, col(name)).otherwise(0.0)
        for name in ("avg_distance", "avg_duration")
    }
    rates = {
        "total_rides": fill_null("total_rides", 0),
        "frequency": ratio("total_rides", "weeks"),
    }
    return (
        users.join(activity, "user_id", how)
        .withColumns(means | rates)
        .drop("has_completed", "weeks")
    )


def assign_rule_segments(users: DataFrame) -> DataFrame:
    """Add ``segment`` to the output of :func:`with_user_ride_frequency`, using the first matching rule.

    The optional ``age``, ``gender``, ``income_level`` and ``occupation`` columns refine the result when present.
    """
    optional_cols = ("age", "gender", "income_level", "occupation")
    age, gender, income, occupation = (
        col(name) if name in users.columns else lit(None) for name in optional_cols
    )
    frequency = col("frequency")
    distance = col("avg_distance")
    is_commuter = (frequency >= 2.5) & (distance < 10) & (col("avg_duration") < 20)
    is_long_distance = distance > 15
    rules = {
        "Young Male Commuters": is_commuter & (age < 40) & (gender == "Male"),
        "Young Female Commuters": is_commuter & (age < 40) & (gender == "Female"),
        "Regular Commuters": is_commuter,
        "Senior Long-distance Travelers": is_long_distance & (age > 50),
        "Affluent Long-distance Travelers": is_long_distance
        & income.isin("High", "Very High"),
        "Long-distance Travelers": is_long_distance,
        "Business Travelers": occupation.isin("Business", "Professional"),
        "Occasional Riders": (col("total_rides") < 5) | (frequency < 0.5),
    }
    first_match = coalesce(
        *[when(condition, segment) for segment, condition in rules.items()]
    )
    return users.withColumn("segment", fill_null(first_match, "Average Users"))


def compute_segment_deviation(
    users: DataFrame, measures: Sequence[str] = tuple(SEGMENT_MEASURES)
) -> DataFrame:
    """Return each segment's size, percent deviation from the all-user mean per measure, and mean deviation."""
    segments = users.groupBy("segment").agg(
        count("*").alias("user_count"),
        *[F.sum(name).alias(f"{name}_sum") for name in measures],
        *[count(name).alias(f"{name}_count") for name in measures],
    )
    overall_means = {
        f"{name}_overall": try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
        for name in measures
    }

    def pct_deviation(name: str) -> Column:
        segment_mean = try_divide(f"{name}_sum", f"{name}_count")
        overall_mean = col(f"{name}_overall")
        return when(
            segment_mean.isNotNull(),
            fill_null(100 * (try_divide(segment_mean, overall_mean) - 1), 0.0),
        ).alias(f"{name}_pct")

    deviations = with_global_aggregates(segments, **overall_means).select(
        "segment", "user_count", *map(pct_deviation, measures)
    )
    non_null_pcts = array_compact(array(*[f"{name}_pct" for name in measures]))
    return deviations.withColumn(
        "overall_pct",
        ratio(
            aggregate(non_null_pcts, lit(0.0), lambda acc, x: acc + x),
            size(non_null_pcts),
        ),
    )

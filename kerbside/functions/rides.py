"""Column expressions for flattened ride events and vehicle descriptions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    nullif,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from kerbside import steps
from kerbside.functions import ColumnOrName, as_column

UNKNOWN = "Unknown"
ALL = "All"

TIERS = ("Gold", "Silver", "Bronze")
# Minimum average rating for the Gold and Silver tiers.
GOLD_RATING = 4.5
SILVER_RATING = 4.0

# Lower bounds of the traffic delay buckets, in minutes.
DELAY_BUCKET_EDGES = (0, 10, 20, 30, 40, 50, 60)


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def is_cancellation() -> Column:
    """Check whether the event is a cancellation, including system cancellations."""
    return col("event_type").contains("CANCELED")


def has_event_type(*event_types: str) -> Column:
    """Aggregate: check whether the group contains an event of any of the given types."""
    return bool_or(is_event_type(*event_types))


def first_event_time(*event_types: str) -> Column:
    """Aggregate: return the earliest timestamp among events of the given types."""
    return F.min(when(is_event_type(*event_types), col("timestamp")))


def first_event(event_type: str, *fields: str) -> Column:
    """Aggregate: return the earliest event of a type as a struct of ``timestamp``, ``event_id`` and ``fields``."""
    return F.min(
        when(is_event_type(event_type), struct("timestamp", "event_id", *fields))
    )


def is_timed_completion() -> Column:
    """Check whether the event is a completion with a positive estimated duration."""
    return is_event_type(steps.COMPLETED) & (col("estimated_duration_minutes") > 0)


def duration_ratio() -> Column:
    """Return the ratio of actual to estimated duration for completions with a positive estimate; otherwise null."""
    return when(
        is_timed_completion(),
        try_divide("actual_duration_minutes", "estimated_duration_minutes"),
    )


def rating_tier(rating: ColumnOrName) -> Column:
    gold, silver, bronze = TIERS
    rating = as_column(rating)
    return (
        when(rating >= GOLD_RATING, gold)
        .when(rating >= SILVER_RATING, silver)
        .otherwise(bronze)
    )


def delay_band(
    minutes: ColumnOrName, edges: Sequence[int] = DELAY_BUCKET_EDGES
) -> Column:
    """Return a bucket label such as ``10-20`` or ``60+``, or null below the first edge. Buckets are ``[low, high)``."""
    minutes = as_column(minutes)
    bucket = when(minutes >= edges[-1], f"{edges[-1]}+")
    for low, high in reversed(list(zip(edges, edges[1:]))):
        bucket = bucket.when(minutes >= low, f"{low}-{high}")
    return bucket


def powertrain_of(vehicle: ColumnOrName) -> Column:
    """Extract the powertrain, a single word in parentheses at the end of the vehicle description; null if absent."""
    return nullif(regexp_extract(vehicle, r"\((\w+)\)\z", 1), lit(""))

"""Windowed monitoring aggregations over streaming or static flattened events. Events are not deduplicated.

State is one row per window, so it grows with time rather than event volume. The aggregations can therefore run
without a watermark and count arbitrarily late events. With a lateness threshold, old windows are evicted from state.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
)

from kerbside import steps
from kerbside.functions.numeric import mean_where
from kerbside.functions.rides import is_event_type
from kerbside.operators.frames import named
from kerbside.operators.prepare import filter_event_types
from kerbside.session import with_max_shuffle_partitions
from kerbside.streaming.runtime import SinkConfig, StreamJob, start_foreach_batch_sink
from kerbside.streaming.tables import MergeOnReadTable, make_upsert_merge

LATENESS_SECONDS = 20

# HyperLogLog sketches with 2 ** 14 registers have under 1% error and are exact at low cardinalities.
_SKETCH_BITS = 14
# Keep this low: each state store partition writes a file per batch, regardless of how many windows it holds.
_STATE_PARTITIONS = 8


def with_watermark(
    events: DataFrame,
    lateness_seconds: int = LATENESS_SECONDS,
    time_col: str = "timestamp",
) -> DataFrame:
    """Add a watermark so stateful operators can drop events more than ``lateness_seconds`` behind the latest one."""
    # Add 1 ms because Spark also drops events that fall exactly on the watermark.
    return events.withWatermark(time_col, f"{lateness_seconds} seconds 1 millisecond")


def window_bounds() -> list[Column]:
    return named(window_start=col("window.start"), window_end=col("window.end"))


def _aggregate_by_window(
    events: DataFrame, window: Column, **aggregates: Column
) -> DataFrame:
    return (
        events.groupBy(window)
        .agg(*named(**aggregates))
        .select(*window_bounds(), *aggregates)
    )


def request_completion_counts(events: DataFrame) -> DataFrame:
    """Count ``requests`` per hour and ``completions`` per minute, labelled by ``metric``, in one stateful operator."""

    def assign_windows(metric: str, event_type: str, length: str) -> DataFrame:
        return filter_event_types(events, event_type).select(
            lit(metric).alias("metric"), F.window("timestamp", length)
        )

    windowed_df = assign_windows("requests", steps.REQUESTED, "1 hour").union(
        assign_windows("completions", steps.COMPLETED, "1 minute")
    )
    counts_df = windowed_df.groupBy("metric", "window").agg(
        count("*").alias("event_count")
    )
    return counts_df.select("metric", *window_bounds(), "event_count")


def window_kpis(events: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Compute cancellation, trip duration, revenue, surge and rating KPIs for each non-empty window."""
    is_completed = is_event_type(steps.COMPLETED)
    is_rating = is_event_type(steps.USER_RATED, steps.DRIVER_RATED)
    return _aggregate_by_window(
        events,
        F.window("timestamp", length),
        user_cancellations=count_if(is_event_type(steps.USER_CANCELED)),
        driver_cancellations=count_if(is_event_type(steps.DRIVER_CANCELED)),
        avg_ride_duration=mean_where(is_completed, "actual_duration_minutes"),
        total_revenue=F.sum(when(is_completed, col("total_fare"))),
        avg_surge=avg("surge_multiplier"),
        avg_user_to_driver_rating=mean_where(is_rating, "user_to_driver_rating"),
        avg_driver_to_user_rating=mean_where(is_rating, "driver_to_user_rating"),
    )


def sliding_fare(
    events: DataFrame, length: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Compute the count and mean fare of completions with a non-null fare over sliding windows."""
    fares_df = filter_event_types(events, steps.COMPLETED).filter(
        col("total_fare").isNotNull()
    )
    window = F.window("timestamp", length, slide)
    return _aggregate_by_window(
        fares_df, window, completions=count("*"), avg_total_fare=avg("total_fare")
    )


def approx_hourly_rides(events: DataFrame) -> DataFrame:
    """Count request rows per hour and estimate their distinct rides and users with bounded-size HLL sketches."""

    def approx_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(column), _SKETCH_BITS))

    hourly_df = _aggregate_by_window(
        filter_event_types(events, steps.REQUESTED),
        F.window("timestamp", "1 hour"),
        request_rows=count("*"),
        approx_rides=approx_distinct("ride_id"),
        approx_users=approx_distinct("user_id"),
    )
    return hourly_df.withColumnRenamed("window_start", "hour_start").drop("window_end")


class WindowedAggregation(NamedTuple):
    """A windowed aggregation of events and the key columns of its result."""

    aggregation: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ("window_start",)

    def start(
        self,
        spark: SparkSession,
        read_events: Callable[[SparkSession], DataFrame],
        sink_config: SinkConfig,
        lateness_seconds: int | None = None,
    ) -> StreamJob:
        """Start a stream that upserts the aggregate rows changed by each batch into the ``windows`` table."""
        events = read_events(with_max_shuffle_partitions(spark, _STATE_PARTITIONS))
        agg_df = self.aggregation(
            events
            if lateness_seconds is None
            else with_watermark(events, lateness_seconds)
        )
        table = MergeOnReadTable(
            spark,
            sink_config.path("windows"),
            agg_df.schema,
            make_upsert_merge(*self.keys),
        )
        return start_foreach_batch_sink(
            agg_df, sink_config, "windows", table.write, table.read, mode="update"
        )

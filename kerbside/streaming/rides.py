"""Streaming jobs for ride status, sessionization and delays between lifecycle steps.

By default these jobs include every event, however late. That would make the state store grow without bound, so they
are stateless: each batch is aggregated independently and merged with the stored results. Given a lateness threshold,
sessionization and step matching use Spark's stateful operators instead, and every row they write is final.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    session_window,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from kerbside.functions import clock
from kerbside.operators import lifecycle
from kerbside.operators.frames import create_empty_df, named, union_batches
from kerbside.operators.joins import prefilter_by_join_keys
from kerbside.operators.lifecycle import (
    PAYMENT_LEG,
    RESPONSE_LEG,
    Leg,
    join_leg_endpoints,
    extract_leg_endpoints,
)
from kerbside.operators.prepare import filter_event_types
from kerbside.operators.series import merge_sessions
from kerbside.session import run_concurrently
from kerbside.streaming.runtime import (
    SinkConfig,
    StreamJob,
    cached,
    start_foreach_batch_sink,
    start_parquet_sink,
)
from kerbside.streaming.tables import BatchLog, MergeOnReadTable
from kerbside.streaming.windows import with_watermark

LIVE_LEGS = (RESPONSE_LEG, PAYMENT_LEG)
MATCH_WINDOW_SECONDS = 2 * clock.HOUR

_GRID_SIDE = 4


def start_ride_status(events: DataFrame, sink_config: SinkConfig) -> StreamJob:
    """Maintain the per-ride ``status`` table and expose ride counts per status as the ``rides_by_status`` view."""
    spark = events.sparkSession
    steps = events.select("ride_id", "event_type", "timestamp")
    schema = lifecycle.compute_ride_milestones(steps).schema
    milestones = MergeOnReadTable(
        spark, sink_config.path("status"), schema, lifecycle.merge_milestones
    )

    def read_status() -> DataFrame:
        return lifecycle.derive_ride_status(milestones.read())

    def refresh_counts_view() -> None:
        read_status().groupBy("status").agg(
            count("*").alias("rides")
        ).createOrReplaceTempView("rides_by_status")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        milestones.write(lifecycle.compute_ride_milestones(batch), batch_id)
        refresh_counts_view()

    refresh_counts_view()
    return start_foreach_batch_sink(
        steps, sink_config, "status", write_batch, read_status
    )


def aggregate_closed_sessions(
    events: DataFrame, key: str, gap_seconds: int, lateness_seconds: int
) -> DataFrame:
    """Return a stream that emits each session once, after the watermark passes its end."""
    window = session_window("timestamp", f"{gap_seconds} seconds")
    sessions = (
        with_watermark(events, lateness_seconds)
        .groupBy(key, window)
        .agg(count("*").alias("event_count"))
    )
    bounds = named(
        session_start=col("session_window.start"), session_end=col("session_window.end")
    )
    return sessions.select(key, *bounds, "event_count")


def start_sessions(
    events: DataFrame,
    key: str,
    gap_seconds: int,
    sink_config: SinkConfig,
    lateness_seconds: int | None = None,
) -> StreamJob:
    """Maintain ``sessions`` per ``key``, including open ones. A late event that bridges two sessions merges them.

    A session ends ``gap_seconds`` after its last event; an event at exactly that time still extends it. With
    ``lateness_seconds``, the table holds only closed sessions; see :func:`aggregate_closed_sessions`.
    """
    if lateness_seconds is not None:
        return start_parquet_sink(
            aggregate_closed_sessions(events, key, gap_seconds, lateness_seconds),
            sink_config,
            "sessions",
        )
    event_time = col("timestamp")
    spans = events.select(
        key,
        *named(
            first_at=event_time, last_at=event_time, event_count=lit(1).cast("long")
        ),
    )
    merge = partial(
        merge_sessions,
        keys=[key],
        gap_seconds=gap_seconds,
        folds={"event_count": F.sum},
    )
    table = MergeOnReadTable(
        events.sparkSession, sink_config.path("sessions"), spans.schema, merge
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(merge(batch), batch_id)

    def read_sessions() -> DataFrame:
        bounds = named(
            session_start=col("first_at"),
            session_end=clock.add_seconds("last_at", gap_seconds),
        )
        return table.read().select(key, *bounds, "event_count")

    return start_foreach_batch_sink(
        spans, sink_config, "sessions", write_batch, read_sessions
    )


def _compute_step_delays(pairs: DataFrame) -> DataFrame:
    delay = clock.whole_seconds_between("from_time", "to_time").alias("delay_seconds")
    return pairs.select("leg", "ride_id", "from_event_id", "to_event_id", delay)


def join_streaming_step_pairs(
    events: DataFrame,
    lateness_seconds: int,
    legs: Sequence[Leg] = LIVE_LEGS,
    within_seconds: int = MATCH_WINDOW_SECONDS,
) -> DataFrame:
    """Match step pairs with a stream-stream join whose state is bounded by the watermark and time range condition.

    Skewed keys cannot be detected in advance on a stream, so every ride is salted over a small grid: a start event is
    replicated across all columns of one row, and an end event across all rows of one column.
    """

    def build_salted_side(side: str, salt_col: str, replica_col: str) -> DataFrame:
        salt = pmod(F.hash(spark_partition_id(), f"{side}_event_id"), _GRID_SIDE)
        endpoints = extract_leg_endpoints(events, legs, side).withColumn(salt_col, salt)
        replicated = endpoints.withColumn(
            replica_col, explode(lit(list(range(_GRID_SIDE))))
        )
        return with_watermark(replicated, lateness_seconds, f"{side}_time").alias(
            f"{side}_side"
        )

    from_df = build_salted_side("from", "grid_row", "grid_column")
    to_df = build_salted_side("to", "grid_column", "grid_row")
    keys_match = " AND ".join(
        f"from_side.{key} = to_side.{key}"
        for key in ("leg", "ride_id", "grid_row", "grid_column")
    )
    join_condition = expr(
        f"{keys_match} AND to_time >= from_time AND to_time <= from_time + INTERVAL {within_seconds} SECONDS"
    )
    return _compute_step_delays(
        from_df.join(to_df, join_condition).select(
            "from_side.*", "to_event_id", "to_time"
        )
    )


def start_step_matching(
    events: DataFrame,
    sink_config: SinkConfig,
    legs: Sequence[Leg] = LIVE_LEGS,
    within_seconds: int = MATCH_WINDOW_SECONDS,
    lateness_seconds: int | None = None,
) -> StreamJob:
    """Append to ``delays`` each pair of a ride's steps that occur in order and at most ``within_seconds`` apart.

    A pair is written once both events have arrived, in either order. Steps from prior batches are read from a
    date-partitioned log, pruned to the dates and rides relevant to the current batch. With ``lateness_seconds``, pairs
    come from :func:`join_streaming_step_pairs` instead.
    """
    if lateness_seconds is not None:
        return start_parquet_sink(
            join_streaming_step_pairs(events, lateness_seconds, legs, within_seconds),
            sink_config,
            "delays",
        )
    spark = events.sparkSession
    steps = filter_event_types(events, *lifecycle.get_leg_steps(legs))
    steps = steps.select("event_id", "ride_id", "event_type", "timestamp", "driver_id")
    step_log = BatchLog(
        spark, sink_config.path("steps"), steps.schema, dated_by="timestamp"
    )
    schema = join_streaming_step_pairs(
        create_empty_df(spark, steps.schema), 0, legs, within_seconds
    ).schema
    delay_log = BatchLog(spark, sink_config.path("delays"), schema)

    def read_prior_steps(new_steps: DataFrame, batch_id: int) -> DataFrame:
        earliest = clock.add_seconds("timestamp", -within_seconds)
        latest = clock.add_seconds("timestamp", within_seconds)
        day = explode(sequence(clock.utc_date(earliest), clock.utc_date(latest)))
        scan_range = new_steps.withColumn("day", day).agg(
            collect_set("day"), unix_micros(F.min(earliest)), unix_micros(F.max(latest))
        )
        days, *bounds = scan_range.first()
        in_range = col("timestamp").between(
            *[timestamp_micros(lit(bound).cast("long")) for bound in bounds]
        )
        return prefilter_by_join_keys(
            step_log.read_earlier(days, batch_id).filter(in_range),
            new_steps,
            ["ride_id"],
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as new_steps:
            candidates = new_steps.withColumn("is_new", lit(True))
            if batch_id > 0:
                candidates = union_batches(
                    candidates, read_prior_steps(new_steps, batch_id)
                )
            endpoints = [
                extract_leg_endpoints(candidates, legs, side, "is_new")
                for side in ("from", "to")
            ]
            pairs = join_leg_endpoints(*endpoints, within_seconds).filter(
                "from_is_new OR to_is_new"
            )
            run_concurrently(
                spark,
                partial(delay_log.write, _compute_step_delays(pairs), batch_id),
                partial(step_log.write, new_steps, batch_id),
            )

    return start_foreach_batch_sink(
        steps, sink_config, "delays", process_batch, delay_log.read
    )

"""Append-only user vectors, each written once at the cost of dropping late events.

Spark's watermark advances between micro-batches, so the rows it drops depend on batch boundaries. Here lateness
depends only on the data: an event is late if it lags the maximum event time of earlier ten-second arrival intervals
by more than the threshold. The output is therefore deterministic across reruns, restarts and crashes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from kerbside.functions import clock
from kerbside.functions.numeric import fill_null
from kerbside.operators.frames import create_empty_df
from kerbside.operators.riders import demographics_lookup
from kerbside.scratch import materialize
from kerbside.session import run_concurrently
from kerbside.sources import paths
from kerbside.sources.files import snapshot_parquet
from kerbside.streaming.lateness import (
    BATCH_SECONDS,
    get_max_timestamp_per_batch,
    with_lag,
)
from kerbside.streaming.runtime import SinkConfig, TableDerivedCache, StreamJob
from kerbside.streaming.tables import BatchLog
from kerbside.streaming.vectors import (
    VECTOR_COLUMNS,
    VECTOR_INPUT_COLUMNS,
    VECTOR_SECONDS,
    aggregate_window_vectors,
)
from kerbside.streaming.windows import LATENESS_SECONDS

_MICROS_PER_SECOND = 1_000_000
_MIN_TIME_SENTINEL = -(2**62)
_PROGRESS_SCHEMA = "batch timestamp, newest timestamp"


def _compact_watermark_progress(max_times: DataFrame) -> tuple[DataFrame, int]:
    """Compact the maximum event times per arrival interval into the two rows that later micro-batches need.

    One row covers the latest interval, which may still be open, and the other all prior intervals. The prior maximum
    is also returned, in microseconds, since it is a lower bound on the time that future messages are compared with.
    """
    micros = max_times.select(
        unix_micros("batch").alias("batch"), unix_micros("newest").alias("newest")
    )
    latest = micros.agg(F.max(struct("batch", "newest"))).first()[0] or (None, None)
    prior_max = (
        micros.filter(col("batch").isNull() | (col("batch") < latest[0]))
        .agg(F.max("newest"))
        .first()[0]
    )
    rows = [
        struct(*[timestamp_micros(lit(ts).cast("long")) for ts in row])
        for row in (latest, (None, prior_max))
    ]
    progress = (
        max_times.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .toDF("batch", "newest")
    )
    return progress, _MIN_TIME_SENTINEL if prior_max is None else prior_max


def start_finalized_vectors(
    events: DataFrame,
    load_users: Callable[[], DataFrame],
    sink_config: SinkConfig,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamJob:
    """Append each vector to ``user_vectors`` once its window has closed, and each late event to ``dropped``.

    ``open_vectors`` shows the current state of open windows. ``events`` must include ``message_id`` and
    ``enqueued_at``, and each micro-batch should read all available messages. A message read out of arrival order is
    evaluated as part of the latest arrival interval, so a finalized vector is never reopened.
    """
    spark = events.sparkSession
    arrival_interval = clock.period_start("enqueued_at", BATCH_SECONDS).alias("batch")
    events = events.select(
        "message_id", "enqueued_at", *VECTOR_INPUT_COLUMNS, arrival_interval
    )
    empty_df = create_empty_df(spark, events.select(*VECTOR_INPUT_COLUMNS).schema)
    user_cache = TableDerivedCache(load_users, demographics_lookup)
    state_dir = sink_config.path("open_windows")

    def build_vectors(df: DataFrame) -> DataFrame:
        return (
            user_cache.get()
            .join(aggregate_window_vectors(df), sift=True)
            .select(*VECTOR_COLUMNS)
        )

    def read_pending_events(batch_id: int) -> DataFrame:
        return (
            spark.read.schema(empty_df.schema).parquet(f"{state_dir}/{batch_id}/events")
            if batch_id >= 0
            else empty_df
        )

    vector_log = BatchLog(
        spark,
        sink_config.path("user_vectors"),
        build_vectors(empty_df).schema,
        dated_by="window_start",
    )
    dropped_log = BatchLog(
        spark,
        sink_config.path("dropped"),
        events.drop("batch").schema,
        dated_by="enqueued_at",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch)
        max_times = get_max_timestamp_per_batch(new_events)
        if batch_id:
            max_times = max_times.union(
                spark.read.schema(_PROGRESS_SCHEMA).parquet(
                    f"{state_dir}/{batch_id - 1}/progress"
                )
            )
        max_times = materialize(
            max_times.groupBy("batch").agg(F.max("newest").alias("newest"))
        )
        progress, prior_max = _compact_watermark_progress(max_times)
        lag_df = with_lag(new_events, max_times)
        is_late = fill_null(col("lag_seconds") > lateness_seconds, False)
        on_time_df = (
            lag_df.filter(~is_late)
            .select(*VECTOR_INPUT_COLUMNS)
            .union(read_pending_events(batch_id - 1))
        )
        window_end = (
            unix_micros(clock.period_start("timestamp", VECTOR_SECONDS))
            + VECTOR_SECONDS * _MICROS_PER_SECOND
        )
        is_closed = window_end <= prior_max - lateness_seconds * _MICROS_PER_SECOND
        run_concurrently(
            spark,
            lambda: vector_log.write(
                build_vectors(on_time_df.filter(is_closed)), batch_id
            ),
            lambda: dropped_log.write(lag_df.filter(is_late), batch_id),
            lambda: snapshot_parquet(
                on_time_df.filter(~is_closed), f"{state_dir}/{batch_id}/events"
            ),
        )
        snapshot_parquet(progress, f"{state_dir}/{batch_id}/progress")

    def read_open_vectors() -> DataFrame:
        committed_paths = paths.glob_paths(
            spark, f"{paths.escape(state_dir)}/*/progress"
        )
        return build_vectors(
            read_pending_events(
                max((int(path.split("/")[-2]) for path in committed_paths), default=-1)
            )
        )

    tables = {
        "user_vectors": vector_log.read,
        "open_vectors": read_open_vectors,
        "dropped": dropped_log.read,
    }
    return StreamJob(
        sink_config.start(
            "user_vectors", events.writeStream.foreachBatch(process_batch)
        ),
        tables,
    )

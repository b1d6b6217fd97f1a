"""The persisted ride log: a date-partitioned Parquet table of flattened events, deduplicated by ``event_id``."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from kerbside import schemas
from kerbside.functions import clock
from kerbside.operators.frames import create_empty_df
from kerbside.operators.joins import fits_broadcast, prefilter_by_join_keys
from kerbside.operators.ordering import get_first_row_per_key
from kerbside.operators.prepare import flatten_rides
from kerbside.operators.skew import MIN_HOT_ROWS, MIN_HOT_ROWS_SETTING
from kerbside.scratch import materialize
from kerbside.session import run_concurrently, get_shuffle_partitions
from kerbside.sources import paths
from kerbside.sources.messages import (
    QUARANTINE_SCHEMA,
    Encoding,
    accepted,
    get_rejected_messages,
    decode_messages_compact,
)

# A few hundred megabytes of flattened events, which a task can sort without spilling.
_EVENTS_PER_TASK = 400_000


def _deduplicate_conflicting_or_hot_ids(events_df: DataFrame) -> DataFrame:
    """Leave only the earliest row of each id whose rows differ in time or are too many for one task.

    Such ids are found from hashes and times alone, so the other events are not shuffled, and keep their copies.
    """
    id_hash = xxhash64("event_id")
    row_count = count("*")
    is_hot = row_count > int(
        events_df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS))
    )
    has_timestamp_conflict = (count("timestamp") < row_count) | (
        F.min("timestamp") < F.max("timestamp")
    )
    id_flags_df = events_df.groupBy(id_hash.alias("_id_hash")).agg(
        (is_hot | has_timestamp_conflict).alias("is_odd")
    )
    flagged_ids_df = materialize(id_flags_df.filter("is_odd").select("_id_hash"))
    if flagged_ids_df.isEmpty():
        return events_df
    if not fits_broadcast(flagged_ids_df):
        return get_first_row_per_key(events_df, ["event_id"], ["timestamp"])
    unflagged_df, flagged_df = (
        events_df.join(broadcast(flagged_ids_df), id_hash == col("_id_hash"), how)
        for how in ("anti", "semi")
    )
    return unflagged_df.unionByName(
        get_first_row_per_key(flagged_df, ["event_id"], ["timestamp"])
    )


def _insert_missing(
    df: DataFrame, path: str, key_column: str, time_column: str, min_tasks: int = 1
) -> None:
    """Append one row of ``df`` for each key not yet in the table. Idempotent, so an interrupted run can be retried.

    Rows with the same key must have the same ``time_column`` value, so that range partitioning by time co-locates them.
    """
    spark = df.sparkSession
    if paths.exists(spark, path):
        existing_keys_df = spark.read.schema(df.schema).parquet(path).select(key_column)
        df = df.join(
            prefilter_by_join_keys(existing_keys_df, df, [key_column]),
            key_column,
            "left_anti",
        )
    # Range partitioning by time spreads a high-volume day over many tasks, and gives each task few dates to write.
    num_partitions_arg = (
        [min_tasks] if min_tasks > get_shuffle_partitions(spark) else []
    )
    partitioned_df = df.repartitionByRange(
        *num_partitions_arg, time_column, key_column
    ).withColumn("event_date", clock.utc_date(time_column))
    deduplicated_df = get_first_row_per_key(
        partitioned_df, ["event_date", time_column, key_column], [key_column]
    )
    deduplicated_df.sortWithinPartitions("event_date", time_column).write.mode(
        "append"
    ).partitionBy("event_date").parquet(path)


@dataclass(frozen=True)
class RideLog:
    """The ``rides`` log, with each event's ``origin``, and its quarantine in ``folder``. Not safe for concurrent writers."""

    spark: SparkSession
    folder: str

    def events(self) -> DataFrame:
        schema = (
            flatten_rides(create_empty_df(self.spark, schemas.RIDE_EVENT))
            .withColumn("origin", lit(""))
            .schema
        )
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/rides")
            .select(*schema.names)
        )

    def quarantine(self) -> DataFrame:
        return (
            self.spark.read.schema(QUARANTINE_SCHEMA)
            .parquet(f"{self.folder}/rides_quarantine")
            .select(*QUARANTINE_SCHEMA.names)
        )

    def start_from(self, load_events: Callable[[], DataFrame]) -> None:
        """Bootstrap a new log from ``load_events``. Once that has succeeded, later calls do not load the events again."""
        if not paths.exists(self.spark, f"{self.folder}/rides/_SUCCESS"):
            self.merge_events(load_events())

    def merge_events(self, events_df: DataFrame) -> None:
        """Insert new flattened events with origin ``log``, treating rows with the same ``event_id`` as duplicates."""
        log_events_df = _deduplicate_conflicting_or_hot_ids(events_df).withColumn(
            "origin", lit("log")
        )
        min_tasks = math.ceil(events_df.count() / _EVENTS_PER_TASK)
        _insert_missing(
            log_events_df, f"{self.folder}/rides", "event_id", "timestamp", min_tasks
        )

    def merge_messages(
        self, messages_df: DataFrame, encoding: Encoding = "json"
    ) -> None:
        """Insert new events from ``messages_df`` with origin ``topic``, keeping the lowest ``message_id`` per event."""
        decoded_df = materialize(
            decode_messages_compact(messages_df, schemas.RIDE_EVENT, encoding)
        )
        valid_df = flatten_rides(accepted(decoded_df, schemas.RIDE_EVENT, "message_id"))
        deduplicated_df = get_first_row_per_key(valid_df, ["event_id"], ["message_id"])
        events_df = deduplicated_df.drop("message_id").withColumn(
            "origin", lit("topic")
        )
        run_concurrently(
            self.spark,
            lambda: _insert_missing(
                events_df, f"{self.folder}/rides", "event_id", "timestamp"
            ),
            lambda: _insert_missing(
                get_rejected_messages(decoded_df),
                f"{self.folder}/rides_quarantine",
                "message_id",
                "enqueued_at",
            ),
        )

    def catch_up(self, stream_df: DataFrame, encoding: Encoding = "json") -> None:
        """Merge the messages that have arrived on the stream since the last call. Offsets are stored in ``checkpoints``."""
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.merge_messages(batch_df, encoding)
        )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{self.folder}/checkpoints/rides"
        )
        query.awaitTermination()

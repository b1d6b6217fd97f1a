"""Ingest streams into tables: raw archives, flattened logs, enriched events and outlier scores."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from kerbside import schemas, steps
from kerbside.functions import clock
from kerbside.ml.anomalies import OutlierModel, feature_value
from kerbside.operators.frames import create_empty_df
from kerbside.operators.prepare import (
    filter_event_types,
    flatten_rides,
    flatten_venues,
    with_time_parts,
    with_weekend_flag,
)
from kerbside.operators.venues import relation_labeller
from kerbside.session import run_concurrently
from kerbside.sources.messages import (
    QUARANTINE_SCHEMA,
    Encoding,
    accepted,
    get_rejected_messages,
    ride_events,
    decode_messages_compact,
)
from kerbside.streaming.runtime import (
    BatchWriter,
    SinkConfig,
    TableDerivedCache,
    StreamJob,
    cached,
    start_foreach_batch_sink,
    start_parquet_sink,
)
from kerbside.streaming.tables import BatchLog


def start_archive(messages: DataFrame, sink_config: SinkConfig) -> StreamJob:
    """Copy raw messages to ``archive``, partitioned by arrival date. Replay them with a ``FolderTopic``."""
    dated_messages = messages.withColumn("enqueued_date", clock.utc_date("enqueued_at"))
    return start_parquet_sink(dated_messages, sink_config, "archive", "enqueued_date")


def _start_decoding(
    messages: DataFrame,
    schema: StructType,
    encoding: Encoding,
    flatten: Callable[[DataFrame], DataFrame],
    sink_config: SinkConfig,
    name: str,
    writers: Sequence[BatchWriter],
) -> StreamJob:
    """Decode each batch once, passing flattened records to all ``writers`` and rejects to ``<name>_quarantine``."""
    table = f"{name}_quarantine"
    quarantine = BatchLog(
        messages.sparkSession,
        sink_config.path(table),
        QUARANTINE_SCHEMA,
        dated_by="enqueued_at",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(decode_messages_compact(batch, schema, encoding)) as decoded:
            records = flatten(accepted(decoded, schema, "message_id"))
            write_tasks = [partial(write, records, batch_id) for write in writers]
            run_concurrently(
                batch.sparkSession,
                *write_tasks,
                partial(quarantine.write, get_rejected_messages(decoded), batch_id),
            )

    return StreamJob(
        sink_config.start(name, messages.writeStream.foreachBatch(process_batch)),
        {table: quarantine.read},
    )


def get_flat_message_schema(spark: SparkSession) -> StructType:
    """Return the schema of a flattened ride event, including ``message_id``."""
    return flatten_rides(
        create_empty_df(
            spark, StructType([schemas.MESSAGE["message_id"], *schemas.RIDE_EVENT])
        )
    ).schema


def start_ride_ingest(
    messages: DataFrame,
    sink_config: SinkConfig,
    *extra_writers: BatchWriter,
    encoding: Encoding = "json",
) -> StreamJob:
    """Write flattened ride events to the mirrored ``rides`` log and malformed messages to ``rides_quarantine``.

    The log is exposed as the ``all_rides`` view. Every batch of flattened events is also passed to ``extra_writers``.
    """
    spark = messages.sparkSession
    path = sink_config.path("rides")
    mirrors = sink_config.mirrors("rides")
    log = BatchLog(
        spark,
        path,
        get_flat_message_schema(spark),
        mirrors,
        dated_by="timestamp",
        view="all_rides",
    )
    writers = [log.write, *extra_writers]
    job = _start_decoding(
        messages,
        schemas.RIDE_EVENT,
        encoding,
        flatten_rides,
        sink_config,
        "rides",
        writers,
    )
    return job + StreamJob([], {"rides": log.read})


def start_venue_ingest(
    venues: DataFrame, sink_config: SinkConfig, encoding: Encoding | None = None
) -> StreamJob:
    """Write flattened venue events to the mirrored ``venues`` log, exposed as the ``venues_received`` view.

    ``venues`` is a stream of nested events or, if an ``encoding`` is given, of topic messages.
    """
    spark = venues.sparkSession
    schema = flatten_venues(create_empty_df(spark, schemas.VENUE_EVENT)).schema
    log = BatchLog(
        spark,
        sink_config.path("venues"),
        schema,
        sink_config.mirrors("venues"),
        view="venues_received",
    )
    if not encoding:
        return start_foreach_batch_sink(
            flatten_venues(venues), sink_config, "venues", log.write, log.read
        )
    job = _start_decoding(
        venues,
        schemas.VENUE_EVENT,
        encoding,
        flatten_venues,
        sink_config,
        "venues",
        [log.write],
    )
    return job + StreamJob([], {"venues": log.read})


class EnrichedRides:
    """Flattened events enriched with calendar fields and their venue relation, exposed as the ``enriched_rides`` view.

    ``load_venues`` is called for every batch, so newly arrived venues apply to subsequent rides.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink_config: SinkConfig,
        events: StructType,
        load_venues: Callable[[], DataFrame],
    ):
        base_schema = with_weekend_flag(
            with_time_parts(create_empty_df(spark, events))
        ).schema
        schema = StructType(
            [
                *base_schema,
                *[
                    StructField(name, StringType())
                    for name in ("event_relation", "event_name")
                ],
            ]
        )
        self.log = BatchLog(
            spark,
            sink_config.path("enriched"),
            schema,
            dated_by="timestamp",
            view="enriched_rides",
        )
        self.labeller = TableDerivedCache(load_venues, relation_labeller)

    def write(self, events: DataFrame, batch_id: int) -> None:
        self.log.write(
            with_weekend_flag(with_time_parts(events)).transform(self.labeller.get()),
            batch_id,
        )


def start_enrichment(
    events: DataFrame, load_venues: Callable[[], DataFrame], sink_config: SinkConfig
) -> StreamJob:
    """Maintain the ``enriched`` table; see :class:`EnrichedRides`."""
    enriched = EnrichedRides(
        events.sparkSession, sink_config, events.schema, load_venues
    )
    return start_foreach_batch_sink(
        events, sink_config, "enriched", enriched.write, enriched.log.read
    )


def start_live_requests(
    events: DataFrame, sink_config: SinkConfig, echo: bool = False
) -> StreamJob:
    """Maintain ``requests``, exposed as the ``requested_rides`` view. With ``echo``, print each new row as JSON."""
    path = sink_config.path("requests")
    log = BatchLog(
        events.sparkSession,
        path,
        events.schema,
        dated_by="timestamp",
        view="requested_rides",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if echo:
            for (line,) in batch.selectExpr("to_json(struct(*))").toLocalIterator():
                print(line)

    return start_foreach_batch_sink(
        filter_event_types(events, steps.REQUESTED),
        sink_config,
        "requests",
        write_batch,
        log.read,
    )


def start_scoring(
    messages: DataFrame,
    model: OutlierModel,
    sink_config: SinkConfig,
    encoding: Encoding = "json",
) -> StreamJob:
    """Append an outlier score for each ride completion to ``scores``. Each message is scored independently."""
    completions = filter_event_types(
        ride_events(messages, "message_id", encoding=encoding), steps.COMPLETED
    )
    traffic_code = feature_value("traffic_code").cast("int").alias("traffic_code")
    scores = model.score(completions).select(
        "message_id",
        "event_id",
        "ride_id",
        traffic_code,
        "anomaly",
        "outlier_score",
        "is_outlier",
    )
    return start_parquet_sink(scores, sink_config, "scores")

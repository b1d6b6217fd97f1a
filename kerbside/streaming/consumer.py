"""End-to-end consumer that turns the ride and venue topics into flattened logs, enriched events and user vectors."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.sources.messages import Encoding
from kerbside.streaming.ingest import (
    EnrichedRides,
    get_flat_message_schema,
    start_ride_ingest,
    start_venue_ingest,
)
from kerbside.streaming.runtime import SinkConfig, StreamJob
from kerbside.streaming.vectors import UserVectors


def start_consumer(
    ride_messages: DataFrame,
    venues: DataFrame,
    load_users: Callable[[], DataFrame],
    sink_config: SinkConfig,
    ride_encoding: Encoding = "json",
    venue_encoding: Encoding | None = None,
) -> StreamJob:
    """Maintain the mirrored ``rides``, ``venues`` and ``user_vectors`` tables, plus ``enriched`` and quarantine tables.

    Each topic is read and decoded once, however many tables it feeds. ``load_users`` returns user demographics.
    ``venues`` is a stream of nested events or, if ``venue_encoding`` is given, of topic messages.
    """
    spark = ride_messages.sparkSession
    venue_job = start_venue_ingest(venues, sink_config, venue_encoding)
    try:
        event_schema = get_flat_message_schema(spark)
        enriched = EnrichedRides(
            spark, sink_config, event_schema, venue_job.tables["venues"]
        )
        vectors = UserVectors(spark, sink_config, event_schema, load_users)
        # Process the venue backlog first so that it is available to enrich the first ride batch.
        venue_job.catch_up()
        ride_job = start_ride_ingest(
            ride_messages,
            sink_config,
            enriched.write,
            vectors.write,
            encoding=ride_encoding,
        )
    except BaseException:
        venue_job.stop()
        raise
    return (
        venue_job
        + ride_job
        + StreamJob([], {"enriched": enriched.log.read, "user_vectors": vectors.read})
    )

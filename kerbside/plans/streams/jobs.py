"""Streaming jobs. Each is configured by ``options`` and returns the output table it maintains.

Late events are always processed unless ``lateness_seconds`` sets a threshold.
"""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, sha2

from kerbside.functions import clock
from kerbside.ml import segments
from kerbside.ml.anomalies import OutlierModel
from kerbside.operators import riders
from kerbside.operators.prepare import ALL_TIME, Period
from kerbside.scratch import materialize
from kerbside.session import run_concurrently
from kerbside.sources.messages import Encoding, ride_events
from kerbside.sources.tables import Tables
from kerbside.sources.topics import Topic
from kerbside.streaming import ingest, lateness, rides, vectors, windows
from kerbside.streaming.consumer import start_consumer
from kerbside.streaming.emissions import start_emission_totals
from kerbside.streaming.final_vectors import start_finalized_vectors
from kerbside.streaming.options import RUN_ONCE, StreamOptions

log = logging.getLogger(__name__)


def _read_venue_stream(
    tables: Tables, topic: Topic | None, encoding: Encoding
) -> tuple[DataFrame, Encoding | None]:
    """Return the venue stream and its encoding, which is ``None`` for the already decoded ``venue_events`` table."""
    return (
        (topic.stream(tables.spark), encoding)
        if topic
        else (tables.stream("venue_events"), None)
    )


def archive_raw_topic(
    spark: SparkSession, data_dir: str, options: StreamOptions = RUN_ONCE
) -> DataFrame:
    """Archive the raw ride topic to Parquet for replay and return each payload's size and checksum."""
    job = ingest.start_archive(
        options.messages(Tables(spark, data_dir)), options.destination(spark)
    )
    fingerprint_cols = octet_length("value").alias("value_bytes"), sha2(
        "value", 256
    ).alias("value_sha256")
    return (
        job.wait()
        .read("archive")
        .select("message_id", "topic_partition", "enqueued_at", *fingerprint_cols)
    )


def ingest_ride_topic(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    mirror_dir: str | None = None,
) -> DataFrame:
    """Decode the ride topic into a flattened, mirrored event log and quarantine malformed messages."""
    messages_df = options.messages(Tables(spark, data_dir, spread=True))
    job = ingest.start_ride_ingest(
        messages_df, options.mirrored(spark, mirror_dir), encoding=options.encoding
    )
    return job.wait().read("rides")


def ingest_venue_topic(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    mirror_dir: str | None = None,
) -> DataFrame:
    """Flatten the venue topic into a mirrored log, reading the ``venue_events`` table if no topic is set."""
    venues_df, encoding = _read_venue_stream(
        Tables(spark, data_dir), options.topic, options.encoding
    )
    return (
        ingest.start_venue_ingest(
            venues_df, options.mirrored(spark, mirror_dir), encoding
        )
        .wait()
        .read("venues")
    )


def enrich_ride_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions = RUN_ONCE
) -> DataFrame:
    """Enrich streaming ride events with calendar columns and flag rides to or from a venue."""
    tables = Tables(spark, data_dir, spread=True)
    job = ingest.start_enrichment(
        options.events(tables), tables.venues_so_far, options.destination(spark)
    )
    added_cols = (
        "month",
        "day",
        "hour",
        "day_of_week",
        "day_of_year",
        "is_weekend",
        "event_relation",
        "event_name",
    )
    return job.wait().read("enriched").select("event_id", *added_cols)


def live_requested_rides(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    echo: bool = False,
) -> DataFrame:
    """Expose incoming ride requests in the ``requested_rides`` view, which can be queried while the stream runs."""
    job = ingest.start_live_requests(
        options.events(Tables(spark, data_dir)), options.destination(spark), echo
    )
    return job.wait().read("requests")


def stream_consumer_job(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    mirror_dir: str | None = None,
    venue_topic: Topic | None = None,
) -> DataFrame:
    """Consume the ride and venue topics into flattened logs and enriched events; return the 10-second user vectors."""
    tables = Tables(spark, data_dir, spread=True)
    venues_df, venue_encoding = _read_venue_stream(
        tables, venue_topic, options.encoding
    )
    job = start_consumer(
        options.messages(tables),
        venues_df,
        partial(tables.read_or_empty, "users_static"),
        options.mirrored(spark, mirror_dir),
        ride_encoding=options.encoding,
        venue_encoding=venue_encoding,
    )
    return job.wait().read("user_vectors")


def stream_vectors_with_late_drop(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    lateness_seconds: int = windows.LATENESS_SECONDS,
) -> DataFrame:
    """Emit each 10-second user vector once, dropping events that arrive more than ``lateness_seconds`` late.

    As in ``late_event_report``, lateness is relative to the latest event received in any earlier 10-second interval.
    Dropped events are written to ``dropped``; ``dropped_events`` is their count across all runs, repeated on every row.
    Without a live topic no further input is expected, so the windows that are still open are also returned.
    """
    tables = Tables(spark, data_dir, spread=True)
    messages_df = options.messages(tables, whole_backlog=True)
    events_df = ride_events(
        messages_df, "message_id", "enqueued_at", encoding=options.encoding
    )
    load_users = partial(tables.read_or_empty, "users_static")
    job = start_finalized_vectors(
        events_df, load_users, options.destination(spark), lateness_seconds
    ).wait()
    dropped_count = job.read("dropped").count()
    emitted_df = job.read("user_vectors")
    log.info(
        "Dropped %d events that were more than %d seconds late",
        dropped_count,
        lateness_seconds,
    )
    result_df = (
        emitted_df if options.topic else emitted_df.union(job.read("open_vectors"))
    )
    return result_df.withColumn("dropped_events", lit(dropped_count).cast("long"))


def backfill_user_vectors(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Backfill the consumer's 10-second user vectors from the stored event log in a single batch."""
    tables = Tables(spark, data_dir, period)
    return vectors.build_enriched_vectors(
        tables.events(), tables.read_or_empty("users_static")
    )


def upsert_latest_user_vectors(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    snapshot_seconds: int = clock.MINUTE,
) -> DataFrame:
    """Upsert each rider's profile as events arrive and maintain a consolidated snapshot.

    The snapshot is overwritten about every ``snapshot_seconds`` while the stream runs, and again when it finishes.
    """
    tables = Tables(spark, data_dir)
    destination = options.destination(spark)
    events_df = options.events(tables)
    load_users = partial(tables.read_or_empty, "users_static")
    job = vectors.start_user_profiles(
        events_df, tables.venues_so_far, load_users, destination, snapshot_seconds
    )
    profiles_df = job.wait().read("profiles")
    return (
        profiles_df
        if options.read_only
        else vectors.write_consolidated_snapshot(profiles_df, destination)
    )


def segment_streamed_riders(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    model_dir: str | None = None,
    venue_topic: Topic | None = None,
) -> DataFrame:
    """Run the consumer until it catches up, then assign the riders in its output to the saved segments.

    Encodings, scaling and centroids come from the model in ``model_dir`` (default: the output directory). A model is
    fitted on the stored log only if none exists. ``distance_to_mean`` is a rider's distance from the training mean.
    """
    options = replace(options, output_dir=options.destination(spark).folder)
    history_tables = Tables(spark, data_dir)
    output_tables = Tables(spark, options.output_dir)

    def build_training_profiles() -> DataFrame:
        features_df = riders.user_features(
            history_tables.events(), history_tables.venues()
        )
        return materialize(
            riders.merge_profiles(
                features_df, history_tables.read("users_static"), "inner"
            )
        )

    model, vectors_df = run_concurrently(
        spark,
        lambda: segments.load_or_fit(
            spark, model_dir or options.output_dir, build_training_profiles
        ),
        lambda: stream_consumer_job(spark, data_dir, options, venue_topic=venue_topic),
    )
    totals_df = materialize(vectors.aggregate_vector_totals(vectors_df))
    features_df = riders.user_features(
        output_tables.ride_log(), output_tables.venue_log()
    )
    assignments_df = model.assign(
        riders.merge_profiles(features_df, totals_df, "inner")
    ).withColumn("k", lit(len(model.centres)))
    return totals_df.join(
        assignments_df.select(
            "user_id", "k", "cluster", "distance", "distance_to_mean"
        ),
        "user_id",
    )


def score_new_rides(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the topic's completed rides with the saved outlier model, fitting one on the event log if none exists."""
    tables = Tables(spark, data_dir)
    destination = options.destination(spark)
    model = OutlierModel.load_or_fit(
        spark, model_dir or destination.folder, tables.events
    )
    return (
        ingest.start_scoring(
            options.messages(tables), model, destination, options.encoding
        )
        .wait()
        .read("scores")
    )


def _run_monitor(
    tables: Tables,
    options: StreamOptions,
    aggregation: windows.WindowedAggregation,
    lateness_seconds: int | None,
) -> DataFrame:
    def read_event_stream(session: SparkSession) -> DataFrame:
        return options.events(replace(tables, spark=session))

    job = aggregation.start(
        tables.spark,
        read_event_stream,
        options.destination(tables.spark),
        lateness_seconds,
    )
    return job.wait().read("windows")


def stream_request_completion_counts(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Monitor requests per hour and completions per minute."""
    aggregation = windows.WindowedAggregation(
        windows.request_completion_counts, keys=["metric", "window_start"]
    )
    return _run_monitor(Tables(spark, data_dir), options, aggregation, lateness_seconds)


def stream_five_minute_kpis(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Monitor cancellations, trip duration, revenue, surge and ratings in five-minute windows."""
    return _run_monitor(
        Tables(spark, data_dir),
        options,
        windows.WindowedAggregation(windows.window_kpis),
        lateness_seconds,
    )


def stream_sliding_fare(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Monitor the mean fare of completed rides over a five-minute window that slides every minute."""
    return _run_monitor(
        Tables(spark, data_dir),
        options,
        windows.WindowedAggregation(windows.sliding_fare),
        lateness_seconds,
    )


def stream_approx_hourly_rides(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Monitor approximate distinct counts of requested rides and riders per hour."""
    aggregation = windows.WindowedAggregation(
        windows.approx_hourly_rides, keys=["hour_start"]
    )
    return _run_monitor(Tables(spark, data_dir), options, aggregation, lateness_seconds)


def stream_hourly_emissions(
    spark: SparkSession, data_dir: str, options: StreamOptions = RUN_ONCE
) -> DataFrame:
    """Monitor hourly CO2 emissions by powertrain as rides are completed."""
    tables = Tables(spark, data_dir)
    load_drivers = partial(tables.read_if_present, "drivers_static")
    return (
        start_emission_totals(
            options.events(tables), load_drivers, options.destination(spark)
        )
        .wait()
        .read("emissions")
    )


def stream_ride_sessions(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    gap_seconds: int = 2 * clock.MINUTE,
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Sessionize events by ride, starting a new session after more than ``gap_seconds`` of inactivity."""
    events_df = options.events(Tables(spark, data_dir))
    destination = options.destination(spark)
    return (
        rides.start_sessions(
            events_df, "ride_id", gap_seconds, destination, lateness_seconds
        )
        .wait()
        .read("sessions")
    )


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    gap_seconds: int = 3 * clock.MINUTE,
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Sessionize events by user, starting a new session after more than ``gap_seconds`` of inactivity."""
    events_df = options.events(Tables(spark, data_dir))
    destination = options.destination(spark)
    return (
        rides.start_sessions(
            events_df, "user_id", gap_seconds, destination, lateness_seconds
        )
        .wait()
        .read("sessions")
    )


def stream_response_times(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = RUN_ONCE,
    within_seconds: int = rides.MATCH_WINDOW_SECONDS,
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Compute live response and payment delays by matching each ride's steps, regardless of arrival order."""
    events_df = options.events(Tables(spark, data_dir))
    destination = options.destination(spark)
    job = rides.start_step_matching(
        events_df, destination, rides.LIVE_LEGS, within_seconds, lateness_seconds
    )
    return job.wait().read("delays")


def stream_ride_status(
    spark: SparkSession, data_dir: str, options: StreamOptions = RUN_ONCE
) -> DataFrame:
    """Maintain the current status of each ride, handling out-of-order events."""
    job = rides.start_ride_status(
        options.events(Tables(spark, data_dir)), options.destination(spark)
    )
    return job.wait().read("status")


def late_event_report(
    spark: SparkSession, data_dir: str, lateness_seconds: int = windows.LATENESS_SECONDS
) -> DataFrame:
    """Report how many messages per hour a lateness threshold would drop, to help tune the threshold."""
    events_df = ride_events(
        Tables(spark, data_dir).read("ride_messages"), "enqueued_at"
    )
    return lateness.build_late_event_report(events_df, lateness_seconds)

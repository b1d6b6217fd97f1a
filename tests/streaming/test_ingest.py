"""Tests for topic ingestion: mirroring, quarantine, live views and failure recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from kerbside import steps
from kerbside.plans.places.jobs import venue_direction
from kerbside.plans.streams import jobs
from kerbside.sources.messages import publish_events
from kerbside.sources.tables import Tables
from kerbside.sources.topics import FolderTopic
from kerbside.streaming import ingest
from kerbside.streaming.consumer import start_consumer
from kerbside.streaming.options import StreamOptions
from kerbside.streaming.rides import start_ride_status
from kerbside.streaming.runtime import SinkConfig, start_console_sink, start_memory_sink
from tests.support.compare import as_mapping, as_tuples, as_values, assert_same_rows
from tests.support.rows import (
    append_table_file,
    at,
    make_event,
    frame,
    message,
    place,
    venue,
)

VENUE_LOCATION = (40.5, -3.5)


def make_request_to_venue(ride_id):
    return make_event(
        ride_id,
        steps.REQUESTED,
        **place("pickup", (41.0, -3.0)),
        **place("dropoff", VENUE_LOCATION),
    )


def test_each_message_is_written_once_to_mirrored_log_or_quarantine(
    spark, odd_dir, tmp_path
):
    rides_df = jobs.ingest_ride_topic(
        spark, odd_dir, StreamOptions(str(tmp_path / "main")), str(tmp_path / "mirror")
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "mirror" / "rides")).select(
            *rides_df.columns
        ),
        rides_df,
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "main" / "rides_quarantine"))
    messages_df = Tables(spark, odd_dir).read("ride_messages")
    assert_same_rows(
        quarantine_df.select(*messages_df.columns),
        messages_df.join(rides_df, "message_id", "left_anti"),
    )


def test_mirror_failure_stops_all_queries_and_recovers_on_restart(spark, tmp_path):
    append_table_file(tmp_path, "ride_messages", message(make_request_to_venue("r")))
    append_table_file(tmp_path, "venue_events", venue("Gig", VENUE_LOCATION))
    data_dir, main_dir, mirror_dir = (
        str(tmp_path / name) for name in ("", "main", "mirror")
    )
    blocking_file = tmp_path / "mirror" / "rides"
    blocking_file.parent.mkdir()
    blocking_file.write_text("in the way")
    with pytest.raises(StreamingQueryException):
        jobs.stream_consumer_job(
            spark, data_dir, StreamOptions(main_dir, every="1 second"), mirror_dir
        )
    assert not spark.streams.active

    blocking_file.unlink()
    assert as_values(
        jobs.stream_consumer_job(spark, data_dir, StreamOptions(main_dir), mirror_dir),
        "total_rides",
    ) == [1]
    for table in ("rides", "venues", "user_vectors"):
        replica_dfs = [
            spark.read.parquet(f"{output_dir}/{table}", recursiveFileLookup=True)
            for output_dir in (main_dir, mirror_dir)
        ]
        assert replica_dfs[0].count() == 1
        assert_same_rows(*replica_dfs)


@pytest.mark.parametrize("encoding", ["json", "avro"])
def test_end_to_end_from_topics_to_analysis_without_other_tables(
    spark, request, tmp_path, encoding
):
    if encoding == "avro":
        request.getfixturevalue("avro_package")
    ride_topic, venue_topic = (
        FolderTopic(str(tmp_path / "topics" / name)) for name in ("rides", "venues")
    )
    rides_df = frame(spark, "ride_events", make_request_to_venue("r"))
    venues_df = frame(spark, "venue_events", venue("Gig", VENUE_LOCATION))
    publish_events(rides_df, venues_df, ride_topic, venue_topic, encoding)
    data_dir = str(tmp_path / "data")

    options = StreamOptions(data_dir, ride_topic, encoding)
    vectors_df = jobs.stream_consumer_job(
        spark, data_dir, options, venue_topic=venue_topic
    )
    assert as_tuples(vectors_df, "user_id", "avg_dropoff_latitude", "age") == [
        ("u", 40.5, None)
    ]
    assert as_tuples(spark.table("enriched_rides"), "event_relation", "event_name") == [
        ("to_event", "Gig")
    ]
    assert as_values(spark.table("venues_received"), "event_name") == ["Gig"]
    assert as_values(jobs.stream_ride_status(spark, data_dir, options), "status") == [
        "pending"
    ]
    assert as_values(venue_direction(spark, data_dir), "event_direction") == ["coming"]


def test_archive_replay_matches_source_topic(spark, odd_dir, tmp_path):
    archived_df = jobs.archive_raw_topic(spark, odd_dir, StreamOptions(str(tmp_path)))
    archive_topic = FolderTopic(str(tmp_path / "archive"))
    assert_same_rows(
        archive_topic.read(spark), Tables(spark, odd_dir).read("ride_messages")
    )
    assert_same_rows(
        jobs.archive_raw_topic(spark, odd_dir, StreamOptions(topic=archive_topic)),
        archived_df,
    )


def test_venues_added_mid_stream_enrich_subsequent_rides(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    append_table_file(tmp_path, "ride_events", make_request_to_venue("before"))
    sink_config = SinkConfig(str(tmp_path / "output"), every="100 milliseconds")
    with ingest.start_enrichment(
        tables.event_stream(), tables.venues_so_far, sink_config
    ) as job:
        job.catch_up()
        append_table_file(tmp_path, "venue_events", venue("Gig", VENUE_LOCATION))
        append_table_file(tmp_path, "ride_events", make_request_to_venue("after"))
        job.catch_up()
        assert as_mapping(spark.table("enriched_rides"), "ride_id", "event_name") == {
            "before": "none",
            "after": "Gig",
        }


def test_live_requests_are_queryable_and_printed_while_streaming(
    spark, tmp_path, capsys
):
    append_table_file(tmp_path, "ride_events", make_event("started", steps.STARTED))
    sink_config = SinkConfig(str(tmp_path / "output"), every="100 milliseconds")
    with ingest.start_live_requests(
        Tables(spark, str(tmp_path)).event_stream(), sink_config, echo=True
    ) as job:
        for expected_ids in (["first"], ["first", "second"]):
            append_table_file(
                tmp_path, "ride_events", make_request_to_venue(expected_ids[-1])
            )
            job.catch_up()
            assert (
                as_values(spark.sql("SELECT ride_id FROM requested_rides"), "ride_id")
                == expected_ids
            )
        append_table_file(
            tmp_path, "ride_events", *[make_request_to_venue("crowd")] * 30
        )
        job.catch_up()
    stdout = capsys.readouterr().out
    assert "second" in stdout and stdout.count("crowd") == 30


def test_writes_to_memory_and_console_sinks(spark, tmp_path):
    append_table_file(
        tmp_path,
        "ride_events",
        make_event("r", steps.REQUESTED),
        make_event("r", steps.STARTED),
    )
    events_df = Tables(spark, str(tmp_path)).event_stream()
    sink_config = SinkConfig(str(tmp_path / "output"))
    memory_job = start_memory_sink(
        events_df.groupBy("ride_id").count(), sink_config, "events_per_ride"
    )
    console_job = start_console_sink(events_df.select("ride_id"), sink_config)
    assert as_tuples((memory_job + console_job).wait().read("events_per_ride")) == [
        ("r", 2)
    ]
    assert console_job.queries[0].lastProgress.sink.numOutputRows == 2


def test_table_is_readable_while_another_job_writes_to_it(spark, tmp_path):
    append_table_file(tmp_path, "ride_events", make_event("r", steps.REQUESTED))
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    sink_config = SinkConfig(output_dir, every="100 milliseconds")
    with start_ride_status(Tables(spark, data_dir).event_stream(), sink_config) as job:
        job.catch_up()
        append_table_file(tmp_path, "ride_events", make_event("r", steps.COMPLETED))
        job.catch_up()
        status_df = jobs.stream_ride_status(
            spark, data_dir, StreamOptions(output_dir, read_only=True)
        )
        assert as_values(status_df, "status") == ["completed"]
        assert job.queries[0].isActive


def test_vehicle_update_applies_to_emissions_of_subsequent_rides(spark, tmp_path):
    options = StreamOptions(str(tmp_path / "output"))
    for driver_id in ("someone else", "d"):
        append_table_file(
            tmp_path,
            "drivers_static",
            {"driver_id": driver_id, "vehicle": "Van (Electric)"},
        )
        append_table_file(
            tmp_path,
            "ride_events",
            make_event("r", steps.COMPLETED, driver_id="d", distance_km=10.0),
        )
        emissions_df = jobs.stream_hourly_emissions(spark, str(tmp_path), options)
    assert as_mapping(emissions_df, "powertrain", "total_grams") == {
        "Unknown": 1800,
        "Electric": 1240,
    }


def test_users_added_mid_stream_enrich_subsequent_vectors(spark, tmp_path):
    append_table_file(
        tmp_path, "ride_messages", message(make_event("r", steps.REQUESTED))
    )
    append_table_file(tmp_path, "venue_events")
    tables = Tables(spark, str(tmp_path))
    sink_config = SinkConfig(str(tmp_path / "output"), every="100 milliseconds")
    streams = tables.stream("ride_messages"), tables.stream("venue_events")
    with start_consumer(
        *streams, lambda: tables.read_or_empty("users_static"), sink_config
    ) as job:
        job.catch_up()
        append_table_file(tmp_path, "users_static", {"user_id": "u", "age": 30})
        append_table_file(
            tmp_path, "ride_messages", message(make_event("r", steps.STARTED, 60))
        )
        job.catch_up()
        assert as_mapping(job.read("user_vectors"), "window_start", "age") == {
            at(0): None,
            at(60): 30,
        }

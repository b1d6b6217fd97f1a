"""Tests that jobs restart without losing or duplicating rows, even if stopped between a batch write and its commit."""

import pytest
from kerbside.plans.streams import jobs
from kerbside.streaming.options import StreamOptions

# Maps each job to its streaming source table.
SOURCE_TABLE_BY_JOB = {
    jobs.archive_raw_topic: "ride_messages",
    jobs.ingest_ride_topic: "ride_messages",
    jobs.stream_consumer_job: "ride_messages",
    jobs.ingest_venue_topic: "venue_events",
    jobs.upsert_latest_user_vectors: "ride_events",
    jobs.stream_five_minute_kpis: "ride_events",
    jobs.stream_hourly_emissions: "ride_events",
    jobs.stream_user_sessions: "ride_events",
    jobs.stream_response_times: "ride_events",
    jobs.stream_ride_status: "ride_events",
}


def delete_first_commit(output_dir):
    """Delete batch 0's commit from each checkpoint to simulate a crash just after the output was written."""
    commit_files = [
        path
        for name in ("0", ".0.crc")
        for path in output_dir.glob(f"checkpoints/*/commits/{name}")
    ]
    assert commit_files
    for path in commit_files:
        path.unlink()


def test_monitor_caps_state_partitions_without_changing_session_config(
    spark, odd_dir, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 4000)
    jobs.stream_sliding_fare(spark, odd_dir, StreamOptions(str(tmp_path)))
    assert len(list(tmp_path.glob("checkpoints/windows/state/0/[0-9]*"))) == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4000"

"""Tests for late events: jobs without a watermark include them, and jobs with one drop and report them."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kerbside import steps
from kerbside.plans.definitions import load_sql_definition
from kerbside.plans.streams import jobs
from kerbside.sources.messages import ride_events
from kerbside.sources.tables import Tables
from kerbside.sources.topics import FolderTopic
from kerbside.steps import ASSIGNED, COMPLETED, REQUESTED
from kerbside.streaming import lateness, vectors
from kerbside.streaming.options import StreamOptions
from tests.support.compare import (
    as_mapping,
    as_tuples,
    as_values,
    assert_same_rows,
    run_sql,
)
from tests.support.rows import append_table_file, at, columns, make_event, message

SECONDS_PER_YEAR = 365 * 86_400
LAST_ARRIVALS = [(0, 0), (100, 10), (1, 19), (2, 20)]


def write_event_batches(data_dir, *batches):
    """Write one file per list of events. With ``as_if_huge``, each file becomes its own micro-batch."""
    for batch in batches:
        append_table_file(data_dir, "ride_events", *batch)
    return str(data_dir)


def test_event_one_year_late_still_merges_two_sessions(spark, tmp_path, as_if_huge):
    first_batch = [
        make_event("r", REQUESTED, 0),
        make_event("r", COMPLETED, 240),
        make_event("r", steps.PAID, SECONDS_PER_YEAR),
    ]
    sessions_df = jobs.stream_ride_sessions(
        spark,
        write_event_batches(tmp_path, first_batch, [make_event("r", ASSIGNED, 120)]),
    )
    assert as_tuples(sessions_df) == [
        ("r", at(0), at(360), 3),
        ("r", at(SECONDS_PER_YEAR), at(SECONDS_PER_YEAR + 120), 1),
    ]


def test_late_request_does_not_reopen_completed_ride(spark, tmp_path, as_if_huge):
    batches = [
        make_event("done", COMPLETED, SECONDS_PER_YEAR),
        make_event("open", REQUESTED),
    ], [make_event("done", REQUESTED)]
    status_df = jobs.stream_ride_status(spark, write_event_batches(tmp_path, *batches))
    assert as_tuples(status_df) == [
        ("done", "completed", at(0), at(SECONDS_PER_YEAR)),
        ("open", "pending", at(0), at(0)),
    ]
    assert as_tuples(spark.table("rides_by_status")) == [
        ("completed", 1),
        ("pending", 1),
    ]


def test_response_times_join_out_of_order_events(spark, tmp_path, as_if_huge):
    assignments = [
        make_event("r", ASSIGNED, second) for second in (-1.001, -1, 7199, 7199.001)
    ]
    delays_df = jobs.stream_response_times(
        spark,
        write_event_batches(tmp_path, assignments, [make_event("r", REQUESTED, -1)]),
    )
    assert as_values(delays_df, "delay_seconds") == [0, 7200]


def test_approx_distinct_counts_stay_within_tolerance_with_duplicates(
    spark, tmp_path, as_if_huge
):
    peak_events = [
        make_event(f"r{index}", REQUESTED, user_id=f"u{index % 9000}")
        for index in range(30_000)
    ]
    off_peak_events = [
        make_event("a", REQUESTED, 3600),
        make_event("b", REQUESTED, 7199),
        make_event("c", COMPLETED, 7200),
    ]
    hourly_df = jobs.stream_approx_hourly_rides(
        spark,
        write_event_batches(
            tmp_path,
            peak_events[:20_000] + off_peak_events,
            peak_events[10_000:] + off_peak_events,
        ),
    )
    assert as_tuples(hourly_df) == [
        (at(0), 40_000, pytest.approx(30_000, rel=0.02), pytest.approx(9000, rel=0.02)),
        (at(3600), 4, 2, 1),
    ]


def test_lag_is_measured_against_earlier_batches_only(spark):
    enqueue_times, event_times = zip(
        (0, 100), (9.999, 0), (10, 80), (19, 79.999), (2 * 86_400, 40)
    )
    arrivals_df = columns(
        spark,
        enqueued_at=list(map(at, enqueue_times)),
        timestamp=list(map(at, event_times)),
    )
    assert as_tuples(lateness.build_late_event_report(arrivals_df)) == [
        (at(0), 4, 1, 20.001),
        (at(days=2), 1, 1, 60),
    ]


def test_vectors_are_emitted_once_and_exclude_late_events(spark, tmp_path):
    arrivals = {0: [0, 5, 105], 10: [1, 1, 84.999, 85, 101]}
    messages = [
        message(make_event("r", REQUESTED, event_time), enqueue_time)
        for enqueue_time in arrivals
        for event_time in arrivals[enqueue_time]
    ]
    append_table_file(tmp_path, "ride_messages", *messages, message("{"))
    append_table_file(tmp_path, "users_static", {"user_id": "u", "age": 30})
    vectors_df = jobs.stream_vectors_with_late_drop(spark, str(tmp_path))
    assert as_mapping(vectors_df, "window_start", "total_rides") == {
        at(0): 2,
        at(80): 1,
        at(100): 2,
    }
    assert set(as_tuples(vectors_df, "age", "dropped_events")) == {(30, 3)}


def test_latest_windows_stay_open_on_live_topic(spark, tmp_path, as_if_huge):
    for enqueue_time, event_times in {0: [0, 100], 10: [101], 20: [1]}.items():
        append_table_file(
            tmp_path,
            "ride_messages",
            *[
                message(make_event("r", REQUESTED, event_time), enqueue_time)
                for event_time in event_times
            ],
        )
    options = StreamOptions(topic=FolderTopic(str(tmp_path / "ride_messages.parquet")))
    vectors_df = jobs.stream_vectors_with_late_drop(spark, str(tmp_path), options)
    assert as_tuples(vectors_df, "window_start", "total_rides", "dropped_events") == [
        (at(0), 1, 1)
    ]


def test_dropped_count_matches_late_event_report(spark, sample_dir):
    vectors_df = jobs.stream_vectors_with_late_drop(spark, sample_dir)
    on_time_count, dropped_count = vectors_df.agg(
        F.sum("total_rides"), F.max("dropped_events")
    ).first()
    message_count, late_count = (
        jobs.late_event_report(spark, sample_dir)
        .agg(F.sum("messages"), F.sum("late_messages"))
        .first()
    )
    assert (
        0 < dropped_count == late_count
        and on_time_count + dropped_count == message_count
    )


def test_dropped_events_are_deterministic_across_batches_restarts_and_crashes(
    spark, sample_dir, tmp_path
):
    messages = (
        pq.read_table(f"{sample_dir}/ride_messages.parquet")
        .sort_by("enqueued_at")
        .to_pylist()
    )
    # The third message arrives in a later run than the second, but in the same 10-second interval, so it is not late.
    messages += [
        message(
            make_event("r", REQUESTED, SECONDS_PER_YEAR + event_time),
            SECONDS_PER_YEAR + enqueue_time,
        )
        for event_time, enqueue_time in LAST_ARRIVALS
    ]
    options = StreamOptions(str(tmp_path / "output"))
    append_table_file(tmp_path, "users_static")
    for run_index, (start, stop) in enumerate(
        pairwise([0, 900, len(messages) - 2, len(messages)])
    ):
        append_table_file(tmp_path, "ride_messages", *messages[start:stop])
        if run_index == 2:
            for name in ("1", ".1.crc"):
                (tmp_path / "output/checkpoints/user_vectors/commits" / name).unlink()
        vectors_df = jobs.stream_vectors_with_late_drop(spark, str(tmp_path), options)
        assert_same_rows(
            vectors_df,
            run_sql(load_sql_definition("stream_vectors_with_late_drop"), tmp_path),
        )


def test_vectors_match_batch_result_with_large_allowed_lateness(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    vectors_df = jobs.stream_vectors_with_late_drop(
        spark, odd_dir, lateness_seconds=SECONDS_PER_YEAR
    )
    expected_df = vectors.build_enriched_vectors(
        ride_events(tables.read("ride_messages")), tables.read("users_static")
    )
    assert_same_rows(
        vectors_df, expected_df.withColumn("dropped_events", lit(0).cast("long"))
    )


def run_after_each_batch(job, spark, data_dir, *batches):
    for batch in batches:
        result_df = job(
            spark,
            write_event_batches(data_dir, batch),
            StreamOptions(str(data_dir / "output")),
            lateness_seconds=300,
        )
    return result_df


def test_watermark_emits_only_closed_sessions(spark, tmp_path):
    batches = (
        [make_event("r", REQUESTED, event_time) for event_time in event_times]
        for event_times in ([0, 900, 1140], [60, 1020, 9000])
    )
    sessions_df = run_after_each_batch(
        jobs.stream_ride_sessions, spark, tmp_path, *batches
    )
    assert as_tuples(sessions_df) == [
        ("r", at(0), at(120), 1),
        ("r", at(900), at(1260), 3),
    ]


def test_watermark_excludes_late_events_from_join(spark, tmp_path):
    first_batch = [make_event("r", ASSIGNED, 30.5), make_event("r", steps.STARTED, 60)]
    requests = [make_event("r", REQUESTED, 0.9), make_event("r", REQUESTED, -600)]
    payments = [
        make_event("r", steps.PAID, 7260),
        make_event("r", steps.PAID, 7260.001),
    ]
    delays_df = run_after_each_batch(
        jobs.stream_response_times, spark, tmp_path, first_batch, requests + payments
    )
    assert as_tuples(delays_df, "leg", "delay_seconds") == [
        ("payment", 7200),
        ("response", 30),
    ]


def test_watermark_prevents_updates_to_closed_windows(spark, tmp_path):
    batches = (
        [make_event("r", COMPLETED, event_time) for event_time in event_times]
        for event_times in ([0, 600], [1, 601])
    )
    counts_df = run_after_each_batch(
        jobs.stream_request_completion_counts, spark, tmp_path, *batches
    )
    assert as_mapping(counts_df, "window_start", "event_count") == {
        at(0): 1,
        at(600): 2,
    }

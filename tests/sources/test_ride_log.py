"""Tests that the ride log stores each event exactly once."""

from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from kerbside import steps
from kerbside.operators.skew import MIN_HOT_ROWS_SETTING
from kerbside.plans.exports.jobs import merge_topic_into_log
from kerbside.sources.ride_log import RideLog
from tests.support.compare import as_tuples
from tests.support.rows import (
    append_table_file,
    make_event,
    make_flat_events_df,
    frame,
    message,
)

STORED = make_event("stored", steps.PAID, total_fare=1.0)
FRESH = make_event("fresh", "TIP_ADDED", total_fare=2.0)
EXPECTED_MERGED_ROWS = [("fresh", 2, "topic"), ("stored", 1, "log")]


@pytest.fixture
def log(spark, tmp_path):
    log = RideLog(spark, str(tmp_path))
    log.merge_events(make_flat_events_df(spark, STORED, STORED))
    return log


@pytest.fixture
def topic(spark):
    messages = [
        message(value)
        for value in (
            FRESH,
            FRESH | {"total_fare": 9.0},
            STORED | {"total_fare": 9.0},
            "{",
        )
    ]
    return frame(spark, "ride_messages", *reversed(messages))


def test_merge_is_idempotent_and_prefers_stored_row_then_earliest_message(
    spark, log, topic
):
    for _ in range(2):
        log.merge_messages(topic)
        log.merge_events(make_flat_events_df(spark, STORED))
    assert (
        as_tuples(log.events(), "ride_id", "total_fare", "origin")
        == EXPECTED_MERGED_ROWS
    )
    assert as_tuples(log.quarantine(), "value", "verdict") == [(b"{", "not_json")]


def test_merge_can_be_retried_after_partial_failure(tmp_path, log, topic):
    blocking_file = tmp_path / "rides_quarantine"
    blocking_file.write_text("in the way")
    with pytest.raises(Py4JJavaError):
        log.merge_messages(topic)
    blocking_file.unlink()
    log.merge_messages(topic)
    assert (
        as_tuples(log.events(), "ride_id", "total_fare", "origin")
        == EXPECTED_MERGED_ROWS
    )
    assert log.quarantine().count() == 1


def test_incremental_merge_does_not_reread_source_events(spark, tmp_path):
    initial_dir, incremental_dir, output_dir = (
        tmp_path / name for name in ("first", "later", "log")
    )
    append_table_file(initial_dir, "ride_events", STORED)
    append_table_file(initial_dir, "ride_messages")
    append_table_file(incremental_dir, "ride_messages", message(FRESH))
    merge_topic_into_log(spark, str(initial_dir), str(output_dir))
    merged_df = merge_topic_into_log(spark, str(incremental_dir), str(output_dir))
    assert (
        as_tuples(merged_df, "ride_id", "total_fare", "origin") == EXPECTED_MERGED_ROWS
    )


def test_incremental_merge_decodes_only_new_messages_and_partitions_by_date(
    spark, tmp_path
):
    append_table_file(tmp_path, "ride_events", STORED)
    append_table_file(tmp_path, "ride_messages", message(FRESH))
    merge_topic_into_log(spark, str(tmp_path), str(tmp_path / "log"))
    (consumed_file,) = tmp_path.glob("ride_messages.parquet/*")
    # Corrupt the consumed file so that any attempt to reread it fails.
    consumed_file.write_text("not Parquet")
    append_table_file(
        tmp_path,
        "ride_messages",
        message(make_event("tomorrow", steps.PAID, 86_400, total_fare=3.0)),
    )
    merged_df = merge_topic_into_log(spark, str(tmp_path), str(tmp_path / "log"))
    assert as_tuples(merged_df, "ride_id", "total_fare", "origin") == [
        *EXPECTED_MERGED_ROWS,
        ("tomorrow", 3, "topic"),
    ]
    assert sorted(
        partition_dir.name[-2:]
        for partition_dir in tmp_path.glob("log/rides/event_date=*")
    ) == ["17", "18"]


def test_initial_load_shuffles_events_only_once(spark, tmp_path, recorder):
    # Use random synthetic comments so that they compress poorly and dominate the shuffle size.
    comments = [Random(seed).randbytes(5000).hex() for seed in range(100)]
    events = [
        make_event("r", steps.USER_RATED, second, user_comment=text)
        for second, text in enumerate(comments)
    ]
    log = RideLog(spark, str(tmp_path))
    log.merge_events(make_flat_events_df(spark, *events, events[0]))
    assert recorder.shuffled_bytes() < 1.5 * sum(map(len, comments))
    assert as_tuples(log.events(), "user_comment") == sorted(zip(comments))


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_deduplication_keeps_earliest_row_per_event_id(
    spark, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    events = [
        make_event(str(day), steps.PAID, day * 86_400, event_id=event_id)
        for event_id in ("a", "b", None)
        for day in (2, 1, 1)
    ]
    null_timestamp_event = make_event(
        "undated", steps.PAID, event_id="b", timestamp=None
    )
    duplicate_event = make_event("r", steps.PAID, event_id="c")
    log = RideLog(spark, str(tmp_path))
    log.merge_events(
        make_flat_events_df(
            spark, duplicate_event, *events, null_timestamp_event, duplicate_event
        )
    )
    assert as_tuples(log.events(), "event_id", "ride_id") == [
        ("a", "1"),
        ("b", "undated"),
        ("c", "r"),
        (None, "1"),
    ]


def test_hot_key_duplicates_are_reduced_before_shuffle(
    spark, tmp_path, configure, recorder
):
    configure(MIN_HOT_ROWS_SETTING, 100)
    log = RideLog(spark, str(tmp_path))
    log.merge_events(make_flat_events_df(spark, FRESH, *[STORED] * 1000))
    assert recorder.largest_shuffle_read() < 100
    assert as_tuples(log.events(), "ride_id") == [("fresh",), ("stored",)]


def test_large_log_sort_uses_more_tasks_than_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("kerbside.sources.ride_log._EVENTS_PER_TASK", 10)
    RideLog(spark, str(tmp_path)).merge_events(
        make_flat_events_df(spark, *[make_event("r", steps.PAID) for _ in range(120)])
    )
    assert len(list(tmp_path.glob("rides/event_date=*/*.parquet"))) == 12

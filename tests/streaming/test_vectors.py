"""Tests for persisted user vectors and profiles, as read by external tools and downstream jobs."""

import pyarrow.parquet as pq
from kerbside.plans.streams import jobs
from kerbside.sources.tables import Tables
from kerbside.steps import REQUESTED
from kerbside.streaming import vectors
from kerbside.streaming.runtime import SinkConfig, TableDerivedCache
from tests.support.compare import as_tuples, assert_same_rows
from tests.support.rows import (
    MONDAY,
    append_table_file,
    make_event,
    make_flat_events_df,
    place,
    venue,
)

VENUE_LOCATION = (40.5, -3.5)
TRIP_TO_VENUE = place("pickup", (41.0, -3.0)) | place("dropoff", VENUE_LOCATION)


def test_parquet_output_has_one_row_per_window_across_batches_and_restart(
    spark, tmp_path
):
    append_table_file(tmp_path, "users_static", {"user_id": "u", "age": 30})
    users_df = Tables(spark, str(tmp_path)).read("users_static")
    main_dir = tmp_path / "main"
    mirror_dir = tmp_path / "mirror"
    events = [
        make_event("r", REQUESTED, 86_400 * (n > 0), distance_km=float(n))
        for n in range(18)
    ]
    schema = make_flat_events_df(spark).schema
    sink_config = SinkConfig(str(main_dir), str(mirror_dir))
    for batch_ids in (range(9), range(8, 18)):
        monday_files_before = set(
            main_dir.glob(f"user_vectors/event_date={MONDAY.date()}/*")
        )
        table = vectors.UserVectors(spark, sink_config, schema, lambda: users_df)
        for batch_id in batch_ids:
            table.write(make_flat_events_df(spark, events[batch_id]), batch_id)
    assert (
        set(main_dir.glob(f"user_vectors/event_date={MONDAY.date()}/*"))
        == monday_files_before
    )
    expected_df = vectors.build_enriched_vectors(
        make_flat_events_df(spark, *events), users_df
    )
    assert_same_rows(table.read(), expected_df)
    for output_dir in (main_dir, mirror_dir):
        assert_same_rows(
            pq.read_table(output_dir / "user_vectors").drop_columns("event_date"),
            expected_df,
        )


def test_cache_is_rebuilt_only_when_source_files_change(spark, tmp_path):
    build_row_counts = []
    cache = TableDerivedCache(
        lambda: Tables(spark, str(tmp_path)).read("users_static"),
        lambda df: build_row_counts.append(df.count()),
    )
    for user_id in "ab":
        append_table_file(tmp_path, "users_static", {"user_id": user_id})
        cache.get()
        cache.get()
    assert build_row_counts == [1, 2]


def test_running_stream_snapshots_profiles_and_picks_up_new_venues(spark, tmp_path):
    append_table_file(
        tmp_path, "ride_events", make_event("before", REQUESTED, **TRIP_TO_VENUE)
    )
    tables = Tables(spark, str(tmp_path))
    sink_config = SinkConfig(str(tmp_path / "output"), every="100 milliseconds")
    sources = (
        tables.event_stream(),
        tables.venues_so_far,
        lambda: tables.read_or_empty("users_static"),
    )

    def read_latest_snapshot():
        job.catch_up()
        profiles_df = spark.read.parquet(sink_config.path("consolidated"))
        return as_tuples(
            profiles_df, "total_rides", "to_event_ratio", "most_common_event"
        )

    with vectors.start_user_profiles(*sources, sink_config, snapshot_seconds=0) as job:
        assert read_latest_snapshot() == [(1, 0, "no_event")]
        append_table_file(tmp_path, "venue_events", venue("Gig", VENUE_LOCATION))
        append_table_file(
            tmp_path, "ride_events", make_event("after", REQUESTED, **TRIP_TO_VENUE)
        )
        assert read_latest_snapshot() == [(2, 0.5, "Gig")]

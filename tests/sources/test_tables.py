"""Tests for reading a dataset: date filters, partitioned logs and small files."""

from datetime import timedelta

import pytest

from kerbside import steps
from kerbside.functions import clock
from kerbside.operators.prepare import Period
from kerbside.plans.streams import jobs
from kerbside.sources.tables import Tables
from kerbside.streaming.options import StreamOptions
from tests.support.compare import as_values, assert_same_rows
from tests.support.rows import MONDAY, append_table_file, make_event, frame, message

TUESDAY = MONDAY.date() + timedelta(days=1)
SECONDS = {
    "before": 86_399.999,
    "first": 86_400,
    "last": 2 * 86_400 - 0.001,
    "after": 2 * 86_400,
}
EVENTS = [
    make_event(ride_id, steps.REQUESTED, second) for ride_id, second in SECONDS.items()
]


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        (Period(TUESDAY, TUESDAY), ["first", "last"]),
        (Period(first_day=TUESDAY), ["after", "first", "last"]),
        (Period(last_day=TUESDAY), ["before", "first", "last"]),
    ],
)
def test_period_bounds_are_inclusive(spark, tmp_path, period, expected):
    append_table_file(tmp_path, "ride_events", *EVENTS)
    assert (
        as_values(Tables(spark, str(tmp_path), period).events(), "ride_id") == expected
    )


def test_partitions_outside_period_are_pruned(spark, tmp_path):
    append_table_file(tmp_path, "ride_messages", *map(message, EVENTS))
    jobs.ingest_ride_topic(spark, str(tmp_path), StreamOptions(str(tmp_path)))
    (monday_file,) = tmp_path.glob(f"rides/event_date={MONDAY.date()}/*/*.parquet")
    # Corrupt the file so that the read fails unless its partition is pruned.
    monday_file.write_text("not Parquet")
    assert as_values(
        Tables(spark, str(tmp_path), Period(TUESDAY, TUESDAY)).events(), "ride_id"
    ) == ["first", "last"]


def test_partitioned_table_exposes_only_schema_columns(spark, tmp_path):
    nested_df = frame(spark, "ride_events", *EVENTS)
    tables = Tables(spark, str(tmp_path))
    with_date_df = nested_df.withColumn("event_date", clock.utc_date("timestamp"))
    with_date_df.write.partitionBy("event_date").parquet(tables.path("ride_events"))
    assert_same_rows(tables.read("ride_events"), nested_df)
    assert_same_rows(jobs.live_requested_rides(spark, str(tmp_path)), tables.events())


def test_repartitions_only_single_file_tables_with_large_row_groups(
    spark, sample_dir, odd_dir
):
    def count_nonempty_partitions(data_dir, table, spread):
        df = Tables(spark, data_dir, spread=spread).read(table)
        return len(
            set(as_values(df.selectExpr("spark_partition_id() AS task"), "task"))
        )

    assert count_nonempty_partitions(
        sample_dir, "ride_events", spread=True
    ) > count_nonempty_partitions(sample_dir, "ride_events", spread=False)
    assert count_nonempty_partitions(sample_dir, "holidays", spread=True) == 1
    assert count_nonempty_partitions(
        odd_dir, "ride_events", spread=True
    ) == count_nonempty_partitions(odd_dir, "ride_events", spread=False)

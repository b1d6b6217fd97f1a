"""Tests for the side outputs that jobs write and for their handling of missing input."""

import json
import logging

import pytest

from kerbside import steps
from kerbside.operators.prepare import Period
from kerbside.plans.carbon import jobs as carbon
from kerbside.plans.catalogue import get_all_jobs
from kerbside.plans.definitions import has_sql_definition, load_sql_definition
from kerbside.plans.exports import jobs as exports
from kerbside.plans.operations import jobs as operations
from kerbside.plans.riders.jobs import segment_and_outlier_report
from kerbside.schemas import DIMENSION_TABLES
from kerbside.sources.tables import Tables
from tests.support.compare import as_mapping, as_values, assert_same_rows, run_sql
from tests.support.odd_data import make_edge_case_tables
from tests.support.rows import MONDAY, append_table_file, make_event, write_dataset

# Maps each report to ({output table: job with the same result}, [remaining output tables]).
REPORTS = {
    operations.operations_report: (
        {
            "indicators": "operations_report",
            "ride_status_counts": "ride_status_counts",
            "hourly_requests": "hourly_requests",
            "request_profile": "request_peaks",
            "driver_tiers": "driver_tier_summary",
            "service_speed": "service_speed",
            "rolling_efficiency": "rolling_efficiency",
        },
        ["peak_hours", "busiest_days"],
    ),
    carbon.carbon_report: (
        {
            "area_totals": "carbon_report",
            "by_traffic_and_delay": "emissions_by_traffic_delay",
            "by_hour_of_day": "emissions_by_hour_of_day",
            "by_weekday": "emissions_by_weekday",
            "hotspots": "emission_hotspots",
            "filter_choices": "emission_filter_choices",
        },
        [],
    ),
}


@pytest.mark.parametrize("report", REPORTS)
def test_refresh_overwrites_every_report_table(
    spark, sample_dir, odd_dir, tmp_path, report
):
    job_by_table, other_tables = REPORTS[report]
    for data_dir in (sample_dir, odd_dir):
        report(spark, data_dir, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {*job_by_table, *other_tables}
    for table, job in job_by_table.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / table)),
            run_sql(load_sql_definition(job), odd_dir),
        )


def test_carbon_report_filters_rides_but_lists_all_filter_choices(
    spark, sample_dir, tmp_path
):
    totals_df = carbon.carbon_report(
        spark, sample_dir, str(tmp_path), carbon.DEFAULT_EXPORT_FILTER
    )
    filtered_count = run_sql(
        load_sql_definition("export_filtered_emissions"), sample_dir
    ).num_rows
    assert as_mapping(totals_df.filter("rides > 0"), "area", "rides") == {
        "All Areas": filtered_count,
        "Suburbs": filtered_count,
    }
    assert {"Electric", "SEVERE"} < set(
        as_values(spark.read.parquet(str(tmp_path / "filter_choices")), "choice")
    )


def test_segment_report_runs_without_models(spark, odd_dir):
    report_df = segment_and_outlier_report(
        spark, odd_dir, segment_by="rules", flag_by="fences"
    )
    assert_same_rows(
        report_df.drop("segment"),
        run_sql(load_sql_definition("user_outlier_rates"), odd_dir),
    )
    expected_segments = run_sql(
        load_sql_definition("user_rule_segments"), odd_dir
    ).select(["user_id", "segment"])
    known_users_df = report_df.join(
        Tables(spark, odd_dir).read("users_static"), "user_id"
    )
    assert_same_rows(known_users_df.select("user_id", "segment"), expected_segments)


def test_emissions_are_estimated_without_driver_table(spark, tmp_path):
    append_table_file(
        tmp_path,
        "ride_events",
        make_event(
            "r", steps.COMPLETED, driver_id="d", distance_km=10.0, vehicle_type="XL"
        ),
    )
    assert (
        as_mapping(carbon.carbon_report(spark, str(tmp_path)), "area", "total_grams")[
            "All Areas"
        ]
        == 1800
    )
    assert as_values(carbon.class_emissions(spark, str(tmp_path)), "emissions_kg") == [
        3
    ]


def test_dimension_export_is_complete_and_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        fields_df = exports.export_dimensions(spark, odd_dir, str(tmp_path))
    tables = Tables(spark, odd_dir)
    for name in DIMENSION_TABLES:
        source_df = tables.read(name)
        key_col = source_df.columns[0]
        records = [
            json.loads(line)
            for part_file in tmp_path.glob(f"json/{name}/*.json")
            for line in part_file.open("rb")
        ]
        assert sorted(record[key_col] for record in records) == as_values(
            source_df, key_col
        )
        assert all(list(record) == source_df.columns for record in records)
        avro_ids = set(
            as_values(fields_df.filter(fields_df.entity == name), "record_id")
        )
        quarantined_ids = as_values(
            spark.read.parquet(f"{tmp_path}/quarantine/{name}"), key_col
        )
        assert sorted([*avro_ids, *quarantined_ids]) == as_values(source_df, key_col)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/parquet/drivers_static"),
        tables.read("drivers_static"),
    )


def test_csv_export_includes_venues(spark, odd_dir, tmp_path):
    exports.export_rides_csv(spark, odd_dir, str(tmp_path))
    venues_df = Tables(spark, odd_dir).venues()
    exported_df = spark.read.csv(str(tmp_path / "venues"), header=True)
    assert (exported_df.columns, as_values(exported_df, "event_name")) == (
        venues_df.columns,
        as_values(venues_df, "event_name"),
    )


PUBLISHED_EVENTS_SQL = """
    SELECT
        'rides' AS topic, event_id AS record_id, event_type, epoch_ms("timestamp")::VARCHAR AS sent_time,
        pickup_location.latitude, pickup_location.longitude
    FROM ride_events
    UNION ALL
    SELECT 'venues', name, type, event_start, venue_location.latitude, venue_location.longitude
    FROM venue_events WHERE type IN ('concert', 'sports')
"""


def test_publish_sends_one_message_per_row_and_logs_count(spark, odd_dir, caplog):
    caplog.set_level(logging.INFO, "kerbside")
    published_df = exports.publish_events(spark, odd_dir)
    assert_same_rows(published_df.drop("value"), run_sql(PUBLISHED_EVENTS_SQL, odd_dir))
    ride_messages = published_df.filter("topic = 'rides'").collect()
    assert all(
        json.loads(row.value)["timestamp"] == int(row.sent_time)
        for row in ride_messages
    )
    assert f"Sent {len(ride_messages)} ride messages" in caplog.text


def test_each_row_round_trips_through_avro_or_is_quarantined(
    spark, avro_package, odd_dir, tmp_path
):
    received_df = exports.avro_topic_round_trip(spark, odd_dir, str(tmp_path)).drop(
        "value_bytes"
    )
    quarantined = run_sql(PUBLISHED_EVENTS_SQL, tmp_path / "quarantine")
    assert quarantined.num_rows > 0
    assert_same_rows(
        received_df.unionByName(spark.createDataFrame(quarantined)),
        run_sql(PUBLISHED_EVENTS_SQL, odd_dir),
    )


@pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if not has_sql_definition(name)]
)
def test_jobs_without_sql_run_on_empty_tables(spark, request, empty_dir, name):
    if "avro" in name:
        request.getfixturevalue("avro_package")
    assert len(get_all_jobs()[name](spark, empty_dir).collect()) == (
        3 if name == "approx_outlier_bounds" else 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "ride_status_counts",
        "emissions_by_weekday",
        "driver_tier_summary",
        "user_features",
    ],
)
def test_period_filter_matches_running_on_prefiltered_input(
    spark, odd_dir, tmp_path, name
):
    tables = make_edge_case_tables()
    day = MONDAY.date()
    day_events = [
        row for row in tables["ride_events"] if row["timestamp"].date() == day
    ]
    expected = run_sql(
        load_sql_definition(name),
        write_dataset(tmp_path, tables | {"ride_events": day_events}),
    )
    assert_same_rows(
        get_all_jobs()[name](spark, odd_dir, period=Period(day, day)), expected
    )

"""Tests for flattening, calendar columns, filtering and cleaning."""

from datetime import date

import pytest

from kerbside import steps
from kerbside.operators import prepare
from tests.support.compare import as_tuples, as_values, get_single_row
from tests.support.rows import at, columns, make_event, make_flat_events_df, place


def test_null_struct_flattens_to_null_columns(spark):
    row = get_single_row(
        make_flat_events_df(
            spark,
            make_event(
                "r", steps.STARTED, **place("driver", (1.0, 2.0)), distance_km=2.5
            ),
        )
    )
    assert len(row) == 40
    assert (row["driver_latitude"], row["distance_km"]) == (1, 2.5)
    assert (row["pickup_latitude"], row["payment_id"]) == (None, None)


def test_time_parts_start_week_on_sunday(spark):
    time_parts_df = prepare.with_weekend_flag(
        prepare.with_time_parts(columns(spark, timestamp=[at(-1), at(0)]))
    )
    assert as_tuples(time_parts_df.drop("timestamp")) == [
        (3, 16, 23, 1, 75, 1),
        (3, 17, 0, 2, 76, 0),
    ]


def test_calendar_columns_parse_string_timestamps(spark):
    result_df = prepare.with_calendar_columns(
        columns(spark, timestamp=["2025-03-19T07:30:00", "?"])
    )
    assert as_tuples(result_df) == [
        (at(days=2, hours=7.5), date(2025, 3, 19), 7, "Wednesday"),
        (None,) * 4,
    ]


def test_area_bounds_are_inclusive_and_may_overlap(spark):
    pickups = {
        "corner": (40.40, -3.71),
        "overlap": (40.425, -3.685),
        "far": (41.0, -3.0),
        "unknown": (41.0, None),
    }
    events_df = make_flat_events_df(
        spark,
        *[
            make_event(ride_id, steps.REQUESTED, **place("pickup", coords))
            for ride_id, coords in pickups.items()
        ],
    )
    areas = (
        "Downtown",
        "Business District",
        "Airport",
        prepare.SUBURBS,
        prepare.ALL_AREAS,
    )
    ride_ids_per_area = [
        as_values(prepare.filter_area(events_df, area), "ride_id") for area in areas
    ]
    assert ride_ids_per_area == [
        ["corner", "overlap"],
        ["overlap"],
        [],
        ["far"],
        sorted(pickups),
    ]
    with pytest.raises(ValueError, match="Harbour"):
        prepare.filter_area(events_df, "Harbour")


def test_filters_are_optional_and_date_range_is_inclusive(spark):
    df = columns(
        spark,
        id=[1, 2, 3, 4],
        timestamp=[at(-0.001), at(0), at(86_399.999), at(86_400)],
        powertrain=["Gas", "Unknown", None, "Gas"],
        traffic_level=["LOW", None, "LOW", "low"],
    )

    def get_matching_ids(**filters):
        return as_values(prepare.filter_rides(df, prepare.RideFilter(**filters)), "id")

    assert get_matching_ids() == [1, 2, 3, 4]
    assert get_matching_ids(
        first_day=date(2025, 3, 17), last_day=date(2025, 3, 17)
    ) == [2, 3]
    assert get_matching_ids(powertrain="Unknown") == [2, 3]
    assert get_matching_ids(traffic_level="Unknown") == [2]
    assert get_matching_ids(powertrain="Gas", traffic_level="LOW") == [1]


def test_defaults_apply_only_to_missing_columns(spark):
    target_schema = (
        make_flat_events_df(spark)
        .select("pickup_latitude", "traffic_level", "timestamp", "ride_id")
        .schema
    )
    conformed_df = prepare.add_missing_columns(
        columns(spark, pickup_latitude=[1.0, None]), target_schema
    )
    default_timestamp = prepare.RIDE_DEFAULTS["timestamp"]
    assert as_tuples(conformed_df) == [
        (1, "MEDIUM", default_timestamp, None),
        (None, "MEDIUM", default_timestamp, None),
    ]


def test_clean_values_fills_null_and_non_finite_values(spark):
    df = columns(
        spark,
        id=[1, 2, 3, 4, None],
        value=[0.5, None, float("nan"), float("-inf"), 9.0],
    )
    assert as_tuples(prepare.clean_values(df, ["value"], -1, ["id"])) == [
        (1, 0.5),
        (2, -1),
        (3, -1),
        (4, -1),
    ]

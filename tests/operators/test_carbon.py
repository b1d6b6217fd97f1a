"""Tests for ride emission estimates and their aggregations."""

import pytest

from kerbside import steps
from kerbside.operators import carbon
from tests.support.compare import as_mapping, as_tuples, as_values, get_single_row
from tests.support.rows import at, make_event, make_flat_events_df, frame, place

HOUR, DAY = 3600, 86_400


def trip(ride_id, km, offset_seconds=0, **fields):
    return make_event(
        ride_id, steps.COMPLETED, offset_seconds, distance_km=km, **fields
    )


def emissions(spark, *trips):
    """Compute ride emissions without driver data, so the default factor of 180 g/km applies."""
    return carbon.compute_ride_emissions(make_flat_events_df(spark, *trips), None)


def test_emission_factor_is_derived_from_vehicle_description(spark):
    vehicles = {
        "e": "Car (Electric)",
        "h": "Car (Hybrid)",
        "g": "Car (Gas)",
        "x": "Car (Diesel)",
        "n": None,
    }
    drivers_df = frame(
        spark,
        "drivers_static",
        *[
            {"driver_id": driver_id, "vehicle": vehicle}
            for driver_id, vehicle in vehicles.items()
        ],
    )
    trips = [
        trip(str(driver_id), 10.0, driver_id=driver_id)
        for driver_id in (*vehicles, "unlisted", None)
    ]
    result_df = carbon.compute_ride_emissions(
        make_flat_events_df(
            spark, *trips, make_event("g", steps.STARTED, driver_id="g")
        ),
        drivers_df,
    )
    assert as_tuples(result_df, "driver_id", "powertrain", "total_emissions") == [
        ("e", "Electric", 1240),
        ("g", "Gas", 2180),
        ("h", "Hybrid", 1620),
        ("n", "Unknown", 1800),
        ("unlisted", "Unknown", 1800),
        ("x", "Diesel", 1800),
        (None, "Unknown", 1800),
    ]


def test_class_emissions_fall_back_to_economy_and_gas(spark):
    powertrains = {"e": "electric", "odd": "Electric"}
    fleet_df = frame(
        spark,
        "drivers_static",
        *[{"driver_id": d, "vehicle_powertrain": p} for d, p in powertrains.items()],
    )
    cases = {
        "a": ("Premium", "e"),
        "b": ("Tuk-tuk", "e"),
        "c": ("XL", "odd"),
        "d": ("XL", None),
        "e": (None, "e"),
    }
    trips = [
        trip(ride_id, 10.0, vehicle_type=vehicle_type, driver_id=driver_id)
        for ride_id, (vehicle_type, driver_id) in cases.items()
    ]

    def compute_emissions_kg(drivers_df):
        emissions_df = carbon.class_emissions(
            make_flat_events_df(spark, *trips), drivers_df
        )
        return list(as_mapping(emissions_df, "ride_id", "emissions_kg").values())

    assert compute_emissions_kg(fleet_df) == [1.5, 0.5, 3, 0, 0]
    assert compute_emissions_kg(None) == [3.5, 1.5, 3, 3, 0]


def test_area_totals(spark):
    downtown = place("pickup", (40.41, -3.70))
    emissions_df = emissions(
        spark,
        trip("a", 30.0, 8 * HOUR, **downtown),
        trip("b", 20.0, **downtown),
        trip("c", None),
    )
    totals_df = carbon.area_totals(emissions_df)
    assert as_tuples(
        totals_df,
        "area",
        "rides",
        "total_grams",
        "trees",
        "peak_diff_pct",
        "spike_rides",
    ) == [
        ("Airport", 0, 0, 0, 0, 0),
        ("All Areas", 3, 9000, 0.36, 200, 1),
        ("Business District", 0, 0, 0, 0, 0),
        ("Downtown", 2, 9000, 0.36, 50, 1),
        ("Suburbs", 0, 0, 0, 0, 0),
    ]


def test_filter_choices(spark):
    emissions_df = emissions(
        spark, trip("a", 1.0, -1, traffic_level="LOW"), trip("b", 1.0, DAY)
    )
    assert [tuple(row) for row in carbon.filter_choices(emissions_df).collect()] == [
        ("first_day", "2025-03-16"),
        ("last_day", "2025-03-18"),
        ("powertrain", "Unknown"),
        ("traffic_level", "LOW"),
        ("traffic_level", "Unknown"),
    ]


def test_weekday_average_includes_days_without_rides(spark):
    weekday_df = carbon.emissions_by_weekday(
        emissions(spark, trip("a", 1.0), trip("b", 2.0, 8 * DAY))
    )
    means = as_mapping(weekday_df, "day_name", "avg_daily_grams")
    assert (len(means), means["Monday"], means["Tuesday"], means["Sunday"]) == (
        7,
        90,
        180,
        0,
    )


def test_session_continues_across_midnight_with_exact_five_minute_gap(spark):
    offsets = {"a": -150, "b": 150, "c": 450.001, "d": 3 * DAY}
    emissions_df = emissions(
        spark,
        *[trip(ride_id, 1.0, offset) for ride_id, offset in offsets.items()],
        trip("a", None, -150),
    )
    assert as_tuples(carbon.sessionize_emissions(emissions_df)) == [
        (0, at(-150), at(150), 2, 360, True),
        (1, at(450.001), at(450.001), 1, 180, False),
        (2, at(3 * DAY), at(3 * DAY), 1, 180, False),
    ]


def test_hotspot_grid_floors_positive_and_negative_coordinates(spark):
    trips = [
        trip("r", 1.0, **place("pickup", point))
        for point in ((0.001, -0.001), (0.004, -0.005), (0.0, None))
    ]
    assert as_tuples(carbon.emission_hotspots(emissions(spark, *trips))) == [
        (0, -1, 2, 360)
    ]


def test_traffic_delay_breakdown_excludes_invalid_delays_and_levels(spark):
    cases = [(10, "LOW"), (19, "SEVERE"), (-1, "LOW"), (30, "low")]
    trips = [
        trip("r", 1.0, estimated_delay_minutes=delay, traffic_level=level)
        for delay, level in cases
    ]
    assert as_tuples(carbon.emissions_by_traffic_delay(emissions(spark, *trips))) == [
        ("10-20", 180, 0, 0, 180)
    ]


def test_regression_fits_linear_data_and_has_null_slope_for_constant_delay(spark):
    linear_trips = [
        trip("r", 2.0 + delay / 2, estimated_delay_minutes=delay)
        for delay in (-2, 0, 6)
    ]
    regression = get_single_row(
        carbon.fit_delay_regression(emissions(spark, *linear_trips, trip("r", 99.0)))
    )
    assert regression == pytest.approx(
        {"observations": 3, "correlation": 1, "slope": 90, "intercept": 360}
    )
    assert as_values(
        carbon.fit_delay_regression(emissions(spark, linear_trips[0], linear_trips[0])),
        "slope",
    ) == [None]

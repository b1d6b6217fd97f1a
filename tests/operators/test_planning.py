"""Tests for comparing observed demand, surge and trip durations with the planning baseline."""

from datetime import date

from kerbside import steps
from kerbside.operators import planning
from kerbside.steps import ASSIGNED, COMPLETED, REQUESTED
from tests.support.compare import as_mapping, as_tuples
from tests.support.rows import (
    at,
    make_event,
    make_flat_events_df,
    make_flat_venues_df,
    frame,
    format_timestamp,
    venue,
)

HOUR = 3600


def make_disruption(start_hour, end_hour, **fields):
    times = {
        "event_start": format_timestamp(hours=start_hour),
        "event_end": format_timestamp(hours=end_hour),
    }
    return {"type": "weather", "severity": "light"} | times | fields


def make_calendar_factors_df(spark, *points):
    return frame(
        spark,
        "calendar_factors",
        *[dict(zip(("curve", "slot", "factor"), point)) for point in points],
    )


def requests(hour, count):
    return [
        make_event(f"r{hour}-{index}", REQUESTED, hour * HOUR) for index in range(count)
    ]


def test_ride_counts_toward_every_disruption_covering_its_request_time(spark):
    reformatted_duplicate = make_disruption(0, 2, event_start="2025-03-17T00:00:00")
    disruptions_df = frame(
        spark,
        "disruptions",
        make_disruption(0, 2),
        reformatted_duplicate,
        make_disruption(2, 2),
        make_disruption(5, 6),
        make_disruption(0, 9, event_end="?"),
    )
    events_df = make_flat_events_df(
        spark,
        *requests(0, 3),
        *requests(2, 1) * 2,
        make_event("r2-0", steps.USER_CANCELED, 99 * HOUR),
    )
    assert as_tuples(
        planning.compute_disruption_impact(events_df, disruptions_df).drop(
            "disruption_type"
        )
    ) == [
        (at(hours=0), at(hours=2), 4, 1, 0.25, 2),
        (at(hours=2), at(hours=2), 1, 1, 1, None),
        (at(hours=5), at(hours=6), 0, 0, 0, 0),
    ]


def test_surge_rounds_half_to_even_and_hits_cap_without_available_drivers(spark):
    drivers_df = frame(spark, "drivers_static", {"driver_id": "a"}, {"driver_id": "b"})
    assignments = [
        make_event("x", ASSIGNED, 4 * HOUR, driver_id=driver_id)
        for driver_id in ("a", "unlisted", "another")
    ]
    events_df = make_flat_events_df(
        spark,
        *assignments,
        *[
            row
            for hour, n in enumerate([10, 11, 1, 40, 1])
            for row in requests(hour, n)
        ],
    )
    surge_by_hour = as_mapping(
        planning.expected_surge(events_df, drivers_df, base_demand=10),
        "hour_start",
        "expected_surge",
    )
    assert list(surge_by_hour.values()) == [1.2, 1.4, 1, 3, 3]


def test_demand_baseline_multiplies_calendar_and_quarter_hour_weather_factors(spark):
    factors_df = make_calendar_factors_df(
        spark,
        ("demand_weekend", 23, 0.5),
        ("demand_holiday", 1, 3.0),
        ("demand_month", 3, 2.0),
    )
    holidays_df = frame(spark, "holidays", *[{"holiday_date": date(2025, 3, 17)}] * 2)
    weather_df = frame(
        spark, "disruptions", *[make_disruption(0.25, 0.5, demand_factor=2.0)] * 2
    )
    events_df = make_flat_events_df(spark, *requests(-1, 3), *requests(1, 1))
    assert as_tuples(
        planning.compare_demand_to_baseline(
            events_df, factors_df, holidays_df, weather_df
        )
    ) == [
        (at(hours=-1), "weekend", 3, 1, 2, 1),
        (at(hours=0), "holiday", 0, 5, 10, -10),
        (at(hours=1), "holiday", 1, 6, 12, -11),
    ]


def test_traffic_uses_worst_daily_weather_and_distinct_venue_events(spark):
    factors_df = make_calendar_factors_df(
        spark,
        ("traffic_weekday", 19, 0.25),
        ("traffic_weekday", 3, 0.01),
        ("traffic_day", 0, 0.5),
    )
    weather_df = frame(
        spark,
        "disruptions",
        make_disruption(22, 23, weather_type="snow"),
        make_disruption(1, 2, weather_type="rain"),
    )
    venues_df = make_flat_venues_df(
        spark,
        *[venue("Gig", (0.0, 0.0))] * 2,
        venue("Talk", (0.0, 0.0), type="lecture"),
    )
    trip_events = [
        make_event(ride_id, event_type, hour * HOUR, distance_km=10.0)
        for ride_id, hour in {"evening": 19, "night": 3, "tuesday": 36}.items()
        for event_type in (REQUESTED, COMPLETED)
    ]
    result_df = planning.compare_duration_to_expected(
        make_flat_events_df(spark, *trip_events), factors_df, weather_df, venues_df
    )
    assert as_tuples(result_df.drop("actual_minutes")) == [
        ("evening", 0.3375, "MEDIUM", 30.125),
        ("night", 0.05, "LOW", 21.5),
        ("tuesday", 1, "SEVERE", 50),
    ]

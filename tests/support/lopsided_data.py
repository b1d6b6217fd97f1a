"""A synthetic, heavily skewed test dataset with several hot keys.

The event log has four equal parts: ordinary rides, rides that share one user, driver, pickup and dropoff within the
same second, a single ride that repeats its lifecycle events, and exact duplicates of one ride.
"""

from random import Random

from tests.support.odd_data import (
    ARENA,
    STADIUM,
    HAPPY_PATH_STEPS,
    make_edge_case_tables,
)
from tests.support.rows import at, make_event, message, place

RIDES_PER_QUARTER = 800
PEOPLE = 500

# Ordinary rides span fewer minutes than a hot key has rides, so a per-minute series cannot be mistaken for skew.
_DAYTIME_SECONDS = 10 * 3600
_EVENING_SECONDS = 19.5 * 3600


def _make_ride_events(
    ride_id: str,
    person_id: int,
    pickup: tuple,
    start_second: float,
    gap_seconds: float,
    distance_km: float,
) -> list[dict]:
    fields = {
        **place("pickup", pickup),
        **place("dropoff", ARENA),
        "user_id": f"u{person_id}",
        "driver_id": f"d{person_id}",
        "distance_km": distance_km,
        "estimated_duration_minutes": 10,
        "actual_duration_minutes": round(3 * distance_km),
        "estimated_delay_minutes": 5,
        "traffic_level": "MEDIUM",
        "vehicle_type": "Economy",
        "surge_multiplier": 2.0,
        "total_fare": 4 * distance_km,
        "user_to_driver_rating": 5.0,
        "driver_to_user_rating": 5.0,
    }
    return [
        make_event(ride_id, event_type, start_second + index * gap_seconds, **fields)
        for index, event_type in enumerate(HAPPY_PATH_STEPS)
    ]


def _events(rng: Random) -> list[dict]:
    events = (
        _make_ride_events("copied", 1, STADIUM, _EVENING_SECONDS, 1, 5.0)
        * RIDES_PER_QUARTER
    )
    for index in range(RIDES_PER_QUARTER):
        pickup = (rng.uniform(40.3, 40.6), rng.uniform(-3.8, -3.5))
        distance_km = rng.uniform(1, 30)
        start_second = _EVENING_SECONDS - rng.randrange(_DAYTIME_SECONDS)
        events += _make_ride_events(
            f"plain{index}",
            rng.randrange(PEOPLE),
            pickup,
            start_second,
            30,
            distance_km,
        )
        events += _make_ride_events(
            f"shared{index}", 0, STADIUM, _EVENING_SECONDS, 0.001, 5.0
        )
        events += _make_ride_events(
            "endless", 2, STADIUM, _EVENING_SECONDS + index / 1000, 1, 5.0
        )
    rng.shuffle(events)
    return events


def make_skewed_tables() -> dict[str, list[dict]]:
    rng = Random(0)
    events = _events(rng)
    id_rows = [
        {"user_id": f"u{index}", "driver_id": f"d{index}"} for index in range(PEOPLE)
    ]
    common_fields = {
        "age": 30,
        "gender": "Female",
        "vehicle": "Van (Gas)",
        "vehicle_powertrain": "gas",
        "last_updated": at(0),
    }
    dimension_rows = [
        id_row | common_fields | {"rating": 4.5, "money_earned": rng.random()}
        for id_row in id_rows
    ]
    dimension_tables = dict.fromkeys(
        ("users_static", "users_dynamic", "drivers_static", "drivers_dynamic"),
        dimension_rows,
    )
    return (
        make_edge_case_tables()
        | dimension_tables
        | {"ride_events": events, "ride_messages": list(map(message, events[::4]))}
    )

"""A small synthetic data set covering the edge cases the tables allow. All data, including personal data, is fictitious.

Values are sampled from short lists of boundary values, near misses, nulls and misspellings, so ties and boundary cases
are common. The data is skewed: one user, one driver and duplicates of one event each make up a large share of the rows.
"""

import json
from datetime import date
from random import Random

from kerbside import steps
from tests.support.rows import (
    at,
    make_event,
    json_record,
    message,
    place,
    format_timestamp,
    venue,
)

HAPPY_PATH_STEPS = (
    steps.REQUESTED,
    steps.ASSIGNED,
    steps.ARRIVED,
    steps.STARTED,
    steps.COMPLETED,
    steps.PAID,
    steps.USER_RATED,
    steps.DRIVER_RATED,
)
NOISE_EVENT_TYPES = (
    *steps.VALID_TRANSITIONS,
    "ride_completed",
    "RIDE_STARTED ",
    "TIP_ADDED",
    "",
)
STEP_DELAYS_SECONDS = (
    0,
    0.001,
    0.999,
    5,
    8,
    8.001,
    30,
    120,
    120.001,
    180,
    180.001,
    300,
    300.001,
    7200,
    7200.001,
    -4,
)

ARENA = (40.4375, -3.6875)
STADIUM = (40.46875, -3.5625)
NEXT_DOOR = (40.44140625, -3.6875)
POINTS = (
    ARENA,
    STADIUM,
    NEXT_DOOR,
    (ARENA[0] - 0.004949, ARENA[1] + 0.00059),
    (ARENA[0] - 0.00495, ARENA[1]),
    (STADIUM[0] + 0.0005, STADIUM[1] - 0.0006),
    (40.40, -3.71),
    (40.43, -3.68),
    (40.52, -3.61),
    (40.4375, None),
    (None, None),
    (0.0, 0.0),
    (-16.5, 179.999),
    (-16.5, -179.999),
)
COMMENTS = (
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nend\r",
    "null",
    "#1 🚕",
)
USERS = (
    "shared",
    "ann",
    "Ann",
    "ann ",
    "bo",
    "cy",
    "di",
    "émile",
    "𝔷oe",
    "ｚed",
    "unlisted",
)
DRIVERS = ("busy", "d1", "d2", "d3", "d4", "d5", "d6", "d7", "D1", "unlisted")
VEHICLES = (
    "Hatch 2020 (Gas)",
    "Van 2021 (Hybrid)",
    "Coupe (GT) 2022 (Electric)",
    "Van 2019 (Electric) ",
    "Van 2018 (gas)",
    "Estate (Plug In)",
    "Bicycle",
    None,
    "Saloon (Gas)",
)
VEHICLE_CLASSES = (
    "Economy",
    "Comfort",
    "Premium",
    "Luxury",
    "XL",
    "xl",
    "All",
    "Unknown",
    None,
)
GENDERS = ("Male", "Female", "Non-binary", "female", "All", None)
INVALID_TIMESTAMPS = (
    "",
    "soon",
    "2025-02-30 10:00:00",
    "2025-03-17 20:00",
    "2025-03-17 20:00:00Z",
    "2025-03-17 25:00:00",
)


def _make_ride_attributes(rng: Random) -> dict:
    return {
        **place("pickup", rng.choice(POINTS)),
        **place("dropoff", rng.choice(POINTS)),
        **place("driver", rng.choice(POINTS)),
        "dropoff_city": rng.choice(["Testville"] * 9 + [None]),
        "pickup_address": rng.choice(COMMENTS),
        "user_id": rng.choice(USERS + ("shared",) * 4),
        "driver_id": rng.choice(DRIVERS + ("busy",) * 4 + (None,)),
        "distance_km": rng.choice(
            [0.0, 2.5, 2.5, 4.37, 7.5, 10.0, 15.0, 40.0, 900.0, None]
        ),
        "estimated_duration_minutes": rng.choice([10, 10, 10, 20, 0, -5, None]),
        "actual_duration_minutes": rng.choice([0, 10, 11, 12, 13, 14, 19, 600, None]),
        "vehicle_type": rng.choice(VEHICLE_CLASSES),
        "surge_multiplier": rng.choice([1.0, 1.0, 1.5, 1.79, 1.8, 2.5, 0.0, None]),
        "total_fare": rng.choice(
            [8.0, 8.01, 8.02, 12.0, 17.0, 0.0, -17.0, 5000.0, None]
        ),
        "traffic_level": rng.choice(
            ["LOW", "MEDIUM", "MEDIUM", "HIGH", "SEVERE", "low", "𝔪", "ｍ", None]
        ),
        "estimated_delay_minutes": rng.choice([-1, 0, 9, 10, 59, 60, 500, None]),
        "user_to_driver_rating": rng.choice([1.0, 4.0, 4.5, 5.0, 5.0, 5.0, None]),
        "driver_to_user_rating": rng.choice([1.0, 4.0, 5.0, 5.0, 5.0, None]),
        "user_comment": rng.choice(COMMENTS),
        "driver_speed_kmh": rng.choice([0.0, 31.5, None]),
    }


def _make_ride_events(rng: Random, ride_id: str, offset_seconds: float) -> list[dict]:
    event_types = [
        step
        for step in HAPPY_PATH_STEPS[: rng.choice([1, 2, 4, 8, 8, 8, 8])]
        if rng.random() < 0.93
    ]
    for step in rng.choices(NOISE_EVENT_TYPES, k=rng.choice([0, 0, 1, 3])):
        event_types.insert(rng.randint(0, len(event_types)), step)
    fields, rows = _make_ride_attributes(rng), []
    for step in event_types:
        fields = fields if rng.random() < 0.9 else _make_ride_attributes(rng)
        rows.append(
            make_event(
                ride_id,
                step,
                offset_seconds,
                **fields,
                event_id=f"{rng.getrandbits(48):x}",
            )
        )
        offset_seconds += rng.choice(STEP_DELAYS_SECONDS)
    return rows


def _make_fraud_events() -> list[dict]:
    """Build circular rides, collusion and cancellation bursts, each once just within its thresholds and once beyond."""
    rows = []
    for user, excess in (("bo", 0), ("cy", 0.001)):
        circular_route = place("pickup", ARENA) | place(
            "dropoff", (ARENA[0] + 0.0005 + excess, ARENA[1])
        )
        rows += [
            make_event(
                f"loop-{user}",
                steps.COMPLETED,
                user_id=user,
                surge_multiplier=1.8,
                **circular_route,
            )
        ] * 2
        collusion_fields = {
            "user_id": user,
            "driver_id": "d1",
            "user_to_driver_rating": 5.0,
            "driver_to_user_rating": 5.0,
        }
        for index in range(3):
            start_seconds = 6 * 86_400 + index * (180 + excess)
            delays = {
                steps.REQUESTED: 0,
                steps.ASSIGNED: 8 + excess,
                steps.USER_RATED: 60,
                steps.DRIVER_RATED: 60,
            }
            rows += [
                make_event(
                    f"pact-{user}{index}",
                    step,
                    start_seconds + delay,
                    **collusion_fields,
                )
                for step, delay in delays.items()
            ]
            burst_fields = {
                "ride_id": f"burst-{user}{index}",
                "seconds": start_seconds + 9000,
                "user_id": user,
            }
            rows += [
                make_event(
                    event_type=steps.REQUESTED, **burst_fields, **place("pickup", ARENA)
                )
            ]
            rows += [make_event(event_type=steps.USER_CANCELED, **burst_fields)] * index
    return rows


def _events(rng: Random) -> list[dict]:
    # Rides start around venue events, weather disruptions and day, week and month boundaries; the second week is empty.
    start_hours = (-1, 7.75, 19, 20, 22, 23, 23.95, 43, 96 + 18, 120 + 12, 167.9, 359.9)
    start_offsets = [
        rng.choice(start_hours) * 3600 + rng.choice(STEP_DELAYS_SECONDS)
        for _ in range(220)
    ]
    rows = [
        row
        for index, offset in enumerate(start_offsets)
        for row in _make_ride_events(rng, f"r{index}", offset)
    ] + _make_fraud_events()
    hot_key_event = make_event(
        "stuck",
        steps.COMPLETED,
        600,
        driver_id="busy",
        distance_km=2.5,
        traffic_level="MEDIUM",
    )
    rows += [make_event("stuck", steps.STARTED, 0, driver_id="d2")] + rng.choices(
        rows, k=60
    )
    rows += [hot_key_event | place("pickup", (40.52, -3.61))] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _serialize_json_variant(rng: Random, record: dict) -> str:
    """Serialize a record to JSON, randomly varying key order, null fields, extra fields and formatting."""
    items = [
        item for item in record.items() if item[1] is not None or rng.random() < 0.5
    ]
    items += rng.choice([[], [("Event_ID", 1)], [("extra", {"timestamp": [1, "}"]})]])
    rng.shuffle(items)
    return json.dumps(
        dict(items), indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _make_messages(rng: Random, existing_events: list[dict]) -> list[dict]:
    new_events = [
        row
        for index in range(40)
        for row in _make_ride_events(
            rng, f"new{index}", 86_000 + rng.choice(STEP_DELAYS_SECONDS)
        )
    ]
    resent_events = [
        row | {"distance_km": 1.25}
        for row in rng.choices(new_events + existing_events[:20], k=30)
    ]
    values = [
        _serialize_json_variant(rng, json_record(row))
        for row in new_events
        + existing_events[:20]
        + resent_events
        + new_events[:1] * 100
    ]
    valid_record = json_record(new_events[0])
    invalid_overrides = (
        {"ride_id": None, "platform": None},
        {"timestamp": "1742169600000"},
        {"timestamp": 1.5},
        {"ride_details": {"distance_km": "2.5"}},
        {"ride_details": {"actual_duration_minutes": 2.5}},
        {"ratings": []},
        {"pickup_location": "here", "user_id": None},
    )
    # Deliberately corrupted messages.
    values += [json.dumps(valid_record | override) for override in invalid_overrides]
    values += [
        json.dumps([valid_record]),
        json.dumps(valid_record)[:-9],
        json.dumps(valid_record) * 2,
    ]
    values += [None, "", "{}", "null", "42", b"\xff"]
    rng.shuffle(values)
    return [
        message(
            value, 86_390 + rng.choice(STEP_DELAYS_SECONDS) + rng.choice([0, 10, 20])
        )
        for value in values
    ]


def _make_user_and_driver_tables(rng: Random) -> dict[str, list[dict]]:
    def make_static_fields() -> dict:
        contact_fields = dict.fromkeys(
            ("first_name", "last_name", "phone_number", "license_number", "city"),
            "made up",
        )
        signup_date = rng.choice(
            ["2021-05-04", "2024-02-29", "2023-02-29", "2022-1-1", "2020-01-01 ", None]
        )
        return contact_fields | {
            "email": rng.choice(["someone@example.com"] * 5 + [None]),
            "age": rng.choice([22, 39, 40, 50, 51, 999, -1, None]),
            "gender": rng.choice(GENDERS),
            "signup_date": signup_date,
            "account_creation_date": signup_date,
        }

    def make_dynamic_fields() -> dict:
        return {
            "rides_taken": rng.choice([0, 7, 300, None]),
            "money_spent": 0.1,
            "avg_rating_given": rng.choice([3.5, 4.75]),
            "last_ride_date": "never",
            "rating": rng.choice([3.99, 4.0, 4.37, 4.5, 5.0, None]),
            "no_of_rides": rng.choice([499, 500, 1000, 1000, None]),
            "cancellation_rate": rng.choice([0.0, 0.05, 0.1, 0.11]),
            "money_earned": rng.choice([0.0, 1234.5]),
            "time_driven": rng.choice([1.0, 80.25]),
            "last_updated": at(rng.choice(STEP_DELAYS_SECONDS)),
        }

    user_ids = [*USERS[:-1], *(f"idle{index}" for index in range(12))]
    driver_ids = [*DRIVERS[:-1], *(f"idle{index}" for index in range(18))]
    driver_vehicles = [
        {
            "driver_id": driver_id,
            "vehicle": vehicle,
            "vehicle_type": rng.choice(VEHICLE_CLASSES),
            "vehicle_powertrain": rng.choice(
                ["gas", "hybrid", "electric", "Electric", None]
            ),
        }
        for driver_id, vehicle in zip(driver_ids, VEHICLES * 3)
    ]
    return {
        "users_static": [
            make_static_fields() | {"user_id": user_id} for user_id in user_ids
        ],
        "users_dynamic": [
            make_dynamic_fields() | {"user_id": user_id}
            for user_id in [*user_ids[2:], "only counted"]
        ],
        "drivers_static": [
            make_static_fields() | vehicle_fields for vehicle_fields in driver_vehicles
        ],
        "drivers_dynamic": [
            make_dynamic_fields() | {"driver_id": driver_id}
            for driver_id in [*driver_ids[:-2], "only counted"]
        ],
    }


def _make_venue_events(rng: Random) -> list[dict]:
    sports_event = venue(
        "Derby", STADIUM, type="sports", venue_zone="nowhere", estimated_attendees=0
    )
    saturday_times = {
        "arrivals_start": "2025-03-22T18:30:00",
        "event_start": "2025-03-22 19:30:00",
        "event_end": "2025-03-22 18:30:00",
        "departures_end": "2025-03-24 00:30:00",
    }
    rows = [
        venue("Aria", ARENA),
        venue(
            "Aria", ARENA, arrival_rides=99, arrivals_start=format_timestamp(hours=-1)
        ),
        venue(
            "Aria",
            NEXT_DOOR,
            type="fair",
            event_start=format_timestamp(hours=20).replace(" ", "T"),
        ),
        venue("Zither", NEXT_DOOR, **saturday_times),
        venue("none", (0.0, 0.0), type="Concert"),
        venue("Lost", (40.4375, None)),
        sports_event,
        sports_event,
    ]
    for invalid_timestamp in INVALID_TIMESTAMPS:
        column = rng.choice(["event_start", "arrivals_start", "departures_end"])
        rows.append(
            venue(
                "Vague",
                rng.choice([STADIUM, (40.52, -3.61)]),
                type="talk",
                **{column: invalid_timestamp},
            )
        )
    return rows


def _make_planning_tables(rng: Random) -> dict[str, list[dict]]:
    def make_disruption(
        disruption_type: str,
        severity: str,
        start_hour: float,
        end_hour: float,
        **fields,
    ) -> dict:
        times = {
            "event_start": format_timestamp(hours=start_hour),
            "event_end": format_timestamp(hours=end_hour),
        }
        return {"type": disruption_type, "severity": severity} | times | fields

    rain = make_disruption(
        "weather", "light", 19.25, 44, weather_type="rain", demand_factor=1.5
    )
    hourly_demand_curves = [
        f"demand_{day}" for day in ("weekday", "friday", "weekend", "holiday")
    ]
    slots_by_curve = dict.fromkeys(
        [*hourly_demand_curves, "traffic_weekday", "traffic_weekend"], range(24)
    )
    slots_by_curve |= {
        "demand_day": range(7),
        "traffic_day": range(7),
        "demand_month": range(1, 4),
    }
    zones = {
        "wide": (2, ARENA, 9.0),
        "inner": (1, NEXT_DOOR, 0.5),
        "also inner": (1, ARENA, 0.1),
        "date line": (3, (-16.5, 180.0), 1.0),
        "void": (0, ARENA, -1.0),
    }
    return {
        "disruptions": [
            rain,
            rain,
            rain
            | {
                "event_start": rain["event_start"].replace(" ", "T"),
                "demand_factor": None,
            },
            make_disruption(
                "weather", "severe", 114, 114, weather_type="fog", demand_factor=0.0
            ),
            make_disruption(
                "weather", "medium", 132, 100, weather_type="snow", demand_factor=2.0
            ),
            make_disruption(
                "weather", "severe", 43, 50, demand_factor=4.0, event_end="later"
            ),
            make_disruption("system_outage", "severe", -1000, 20, demand_factor=8.0),
        ],
        "calendar_factors": [
            {
                "curve": curve,
                "slot": slot,
                "factor": rng.choice([0.0, 0.25, 0.5, 0.75, 1.25]),
            }
            for curve in slots_by_curve
            for slot in slots_by_curve[curve]
            if rng.random() < 0.9
        ],
        "holidays": [
            {"holiday_date": date(2025, 3, 21), "name": name}
            for name in ("Spring Day", None)
        ],
        "city_zones": [
            {
                "zone_key": key,
                "name": key,
                "priority": priority,
                "center": list(center),
                "radius": radius,
            }
            for key, (priority, center, radius) in zones.items()
        ],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    events = _events(rng)
    event_tables = {
        "ride_events": events,
        "ride_messages": _make_messages(rng, events),
        "venue_events": _make_venue_events(rng),
    }
    return event_tables | _make_user_and_driver_tables(rng) | _make_planning_tables(rng)

"""Boundary tests for audit checks and fraud detection rules."""

from kerbside import steps
from kerbside.operators import audit, fraud
from kerbside.steps import (
    ASSIGNED,
    COMPLETED,
    DRIVER_RATED,
    REQUESTED,
    STARTED,
    USER_CANCELED,
    USER_RATED,
)
from tests.support.compare import as_mapping, as_tuples, as_values
from tests.support.rows import at, make_event, make_flat_events_df, frame, place


def make_duplicated_events_df(spark, events):
    """Build an events DataFrame with every row duplicated, since each check must deduplicate its input."""
    return make_flat_events_df(spark, *events, *events)


def make_mutual_ratings(ride_id, user_to_driver, driver_to_user, **fields):
    return [
        make_event(
            ride_id, USER_RATED, 900, user_to_driver_rating=user_to_driver, **fields
        ),
        make_event(
            ride_id, DRIVER_RATED, 900, driver_to_user_rating=driver_to_user, **fields
        ),
    ]


def test_fare_audit_has_one_cent_tolerance(spark):
    trip_fields = {
        "distance_km": 10.0,
        "vehicle_type": "Comfort",
        "surge_multiplier": 2.0,
    }
    verdicts = {
        50.98: "undercharged",
        50.99: "ok",
        51.01: "ok",
        51.02: "overcharged",
        None: "unchecked",
    }
    events = [
        make_event(str(fare), COMPLETED, total_fare=fare, **trip_fields)
        for fare in verdicts
    ]
    audit_df = audit.audit_fares(make_duplicated_events_df(spark, events))
    assert as_mapping(audit_df, "ride_id", "verdict") == {
        str(fare): verdict for fare, verdict in verdicts.items()
    }
    assert set(as_values(audit_df, "expected_fare")) == {51}


def test_expected_ratings_round_ties_to_whole_stars(spark):
    cases = [
        ({}, 5),
        ({"actual_duration_minutes": 11}, 5),
        ({"actual_duration_minutes": 13}, 4.5),
        ({"actual_duration_minutes": 14, "traffic_level": "HIGH"}, 3),
        ({"surge_multiplier": 1.5}, 5),
        ({"surge_multiplier": 2.5}, 4),
        ({"surge_multiplier": 2.3, "driver_id": "fair"}, 4),
        ({"surge_multiplier": 9.0, "traffic_level": "SEVERE"}, 1),
    ]
    base_fields = {"user_to_driver_rating": 3.0, "estimated_duration_minutes": 10}
    events_df = make_duplicated_events_df(
        spark,
        [make_event("r", USER_RATED, **base_fields, **fields) for fields, _ in cases],
    )
    result_df = audit.compute_rating_residuals(
        events_df, frame(spark, "drivers_dynamic", {"driver_id": "fair", "rating": 4.3})
    )
    assert list(as_mapping(result_df, "event_id", "residual").values()) == [
        3 - expected_rating for _, expected_rating in cases
    ]


def test_transitions_are_validated_against_previous_known_event_type(spark):
    histories = {
        "sound": [REQUESTED, "TIP_ADDED", steps.SYSTEM_CANCELED],
        "headless": [ASSIGNED, steps.ARRIVED],
        "skipping": [REQUESTED, STARTED, COMPLETED, COMPLETED],
    }
    events_df = make_duplicated_events_df(
        spark,
        [
            make_event(ride_id, event_type)
            for ride_id, history in histories.items()
            for event_type in history
        ],
    )
    assert as_tuples(audit.lifecycle_violations(events_df).drop("event_id")) == [
        ("headless", ASSIGNED, "no_request", None),
        ("skipping", COMPLETED, "bad_transition", COMPLETED),
        ("skipping", STARTED, "bad_transition", REQUESTED),
        ("sound", "TIP_ADDED", "unknown_type", None),
    ]


def test_circular_ride_is_flagged_when_stored_surge_equals_threshold(spark):
    cases = {
        "caught": (1.8, 0.001),
        "cheap": (1.79, 0.0),
        "moved": (2.0, 0.0011),
        "unknown": (2.0, None),
    }
    events = [
        make_event(
            ride_id,
            COMPLETED,
            surge_multiplier=surge,
            **place("pickup", (0.0, 0.0)),
            **place("dropoff", (0.0, longitude)),
        )
        for ride_id, (surge, longitude) in cases.items()
    ]
    assert as_values(
        fraud.detect_circular_rides(make_duplicated_events_df(spark, events)), "ride_id"
    ) == ["caught"]


def test_collusion_requires_three_instant_matches_with_perfect_ratings(spark):
    rides_by_driver = {
        "pal": [(0, 5.0), (8, 5.0), (3, 5.0), (8.001, 5.0)],
        "other": [(1, 5.0), (1, 5.0), (1, 4.5), (-1, 5.0)],
    }
    events = []
    for driver_id, rides in rides_by_driver.items():
        for index, (wait_seconds, rating) in enumerate(rides):
            ride_id = f"{driver_id}{index}"
            events += [
                make_event(ride_id, REQUESTED, index),
                make_event(
                    ride_id, ASSIGNED, index + wait_seconds, driver_id=driver_id
                ),
            ]
            events += make_mutual_ratings(ride_id, 5.0, rating)
    assert as_tuples(
        fraud.detect_colluding_pairs(make_duplicated_events_df(spark, events))
    ) == [("u", "pal", 3, 4, at(0), at(2))]


def test_impossible_trips_compare_only_with_previous_completed_trip(spark):
    intervals = {"a": (0, 5000), "b": (100, 200), "c": (380, 400), "d": (580.001, 600)}
    events = [
        make_event(ride_id, *event_args)
        for ride_id, interval in intervals.items()
        for event_args in zip((REQUESTED, COMPLETED), interval)
    ]
    result_df = fraud.impossible_trips(
        make_duplicated_events_df(
            spark, [*events, make_event("abandoned", REQUESTED, 300)]
        )
    )
    assert as_tuples(result_df, "ride_id", "previous_ride_id", "gap_seconds") == [
        ("b", "a", -4900),
        ("c", "b", 180),
    ]


def test_fake_surge_thresholds_apply_to_entire_burst(spark):
    def make_burst_events(user_id, offsets, num_cancelled, last_latitude=0.0):
        latitudes = [0.0] * (len(offsets) - 1) + [last_latitude]
        requests = [
            make_event(
                f"{user_id}{offset}",
                REQUESTED,
                offset,
                user_id=user_id,
                **place("pickup", (latitude, 0.0)),
            )
            for offset, latitude in zip(offsets, latitudes)
        ]
        return requests + [
            make_event(f"{user_id}{offset}", USER_CANCELED, 9999)
            for offset in offsets[:num_cancelled]
        ]

    events = [
        *make_burst_events(
            "caught", [0, 180, 360], num_cancelled=2, last_latitude=0.004
        ),
        *make_burst_events("slow", [0, 180, 360.001], num_cancelled=3),
        *make_burst_events("riding", [0, 10, 20, 30, 40], num_cancelled=3),
        *make_burst_events(
            "moving", [0, 10, 20, 30], num_cancelled=4, last_latitude=0.005
        ),
    ]
    assert as_tuples(
        fraud.detect_fake_surge_bursts(make_duplicated_events_df(spark, events))
    ) == [("caught", at(0), at(360), 3, 2)]


def test_rating_manipulation_requires_mutual_extremes_on_at_least_half_of_rides(spark):
    extreme_ratings = [(5.0, 5.0), (5.0, 5.0), (1.0, 1.0), (5.0, None)]
    ratings_by_user = {
        "half": extreme_ratings + [(5.0, 1.0)] * 3,
        "less": extreme_ratings + [(4.0, 4.0)] * 4,
    }
    events = [
        event
        for user_id, ratings in ratings_by_user.items()
        for index, rating_pair in enumerate(ratings)
        for event in make_mutual_ratings(
            f"{user_id}{index}", *rating_pair, user_id=user_id
        )
    ]
    assert as_tuples(
        fraud.detect_rating_manipulation(make_duplicated_events_df(spark, events))
    ) == [("half", 6, 2, 1, 0.5)]

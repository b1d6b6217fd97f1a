"""Tests for deriving ride status, facts and timings from lifecycle events."""

import pytest

from kerbside import steps
from kerbside.operators import lifecycle
from kerbside.steps import ASSIGNED, COMPLETED, PAID, REQUESTED, STARTED
from tests.support.compare import as_mapping, as_tuples, as_values, get_single_row
from tests.support.rows import at, make_event, make_flat_events_df

RIDE_HISTORIES = {
    "done": [REQUESTED, ASSIGNED, STARTED, COMPLETED],
    "withdrawn": [REQUESTED, steps.USER_CANCELED],
    "refused": [REQUESTED, ASSIGNED, steps.DRIVER_CANCELED],
    "under way": [REQUESTED, STARTED, PAID],
    "waiting": [REQUESTED, steps.SYSTEM_CANCELED],
    "contradictory": [steps.USER_CANCELED, COMPLETED],
    "misspelt": ["ride_requested"],
}


@pytest.fixture
def log(spark):
    events = [
        make_event(ride_id, event_type, offset)
        for ride_id, history in RIDE_HISTORIES.items()
        for offset, event_type in enumerate(history)
    ]
    return make_flat_events_df(spark, *events, *events[::2])


def test_status_counts_use_distinct_rides(log):
    assert get_single_row(
        lifecycle.ride_status_counts(lifecycle.compute_ride_milestones(log))
    ) == {
        "requested": 5,
        "pending": 2,
        "active": 1,
        "completed": 2,
        "cancelled": 3,
        "acceptance_rate": 0.6,
        "cancellation_rate": 0.4,
    }


def test_only_completion_and_user_or_driver_cancellation_are_terminal(log):
    assert as_tuples(lifecycle.open_rides(log)) == [
        ("under way", True, True, at(2)),
        ("waiting", True, False, at(1)),
    ]
    assert as_values(lifecycle.get_terminal_ride_ids(log), "ride_id") == [
        "contradictory",
        "done",
        "refused",
        "withdrawn",
    ]
    assert as_values(
        lifecycle.get_requested_ride_ids_with_events(log, steps.CANCELED), "ride_id"
    ) == ["refused", "withdrawn"]


def test_ride_status_is_most_advanced_state_reached(log):
    assert as_mapping(
        lifecycle.derive_ride_status(lifecycle.compute_ride_milestones(log)),
        "ride_id",
        "status",
    ) == {
        "done": "completed",
        "withdrawn": "cancelled",
        "refused": "cancelled",
        "under way": "active",
        "waiting": "pending",
        "contradictory": "completed",
        "misspelt": "unknown",
    }


def test_ride_facts_use_first_event_per_type_including_nulls(spark):
    events = [
        make_event("r", REQUESTED, 0, user_id="first"),
        make_event("r", ASSIGNED, 0, driver_id="replaced"),
        make_event("r", ASSIGNED, 9, driver_id="last"),
        make_event("r", COMPLETED, 60, distance_km=4.0),
        make_event("r", COMPLETED, 60, distance_km=1.0, total_fare=9.0),
        make_event(
            "r",
            steps.USER_RATED,
            70,
            user_to_driver_rating=4.0,
            driver_to_user_rating=1.0,
        ),
    ]
    facts = get_single_row(
        lifecycle.ride_facts(make_flat_events_df(spark, *reversed(events), *events))
    )
    assert {name: value for name, value in facts.items() if value is not None} == {
        "ride_id": "r",
        "event_count": 6,
        "user_id": "first",
        "driver_id": "last",
        "requested_at": at(0),
        "assigned_at": at(0),
        "completed_at": at(60),
        "distance_km": 4,
        "user_to_driver_rating": 4,
    }


@pytest.fixture
def retried(spark):
    return make_flat_events_df(
        spark,
        make_event("r", REQUESTED, 0.5),
        make_event("r", REQUESTED, 20.5),
        make_event("r", ASSIGNED, 10, driver_id="a"),
        make_event("r", ASSIGNED, 40, driver_id="b"),
        make_event("r", STARTED, 60.75, driver_id="b"),
        make_event("r", PAID, 300.25, driver_id="other"),
        make_event("lone", COMPLETED, 90),
    )


def test_repeated_event_types_produce_cross_product_of_pairs(retried):
    assert as_tuples(
        lifecycle.pair_leg_events(retried), "leg", "driver_id", "elapsed_seconds"
    ) == [
        ("payment", "b", 239.5),
        ("response", "a", -10.5),
        ("response", "a", 9.5),
        ("response", "b", 19.5),
        ("response", "b", 39.5),
    ]


def test_service_speed_averages_over_all_event_pairs(retried):
    assert get_single_row(
        lifecycle.service_speed(lifecycle.compute_ride_progress(retried))
    ) == {
        "response_pairs": 4,
        "avg_response_seconds": 14.5,
        "avg_response_whole_seconds": 15,
        "trip_pairs": 0,
        "avg_trip_minutes": None,
        "payment_pairs": 1,
        "avg_payment_whole_seconds": 240,
    }


def test_service_speed_does_not_materialize_pairs_for_heavily_duplicated_ride(spark):
    pair_df = make_flat_events_df(
        spark, make_event("r", REQUESTED, 0), make_event("r", ASSIGNED, 7.125)
    )
    duplicated_df = pair_df.selectExpr("*", "explode(sequence(1, 200000)) AS copy")
    metrics = get_single_row(
        lifecycle.service_speed(lifecycle.compute_ride_progress(duplicated_df))
    )
    assert (metrics["response_pairs"], metrics["avg_response_seconds"]) == (
        200_000**2,
        7.125,
    )


def test_pickup_wait_uses_latest_request_at_or_before_start(spark):
    history = [
        (STARTED, -5),
        (REQUESTED, 0),
        (STARTED, 60),
        (STARTED, 120),
        (REQUESTED, 120),
        (REQUESTED, 999),
    ]
    waits_df = lifecycle.compute_pickup_waits(
        make_flat_events_df(
            spark,
            *[make_event("r", event_type, offset) for event_type, offset in history],
        )
    )
    assert as_mapping(waits_df, "timestamp", "wait_minutes") == {
        at(-5): None,
        at(60): 1,
        at(120): 0,
    }


def test_duplicate_events_get_consecutive_positions(spark):
    late_event = make_event("a", STARTED, 9)
    tied_event = make_event("b", REQUESTED, 0)
    duplicate_event = make_event("a", REQUESTED, 0)
    positions_df = lifecycle.with_event_positions(
        make_flat_events_df(
            spark, duplicate_event, late_event, duplicate_event, tied_event
        )
    )
    actual = as_tuples(positions_df, "log_position", "ride_id", "ride_position")
    assert actual == [(1, "b", 1), (2, "a", 1), (3, "a", 2), (4, "a", 3)]

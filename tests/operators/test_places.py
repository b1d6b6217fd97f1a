"""Tests for venue and zone matching. Grid-indexed spatial joins are checked against a brute-force search."""

import math
from random import Random

from kerbside import steps
from kerbside.operators import geography, venues
from tests.support.compare import as_mapping, as_tuples, get_single_row
from tests.support.rows import (
    at,
    make_event,
    make_flat_events_df,
    make_flat_venues_df,
    frame,
    place,
    format_timestamp,
    venue,
)

HALL = (40.5, -3.5)
ELSEWHERE = (41.0, -3.0)
UNKNOWN = (None, None)


def ride(ride_id, pickup, dropoff, hour=0):
    return make_event(
        ride_id,
        steps.REQUESTED,
        hour * 3600,
        **place("pickup", pickup),
        **place("dropoff", dropoff),
    )


def test_venue_relation_and_direction_differ_in_tie_breaking_and_null_coordinates(
    spark,
):
    venues_df = make_flat_venues_df(
        spark,
        venue("Early", HALL, type="sports", event_start="unreadable"),
        venue("Late", HALL),
    )
    events_df = make_flat_events_df(
        spark,
        ride("going", ELSEWHERE, HALL),
        ride("leaving", HALL, ELSEWHERE),
        ride("staying", HALL, HALL),
        ride("vanishing", HALL, UNKNOWN),
    )
    assert as_tuples(
        venues.with_venue_relation(events_df, venues_df),
        "ride_id",
        "event_relation",
        "event_name",
    ) == [
        ("going", "to_event", "Late"),
        ("leaving", "from_event", "Late"),
        ("staying", "none", "none"),
        ("vanishing", "none", "none"),
    ]
    assert as_tuples(
        venues.venue_direction(events_df, venues_df),
        "ride_id",
        "event_direction",
        "venue_type",
    ) == [
        ("going", "coming", "sports"),
        ("leaving", "leaving", "sports"),
        ("staying", None, None),
        ("vanishing", "leaving", "sports"),
    ]


def test_venue_grid_join_matches_brute_force_search(spark):
    rng = Random(5)
    search_radius = venues.DEFAULT_SEARCH_RADIUS
    venue_locations = {
        f"v{index:02}": (rng.randint(-40, 40) / 1024, rng.randint(-9, 9) / 2048)
        for index in range(30)
    }

    def sample_point_near_venue():
        location = rng.choice(list(venue_locations.values()))
        offsets = rng.choices([-1.001, -1, -0.3, 0, 1, 1.001], k=2)
        return tuple(
            center + radius * offset
            for center, radius, offset in zip(location, search_radius, offsets)
        )

    def find_expected_venue(pickup, dropoff):
        def is_in_range(point, location):
            return all(
                abs(a - b) <= radius
                for a, b, radius in zip(point, location, search_radius)
            )

        matches = [
            name
            for name, location in venue_locations.items()
            if is_in_range(pickup, location) != is_in_range(dropoff, location)
        ]
        return max(matches, default="none")

    trips = {
        f"r{index}": (sample_point_near_venue(), sample_point_near_venue())
        for index in range(1000)
    }
    events_df = make_flat_events_df(
        spark, *[ride(ride_id, *endpoints) for ride_id, endpoints in trips.items()]
    )
    result_df = venues.with_venue_relation(
        events_df,
        make_flat_venues_df(
            spark,
            *[venue(name, location) for name, location in venue_locations.items()],
        ),
    )
    assert as_mapping(result_df, "ride_id", "event_name") == {
        ride_id: find_expected_venue(*endpoints) for ride_id, endpoints in trips.items()
    }


def test_observed_rides_must_match_direction_and_time_window(spark):
    venues_df = make_flat_venues_df(
        spark,
        venue("Gig", HALL),
        venue("Gig", HALL, arrival_rides=50),
        venue("Unseen", (0.0, 0.0)),
    )
    events_df = make_flat_events_df(
        spark,
        ride("first", ELSEWHERE, HALL, hour=19),
        ride("first", ELSEWHERE, HALL, hour=19.5),
        ride("last", UNKNOWN, HALL, hour=20),
        ride("late", ELSEWHERE, HALL, hour=20.001),
        ride("wrong way", HALL, ELSEWHERE, hour=19.5),
        ride("home", HALL, ELSEWHERE, hour=22.5),
    )
    observed_df = venues.count_observed_rides(events_df, venues_df).drop("event_start")
    assert as_tuples(observed_df) == [("Gig", 50, 20, 2, 1), ("Unseen", 10, 20, 0, 0)]


def test_timeline_gives_ties_equal_rank_and_flags_active_events(spark):
    venues_df = make_flat_venues_df(
        spark,
        venue("a", HALL, arrivals_start="unreadable", estimated_attendees=0),
        venue("b", HALL),
        venue(
            "c",
            HALL,
            event_start=format_timestamp(hours=20, seconds=1),
            event_end=format_timestamp(hours=19),
        ),
        venue("d", HALL, arrivals_start=format_timestamp(hours=19, seconds=1)),
    )
    schedule_df = venues.build_venue_schedule(venues_df, at(hours=19))
    output_cols = (
        "event_name",
        "timeline_rank",
        "conversion_ratio",
        "is_active",
        "starts_soon",
        "ends_soon",
    )
    assert as_tuples(venues.venue_timeline(schedule_df), *output_cols) == [
        ("a", 1, None, False, True, False),
        ("b", 2, 0.1, True, True, False),
        ("c", 2, 0.1, True, False, True),
        ("d", 4, 0.1, False, True, False),
    ]
    assert get_single_row(venues.count_active_venue_events(schedule_df)) == {
        "active_events": 2
    }


def test_deduplicate_venues_keeps_one_row_per_venue(spark):
    venues_df = make_flat_venues_df(
        spark,
        venue("Gig", HALL),
        venue("Gig", HALL, event_start="?"),
        venue("Gig", ELSEWHERE),
    )
    actual = as_tuples(
        venues.deduplicate_venues(venues_df), "venue_latitude", "event_start"
    )
    assert actual == [(HALL[0], "?"), (ELSEWHERE[0], format_timestamp(hours=20))]
    assert venues.deduplicate_venues(venues_df).columns == venues_df.columns


def test_zone_assignment_matches_brute_force_search_including_antimeridian_and_pole(
    spark,
):
    rng = Random(7)

    def jitter(point):
        latitude, longitude = (degrees + rng.uniform(-0.03, 0.03) for degrees in point)
        return min(latitude, 90.0), (longitude + 180) % 360 - 180

    def great_circle_km(a, b):
        (lat1, lon1), (lat2, lon2) = (map(math.radians, point) for point in (a, b))
        cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
            lat2
        ) * math.cos(lon2 - lon1)
        return 6371 * math.acos(min(cosine, 1))

    base_points = [(40.4, -3.7), (-16.5, 180.0), (89.99, 0.0)]
    zones = [
        {
            "zone_key": f"z{index}",
            "priority": index % 4,
            "center": jitter(base_point),
            "radius": rng.uniform(0.2, 3),
        }
        for index, base_point in enumerate(base_points * 5)
    ]

    def find_expected_zone(point):
        matches = [
            (zone["priority"], zone["zone_key"])
            for zone in zones
            if great_circle_km(zone["center"], point) <= zone["radius"]
        ]
        return min(matches, default=(0, "none"))[1]

    pickups = {
        f"r{index}": jitter(base_point)
        for index, base_point in enumerate(base_points * 300)
    }
    events_df = make_flat_events_df(
        spark, *[ride(ride_id, point, UNKNOWN) for ride_id, point in pickups.items()]
    )
    result_df = geography.assign_zones(events_df, frame(spark, "city_zones", *zones))
    expected = sorted(
        (ride_id, find_expected_zone(point), "none")
        for ride_id, point in pickups.items()
    )
    assert as_tuples(result_df, "ride_id", "pickup_zone", "dropoff_zone") == expected

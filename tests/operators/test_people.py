"""Tests for demographics, fleet mix, rider features and rule-based segmentation."""

import pytest

from kerbside import steps
from kerbside.operators import people, riders
from tests.support.compare import as_mapping, as_tuples, get_single_row
from tests.support.rows import (
    columns,
    make_event,
    make_flat_events_df,
    make_flat_venues_df,
    frame,
    place,
    venue,
)

HOUR, DAY = 3600, 86_400


def test_null_gender_is_counted_only_in_total(spark):
    users_df = columns(
        spark, gender=["F", "F", "F", "M", None], age=[20, 31, None, 40, 99]
    )
    summary_df = people.summarize_demographics(users=users_df, nobody=users_df.limit(0))
    assert as_tuples(
        summary_df,
        "population",
        "gender",
        "people",
        "share_pct",
        "median_age",
        "max_age",
    ) == [
        ("nobody", "All", 0, None, None, None),
        ("users", "All", 5, None, 35.5, 99),
        ("users", "F", 3, 75, 25.5, 31),
        ("users", "M", 1, 25, 40, 40),
    ]


def test_age_correlations_use_pairwise_complete_observations(spark):
    profiles_df = columns(
        spark, age=[20, 30, 40, None], falling=[9, 6, 3, 0], sparse=[1, None, None, 2]
    )
    result_df = people.compute_age_correlations(profiles_df, ["falling", "sparse"])
    assert as_tuples(result_df) == [("falling", 3, -1), ("sparse", 1, None)]


def test_fleet_mix_zero_fills_missing_combinations(spark):
    fleet_df = columns(
        spark,
        vehicle_type=["XL", "XL", "Eco", "Rare"],
        vehicle_powertrain=["gas", "gas", "electric", None],
        rating=[4.0, 5.0, 3.0, None],
        money_earned=[1.0] * 4,
    )
    fleet_mix_df = people.summarize_fleet_mix(fleet_df).filter("grain <> 'powertrain'")
    assert as_tuples(
        fleet_mix_df,
        "grain",
        "vehicle_type",
        "vehicle_powertrain",
        "drivers",
        "share_pct",
        "avg_rating",
    ) == [
        ("cell", "Eco", "electric", 1, 100, 3),
        ("cell", "Eco", "gas", 0, 0, None),
        ("cell", "XL", "electric", 0, 0, None),
        ("cell", "XL", "gas", 2, 100, 4.5),
        ("type", "Eco", "All", 1, 25, 3),
        ("type", "Rare", "All", 1, 25, None),
        ("type", "XL", "All", 2, 50, 4.5),
    ]


@pytest.fixture
def features(spark):
    venue_location = (40.5, -3.5)
    events_df = make_flat_events_df(
        spark,
        make_event(
            "a",
            steps.REQUESTED,
            9 * HOUR,
            distance_km=2.0,
            **place("dropoff", venue_location),
        ),
        make_event("b", steps.REQUESTED, 5 * DAY + 7 * HOUR, distance_km=6.0),
        make_event("c", steps.REQUESTED, user_id="unlisted"),
    )
    return riders.user_features(
        events_df, make_flat_venues_df(spark, venue("Gig", venue_location))
    )


def test_mode_features_break_ties_by_smallest_value(features):
    mode_cols = ("most_common_hour", "most_common_day_of_week", "most_common_event")
    ratio_cols = ("weekend_ride_ratio", "to_event_ratio", "from_event_ratio")
    assert as_tuples(
        features,
        "user_id",
        *mode_cols,
        *ratio_cols,
        "distance_variance",
        "hour_variance",
    ) == [
        ("u", 7, 0, "concert", 0.5, 0.5, 0, 8, 2),
        ("unlisted", 0, 0, "no_event", 0, 0, 0, None, None),
    ]


def test_profiles_include_users_missing_from_either_input(spark, features):
    users_df = frame(
        spark,
        "users_static",
        {"user_id": "u", "age": 30},
        {"user_id": "idle", "signup_date": "2021-05-04"},
    )
    profiles_df = riders.merge_profiles(features, users_df)
    assert get_single_row(riders.compute_profile_coverage(profiles_df)) == {
        "profiles": 3,
        "without_age": 2,
    }
    output_cols = ("user_id", "total_rides", "most_common_event", "age", "signup_year")
    assert as_tuples(riders.fill_missing(profiles_df), *output_cols) == [
        ("idle", -1, None, -1, 2021),
        ("u", 2, "concert", 30, -1),
        ("unlisted", 1, "no_event", -1, -1),
    ]


def test_ride_frequency_uses_whole_elapsed_days_not_calendar_days(spark):
    events_df = make_flat_events_df(
        spark,
        make_event("a", steps.COMPLETED, 12 * HOUR, distance_km=4.0),
        make_event("b", steps.REQUESTED, 14 * DAY + 11 * HOUR, distance_km=99.0),
        make_event("c", steps.REQUESTED, user_id="once"),
    )
    result_df = riders.with_user_ride_frequency(
        columns(spark, user_id=["u", "once", "idle"]), events_df
    )
    assert as_tuples(
        result_df, "user_id", "total_rides", "avg_distance", "avg_duration", "frequency"
    ) == [
        ("idle", 0, 0, 0, 0),
        ("once", 1, 0, 0, 0),
        ("u", 2, 4, None, 1),
    ]


def test_segment_is_assigned_by_first_matching_rule(spark):
    defaults = {
        "frequency": 1.0,
        "avg_distance": 5.0,
        "avg_duration": 10.0,
        "total_rides": 9,
        "age": 40,
    }
    defaults |= {"gender": "Female", "income_level": "Low", "occupation": "Artist"}
    cases = {
        "Young Male Commuters": {"frequency": 2.5, "age": 39, "gender": "Male"},
        "Young Female Commuters": {"frequency": 2.5, "age": 39, "total_rides": 3},
        "Regular Commuters": {"frequency": 2.5, "age": None},
        "Senior Long-distance Travelers": {
            "avg_distance": 15.1,
            "age": 51,
            "income_level": "High",
        },
        "Affluent Long-distance Travelers": {
            "avg_distance": 15.1,
            "age": 50,
            "income_level": "High",
        },
        "Long-distance Travelers": {"avg_distance": 15.1, "occupation": "Business"},
        "Business Travelers": {"occupation": "Professional", "total_rides": 1},
        "Occasional Riders": {"frequency": 0.49},
        "Average Users": {"frequency": 9.0, "avg_distance": None},
    }
    column_values = {
        name: [(defaults | overrides)[name] for overrides in cases.values()]
        for name in defaults
    }
    users_df = columns(spark, expected=list(cases), **column_values)
    assert as_mapping(riders.assign_rule_segments(users_df), "expected", "segment") == {
        segment: segment for segment in cases
    }


def test_segment_deviation_is_relative_to_overall_user_mean(spark):
    users_df = columns(
        spark,
        segment=list("aabc"),
        distance=[1.0, 1.0, 4.0, None],
        fare=[1.0, 1.0, -2.0, None],
    )
    assert as_tuples(
        riders.compute_segment_deviation(users_df, ["distance", "fare"])
    ) == [
        ("a", 2, -50, 0, -25),
        ("b", 1, 100, 0, 50),
        ("c", 1, None, None, 0),
    ]

"""Tests for operational KPIs and driver performance metrics."""

from datetime import date

import pytest

from kerbside import steps
from kerbside.operators import drivers, lifecycle, operations
from kerbside.steps import ASSIGNED, COMPLETED, REQUESTED, STARTED, USER_RATED
from tests.support.compare import as_mapping, as_tuples, get_single_row
from tests.support.rows import at, columns, make_event, make_flat_events_df

HOUR, DAY = 3600, 86_400


def completion(offset_seconds, actual, estimated=10, **fields):
    durations = {
        "actual_duration_minutes": actual,
        "estimated_duration_minutes": estimated,
    }
    return make_event("r0", COMPLETED, offset_seconds, **durations, **fields)


def rating(driver_id, stars, offset_seconds=0):
    return make_event(
        "rated",
        USER_RATED,
        offset_seconds,
        driver_id=driver_id,
        user_to_driver_rating=stars,
    )


@pytest.fixture
def log(spark):
    return make_flat_events_df(
        spark,
        *[make_event(f"r{index}", REQUESTED) for index in range(5)],
        make_event("r1", steps.USER_CANCELED),
        make_event("r2", steps.DRIVER_CANCELED),
        make_event("r0", ASSIGNED, 30),
        make_event("r0", STARTED, 90),
        completion(600, 10, user_to_driver_rating=3.0),
        completion(600, 14),
        completion(600, None),
        completion(600, 36, estimated=0),
        rating("d", 5.0),
    )


def test_satisfaction_score_is_weighted_sum_of_three_components(log):
    assert get_single_row(operations.compute_satisfaction_score(log)) == pytest.approx(
        {
            "avg_rating": 4,
            "avg_ratio": 1.2,
            "on_time_pct": 100 / 3,
            "cancellation_rate": 0.4,
            "rating_score": 0.75,
            "duration_score": 0.8,
            "cancellation_score": 0.2,
            "composite_score": 0.30 + 0.24 + 0.06,
        }
    )


def test_satisfaction_kpi_uses_only_explicit_ratings(log):
    kpis = get_single_row(
        operations.compute_operations_kpis(
            log, lifecycle.ride_status_counts(lifecycle.compute_ride_progress(log))
        )
    )
    assert (
        kpis["acceptance_pct"],
        kpis["cancellation_pct"],
        kpis["satisfaction_pct"],
    ) == (20, 40, 40 + 24 + 6)


def test_ride_metrics(log):
    metrics = get_single_row(operations.compute_ride_metrics(log))
    metric_cols = (
        "active_rides",
        "completed_rides",
        "acceptance_pct",
        "avg_user_rating",
        "avg_duration",
        "avg_wait_minutes",
    )
    assert [metrics[name] for name in metric_cols] == [1, 4, 60, None, 20, 1.5]


def test_rolling_efficiency_averages_per_minute_not_per_ride(spark):
    events_df = make_flat_events_df(
        spark,
        completion(0, 10),
        completion(59, 30),
        completion(120, 50),
        completion(1200, 10),
    )
    ratio_by_minute = as_mapping(
        operations.rolling_efficiency(events_df), "minute_start", "rolling_ratio"
    )
    assert list(ratio_by_minute.values()) == [2, 2] + [3.5] * 13 + [
        5,
        5,
        None,
        None,
        None,
        1,
    ]


def test_hourly_summary_excludes_zero_filled_hours(spark):
    duplicate_event = make_event("a", REQUESTED, 10)
    hourly_df = operations.hourly_requests(
        make_flat_events_df(
            spark,
            duplicate_event,
            duplicate_event,
            make_event("a", REQUESTED, 2 * HOUR),
        )
    )
    assert as_tuples(hourly_df, "hour_start", "rides", "request_rows") == [
        (at(0), 1, 2),
        (at(HOUR), 0, 0),
        (at(2 * HOUR), 1, 1),
    ]
    assert as_tuples(operations.summarize_hourly_requests(hourly_df)) == [(2, 1.5, 2)]


def test_peaks_break_ties_by_earliest_period_and_exclude_periods_without_requests(
    spark,
):
    requests = [
        make_event("r", REQUESTED, offset)
        for offset in (9 * HOUR, 3 * HOUR, 5 * HOUR, DAY + 7 * HOUR, 9 * HOUR)
    ]
    peaks_df = operations.request_peaks(
        make_flat_events_df(spark, *requests, make_event("r", STARTED, 2 * DAY))
    )
    assert as_tuples(operations.peak_hours(peaks_df)) == [
        (1, 9, 2),
        (2, 3, 1),
        (3, 5, 1),
    ]
    assert as_tuples(operations.busiest_days(peaks_df)) == [
        (1, "Monday", 4),
        (2, "Tuesday", 1),
    ]


def test_scorecard_attributes_each_leg_to_its_own_driver(spark):
    events_df = make_flat_events_df(
        spark,
        make_event("r", REQUESTED, 0),
        make_event("r", REQUESTED, 4),
        make_event("r", ASSIGNED, 10, driver_id="replaced"),
        make_event("r", ASSIGNED, 30, driver_id="drove"),
        make_event("r", STARTED, 60, driver_id="drove"),
        *[make_event("r", COMPLETED, 360, driver_id="drove")] * 2,
        make_event("other", ASSIGNED, 5, driver_id="unrated"),
        rating("replaced", 4.5),
        rating("drove", 5.0),
    )
    scorecard_df = drivers.build_driver_scorecard(events_df)
    assert as_tuples(scorecard_df) == [
        ("drove", 5, "Gold", 28, 1, 5),
        ("replaced", 4.5, "Gold", 8, None, None),
    ]
    assert as_tuples(drivers.summarize_tiers(scorecard_df)) == [
        ("Bronze", 0, None, None, None),
        ("Gold", 2, 18, 1, 5),
        ("Silver", 0, None, None, None),
    ]


def test_weekly_change_skips_weeks_without_ratings(spark):
    events_df = make_flat_events_df(
        spark,
        rating("a", 5.0, -1),
        rating("b", 5.0, -7 * DAY),
        rating("a", 4.0, 14 * DAY),
    )
    assert as_tuples(drivers.compute_weekly_tier_change(events_df)) == [
        (date(2025, 3, 10), 2, 0, 0, 0, 0, 0, False),
        (date(2025, 3, 31), 0, 1, 0, -2, 1, 0, True),
    ]


def test_driver_activity_counts_all_cancellation_types(spark):
    history = [
        (COMPLETED, 12.0),
        (COMPLETED, -2.0),
        (steps.PAID, 12.0),
        (steps.SYSTEM_CANCELED, None),
    ]
    events_df = make_flat_events_df(
        spark,
        *[
            make_event("r", event_type, driver_id="d", total_fare=fare)
            for event_type, fare in history
        ],
    )
    assert as_tuples(drivers.summarize_driver_activity(events_df)) == [
        ("d", 4, 0, 10, 0.25)
    ]


def test_rule_tier_thresholds_are_inclusive_and_nulls_do_not_qualify(spark):
    driver_stats_df = columns(
        spark,
        id=range(5),
        rating=[4.5, 4.5, 4.0, 4.0, None],
        no_of_rides=[1000, 999, 500, 500, 9999],
        cancellation_rate=[0.05, 0.0, 0.1, 0.11, 0.0],
    )
    tiers = as_mapping(
        drivers.assign_driver_rule_tiers(driver_stats_df), "id", "category"
    )
    assert list(tiers.values()) == ["Gold", "Silver", "Silver", "Bronze", "Bronze"]

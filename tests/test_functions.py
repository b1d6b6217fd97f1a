"""Edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from kerbside.functions import clock, geo, numeric, rides
from kerbside.functions.geo import Point
from tests.support.compare import get_single_row
from tests.support.rows import at, columns


def evaluate_column_function(spark, function, *arguments):
    """Apply a column function to the argument lists, one list per input column, and return the results as a list."""
    df = columns(
        spark, **{f"argument_{index}": values for index, values in enumerate(arguments)}
    )
    return df.select(function(*map(col, df.columns))).toArrow()[0].to_pylist()


def point(latitude, longitude):
    return Point(lit(latitude).cast("double"), lit(longitude).cast("double"))


def test_calendar_fields_are_in_utc(spark):
    times = [at(-0.001), at(0), datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)]
    assert evaluate_column_function(spark, clock.utc_date, times) == [
        time.date() for time in times
    ]
    assert evaluate_column_function(spark, clock.utc_hour, times) == [23, 0, 23]
    assert evaluate_column_function(spark, clock.weekday, times) == [6, 0, 2]
    assert evaluate_column_function(spark, clock.day_of_week, times) == [1, 2, 4]
    assert evaluate_column_function(spark, clock.week_start, times) == [
        date(2025, 3, 10),
        date(2025, 3, 17),
        date(1969, 12, 29),
    ]
    assert evaluate_column_function(spark, clock.hour_label, times) == [
        "2025-03-16 23:00",
        "2025-03-17 00:00",
        "1969-12-31 23:00",
    ]


def test_whole_seconds_between_truncates_timestamps_before_subtracting(spark):
    starts = [at(0.9), at(0.1)]
    ends = [at(1.1), at(0.9)]
    assert evaluate_column_function(
        spark, clock.whole_seconds_between, starts, ends
    ) == [1, 0]
    assert evaluate_column_function(
        spark, clock.seconds_between, starts, ends
    ) == pytest.approx([0.2, 0.8])


def test_parse_time_accepts_exactly_two_formats(spark):
    assert evaluate_column_function(
        spark, clock.parse_time, ["2025-03-17 00:01:00", "2025-03-17T00:01:00"]
    ) == [at(60), at(60)]
    invalid_inputs = [
        "2025-02-30 00:00:00",
        "2025-03-17 24:00:00",
        "2025-03-17",
        "2025-03-17 00:01:00\n",
        " ",
        None,
    ]
    assert evaluate_column_function(spark, clock.parse_time, invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    inputs = ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-29 10:00:00", "2024"]
    assert evaluate_column_function(spark, clock.parse_date, inputs) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_event_time_parses_epoch_millis_and_iso_strings(spark):
    inputs = [
        "1742169600000",
        "2025-03-17",
        "2025-03-17T00:00:00",
        "2025-03-17T01:00:00+01:00",
        "noon",
    ]
    assert evaluate_column_function(spark, clock.event_time, inputs) == [at(0)] * 4 + [
        None
    ]


def test_clip_and_ratio_handle_nulls(spark):
    assert evaluate_column_function(
        spark, lambda value: numeric.clip(value, 0.0, 1.0), [-1.0, 0.5, 2.0, None]
    ) == [0, 0.5, 1, None]
    assert evaluate_column_function(spark, numeric.ratio, [1, 1, None], [4, 0, 4]) == [
        0.25,
        0,
        0,
    ]


def test_number_accepts_only_finite_values(spark):
    assert evaluate_column_function(
        spark, numeric.number, ["1.5", "x", "NaN", "-Infinity", None]
    ) == [1.5, None, None, None, None]


def test_half_even_division_matches_exact_fractions(spark):
    dividends, divisors = zip(
        *[(dividend, divisor) for dividend in range(40) for divisor in range(1, 9)]
    )
    expected = [
        round(Fraction(dividend, divisor))
        for dividend, divisor in zip(dividends, divisors)
    ]
    assert (
        evaluate_column_function(spark, numeric.divide_half_even, dividends, divisors)
        == expected
    )


def test_lookup_returns_default_for_unknown_and_null_keys(spark):
    assert evaluate_column_function(
        spark, lambda key: numeric.lookup(key, {"a": 1}, 9), ["a", "A", None]
    ) == [1, 9, 9]


def test_aggregates_detect_constant_column_despite_floating_point_error(spark):
    df = columns(
        spark, flat=[0.1] * 7, rising=range(7), label=list("bbaac") + [None, None]
    ).repartition(3)
    result_df = df.agg(
        numeric.sample_variance("flat").alias("variance"),
        numeric.correlation("flat", "rising").alias("with_constant"),
        numeric.correlation("rising", -col("rising")).alias("opposed"),
        numeric.most_common("label").alias("label"),
    )
    assert get_single_row(result_df) == {
        "variance": 0,
        "with_constant": None,
        "opposed": -1,
        "label": "a",
    }


def test_tiers_and_bands_have_inclusive_lower_bounds(spark):
    assert evaluate_column_function(
        spark, rides.rating_tier, [4.5, 4.49, 4.0, 3.99]
    ) == ["Gold", "Silver", "Silver", "Bronze"]
    expected_bands = [None, "0-10", "10-20", "50-60", "60+", None]
    assert (
        evaluate_column_function(spark, rides.delay_band, [-1, 0, 10, 59, 60, None])
        == expected_bands
    )


def test_powertrain_matches_only_single_word_suffix_in_parentheses(spark):
    vehicles = [
        "A (Gas)",
        "A (GT) (hybrid)",
        "A (Gas) ",
        "A (Gas)\n",
        "A (Plug In)",
        "A ()",
        "A (É)",
        None,
    ]
    assert (
        evaluate_column_function(spark, rides.powertrain_of, vehicles)
        == ["Gas", "hybrid"] + [None] * 6
    )


@pytest.mark.parametrize(
    ("origin", "target", "degrees_apart", "course"),
    [
        ((0, 0), (1, 0), 1, 0),
        ((0, 0), (0, -90), 90, 270),
        ((0, 179.5), (0, -179.5), 1, 90),
        ((45, 10), (-45, 10), 90, 180),
        ((40.4, -3.7), (40.4, -3.7), 0, 0),
    ],
)
def test_haversine_distance_and_bearing(spark, origin, target, degrees_apart, course):
    origin, target = point(*origin), point(*target)
    result = (
        spark.range(1)
        .select(geo.haversine_km(origin, target), geo.bearing(origin, target))
        .first()
    )
    assert tuple(result) == pytest.approx(
        (math.radians(degrees_apart) * geo.EARTH_RADIUS_KM, course)
    )


def test_null_coordinate_gives_null_distance_and_is_outside_tolerance(spark):
    valid_point = point(1, 1)
    incomplete_point = point(1, None)
    result = (
        spark.range(1)
        .select(
            geo.haversine_km(valid_point, incomplete_point),
            geo.CoordinateTolerance(9, 9).covers(valid_point, incomplete_point),
        )
        .first()
    )
    assert tuple(result) == (None, False)

"""Tests for time series resampling, sessionization and rollups."""

from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from kerbside.functions import clock
from kerbside.operators import frames, series
from tests.support.compare import as_tuples, as_values, assert_same_rows
from tests.support.rows import at, columns


def test_resample_fills_gaps(spark):
    df = columns(spark, timestamp=[at(59.999), at(0), at(180)], value=[1.0, 3.0, 7.0])
    result_df = series.resample(
        df, "minute", 60, rows=F.count("*"), mean=avg("value"), zero_filled=["rows"]
    )
    assert as_tuples(result_df) == [
        (at(0), 2, 2.0),
        (at(60), 0, None),
        (at(120), 0, None),
        (at(180), 1, 7.0),
    ]


def test_resample_emits_each_period_once_for_long_series(spark):
    df = columns(spark, timestamp=[at(0), at(minutes=25_000)])
    result_df = series.resample(df, "minute", 60, rows=F.count("*"))
    assert as_values(result_df, "minute") == [
        at(minutes=minute) for minute in range(25_001)
    ]


def test_rolling_mean_spans_midnight(spark):
    df = columns(
        spark,
        minute=[at(minutes=minute) for minute in (-2, -1, 0, 1, 2)],
        value=[3.0, 6.0, None, 0.0, 1.0],
    )
    result_df = series.with_rolling_mean(
        df, "mean", "value", time="minute", seconds=3 * clock.MINUTE
    )
    assert [mean for _, _, mean in as_tuples(result_df)] == [3, 4.5, 4.5, 3, 0.5]


def sessionize_brute_force(events, gap_seconds):
    sessions = []
    for key, second in sorted(events):
        if (
            sessions
            and sessions[-1][0] == key
            and second - sessions[-1][2] <= gap_seconds
        ):
            sessions[-1] = (key, sessions[-1][1], second, sessions[-1][3] + 1)
        else:
            sessions.append((key, second, second, 1))
    return [(key, at(start), at(end), count) for key, start, end, count in sessions]


def test_sessions_match_brute_force_regardless_of_batching(spark):
    rng = Random(3)
    events = [
        (rng.randrange(3), rng.randrange(-200, 200) * 30 + rng.choice([0, 0.25]))
        for _ in range(600)
    ]

    def sessionize(intervals_df):
        return series.merge_sessions(intervals_df, ["key"], 120, {"events": F.sum})

    def make_intervals_df(batch):
        timestamps = [at(second) for _, second in batch]
        return columns(
            spark,
            key=[key for key, _ in batch],
            first_at=timestamps,
            last_at=timestamps,
            events=[1] * len(batch),
        )

    single_batch_df = sessionize(make_intervals_df(events))
    assert as_tuples(single_batch_df) == sessionize_brute_force(events, 120)
    assert_same_rows(
        sessionize(
            sessionize(make_intervals_df(events[:450])).unionByName(
                sessionize(make_intervals_df(events[450:]))
            )
        ),
        single_batch_df,
    )


def test_rollup_distinguishes_literal_all_label_from_total(spark):
    df = columns(spark, kind=["a", "a", "All"], fuel=["x", "y", "x"], grams=[1, 2, 4])
    assert as_tuples(
        frames.rollup_hierarchy(df, ["kind", "fuel"], grams=col("grams"))
    ) == [
        (0, "All", "All", 7),
        (1, "All", "All", 4),
        (1, "a", "All", 3),
        (2, "All", "x", 4),
        (2, "a", "x", 1),
        (2, "a", "y", 2),
    ]


def test_union_batches_matches_columns_by_name(spark):
    union_df = frames.union_batches(
        columns(spark, a=[1], b=["x"]), columns(spark, c=[0.5], a=[1])
    )
    assert as_tuples(union_df) == [(1, "x", None), (1, None, 0.5)]

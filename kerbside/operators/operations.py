"""Operational metrics: KPIs, satisfaction, punctuality and demand over time.

Events are not deduplicated here, so duplicate rows count towards all metrics except those based on distinct rides.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    when,
)

from kerbside import steps
from kerbside.functions import clock
from kerbside.functions.numeric import clip, mean_where, fill_null, percent
from kerbside.functions.rides import duration_ratio, is_event_type, is_timed_completion
from kerbside.operators.frames import named, cross_join_summaries
from kerbside.operators.lifecycle import cancellation_rate, compute_pickup_waits
from kerbside.operators.prepare import filter_event_types
from kerbside.operators.series import resample, with_rolling_mean

# Weight of each component in the satisfaction score.
SATISFACTION_WEIGHTS = {
    "rating_score": 0.4,
    "duration_score": 0.3,
    "cancellation_score": 0.3,
}


def _satisfaction_components() -> dict[str, Column]:
    """Return scores from 0 to 1, where 0 means one star, twice the estimated duration or a 50% cancellation rate."""
    return {
        "rating_score": (col("avg_rating") - 1) / 4,
        "duration_score": clip(2 - col("avg_ratio"), 0.0, 1.0),
        "cancellation_score": clip(1 - 2 * col("cancellation_rate"), 0.0, 1.0),
    }


def compute_satisfaction_score(events: DataFrame) -> DataFrame:
    """Return one row with mean rating, punctuality, cancellation rate, their scores and a weighted ``composite_score``."""
    metrics_df = events.agg(
        *named(
            avg_rating=avg("user_to_driver_rating"),
            avg_ratio=avg(duration_ratio()),
            on_time_pct=percent(
                count_if(duration_ratio() <= 1), count_if(is_timed_completion())
            ),
        )
    )
    composite_score = sum(
        weight * col(name) for name, weight in SATISFACTION_WEIGHTS.items()
    )
    scores_df = cross_join_summaries(metrics_df, cancellation_rate(events)).withColumns(
        _satisfaction_components()
    )
    return scores_df.withColumn("composite_score", composite_score)


def compute_operations_kpis(events: DataFrame, status_counts: DataFrame) -> DataFrame:
    """Return one row of KPIs from the events and their :func:`lifecycle.ride_status_counts`.

    Satisfaction uses only explicit ratings, and a missing component scores 0.
    """
    metrics_df = events.agg(
        *named(
            active_rides=count_if(is_event_type(steps.STARTED, steps.ARRIVED)),
            requested_rides=count_if(is_event_type(steps.REQUESTED)),
            completed_rides=count_if(is_event_type(steps.COMPLETED)),
            assignments=count_if(is_event_type(steps.ASSIGNED)),
            avg_rating=mean_where(
                is_event_type(steps.USER_RATED), "user_to_driver_rating"
            ),
            avg_ratio=avg(duration_ratio()),
        )
    )
    components = _satisfaction_components()
    satisfaction = sum(
        weight * fill_null(components[name], 0.0)
        for name, weight in SATISFACTION_WEIGHTS.items()
    )
    return cross_join_summaries(
        metrics_df, status_counts.select("cancellation_rate")
    ).select(
        "active_rides",
        "requested_rides",
        "completed_rides",
        *named(
            acceptance_pct=percent("assignments", "requested_rides"),
            cancellation_pct=100 * col("cancellation_rate"),
            satisfaction_pct=100 * satisfaction,
        ),
    )


def compute_ride_metrics(events: DataFrame) -> DataFrame:
    """Return one row of ride counts, rates and means. ``avg_user_rating`` is the rating users receive, not give."""
    requested_count = count_if(is_event_type(steps.REQUESTED))
    canceled_count = count_if(is_event_type(*steps.CANCELED))
    active_events = filter_event_types(
        events, steps.ASSIGNED, steps.ARRIVED, steps.STARTED
    )
    return cross_join_summaries(
        active_events.agg(count_distinct("ride_id").alias("active_rides")),
        events.agg(
            *named(
                requested_rides=requested_count,
                completed_rides=count_if(is_event_type(steps.COMPLETED)),
                canceled_rides=canceled_count,
                cancellation_pct=percent(canceled_count, requested_count),
                acceptance_pct=percent(
                    requested_count - canceled_count, requested_count
                ),
                avg_user_rating=avg("driver_to_user_rating"),
                avg_driver_rating=avg("user_to_driver_rating"),
                avg_duration=mean_where(
                    is_event_type(steps.COMPLETED), "actual_duration_minutes"
                ),
                avg_distance=mean_where(is_event_type(steps.COMPLETED), "distance_km"),
            )
        ),
        compute_pickup_waits(events).agg(
            fill_null(avg("wait_minutes"), 0.0).alias("avg_wait_minutes")
        ),
    )


def hourly_requests(events: DataFrame) -> DataFrame:
    """Count distinct requested ``rides`` and ``request_rows`` for every hour from the first request to the last."""
    hourly_df = resample(
        filter_event_types(events, steps.REQUESTED),
        "hour_start",
        clock.HOUR,
        rides=count_distinct("ride_id"),
        request_rows=count("*"),
        zero_filled=["rides", "request_rows"],
    )
    return hourly_df.select(
        "hour_start",
        clock.hour_label("hour_start").alias("hour_label"),
        "rides",
        "request_rows",
    )


def summarize_hourly_requests(hourly_df: DataFrame) -> DataFrame:
    """Summarize :func:`hourly_requests` in one row: the number of non-empty hours and their mean and peak requests."""
    return hourly_df.filter(col("request_rows") > 0).agg(
        count("*").alias("hours_analysed"),
        avg("request_rows").alias("avg_hourly_requests"),
        F.max("request_rows").alias("peak_hourly_requests"),
    )


def request_peaks(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Count requests and all events by hour of day and by weekday; ``peak_rank`` ranks the ``top_n`` slots of each."""
    hour_weekday_counts = events.groupBy(
        *named(hour=clock.utc_hour("timestamp"), weekday=clock.weekday("timestamp"))
    ).agg(
        *named(requests=count_if(is_event_type(steps.REQUESTED)), all_events=count("*"))
    )
    slot_counts = (
        hour_weekday_counts.unpivot(
            ["requests", "all_events"], ["hour", "weekday"], "dimension", "slot"
        )
        .groupBy("dimension", "slot")
        .agg(*named(requests=F.sum("requests"), all_events=F.sum("all_events")))
    )
    rank = row_number().over(
        Window.partitionBy("dimension").orderBy(desc("requests"), "slot")
    )
    return slot_counts.select(
        "dimension",
        "slot",
        when(col("dimension") == "weekday", clock.day_name("slot")).alias("day_name"),
        "requests",
        "all_events",
        when((rank <= top_n) & (col("requests") > 0), rank).alias("peak_rank"),
    )


def _filter_ranked_peaks(peaks: DataFrame, dimension: str) -> DataFrame:
    return peaks.filter((col("dimension") == dimension) & col("peak_rank").isNotNull())


def peak_hours(peaks: DataFrame) -> DataFrame:
    """Return the busiest hours of the day from the output of :func:`request_peaks`."""
    return _filter_ranked_peaks(peaks, "hour").select(
        "peak_rank", col("slot").alias("hour"), "requests"
    )


def busiest_days(peaks: DataFrame) -> DataFrame:
    """Return the busiest weekdays from the output of :func:`request_peaks`."""
    return _filter_ranked_peaks(peaks, "weekday").select(
        "peak_rank", "day_name", "requests"
    )


def rolling_efficiency(events: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Return the mean actual-to-estimated duration ratio per minute and its rolling mean over ``window_minutes``."""
    timed_completions = events.filter(is_timed_completion())
    per_minute_df = resample(
        timed_completions,
        "minute_start",
        clock.MINUTE,
        minute_ratio=avg(duration_ratio()),
    )
    return with_rolling_mean(
        per_minute_df,
        "rolling_ratio",
        "minute_ratio",
        time="minute_start",
        seconds=window_minutes * clock.MINUTE,
    )

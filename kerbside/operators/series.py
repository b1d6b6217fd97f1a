"""Time series resampling and sessionization. Raw rows are first pre-aggregated map-side to one row per period."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from kerbside.functions import clock
from kerbside.functions.numeric import fill_null
from kerbside.operators.frames import named
from kerbside.scratch import materialize

_PERIODS_PER_CHUNK = 10_000


def _generate_time_spine(series: DataFrame, period_col: str, seconds: int) -> DataFrame:
    """Generate every period from the series' first to its last, in chunks to distribute long ranges across tasks."""
    stride = seconds * _PERIODS_PER_CHUNK
    bounds = series.agg(
        unix_seconds(F.min(period_col)).alias("first"),
        unix_seconds(F.max(period_col)).alias("last"),
    )
    chunks = bounds.select(
        explode(sequence("first", "last", lit(stride))).alias("start"), "last"
    )
    periods = sequence(
        "start", least(col("start") + (stride - seconds), "last"), lit(seconds)
    )
    spine = chunks.repartition("start").select(explode(periods).alias("second"))
    return spine.select(timestamp_seconds("second").alias(period_col))


def resample(
    events: DataFrame,
    period_col: str,
    seconds: int,
    *,
    zero_filled: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate events into periods of ``seconds``, filling gaps between the first and last period.

    ``period_col`` holds each period's start. In empty periods, ``zero_filled`` aggregates are 0 and the rest are null.
    """
    period = clock.period_start("timestamp", seconds).alias(period_col)
    series = materialize(events.groupBy(period).agg(*named(**aggregates)))
    return (
        _generate_time_spine(series, period_col, seconds)
        .join(series, period_col, "left")
        .fillna(0, subset=list(zero_filled))
    )


def with_rolling_mean(
    series: DataFrame, output_col: str, value_col: str, *, time: str, seconds: int
) -> DataFrame:
    """Add the rolling mean of ``value_col`` over the trailing ``seconds``, including the current period.

    The window is partitioned into blocks of at least a day. Rows near the end of a block are replicated into the
    next block so that its windows are complete.
    """
    block_seconds = max(clock.DAY, seconds)
    current_block = clock.period_index(time, block_seconds)
    last_block = clock.period_index(clock.add_seconds(time, seconds - 1), block_seconds)
    trailing_window = (
        Window.partitionBy("_block")
        .orderBy(unix_seconds(time))
        .rangeBetween(1 - seconds, 0)
    )
    return (
        series.withColumn("_block", explode(sequence(current_block, last_block)))
        .withColumn(output_col, avg(value_col).over(trailing_window))
        .filter(col("_block") == current_block)
        .drop("_block")
    )


def merge_sessions(
    spans: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    folds: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's spans (``first_at`` to ``last_at``) into sessions when at most ``gap_seconds`` apart.

    A span may be a single timestamp or an existing session, so results can be merged incrementally. ``folds`` maps
    each additional column to keep to its aggregate function: ``F.sum``, ``F.min`` or ``F.max``.

    Spans that start in the same period of ``gap_seconds`` always share a session, so they are pre-aggregated. The
    window therefore processes at most one row per key and period, regardless of how many events the key has.
    """
    aggs = [
        agg_fn(name).alias(name)
        for name, agg_fn in (
            {"first_at": F.min, "last_at": F.max} | dict(folds)
        ).items()
    ]
    periods = spans.groupBy(
        *keys, clock.period_index("first_at", gap_seconds).alias("_period")
    ).agg(*aggs)

    key_window = Window.partitionBy(*keys).orderBy("_period")
    prev_max_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = fill_null(
        clock.seconds_between(prev_max_end, "first_at") > gap_seconds, True
    )
    return (
        periods.withColumn("_opens", is_new_session.cast("int"))
        .withColumn("_session", F.sum("_opens").over(key_window))
        .groupBy(*keys, "_session")
        .agg(*aggs)
        .drop("_session")
    )

"""Row numbers, cumulative aggregates and lags that scale to window partitions of any size.

A standard window sorts all rows for a key in a single task. Here, oversized partitions are split into consecutive
slices: one window runs within each slice, and a second, over one row per slice, propagates the result across slices.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from kerbside.functions.numeric import fill_null
from kerbside.operators.skew import find_hot_keys, with_row_id
from kerbside.scratch import materialize


class _CumulativeAggregator(NamedTuple):
    """Functions to aggregate a whole slice, aggregate the preceding rows in a window, and merge two partial results."""

    of_slice: Callable[[Column], Column]
    of_earlier: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _make_running_agg(
    agg_func: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: agg_func(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


_CUMULATIVE_SUM = _CumulativeAggregator(
    F.sum, _make_running_agg(F.sum), lambda acc, x: fill_null(acc, 0) + fill_null(x, 0)
)
_CUMULATIVE_MAX = _CumulativeAggregator(F.max, _make_running_agg(F.max), greatest)


def _ordered_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def _range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition evenly by ``order``, adding a tiebreaker so that tied rows can be split across partitions."""
    return (
        with_row_id(rows, "_tie", order).repartitionByRange(*order, "_tie").drop("_tie")
    )


def _accumulate_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    value: Column,
    aggregator: _CumulativeAggregator,
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    slice_totals = sliced_df.groupBy(*slice_keys).agg(
        aggregator.of_slice(value).alias("_total")
    )
    preceding_total = _make_running_agg(aggregator.of_slice)(
        col("_total"), _ordered_window(keys, ["_slice"])
    )
    return (
        sliced_df.withColumn(
            name, aggregator.of_earlier(value, _ordered_window(slice_keys, order))
        )
        .join(
            slice_totals.select(*slice_keys, preceding_total.alias("_carry")),
            slice_keys,
        )
        .withColumn(name, aggregator.combine(col("_carry"), col(name)))
        .drop("_slice", "_carry")
    )


def _with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    value: Column,
    aggregator: _CumulativeAggregator,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column | None,
) -> DataFrame:
    if slice_by is not None:
        return _accumulate_across_slices(
            rows.withColumn("_slice", slice_by), keys, order, name, value, aggregator
        )

    def aggregate_in_slices(df: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
        sliced_df = materialize(
            _range_partition(df, [*keys, *order]).withColumn(
                "_slice", spark_partition_id()
            )
        )
        return _accumulate_across_slices(
            sliced_df, keys, order, name, value, aggregator
        )

    def aggregate_in_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            name, aggregator.of_earlier(value, _ordered_window(keys, order))
        )

    if not keys:
        return aggregate_in_slices(rows)
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return aggregate_in_window(rows)
    return aggregate_in_window(rows.filter(~hot_keys.is_hot())).unionByName(
        aggregate_in_slices(rows.filter(hot_keys.is_hot()))
    )


def with_preceding_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows with the same non-null ``keys``, or 0 for the first row.

    Ties in ``order`` are broken arbitrarily. To avoid scanning the data for slice boundaries, pass as ``slice_by`` an
    expression that increases monotonically with ``order`` and has a bounded number of rows per value, such as the
    date in a per-minute time series.
    """
    return _with_preceding_aggregate(
        rows, name, value, _CUMULATIVE_SUM, keys, order, slice_by
    ).withColumn(name, fill_null(name, 0))


def with_preceding_max(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    order: Sequence[str],
    keys: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows, or null if there is none; see :func:`with_preceding_sum`."""
    return _with_preceding_aggregate(
        rows, name, value, _CUMULATIVE_MAX, keys, order, slice_by
    )


def with_previous_row(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    order: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the previous row's ``order`` and ``columns``, or null for a key's first row."""
    fields = [*order, *columns]

    def lag_struct(_: Column, window: WindowSpec) -> Column:
        # Lag each field separately; otherwise Spark builds the struct before the shuffle and sends the data twice.
        return when(
            lag(lit(True)).over(window),
            struct(*[lag(f).over(window).alias(f) for f in fields]),
        )

    # The struct sorts by the order columns first, so across slices the previous row is the maximum preceding struct.
    return _with_preceding_aggregate(
        rows,
        "previous",
        struct(*fields),
        _CumulativeAggregator(F.max, lag_struct, greatest),
        keys,
        order,
        None,
    )


def get_first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``.

    Spark shuffles only one row per key from each task, so hot keys are reduced map-side. On wide rows this is several
    times faster than ``dropDuplicates``, which runs an aggregate for every column.
    """
    return (
        rows.withColumn("_rank", row_number().over(_ordered_window(keys, order)))
        .filter("_rank = 1")
        .drop("_rank")
    )


def with_global_row_number(
    rows: DataFrame, name: str, order: Sequence[str]
) -> DataFrame:
    """Add consecutive 1-based row numbers using one shuffle. Only per-partition statistics are collected."""
    indexed_df = materialize(
        _range_partition(rows, order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_slice").agg(count("*"), F.min("_serial")).collect()
    )
    first_row_numbers = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=1
    )
    offsets = {
        partition_id: first_row_number - min_id
        for first_row_number, (partition_id, _, min_id) in zip(
            first_row_numbers, partition_stats
        )
    }
    offsets_json = json.dumps(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    offset = get(from_json(lit(offsets_json), "array<long>"), "_slice")
    return indexed_df.select((col("_serial") + offset).alias(name), *rows.columns)

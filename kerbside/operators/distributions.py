"""Per-group distribution statistics for box plots and density plots.

The input is pre-aggregated into counts per group and value, so even a very frequent value takes only one row. Rows
with a null key or value are dropped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from kerbside.functions.numeric import total
from kerbside.operators.frames import named
from kerbside.operators.joins import Lookup
from kerbside.operators.ordering import with_preceding_sum
from kerbside.operators.outliers import IQR_MULTIPLIER
from kerbside.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Number of bandwidths by which the KDE grid extends beyond the minimum and maximum values.
_KDE_TAIL_BANDWIDTHS = 3


def _count_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    non_null_df = df.select(*keys, col(column).cast("double").alias("value")).dropna()
    return materialize(non_null_df.groupBy(*keys, "value").count())


def _with_group_stats(
    counts_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    return Lookup.computed(
        counts_df.groupBy(*keys).agg(*named(**aggregates)), keys
    ).join(counts_df)


def _quantile_expr(quantile: float) -> Column:
    """Return an aggregate expression for a linearly interpolated quantile over value counts.

    Requires the columns ``observations`` (group size) and ``below`` (number of observations with a smaller value).
    """
    position = quantile * (col("observations") - 1)
    lower, upper = (
        F.max(when(col("below") <= round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(position % 1)


def compute_box_plot_stats(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of ``column`` for each group.

    Each whisker extends to the most extreme value within ``iqr_multiplier`` interquartile ranges of its quartile,
    and never ends inside the box.
    """
    counts_df = _count_values(df, keys, column)
    value = col("value")
    count = col("count")
    with_totals_df = _with_group_stats(counts_df, keys, observations=F.sum(count))
    ranked_df = with_preceding_sum(
        with_totals_df, "below", count, keys=keys, order=["value"]
    )
    quartiles_df = ranked_df.groupBy(*keys).agg(
        *[_quantile_expr(quantile).alias(name) for name, quantile in QUARTILES.items()]
    )

    q1, q3 = col("q1"), col("q3")
    is_inlier = value.between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    summary_aggs = named(
        lower_whisker=least(F.min(when(is_inlier, value)), q1),
        upper_whisker=greatest(F.max(when(is_inlier, value)), q3),
        observations=F.sum(count),
        outliers=total(when(~is_inlier, count)),
    )
    return (
        Lookup.computed(quartiles_df, keys)
        .join(counts_df)
        .groupBy(*keys, *QUARTILES)
        .agg(*summary_aggs)
    )


def density(
    df: DataFrame, keys: Sequence[str], column: str, num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of ``column`` per group, on an evenly spaced grid indexed by ``point``.

    The bandwidth follows Scott's rule, so groups with zero variance are omitted. Each distinct value is exploded into
    ``num_points`` rows, which suits low-cardinality columns such as ages or ratings.
    """
    value = col("value")
    count = col("count")
    bandwidth = col("bandwidth")
    counts_df = _count_values(df, keys, column)
    with_mean_df = _with_group_stats(
        counts_df, keys, mean=F.sum(value * count) / F.sum(count)
    )
    stddev = sqrt(
        try_divide(F.sum(count * (value - col("mean")) ** 2), F.sum(count) - 1)
    )
    scott_bandwidth = stddev * F.sum(count) ** -0.2
    with_stats_df = _with_group_stats(
        with_mean_df,
        keys,
        observations=F.sum(count),
        bandwidth=scott_bandwidth,
        lowest=F.min(value),
        highest=F.max(value),
    ).filter(col("lowest") < col("highest"))

    grid_min = col("lowest") - _KDE_TAIL_BANDWIDTHS * bandwidth
    grid_max = col("highest") + _KDE_TAIL_BANDWIDTHS * bandwidth
    grid_value = grid_min + (grid_max - grid_min) * col("point") / (num_points - 1)
    kernel = exp(-(((grid_value - value) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    exploded_df = with_stats_df.withColumn(
        "point", explode(sequence(lit(0), lit(num_points - 1)))
    )
    density_aggs = F.min(grid_value).alias(column), F.sum(
        kernel * count / col("observations")
    ).alias("density")
    return exploded_df.groupBy(*keys, "point").agg(*density_aggs)

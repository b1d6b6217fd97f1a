"""Exact quantiles by iterative histogram refinement, without sorting or collecting the values.

Spark's ``percentile`` merges every distinct value into a single task. Here each pass over the table only counts
values per bin, and the next pass subdivides the bins that contain the target ranks. Two passes usually suffice.
Heavily repeated values add no cost, since a bin whose minimum equals its maximum is already resolved.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    get,
    lit,
    log2,
    nanvl,
    posexplode,
    signum,
    when,
)

from kerbside.functions.numeric import fill_null

# The first pass uses logarithmic bins, which need no known value range. Later passes split a bin into equal widths.
_BINS_PER_DOUBLING = 32
_BINS_PER_REFINEMENT = 4096
# Makes the binary exponent of every double positive, so that the bin index can carry the sign of the value.
_EXPONENT_BIAS = 1100


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


class _RankSearch(NamedTuple):
    """Search state for a target rank: the bin that contains it and its ``offset`` among that bin's sorted values."""

    measure: str
    within: _Bin
    offset: int

    def value(self) -> float | None:
        if self.offset == 0 or self.within.low == self.within.high:
            return self.within.low
        return self.within.high if self.offset == self.within.size - 1 else None


def _narrow_search(measure: str, bins: list[_Bin], offset: int) -> _RankSearch:
    for candidate in sorted(bins):
        if offset < candidate.size:
            return _RankSearch(measure, candidate, offset)
        offset -= candidate.size
    raise RuntimeError("The table changed while its quantiles were being computed.")


def _compute_histograms(
    df: DataFrame, measures: Sequence[str], bin_index: Column
) -> list[list[_Bin]]:
    """Return the non-empty bins of each column in ``measures``, computed in a single pass.

    ``bin_index`` is an expression over ``value`` and ``histogram``, the column's position in ``measures``. Values
    with a null bin index are excluded.
    """
    bin_stats = (
        df.select(
            posexplode(array(*[f"`{name}`" for name in measures])).alias(
                "histogram", "value"
            )
        )
        .withColumn("bin", bin_index)
        .filter(col("value").isNotNull() & col("bin").isNotNull())
        .groupBy("histogram", "bin")
        .agg(F.min("value"), F.max("value"), count("*"))
    )
    bins_by_histogram = defaultdict(list)
    for histogram, _, low, high, size in bin_stats.collect():
        bins_by_histogram[histogram].append(_Bin(low, high, size))
    return [bins_by_histogram[histogram] for histogram in range(len(measures))]


def _logarithmic_bin() -> Column:
    value = col("value")
    magnitude = floor((log2(F.abs(value)) + _EXPONENT_BIAS) * _BINS_PER_DOUBLING)
    return fill_null(signum(value) * magnitude, 0.0)


def _linear_bin(ranges: Sequence[_Bin]) -> Column:
    value = col("value")
    histogram = col("histogram")
    low, high = (
        get(lit(bounds), histogram)
        for bounds in ([r.low for r in ranges], [r.high for r in ranges])
    )
    return when(
        value.between(low, high),
        floor((value - low) / (high - low) * _BINS_PER_REFINEMENT),
    )


def compute_exact_quantiles(
    df: DataFrame, measures: Mapping[str, Column], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return the linearly interpolated quantiles of each measure at ``probabilities``.

    Nulls and NaNs are ignored, and a measure with no values yields ``None``. ``df`` is scanned more than once, so
    materialize it first if it is expensive to compute.
    """
    values = df.select(
        *[
            nanvl(value.cast("double"), lit(None)).alias(name)
            for name, value in measures.items()
        ]
    )
    coarse_bins = dict(
        zip(measures, _compute_histograms(values, list(measures), _logarithmic_bin()))
    )
    max_rank = {
        name: sum(b.size for b in bins) - 1 for name, bins in coarse_bins.items()
    }

    searches = {
        (name, rank): _narrow_search(name, bins, rank)
        for name, bins in coarse_bins.items()
        if bins
        for probability in probabilities
        for rank in (
            math.floor(probability * max_rank[name]),
            math.ceil(probability * max_rank[name]),
        )
    }
    while unresolved := {
        target: search for target, search in searches.items() if search.value() is None
    }:
        ranges = sorted(
            {(search.measure, search.within) for search in unresolved.values()}
        )
        names, bins = zip(*ranges)
        refined_bins = dict(
            zip(ranges, _compute_histograms(values, names, _linear_bin(bins)))
        )
        for target, (name, parent_bin, offset) in unresolved.items():
            searches[target] = _narrow_search(
                name, refined_bins[name, parent_bin], offset
            )

    def interpolate(name: str, probability: float) -> float | None:
        if not coarse_bins[name]:
            return None
        position = probability * max_rank[name]
        lower, upper = (
            searches[name, rank].value()
            for rank in (math.floor(position), math.ceil(position))
        )
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * (position - math.floor(position))
        )

    return {
        name: [interpolate(name, probability) for probability in probabilities]
        for name in measures
    }

"""Arithmetic and aggregate functions that safely handle empty, null and constant input."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    call_function,
    coalesce,
    count,
    count_if,
    covar_pop,
    create_map,
    get,
    lit,
    mode,
    nullif,
    stddev_pop,
    try_divide,
    try_element_at,
    var_samp,
    when,
)

from kerbside.functions import ColumnOrName, as_column


def fill_null(value: ColumnOrName, default: Any) -> Column:
    return coalesce(value, lit(default))


def number(value: ColumnOrName) -> Column:
    """Cast to a finite double; null for non-numeric strings, NaN and infinities."""
    parsed = as_column(value).try_cast("double")
    return when(F.abs(parsed) < float("inf"), parsed)


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole``, or 0 if either is null or ``whole`` is zero."""
    return fill_null(try_divide(part, whole), 0.0)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return ratio(as_column(part) * 100.0, whole)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two positive integers and round to the nearest integer, with ties to even (banker's rounding)."""
    quotient = call_function("div", dividend, divisor)
    excess = 2 * (dividend % divisor) - divisor
    return quotient + when(excess > 0, 1).when(excess == 0, quotient % 2).otherwise(0)


def lookup(key: ColumnOrName, mapping: Mapping, default: Any = None) -> Column:
    """Look up ``key`` in a small literal map, returning ``default`` for missing or null keys."""
    map_col = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return fill_null(try_element_at(map_col, key), default)


def total(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return fill_null(F.sum(value), 0)


def mean_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: return the mean over the rows that satisfy ``condition``."""
    return avg(when(condition, as_column(value)))


def fraction_where(condition: Column) -> Column:
    """Aggregate: return the fraction of all rows that satisfy ``condition``."""
    return ratio(count_if(condition), count("*"))


def most_common(label: ColumnOrName, choices: Iterable | None = None) -> Column:
    """Aggregate: return the most frequent non-null label, breaking ties by the smallest.

    For low-cardinality labels, pass all possible values as ``choices`` to use plain counters instead of a map per
    group. An aggregation with no such map buffers supports code generation and avoids a sort.
    """
    if not choices:
        return mode(label, deterministic=True)
    choices = sorted(choices)
    counts = array(*[count_if(as_column(label) == choice) for choice in choices])
    position = array_position(counts, nullif(array_max(counts), lit(0)))
    return get(lit(choices), position.cast("int") - 1)


def has_distinct_values(value: ColumnOrName) -> Column:
    """Aggregate: check whether the values differ. Avoids variance, which rounding can make nonzero for constants."""
    return F.min(value) < F.max(value)


def sample_variance(value: ColumnOrName) -> Column:
    """Aggregate: return the sample variance; null for fewer than two values and exactly 0 if all are equal."""
    return when(has_distinct_values(value), var_samp(value)).when(count(value) > 1, 0.0)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: return the Pearson correlation over non-null pairs; null if either column is constant."""
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    return when(
        has_distinct_values(x) & has_distinct_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )

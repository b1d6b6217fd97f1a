"""Outlier detection using interquartile range (IQR) fences or z-scores. Nulls are never treated as outliers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from kerbside.functions.numeric import fill_null, percent, ratio, sample_variance
from kerbside.operators.frames import named, union_batches
from kerbside.operators.quantiles import compute_exact_quantiles

# Maps each ride column that is checked for outliers to its flag column.
RIDE_OUTLIER_FLAGS = {
    "distance_km": "distance_outlier",
    "actual_duration_minutes": "duration_outlier",
    "total_fare": "fare_outlier",
}
IQR_MULTIPLIER = 1.5

# A single task merges all per-partition quantile sketches, so cap their number regardless of table size.
_MAX_SKETCHES = 10_000


class Fences(NamedTuple):
    """A column's quartiles and outlier bounds. All fields are ``None`` if the column has no values."""

    q1: float | None = None
    q3: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None

    @classmethod
    def around(cls, quartiles: Sequence[float | None], multiplier: float) -> "Fences":
        if not quartiles or None in quartiles:
            return cls()
        q1, q3 = quartiles
        return cls(q1, q3, q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))

    def excludes(self, column: str) -> Column:
        value = col(column)
        return fill_null(
            (value < lit(self.lower_bound)) | (value > lit(self.upper_bound)), False
        )


def compute_exact_fences(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> dict[str, Fences]:
    quartiles = compute_exact_quantiles(
        df, {name: col(name) for name in columns}, [0.25, 0.75]
    )
    return {
        name: Fences.around(column_quartiles, multiplier)
        for name, column_quartiles in quartiles.items()
    }


def compute_approx_fences(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    relative_error: float = 0.0005,
) -> dict[str, Fences]:
    """Approximate fences in one pass. Each quartile's rank is off by at most ``relative_error`` times the value count."""
    quartiles = (
        df.select(*columns)
        .coalesce(_MAX_SKETCHES)
        .approxQuantile(list(columns), [0.25, 0.75], relative_error)
    )
    return {
        name: Fences.around(column_quartiles, multiplier)
        for name, column_quartiles in zip(columns, quartiles)
    }


def flag_iqr_outliers(
    df: DataFrame,
    flag_cols: Mapping[str, str] = RIDE_OUTLIER_FLAGS,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add an outlier flag for each column in ``flag_cols``, plus ``is_outlier``, which is true if any flag is set."""
    flag_exprs = {
        flag_cols[name]: fences.excludes(name)
        for name, fences in compute_exact_fences(
            df, list(flag_cols), multiplier
        ).items()
    }
    return df.withColumns(flag_exprs | {"is_outlier": reduce(or_, flag_exprs.values())})


def summarize_iqr_outliers(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Return each ``metric`` with its fences, non-null count, outlier count and outliers as a percentage of all rows.

    ``overall_pct`` is the mean percentage across the metrics that have at least one outlier.
    """
    outlier_counts = {
        name: count_if(bounds.excludes(name)) for name, bounds in fences.items()
    }
    num_metrics_with_outliers = sum(
        (count > 0).cast("int") for count in outlier_counts.values()
    )

    def build_metric_struct(name: str) -> Column:
        bounds = {
            field: lit(value).cast("double")
            for field, value in fences[name]._asdict().items()
        }
        outlier_stats = {
            "outliers": outlier_counts[name],
            "outlier_pct": percent(outlier_counts[name], F.count("*")),
        }
        return struct(
            *named(
                metric=lit(name), value_count=F.count(name), **bounds, **outlier_stats
            )
        )

    overall_pct = ratio(
        percent(sum(outlier_counts.values()), F.count("*")), num_metrics_with_outliers
    )
    summary_df = df.agg(
        *named(
            metrics=array(*map(build_metric_struct, fences)), overall_pct=overall_pct
        )
    )
    return summary_df.select(inline("metrics"), "overall_pct")


def detect_zscore_outliers(
    df: DataFrame, columns: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Return each row once per column in which it is more than ``threshold`` sample standard deviations from the mean.

    Adds ``metric``, ``metric_value`` and the signed ``zscore``. A constant column has no outliers.
    """
    column_stats = df.agg(
        *[array(avg(name), sqrt(sample_variance(name))) for name in columns]
    ).first()

    def build_zscore_struct(
        name: str, mean: float | None, stddev: float | None
    ) -> Column:
        value = col(name).cast("double")
        zscore = try_divide(value - lit(mean), lit(stddev))
        return struct(*named(metric=lit(name), metric_value=value, zscore=zscore))

    zscores = array(
        *[
            build_zscore_struct(name, *stats)
            for name, stats in zip(columns, column_stats)
        ]
    )
    return df.select("*", inline(zscores)).filter(F.abs("zscore") > threshold)


def user_outlier_rates(flagged_df: DataFrame, users: DataFrame) -> DataFrame:
    """Return the row count, ``is_outlier`` count and outlier percentage for every user in either input."""
    combined_df = union_batches(
        flagged_df.select("user_id", "is_outlier", lit(True).alias("rode")),
        users.select("user_id"),
    )
    event_count = F.count("rode")
    outlier_count = count_if("is_outlier")
    agg_exprs = named(
        event_rows=event_count,
        outlier_ride_count=outlier_count,
        outlier_percentage=percent(outlier_count, event_count),
    )
    return combined_df.groupBy("user_id").agg(*agg_exprs)


def compute_outlier_rate(flagged_df: DataFrame) -> DataFrame:
    """Return one row with the total row count, ``is_outlier`` count and outlier percentage."""
    row_count = F.count("*")
    outlier_count = count_if("is_outlier")
    return flagged_df.agg(
        *named(
            events=row_count,
            outliers=outlier_count,
            outlier_pct=percent(outlier_count, row_count),
        )
    )

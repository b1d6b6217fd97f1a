"""Tests for IQR and z-score outlier detection."""

import math

import numpy as np
import pytest

from kerbside.operators import outliers
from tests.support.compare import as_tuples, as_values
from tests.support.rows import columns


@pytest.fixture
def rows(spark):
    return columns(
        spark,
        user_id=list("aaaabb"),
        spiky=[1, 2, 3, 4, 100, None],
        edgy=[1, 2, 3, 4, 7, None],
        flat=[5.0] * 6,
    )


def test_flags_only_values_strictly_outside_iqr_fences(spark, rows):
    flagged_df = outliers.flag_iqr_outliers(
        rows, {name: f"odd_{name}" for name in ("spiky", "edgy", "flat")}
    )
    assert as_tuples(
        flagged_df.filter("is_outlier"), "spiky", "odd_spiky", "odd_edgy"
    ) == [(100, True, False)]
    assert as_values(flagged_df, "is_outlier") == [False] * 5 + [True]
    rates_df = outliers.user_outlier_rates(
        flagged_df, columns(spark, user_id=["a", "idle"])
    )
    assert as_tuples(rates_df) == [("a", 4, 0, 0), ("b", 2, 1, 50), ("idle", 0, 0, 0)]


def test_overall_pct_excludes_metrics_without_outliers(rows):
    summary_df = outliers.summarize_iqr_outliers(
        rows, outliers.compute_exact_fences(rows, ["spiky", "flat"])
    )
    expected_pct = round(100 / 6, 9)
    assert as_tuples(
        summary_df,
        "metric",
        "lower_bound",
        "upper_bound",
        "outliers",
        "outlier_pct",
        "overall_pct",
    ) == [
        ("flat", 5, 5, 0, 0, expected_pct),
        ("spiky", -1, 7, 1, expected_pct, expected_pct),
    ]


def test_approx_quartiles_are_within_rank_error_tolerance(spark):
    values = np.random.default_rng(1).lognormal(size=200_000)
    df = columns(spark, value=values).selectExpr(
        "value", "CAST(NULL AS DOUBLE) AS absent"
    )
    summary_df = outliers.summarize_iqr_outliers(
        df, outliers.compute_approx_fences(df, ["value", "absent"])
    )
    null_stats, value_stats = summary_df.orderBy("metric").collect()
    sorted_values = np.sort(values)
    assert sorted_values[49_800] <= value_stats.q1 <= sorted_values[50_200]
    assert sorted_values[149_800] <= value_stats.q3 <= sorted_values[150_200]
    assert value_stats.outliers == np.count_nonzero(
        (values < value_stats.lower_bound) | (values > value_stats.upper_bound)
    )
    assert (
        null_stats.value_count,
        null_stats.q1,
        null_stats.upper_bound,
        null_stats.outliers,
    ) == (0, None, None, 0)


def test_zscores_are_signed_and_skip_constant_columns(spark):
    df = columns(spark, low=[0.0] * 15 + [-16.0], flat=[0.1] * 16)
    result_df = outliers.detect_zscore_outliers(df, ["low", "flat"])
    assert as_tuples(result_df, "metric", "metric_value", "zscore") == [
        ("low", -16, -15 / math.sqrt(16))
    ]
    assert outliers.detect_zscore_outliers(df, ["low"], threshold=3.8).isEmpty()

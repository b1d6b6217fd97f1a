"""Tests for box plot statistics and density curves, using NumPy as the reference."""

import numpy as np
import pytest

from kerbside.operators.distributions import compute_box_plot_stats, density
from tests.support.compare import as_tuples, get_single_row
from tests.support.rows import columns


def test_box_plot_stats_match_numpy_for_group_too_large_for_one_task(spark, as_if_huge):
    values = np.round(np.random.default_rng(0).lognormal(size=9000), 3)
    stats = get_single_row(
        compute_box_plot_stats(
            columns(spark, group=["all"] * len(values), value=values),
            ["group"],
            "value",
        )
    )
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = values[values <= q3 + 1.5 * (q3 - q1)]
    assert list(stats.values())[1:] == pytest.approx(
        [q1, median, q3, inliers.min(), inliers.max(), 9000, 9000 - len(inliers)]
    )


def test_whiskers_are_clamped_to_quartiles(spark):
    df = columns(
        spark,
        group=["gap"] * 5 + ["single", "blank", None],
        value=[0, 0, 0, 100, None, 7, None, 1],
    )
    assert as_tuples(compute_box_plot_stats(df, ["group"], "value")) == [
        ("gap", 0, 0, 25, 0, 25, 4, 1),
        ("single", 7, 7, 7, 7, 7, 1, 0),
    ]


def test_density_integrates_to_one_and_peaks_near_mode(spark):
    ages = [*np.random.default_rng(1).normal(35, 8, 5000).round(), 50, 50, 60]
    density_df = density(
        columns(spark, group=["bell"] * 5000 + ["flat", "flat", "single"], age=ages),
        ["group"],
        "age",
    )
    groups, point_indices, x_values, densities = zip(*as_tuples(density_df))
    assert (set(groups), point_indices) == ({"bell"}, tuple(range(200)))
    assert sum(densities) * (x_values[1] - x_values[0]) == pytest.approx(1, abs=1e-3)
    assert x_values[np.argmax(densities)] == pytest.approx(35, abs=2)

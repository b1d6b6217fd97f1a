"""Tests that exact quantiles match NumPy's results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from kerbside.operators.quantiles import compute_exact_quantiles
from tests.support.rows import columns

FRACTIONS = [0, 0.25, 0.5, 0.75, 0.95, 1]

RNG = np.random.default_rng(0)
DISTRIBUTIONS = {
    "normal": RNG.normal(size=20_000),
    "many magnitudes": RNG.lognormal(sigma=30, size=5000) * RNG.choice([-1, 1], 5000),
    "neighbouring doubles": 1 + np.arange(3000) * np.finfo(float).eps,
    "mostly one value": np.concatenate([np.full(4000, 2.5), RNG.uniform(0, 5, 1000)]),
    "single": np.array([3.0]),
}


def compute_quantiles(spark, values):
    return compute_exact_quantiles(
        columns(spark, value=values), {"value": col("value")}, FRACTIONS
    )["value"]


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_matches_numpy_on_edge_case_distributions(spark, shape):
    assert compute_quantiles(spark, DISTRIBUTIONS[shape]) == pytest.approx(
        np.quantile(DISTRIBUTIONS[shape], FRACTIONS), rel=1e-15, abs=0
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e9, 1e9), min_size=1, max_size=40))
def test_matches_numpy_on_arbitrary_values(spark, values):
    assert compute_quantiles(spark, values) == pytest.approx(
        np.quantile(values, FRACTIONS), rel=1e-12, abs=1e-6
    )


def test_nulls_and_nans_are_ignored_per_measure(spark):
    df = columns(spark, some=[1.0, None, float("nan"), 3.0], whole=[1, 2, 3, 4])
    measures = {"some": col("some"), "whole": col("whole"), "none": lit(None)}
    assert compute_exact_quantiles(df, measures, [0.5]) == {
        "some": [2.0],
        "whole": [2.5],
        "none": [None],
    }

"""Tests that each job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from kerbside.plans.catalogue import get_all_jobs
from kerbside.plans.definitions import has_sql_definition, load_sql_definition
from tests.support.compare import assert_same_rows, run_sql

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

pytestmark = pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if has_sql_definition(name)]
)


def test_matches_sql_on_sample_data(spark, sample_dir, recorder, name):
    expected = run_sql(load_sql_definition(name), sample_dir)
    assert expected.num_rows > 0
    assert_same_rows(get_all_jobs()[name](spark, sample_dir), expected)
    assert not [
        node for node in recorder.plan_steps() if node.startswith(UNSCALABLE_OPERATORS)
    ]


def test_matches_sql_on_edge_case_data_without_broadcasts(
    spark, odd_dir, as_if_huge, recorder, name
):
    expected = run_sql(load_sql_definition(name), odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(get_all_jobs()[name](spark, odd_dir), expected)
    assert not [
        node
        for node in recorder.plan_steps()
        if node.startswith((*UNSCALABLE_OPERATORS, "BroadcastExchange"))
    ]


def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        get_all_jobs()[name](spark, empty_dir),
        run_sql(load_sql_definition(name), empty_dir),
    )

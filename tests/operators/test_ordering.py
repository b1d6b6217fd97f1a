"""Tests that sliced window operators match a standard window partitioned by key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lag, lit, pmod, struct, when

from kerbside.operators import ordering
from tests.support.compare import as_tuples, assert_same_rows
from tests.support.rows import columns

ROWS = 6000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half the rows share a key, and values are pseudorandom with a null run longer than a slice."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 300)
    value = when(~col("id").between(1000, 3000), pmod(F.hash("id"), 100_000) - 50_000)
    return spark.range(ROWS, numPartitions=4).select(
        key.alias("key"), "id", value.alias("value")
    )


def earlier(*keys):
    return (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("slice_width", [None, 700])
def test_preceding_sum_and_max_match_standard_window(
    rows, as_if_huge, keys, slice_width
):
    window_kwargs = {
        "order": ["id"],
        "keys": keys,
        "slice_by": floor(col("id") / slice_width) if slice_width else None,
    }
    running_sum = coalesce(F.sum("value").over(earlier(*keys)), lit(0))
    assert_same_rows(
        ordering.with_preceding_sum(rows, "sum", col("value"), **window_kwargs),
        rows.withColumn("sum", running_sum),
    )
    running_max = F.max("value").over(earlier(*keys))
    assert_same_rows(
        ordering.with_preceding_max(rows, "max", col("value"), **window_kwargs),
        rows.withColumn("max", running_max),
    )


def test_previous_row_matches_lag_across_slices_without_skew(
    rows, as_if_huge, configure, recorder
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    select_exprs = (
        "id",
        "previous.id AS previous_id",
        "previous.value AS previous_value",
    )
    actual = (
        ordering.with_previous_row(rows, ["value"], order=["id"], keys=["key"])
        .selectExpr(*select_exprs)
        .toArrow()
    )
    assert recorder.largest_shuffle_read() < ROWS / 8
    previous_row = lag(struct("id", "value")).over(
        Window.partitionBy("key").orderBy("id")
    )
    assert_same_rows(
        actual, rows.withColumn("previous", previous_row).selectExpr(*select_exprs)
    )


def test_global_row_numbers_are_consecutive_and_duplicates_do_not_cause_skew(
    spark, configure, recorder
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [5] * 600 + [index * 7 % 400 for index in range(400)]
    numbered_df = ordering.with_global_row_number(
        columns(spark, value=values).coalesce(1), "position", ["value"]
    )
    assert as_tuples(numbered_df) == list(enumerate(sorted(values), start=1))
    assert recorder.largest_shuffle_read() < 200


def test_first_row_per_key_deduplicates_before_shuffle(rows, recorder):
    actual = (
        ordering.get_first_row_per_key(rows, ["key"], ["id"])
        .select("key", "id")
        .toArrow()
    )
    assert recorder.largest_shuffle_read() <= 4 * actual.num_rows
    assert_same_rows(actual, rows.groupBy("key").agg(F.min("id").alias("id")))

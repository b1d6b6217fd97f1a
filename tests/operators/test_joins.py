"""Tests for join operators. Salting hot keys must reduce skew without changing the result."""

import pytest
from pyspark.sql.functions import col, greatest, lit, repeat, spark_partition_id, when

from kerbside.operators import joins
from kerbside.operators.skew import find_hot_keys, with_row_id
from tests.support.compare import as_tuples, as_values, assert_same_rows
from tests.support.rows import at, columns

ROWS = 12_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half of the rows have key 0 and a quarter have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id") % 500)
    return spark.range(ROWS, numPartitions=4).select(key.alias("key"), "id")


@pytest.fixture
def dimension(spark):
    """Return a dimension table with two rows per key (0-299) and a narrower key type than the fact table."""
    return spark.range(600).select(
        (col("id") % 300).cast("int").alias("key"), col("id").alias("detail")
    )


def test_find_hot_keys_detects_only_skewed_keys(spark, facts, as_if_huge):
    hot_keys = find_hot_keys(facts, ["key"])
    hot_key_values = {
        key
        for (key,) in as_tuples(
            facts.filter(hot_keys.is_hot()).select("key").distinct()
        )
    }
    assert {0, None} <= hot_key_values and len(hot_key_values) < 5
    assert not find_hot_keys(facts, ["id"])


def test_row_ids_are_independent_of_row_order_within_partition(spark, dimension):
    def collect_with_row_ids(keys):
        return as_tuples(
            with_row_id(columns(spark, key=keys).coalesce(1), "serial").join(
                dimension, "key", "semi"
            )
        )

    assert (
        collect_with_row_ids([2, 1, 2, 0])
        == collect_with_row_ids([0, 2, 2, 1])
        == [(0, 0), (1, 1), (2, 2), (2, 3)]
    )


def test_small_table_has_no_hot_keys(facts):
    assert not find_hot_keys(facts, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, as_if_huge, how):
    assert_same_rows(
        joins.salted_join(facts, dimension, ["key"], how, ["id"]),
        facts.join(dimension, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(
    facts, dimension, as_if_huge, configure, recorder
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joins.salted_join(facts, dimension, ["key"], "left", ["id"]).toArrow()
    assert recorder.largest_shuffle_read() < ROWS / 3


@pytest.mark.parametrize(
    ("left_copies", "right_copies"), [(300, 2), (2, 300), (150, 150)]
)
def test_many_to_many_join_emits_each_pair_once(
    spark, as_if_huge, left_copies, right_copies
):
    left_df = columns(
        spark, key=[0] * left_copies + list(range(200)), a=range(left_copies + 200)
    )
    right_df = columns(
        spark, key=[0] * right_copies + list(range(200)), b=[7] * (right_copies + 200)
    )
    assert_same_rows(
        joins.many_to_many_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key"),
    )


def test_many_to_many_join_distributes_duplicate_rows_across_partitions(
    spark, as_if_huge, configure, recorder
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = columns(spark, key=[0] * ROWS).coalesce(1)
    assert (
        joins.many_to_many_join(columns(spark, key=range(99)), duplicates_df, ["key"])
        .toArrow()
        .num_rows
        == ROWS
    )
    assert recorder.largest_shuffle_read() < ROWS / 3


def test_many_to_many_join_distributes_fanout_when_neither_input_is_skewed(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(40_000, numPartitions=4).select(
        greatest(col("id") - 1000, lit(0)).alias("key")
    )
    joined_df = joins.many_to_many_join(df, df, ["key"])
    partition_sizes = as_values(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 1001**2 + 38_999
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_broadcast_decision_uses_measured_size_not_file_size(
    spark, tmp_path, configure, recorder
):
    spark.range(2000).select("id", repeat(lit("x"), 1000).alias("text")).write.parquet(
        str(tmp_path / "table")
    )
    compressible_df = spark.read.parquet(str(tmp_path / "table"))
    configure("spark.sql.autoBroadcastJoinThreshold", "1MB")
    assert joins.fits_broadcast(compressible_df.select("id"))
    assert (
        joins.lookup_join(spark.range(9), compressible_df, ["id"]).toArrow().num_rows
        == 9
    )
    assert not [node for node in recorder.plan_steps() if node.startswith("Broadcast")]


def test_computed_lookup_size_is_measured_during_materialization(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "8000b")
    is_small_by_row_count = {
        row_count: joins.Lookup.computed(
            spark.range(row_count).distinct(), ["id"]
        ).is_small
        for row_count in (0, 1000, 1001)
    }
    assert is_small_by_row_count == {0: True, 1000: True, 1001: False}


def test_prefilter_keeps_only_matching_keys_when_batch_is_broadcastable(
    spark, dimension, configure
):
    batch_df = columns(spark, key=[1, 1, 999])
    assert as_tuples(joins.prefilter_by_join_keys(dimension, batch_df, ["key"])) == [
        (1, 1),
        (1, 301),
    ]
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert joins.prefilter_by_join_keys(dimension, batch_df, ["key"]) is dimension


def test_interval_join_includes_both_bounds_and_spans_multiple_days(spark):
    timestamps = [at(offset) for offset in (-0.001, 0, 86_400, 200_000, 200_000.001)]
    intervals = {
        "long": (at(0), at(200_000)),
        "instant": (at(0), at(0)),
        "reversed": (at(9), at(-9)),
        "open": (at(0), None),
    }
    starts, ends = zip(*intervals.values())
    result_df = joins.interval_join(
        columns(spark, time=timestamps),
        "time",
        columns(spark, name=list(intervals), starts_at=starts, ends_at=ends),
    )
    expected = [
        (ts, name)
        for ts in timestamps
        for name, (start, end) in intervals.items()
        if end and start <= ts <= end
    ]
    assert as_tuples(result_df, "time", "name") == sorted(expected)

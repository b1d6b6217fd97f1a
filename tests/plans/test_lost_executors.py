"""Tests that partitioning is deterministic when stages are recomputed after an executor loss.

Otherwise, rows could be duplicated or dropped between partitions computed before and after the loss.
"""

from itertools import islice

import pytest
from pyspark.sql.functions import struct, to_json

from kerbside.plans.catalogue import get_all_jobs
from tests.support.compare import as_values
from tests.support.recorder import ExecutionRecorder

# Jobs that salt, slice or number rows while producing a large result.
SKEW_SPLITTING_JOBS = (
    "ordered_event_log",
    "ride_step_pairs",
    "lifecycle_violations",
    "impossible_trips",
    "class_emissions",
    "venue_direction",
)


def drop_all_shuffle_output(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", SKEW_SPLITTING_JOBS)
def test_executor_loss_mid_job_does_not_change_result(
    spark, odd_dir, as_if_huge, configure, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = get_all_jobs()[name](spark, odd_dir).select(
        to_json(struct("*")).alias("row")
    )
    expected = as_values(result_df, "row")
    row_iterator = (row for (row,) in result_df.toLocalIterator())
    rows_before_loss = list(islice(row_iterator, len(expected) // 3))
    drop_all_shuffle_output(spark)
    post_loss_recorder = ExecutionRecorder(spark)
    assert sorted([*rows_before_loss, *row_iterator]) == expected
    assert post_loss_recorder.shuffled_rows() > 0

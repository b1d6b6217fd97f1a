"""Tests for Spark session configuration and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from kerbside import scratch, session


def test_runtime_defaults_do_not_override_user_config(spark, configure):
    configure("spark.sql.codegen.hugeMethodLimit", 12345)
    spark.conf.unset("spark.sql.files.openCostInBytes")
    session.apply_runtime_defaults(spark)
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "12345"
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "1m"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_intermediate_results_and_default_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = scratch.materialize(spark.range(5))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert df.count() == 5
    first_dir, second_dir = (
        Path(scratch.resolve_output_dir(spark, None, "job")) for _ in range(2)
    )
    assert (
        first_dir != second_dir
        and first_dir.parent == second_dir.parent == checkpoint_dir
    )


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_dir(cluster_session)


def test_partition_capped_session_inherits_config_despite_late_startup_options(spark):
    # Simulate the options that a builder leaves in the config when it reuses a running session.
    options = {
        "spark.executor.memory": "3g",
        "spark.sql.session.timeZone": "CET",
        session.BATCH_BYTES_SETTING: "7",
    }
    parent_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), options
    )
    capped_session = session.with_max_shuffle_partitions(parent_session, 2)
    assert parent_session.conf.get("spark.executor.memory") == "3g"
    assert (
        session.get_shuffle_partitions(capped_session),
        session.get_shuffle_partitions(parent_session),
    ) == (2, 8)
    assert (
        capped_session.conf.get("spark.sql.session.timeZone"),
        session.get_max_batch_bytes(capped_session),
    ) == ("CET", 7)

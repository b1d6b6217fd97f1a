"""SparkSession construction and shared session-level utilities."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# These settings only reduce run time and storage; they never affect results.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
RUNTIME_SETTINGS = {
    # Whole-stage codegen over all 40 ride fields exceeds HotSpot's JIT method size limit and runs several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Messages compress about 10x and are expensive to decode, so split even a few megabytes across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Unlike the default INT96, this type has the statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Merge sessions within each partition first to reduce shuffle volume for hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Maximum bytes of stored input per micro-batch. The default scales with cluster size.
BATCH_BYTES_SETTING = "spark.kerbside.maxBytesPerBatch"
_BATCH_BYTES_PER_CORE = 128 * 2**20

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. If ``master`` is omitted, the launcher's value is used."""
    builder = SparkSession.builder.appName("kerbside").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return apply_runtime_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_SETTINGS`` to a running session without overriding explicitly set values."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_PARTITIONS_SETTING))


def with_max_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> SparkSession:
    """Return a new session with the same config and shuffle partitions capped, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # A second builder can leave static configs on a session. They have no effect and cannot be set at runtime.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    new_session.conf.set(
        _PARTITIONS_SETTING, min(get_shuffle_partitions(spark), max_partitions)
    )
    return new_session


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit, which keeps batches within cluster memory when processing a backlog."""
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. If an action fails, its exception is raised after the others finish.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

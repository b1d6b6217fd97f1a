import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbside.operators.skew import MIN_HOT_ROWS_SETTING
from kerbside.scratch import CHECKPOINT_DIR_SETTING
from kerbside.session import BATCH_BYTES_SETTING, build_session
from kerbside.sources.avro import has_avro_functions
from tests.support.odd_data import make_edge_case_tables
from tests.support.recorder import ExecutionRecorder
from tests.support.rows import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Results must be in UTC regardless of the session time zone, so run the tests at UTC+05:45.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session(
        "local[8]",
        settings | ExecutionRecorder.settings(tmp_path_factory.mktemp("event-log")),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    """Force the large-data code paths: disable auto-broadcast, split hot keys and read one file per micro-batch."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MIN_HOT_ROWS_SETTING, 1)
    configure(BATCH_BYTES_SETTING, 1)


@pytest.fixture
def avro_package(spark: SparkSession) -> None:
    if not has_avro_functions(spark):
        pytest.skip("Avro messages need the spark-avro package.")


@pytest.fixture
def recorder(spark: SparkSession) -> ExecutionRecorder:
    return ExecutionRecorder(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample data.")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})

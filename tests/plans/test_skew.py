"""Tests that no job sends all rows of a hot key (user, driver, ride, location, timestamp or duplicate group) to one task."""

import pytest

from kerbside.operators.skew import MIN_HOT_ROWS_SETTING
from kerbside.plans.catalogue import get_all_jobs
from tests.support.lopsided_data import RIDES_PER_QUARTER, make_skewed_tables
from tests.support.rows import write_dataset


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("lopsided"), make_skewed_tables(), files=8
    )


@pytest.fixture
def lopsided_stages(spark, lopsided_dir, configure, recorder):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MIN_HOT_ROWS_SETTING, 100)

    def find_skewed_stages(job_name, **options):
        get_all_jobs()[job_name](spark, lopsided_dir, **options).write.format(
            "noop"
        ).mode("overwrite").save()
        return recorder.lopsided_stages(share=0.22, min_rows=RIDES_PER_QUARTER - 1)

    return find_skewed_stages


@pytest.mark.parametrize("name", get_all_jobs())
def test_hot_keys_do_not_cause_task_skew(request, lopsided_stages, name):
    if "avro" in name:
        request.getfixturevalue("avro_package")
    assert not lopsided_stages(name)


@pytest.mark.parametrize(
    "name", ["stream_ride_sessions", "stream_user_sessions", "stream_response_times"]
)
def test_hot_keys_do_not_cause_task_skew_with_allowed_lateness(lopsided_stages, name):
    assert not lopsided_stages(name, lateness_seconds=300)

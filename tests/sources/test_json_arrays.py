"""Tests for splitting a JSON array into its items across multiple tasks, regardless of formatting."""

import gzip
import json

import pytest
from pyspark.errors import PySparkException

from kerbside.sources.json_arrays import read_json_array_items
from tests.support.compare import as_values

EDGE_CASE_STRINGS = ["},{", '"', "\\", '\\"}', "]", "é\n", "}" * 3000]
ITEMS = [
    {"n": n, "text": EDGE_CASE_STRINGS[n % 6], "inner": {"list": [{}, [n], {"a": "["}]}}
    for n in range(200)
]
ITEMS += [7, None, "a},b", [1, {}], {"longer than a split": EDGE_CASE_STRINGS}, {}]
LAYOUTS = {
    "one line": json.dumps(ITEMS, ensure_ascii=False),
    "a record per line": "[\n" + ",\n".join(map(json.dumps, ITEMS)) + "\n]\n",
    "indented": json.dumps(ITEMS, indent=2),
}


@pytest.fixture(autouse=True)
def small_splits(configure):
    configure("spark.sql.files.maxPartitionBytes", 1009)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_single_file_is_split_across_tasks(spark, tmp_path, layout):
    (tmp_path / "all.json").write_text(LAYOUTS[layout])
    items_df = read_json_array_items(spark, str(tmp_path))
    assert sorted(
        json.dumps(json.loads(item)) for item in as_values(items_df, "value")
    ) == sorted(map(json.dumps, ITEMS))
    assert (
        len(set(as_values(items_df.selectExpr("spark_partition_id() AS task"), "task")))
        > 8
    )


def test_reads_gzipped_file_exceeding_split_size_alongside_splittable_file(
    spark, tmp_path
):
    (tmp_path / "plain.json").write_text(LAYOUTS["indented"])
    (tmp_path / "packed.json.gz").write_bytes(
        gzip.compress(LAYOUTS["indented"].encode(), compresslevel=0)
    )
    items = as_values(read_json_array_items(spark, str(tmp_path)), "value")
    assert sorted(json.dumps(json.loads(item)) for item in items) == sorted(
        map(json.dumps, ITEMS * 2)
    )


@pytest.mark.parametrize(
    "frame", ["{0}{0}", "{0}, 1", "x {0}", '{{"records": {0}}}', "[{0}", "words"]
)
def test_rejects_file_that_is_not_a_single_array(spark, tmp_path, frame):
    # Deliberately invalid input.
    (tmp_path / "all.json").write_text(frame.format(json.dumps(ITEMS[:30])))
    with pytest.raises(PySparkException, match=r"all\.json does not hold"):
        read_json_array_items(spark, str(tmp_path)).collect()

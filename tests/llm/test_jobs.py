"""Tests for running the text jobs from the CLI and for their recovery from executor loss."""

from itertools import islice

import pytest
from pyspark.sql.functions import struct, to_json

from kerbside import cli
from kerbside.llm import jobs
from kerbside.llm.__main__ import main
from tests.plans.test_lost_executors import drop_all_shuffle_output
from tests.support.compare import as_values
from tests.support.recorder import ExecutionRecorder


def test_job_accepts_cli_options(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    main(
        [
            "archived_pages",
            sample_dir,
            "--output-dir",
            f"{tmp_path}/warc",
            "--save",
            f"{tmp_path}/list",
        ]
    )
    assert list(tmp_path.glob("warc/*.warc.zst"))
    assert (
        spark.read.parquet(f"{tmp_path}/list").count()
        == jobs.read_table(spark, sample_dir, "pages").count()
    )


@pytest.mark.parametrize(
    "job",
    [jobs.formatted_conversations, jobs.nearest_embeddings, jobs.encoded_documents],
)
def test_result_is_unaffected_by_shuffle_output_loss_mid_job(
    spark, sample_dir, as_if_huge, configure, job
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = job(spark, sample_dir).select(to_json(struct("*")).alias("row"))
    expected = as_values(result_df, "row")
    row_iterator = (row for (row,) in result_df.toLocalIterator())
    rows_before_loss = list(islice(row_iterator, len(expected) // 3))
    drop_all_shuffle_output(spark)
    post_loss_recorder = ExecutionRecorder(spark)
    assert sorted([*rows_before_loss, *row_iterator]) == expected
    assert post_loss_recorder.shuffled_rows() > 0

"""Tests that micro-batch writes are idempotent."""

from datetime import date

from pyspark.sql import functions as F

from kerbside.streaming.tables import BatchLog, MergeOnReadTable, make_upsert_merge
from tests.support.compare import as_tuples, as_values
from tests.support.rows import at, columns


def summed(parts):
    return parts.groupBy("key").agg(F.sum("value").alias("value"))


def test_replayed_batch_is_overwritten_in_log_and_mirror(spark, tmp_path):
    first_df = columns(spark, time=[at(0), at(days=1)], id=[1, 2])
    second_df = columns(spark, time=[at(5)], id=[3])
    main_dir = str(tmp_path / "main")
    mirror_dir = str(tmp_path / "mirror")
    log = BatchLog(
        spark, main_dir, first_df.schema, [mirror_dir], dated_by="time", view="logged"
    )
    assert log.read().isEmpty() and spark.table("logged").isEmpty()
    for batch_id, batch_df in (
        (0, first_df.limit(0)),
        (1, first_df),
        (2, second_df),
        (2, second_df),
    ):
        log.write(batch_df, batch_id)
    for stored_df in (
        log.read(),
        spark.read.parquet(mirror_dir),
        spark.table("logged"),
    ):
        assert as_values(stored_df, "id") == [1, 2, 3]
    assert as_values(
        log.read_earlier([date(2025, 3, 17), date(2025, 3, 20)], batch_id=2), "id"
    ) == [1]


def test_compaction_of_inactive_partitions_recovers_from_interruption(spark, tmp_path):
    batches = [
        columns(spark, time=[at(days=day)], id=[row_id])
        for row_id, day in enumerate([0, 0, 0, 1, 1, 1, 1])
    ]
    main_dir = tmp_path / "main"
    mirror_dir = tmp_path / "mirror"
    log = BatchLog(
        spark,
        str(main_dir),
        batches[0].schema,
        [str(mirror_dir)],
        "time",
        quiet_batches=3,
        min_folders=2,
    )
    for batch_id, batch_df in enumerate(batches):
        log.write(batch_df, batch_id)
    # Simulate a crash while the date partition is being overwritten. Spark then replays the batch.
    (compacted_file,) = main_dir.glob("event_date=2025-03-17/*/*.parquet")
    compacted_file.unlink()
    log.write(batches[6], 6)
    for output_dir in (main_dir, mirror_dir):
        assert as_values(spark.read.parquet(str(output_dir)), "id") == list(range(7))
        assert [
            len(list(partition_dir.glob("batch_id=*")))
            for partition_dir in sorted(output_dir.glob("event_date=*"))
        ] == [1, 4]


def test_merge_on_read_table_counts_each_batch_once_across_compactions(spark, tmp_path):
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        columns(spark, key=["k"], value=[0]).schema,
        summed,
        fan_in=2,
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.write(columns(spark, key=["k"], value=[10**batch_id]), batch_id)
        assert as_values(table.read(), "value") == [int("1" * (batch_id + 1))]
    parts_read = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert parts_read == {"batches-0-3", "batches-4-5", "batches-6-6"}


def test_upsert_keeps_latest_row_and_ignores_uncommitted_part(spark, tmp_path):
    batches = [
        columns(spark, key=["a", "b"], value=[9, 9]),
        columns(spark, key=["b", "c"], value=[None, 1]),
    ]
    table = MergeOnReadTable(
        spark, str(tmp_path), batches[0].schema, make_upsert_merge("key")
    )
    for batch_id, batch_df in enumerate([*batches, batches[0]]):
        table.write(batch_df, batch_id)
    (tmp_path / "batches-2-2" / "_SUCCESS").unlink()
    assert as_tuples(table.read()) == [("a", 9), ("b", None), ("c", 1)]

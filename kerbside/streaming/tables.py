"""Parquet tables with exactly-once writes from ``foreachBatch``.

Spark replays the last micro-batch after a failure. Both table types store each batch under its batch ID, so a replay
overwrites the first attempt in the table and in each of its mirrors. A failed write fails the batch.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from kerbside.functions import clock
from kerbside.operators.frames import create_empty_df
from kerbside.session import run_concurrently
from kerbside.sources import paths

BATCH_ID = "batch_id"

_STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "static"}


def _with_batch_id(schema: StructType) -> StructType:
    return StructType([*schema, StructField(BATCH_ID, LongType())])


@dataclass
class BatchLog:
    """An append-only table, optionally partitioned by the date of ``dated_by`` and registered as temp view ``view``.

    Every ``quiet_batches`` batches, date partitions that received no writes in that interval are compacted if they
    have at least ``min_folders`` batch directories. A read that overlaps the rewrite of a partition must be retried.
    """

    spark: SparkSession
    path: str
    schema: StructType
    mirrors: Sequence[str] = ()
    dated_by: str | None = None
    view: str | None = None
    quiet_batches: int = 64
    min_folders: int = 8
    _view_follows_files: bool = field(default=False, init=False)

    def __post_init__(self) -> None:
        self._publish()

    def _has_rows(self) -> bool:
        return paths.has_glob_match(self.spark, f"{paths.escape(self.path)}/*=*")

    def _publish(self) -> None:
        """Register the temp view, using an empty DataFrame until the table has data.

        A path-based view refreshes its file listing on every query, but can only be created once a file exists.
        """
        if self.view is None or self._view_follows_files:
            return
        self._view_follows_files = self._has_rows()
        if self._view_follows_files:
            query = f"SELECT {', '.join(self.schema.names)} FROM parquet.`{self.path.replace('`', '``')}`"
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{self.view}` AS {query}")
        else:
            create_empty_df(self.spark, self.schema).createOrReplaceTempView(self.view)

    def _closed_days(self, path: str, batch_id: int) -> list[str]:
        batch_ids_by_dir = defaultdict(list)
        for batch_dir in paths.glob_paths(
            self.spark, f"{paths.escape(path)}/event_date=*/{BATCH_ID}=*"
        ):
            date_dir, _, id_str = batch_dir.rpartition(f"/{BATCH_ID}=")
            batch_ids_by_dir[date_dir].append(int(id_str))
        cutoff_id = batch_id - self.quiet_batches
        return [
            date_dir
            for date_dir, ids in batch_ids_by_dir.items()
            if len(ids) >= self.min_folders and max(ids) < cutoff_id
        ]

    def _compact(self, path: str, batch_id: int) -> None:
        """Copy inactive date partitions to a staging path, then rewrite each as a single batch directory.

        A replayed batch resumes from the staged copy.
        """
        staging_path = f"{path}-compaction"
        reader = self.spark.read.schema(self.schema)
        if not paths.exists(
            self.spark, marker := f"{staging_path}/_COPIED_FOR_{batch_id}"
        ):
            if not (date_dirs := self._closed_days(path, batch_id)):
                return
            inactive_df = (
                self.spark.read.schema(self.schema)
                .option("basePath", path)
                .parquet(*date_dirs)
                .drop(BATCH_ID)
            )
            inactive_df.write.options(**_STATIC_OVERWRITE_OPTIONS).parquet(
                staging_path, "overwrite", "event_date"
            )
            paths.touch(self.spark, marker)
        for date_dir in paths.glob_paths(
            self.spark, f"{paths.escape(staging_path)}/event_date=*"
        ):
            compacted_df = (
                reader.parquet(date_dir)
                .hint("rebalance")
                .withColumn(BATCH_ID, lit(batch_id - 1))
            )
            compacted_df.write.options(**_STATIC_OVERWRITE_OPTIONS).parquet(
                f"{path}/{date_dir.rpartition('/')[2]}", "overwrite", BATCH_ID
            )

    def write(self, df: DataFrame, batch_id: int) -> None:
        date_cols = (
            {"event_date": clock.utc_date(self.dated_by)} if self.dated_by else {}
        )
        partition_cols = date_cols | {BATCH_ID: lit(batch_id)}
        output_df = df.select(*self.schema.names).withColumns(partition_cols)

        def write_to(path: str) -> None:
            if self.dated_by and batch_id and batch_id % self.quiet_batches == 0:
                self._compact(path, batch_id)
            writer = output_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(*partition_cols).parquet(path)

        run_concurrently(
            df.sparkSession,
            *[partial(write_to, path) for path in (self.path, *self.mirrors)],
        )
        self._publish()

    def read(self) -> DataFrame:
        if not self._has_rows():
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def read_earlier(self, dates: Iterable[date], batch_id: int) -> DataFrame:
        """Read the rows for ``dates`` written before ``batch_id``, without listing any other date partition."""
        date_dirs = [
            date_dir
            for day in dates
            if paths.exists(self.spark, date_dir := f"{self.path}/event_date={day}")
        ]
        if not date_dirs:
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(_with_batch_id(self.schema))
            .option("basePath", self.path)
            .parquet(*date_dirs)
        )
        return df.filter(col(BATCH_ID) < batch_id).select(*self.schema.names)


def make_upsert_merge(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert merge function that keeps the row from the latest batch for each key."""

    def merge(versions_df: DataFrame) -> DataFrame:
        values = struct(
            *[name for name in versions_df.columns if name not in (*keys, BATCH_ID)]
        )
        return (
            versions_df.groupBy(*keys)
            .agg(max_by(values, BATCH_ID).alias("latest"))
            .select(*keys, "latest.*")
        )

    return merge


@dataclass
class MergeOnReadTable:
    """A mutable table in which each batch writes only its changes and ``merge`` combines them at read time.

    Write cost therefore depends on the size of the changes, not of the table. To keep reads cheap, every ``fan_in``
    parts that span the same number of batches are compacted into one, so a row is rewritten only a logarithmic number
    of times. Superseded parts are retained for in-flight readers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    @staticmethod
    def _part(first_batch: int, span: int) -> str:
        return f"batches-{first_batch}-{first_batch + span - 1}"

    def _is_complete(self, part: str) -> bool:
        return paths.exists(self.spark, f"{self.path}/{part}/_SUCCESS")

    def _current_parts(self) -> list[str]:
        """Return the fewest complete parts that cover each batch exactly once, without listing superseded parts."""
        parts, first_batch, span = [], 0, 1
        while self._is_complete(self._part(0, span * self.fan_in)):
            span *= self.fan_in
        while span:
            if self._is_complete(part := self._part(first_batch, span)):
                parts.append(part)
                first_batch += span
            else:
                span //= self.fan_in
        return parts

    def _store(self, df: DataFrame, part: str, batch_id: int) -> None:
        output_df = df.select(
            *self.schema.names, lit(batch_id).cast("long").alias(BATCH_ID)
        )
        writer = output_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{part}")

    def _merged(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(_with_batch_id(self.schema)).parquet(
            *[f"{self.path}/{part}" for part in parts]
        )
        return (self.merge(df) if len(parts) > 1 else df).select(*self.schema.names)

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one batch's changes, which must already be merged within the batch. Batch IDs are sequential from 0."""
        self._store(changes_df, self._part(batch_id, 1), batch_id)
        span, end = 1, batch_id + 1
        while end % (next_span := span * self.fan_in) == 0:
            parts = [
                self._part(first_batch, span)
                for first_batch in range(end - next_span, end, span)
            ]
            self._store(
                self._merged(parts), self._part(end - next_span, next_span), batch_id
            )
            span = next_span

    def read(self) -> DataFrame:
        return self._merged(self._current_parts())

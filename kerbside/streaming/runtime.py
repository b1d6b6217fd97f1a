"""Utilities for starting, awaiting and stopping streaming queries."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain
from typing import Generic, Self, TypeVar
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.sources import paths

log = logging.getLogger(__name__)

_POLL_SECONDS = 5

BatchWriter = Callable[[DataFrame, int], None]
Built = TypeVar("Built")


@dataclass(frozen=True)
class SinkConfig:
    """Output location and trigger settings for a streaming job.

    ``folder`` holds the tables and checkpoints, and ``mirror`` a second copy of the main tables. With a trigger
    interval in ``every``, such as ``"20 seconds"``, the job runs until stopped; otherwise it processes all available
    data and stops. ``read_only`` starts no query, so the tables can be read while another process writes them.
    """

    folder: str
    mirror: str | None = None
    every: str | None = None
    read_only: bool = False

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def mirrors(self, table: str) -> list[str]:
        return [f"{self.mirror}/{table}"] if self.mirror else []

    def start(self, name: str, writer: DataStreamWriter) -> list[StreamingQuery]:
        """Start ``writer``, resuming from checkpoint ``name`` if it exists, and return the started queries."""
        if self.read_only:
            return []
        triggered_writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        return [
            triggered_writer.option(
                "checkpointLocation", self.path(f"checkpoints/{name}")
            ).start()
        ]


@dataclass(frozen=True)
class StreamJob:
    """Running queries and readers for their output tables. Exiting a ``with`` block stops the queries."""

    queries: list[StreamingQuery]
    tables: Mapping[str, Callable[[], DataFrame]]
    drops: dict[tuple[UUID, int], int] = field(default_factory=dict)

    def __add__(self, other: "StreamJob") -> "StreamJob":
        return StreamJob(
            self.queries + other.queries,
            {**self.tables, **other.tables},
            self.drops | other.drops,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def read(self, table: str) -> DataFrame:
        """Return the current contents of ``table``."""
        return self.tables[table]()

    def _note_drops(self) -> None:
        """Record and log each new batch's watermark drop count. Spark retains progress for only 100 batches."""
        for progress in chain.from_iterable(
            query.recentProgress for query in self.queries
        ):
            dropped_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped_count and (progress.id, progress.batchId) not in self.drops:
                self.drops[progress.id, progress.batchId] = dropped_count
                log.warning(
                    "Batch %d dropped %d rows that came too late",
                    progress.batchId,
                    dropped_count,
                )

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def catch_up(self) -> None:
        """Block until all available data has been processed and written."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> Self:
        """Block until all queries terminate. If one fails, stop the others and raise its exception."""
        with self:
            running = self.queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                self._note_drops()
        return self


class TableDerivedCache(Generic[Built]):
    """Caches a value derived from a stored table across batches, rebuilding it only when the table's files change."""

    def __init__(
        self, source: Callable[[], DataFrame], build: Callable[[DataFrame], Built]
    ):
        self._source, self._build = source, build
        self._version, self._built = None, None

    def get(self) -> Built:
        df = self._source()
        file_versions = {
            file: paths.version(df.sparkSession, file) for file in df.inputFiles()
        }
        if not file_versions or file_versions != self._version:
            self._built, self._version = self._build(df), file_versions
        return self._built


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch for reuse by multiple, possibly concurrent, writes, and unpersist it on exit."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def start_foreach_batch_sink(
    stream: DataFrame,
    sink_config: SinkConfig,
    table: str,
    write: BatchWriter,
    read: Callable[[], DataFrame],
    mode: str = "append",
) -> StreamJob:
    """Maintain ``table`` by passing each micro-batch and its ID to ``write``, which must be idempotent."""
    return StreamJob(
        sink_config.start(
            table, stream.writeStream.outputMode(mode).foreachBatch(write)
        ),
        {table: read},
    )


def start_parquet_sink(
    stream: DataFrame, sink_config: SinkConfig, table: str, *partition_by: str
) -> StreamJob:
    """Append to a Parquet table using Spark's built-in exactly-once file sink."""
    path = sink_config.path(table)
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    reader = stream.sparkSession.read.schema(stream.schema)
    return StreamJob(
        sink_config.start(table, writer), {table: lambda: reader.parquet(path)}
    )


def start_console_sink(
    stream: DataFrame, sink_config: SinkConfig, mode: str = "append"
) -> StreamJob:
    """Print the first rows of each micro-batch."""
    return StreamJob(
        sink_config.start(
            "console", stream.writeStream.format("console").outputMode(mode)
        ),
        {},
    )


def start_memory_sink(
    summary: DataFrame, sink_config: SinkConfig, view: str
) -> StreamJob:
    """Write a small streaming aggregate to the in-memory table ``view``. Use a ``BatchLog`` for raw events."""
    writer = summary.writeStream.format("memory").queryName(view).outputMode("complete")
    return StreamJob(
        sink_config.start(view, writer),
        {view: lambda: summary.sparkSession.table(view)},
    )

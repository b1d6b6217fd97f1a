"""Message topics backed by a Kafka-compatible broker or a Parquet directory, such as an archive to replay.

Both implementations read rows with the ``schemas.MESSAGE`` columns and write rows with ``key`` and ``value`` columns.
"""

import tomllib
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    monotonically_increasing_id,
    pmod,
    shiftleft,
)

from kerbside import schemas
from kerbside.session import get_max_batch_bytes
from kerbside.sources import paths

_OFFSET_BITS = 48
_TYPICAL_MESSAGE_BYTES = 1024
_MESSAGES_PER_TASK = 2**16


def get_file_stream_options(spark: SparkSession, whole_backlog: bool) -> dict[str, str]:
    return (
        {} if whole_backlog else {"maxBytesPerTrigger": str(get_max_batch_bytes(spark))}
    )


class Topic(ABC):
    @abstractmethod
    def stream(self, spark: SparkSession, whole_backlog: bool = False) -> DataFrame:
        """Return a streaming DataFrame of messages, starting from the earliest.

        Micro-batches are sized to fit in cluster memory. With ``whole_backlog``, each reads all available messages.
        """

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Return a batch DataFrame of the messages currently in the topic."""

    @abstractmethod
    def _append(self, messages: DataFrame) -> None: ...

    def send(self, messages: DataFrame) -> int:
        """Publish the messages and return their count. Raises if any delivery fails."""
        observation = Observation()
        self._append(messages.observe(observation, count("*").alias("messages")))
        return observation.get["messages"]


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires the Spark Kafka connector; ``options`` holds security settings and rate limits."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        """Return source options that read from the earliest offset in bounded batches.

        A backlog is spread across all cores even if the topic has few partitions, while a small batch writes few files.
        """
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(
                max(get_max_batch_bytes(spark) // _TYPICAL_MESSAGE_BYTES, 1)
            ),
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        return defaults | dict(self.options)

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        } | dict(self.options)

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map Kafka records to the message schema, deriving ``message_id`` from the partition and offset."""
        return records.select(
            (
                shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
            ).alias("message_id"),
            col("partition").alias("topic_partition"),
            col("timestamp").alias("enqueued_at"),
            "value",
        )

    def stream(self, spark: SparkSession, whole_backlog: bool = False) -> DataFrame:
        options = self.read_options(spark)
        if whole_backlog:
            del options["maxOffsetsPerTrigger"]
        return self.as_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.format("kafka").options(**self.read_options(spark)).load()
        )

    def _append(self, messages: DataFrame) -> None:
        messages.select("key", "value").write.format("kafka").options(
            **self.write_options()
        ).save()


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A Parquet-backed topic that supports one producer at a time. ``options`` is passed to the file stream source."""

    path: str
    partitions: int = 4
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, whole_backlog: bool = False) -> DataFrame:
        reader = spark.readStream.schema(schemas.MESSAGE).options(
            **get_file_stream_options(spark, whole_backlog)
        )
        return (
            reader.options(**self.options)
            .parquet(self.path)
            .select(*schemas.MESSAGE.names)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(schemas.MESSAGE)
            .parquet(self.path)
            .select(*schemas.MESSAGE.names)
        )

    def _append(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        last_id = (
            self.read(spark).agg(F.max("message_id")).first()[0]
            if paths.exists(spark, self.path)
            else None
        )
        messages.select(
            (
                monotonically_increasing_id() + (0 if last_id is None else last_id + 1)
            ).alias("message_id"),
            pmod(F.hash("key"), self.partitions).alias("topic_partition"),
            current_timestamp().alias("enqueued_at"),
            col("value").cast("binary"),
        ).write.mode("append").parquet(self.path)


def open_topic(location: str) -> Topic:
    """Return a ``KafkaTopic`` if ``location`` is a local ``.toml`` config file, otherwise a ``FolderTopic``.

    The file defines ``servers``, ``name`` and an ``options`` table, which keeps secrets off the command line.
    """
    if location.endswith(".toml"):
        return KafkaTopic(**tomllib.loads(Path(location).read_text()))
    return FolderTopic(location)

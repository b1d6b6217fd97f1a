"""Source, sink and trigger options shared by all streaming jobs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from kerbside.scratch import resolve_output_dir
from kerbside.sources.messages import Encoding, ride_events
from kerbside.sources.tables import Tables
from kerbside.sources.topics import Topic
from kerbside.streaming.runtime import SinkConfig


@dataclass(frozen=True)
class StreamOptions:
    """Streaming job options. By default, a job reads the dataset's tables, processes all available data and stops.

    Rerunning with the same ``output_dir`` resumes from the checkpoint. ``topic`` switches the source to that topic's
    messages in the given ``encoding``. ``every``, such as ``"20 seconds"``, keeps the job running at that trigger
    interval. ``read_only`` returns the current table without starting a query, even while another process writes it.
    """

    output_dir: str | None = None
    topic: Topic | None = None
    encoding: Encoding = "json"
    every: str | None = None
    read_only: bool = False

    def __post_init__(self) -> None:
        if self.read_only and not self.output_dir:
            raise ValueError(
                "read_only needs the output_dir of the job whose table is to be read."
            )

    def messages(self, tables: Tables, whole_backlog: bool = False) -> DataFrame:
        """The stream of raw ride messages."""
        if self.topic:
            return self.topic.stream(tables.spark, whole_backlog)
        return tables.stream("ride_messages", whole_backlog)

    def events(self, tables: Tables) -> DataFrame:
        """Return the stream of flattened ride events."""
        return (
            ride_events(self.messages(tables), encoding=self.encoding)
            if self.topic
            else tables.event_stream()
        )

    def destination(self, spark: SparkSession) -> SinkConfig:
        return SinkConfig(
            resolve_output_dir(spark, self.output_dir, "stream"),
            every=self.every,
            read_only=self.read_only,
        )

    def mirrored(self, spark: SparkSession, mirror_dir: str | None) -> SinkConfig:
        """Return a sink config with a mirror directory, which defaults to ``<output_dir>-mirror``."""
        sink_config = self.destination(spark)
        return replace(sink_config, mirror=mirror_dir or f"{sink_config.folder}-mirror")


RUN_ONCE = StreamOptions()

"""Table access for a dataset: a directory with a ``<table>.parquet`` file or directory for each table.

If that is missing, reads fall back to ``<table>.avro`` and then ``<table>.json``. Instead of ``ride_events`` and
``venue_events``, the dataset may hold the flattened ``rides`` and ``venues`` logs written by the ingestion jobs, so
their output directory can be analysed directly.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside import schemas
from kerbside.operators.frames import create_empty_df
from kerbside.operators.prepare import (
    ALL_TIME,
    Period,
    filter_period,
    flatten_rides,
    flatten_venues,
)
from kerbside.session import apply_runtime_defaults
from kerbside.sources import paths
from kerbside.sources.files import FORMATS, read_files
from kerbside.sources.topics import get_file_stream_options

# Repartitioning costs a shuffle, so it must raise parallelism several times over and give each task enough rows.
_MIN_REPARTITION_GAIN = 4
_MIN_ROWS_PER_TASK = 4000


@dataclass(frozen=True)
class Tables:
    """Read the tables in ``folder`` with their declared schemas. Construction calls :func:`session.apply_runtime_defaults`.

    Batch reads of the ride log are filtered to ``period``. Jobs with expensive per-row work should set ``spread``,
    which repartitions any single-file table that has too few row groups to use the available cores.
    """

    spark: SparkSession
    folder: str
    period: Period = ALL_TIME
    spread: bool = False

    def __post_init__(self) -> None:
        apply_runtime_defaults(self.spark)

    def path(self, table: str, extension: str = "parquet") -> str:
        return f"{self.folder}/{table}.{extension}"

    def _format(self, table: str) -> str | None:
        return next(
            (
                extension
                for extension in FORMATS
                if paths.exists(self.spark, self.path(table, extension))
            ),
            None,
        )

    def has(self, table: str) -> bool:
        return self._format(table) is not None

    def _scan(
        self, table: str, path: str, schema: StructType, extension: str = "parquet"
    ) -> DataFrame:
        df = read_files(self.spark, path, extension, schema)
        return (
            filter_period(df, self.period) if table == "ride_events" else df
        ).select(*schema.names)

    def _dealt_out(self, df: DataFrame, table: str) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        row_group_sizes = self.spread and paths.get_row_group_sizes(
            self.spark, self.path(table), num_cores // _MIN_REPARTITION_GAIN
        )
        if not row_group_sizes:
            return df
        num_partitions = min(num_cores, sum(row_group_sizes) // _MIN_ROWS_PER_TASK)
        return (
            df.repartition(num_partitions)
            if num_partitions > len(row_group_sizes)
            else df
        )

    def read(self, table: str) -> DataFrame:
        extension = self._format(table) or "parquet"
        df = self._scan(
            table, self.path(table, extension), schemas.TABLES[table], extension
        )
        return self._dealt_out(df, table) if extension == "parquet" else df

    def read_if_present(self, table: str) -> DataFrame | None:
        return self.read(table) if self.has(table) else None

    def read_or_empty(self, table: str) -> DataFrame:
        return (
            self.read(table)
            if self.has(table)
            else create_empty_df(self.spark, schemas.TABLES[table])
        )

    def stream(self, table: str, whole_backlog: bool = False) -> DataFrame:
        """Read a Parquet table as a stream of its existing and new files; see :meth:`topics.Topic.stream`."""
        if self._format(table) != "parquet":
            raise FileNotFoundError(f"There is no table at {self.path(table)}.")
        options = get_file_stream_options(self.spark, whole_backlog) | {
            "recursiveFileLookup": "true"
        }
        # The file stream source accepts only directories and globs; a glob with one alternative also matches a single file.
        pattern = f"{paths.escape(self.folder)}/{{{table}.parquet}}"
        stream_df = (
            self.spark.readStream.schema(schemas.TABLES[table])
            .options(**options)
            .parquet(pattern)
        )
        return self._dealt_out(stream_df, table)

    def _has_log(self, log_name: str) -> bool:
        return paths.exists(self.spark, f"{self.folder}/{log_name}")

    def _log(
        self, table: str, log_name: str, flatten: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        empty_df = flatten(create_empty_df(self.spark, schemas.TABLES[table]))
        return (
            self._scan(table, f"{self.folder}/{log_name}", empty_df.schema)
            if self._has_log(log_name)
            else empty_df
        )

    def ride_log(self) -> DataFrame:
        """Return the flattened ride events ingested into this dataset so far."""
        return self._log("ride_events", "rides", flatten_rides)

    def venue_log(self) -> DataFrame:
        return self._log("venue_events", "venues", flatten_venues)

    def _has_only_log(self, table: str, log_name: str) -> bool:
        return self._has_log(log_name) and not self.has(table)

    def events(self) -> DataFrame:
        """Return the ride events, flattened to 40 columns."""
        if self._has_only_log("ride_events", "rides"):
            return self.ride_log()
        return flatten_rides(self.read("ride_events"))

    def event_stream(self) -> DataFrame:
        return flatten_rides(self.stream("ride_events"))

    def venues(self) -> DataFrame:
        """Return the venue events, flattened to 16 columns."""
        if self._has_only_log("venue_events", "venues"):
            return self.venue_log()
        return flatten_venues(self.read("venue_events"))

    def venues_so_far(self) -> DataFrame:
        """Like :meth:`venues`, but return an empty DataFrame if no venue events exist yet."""
        return (
            self.venues()
            if self._has_log("venues")
            else flatten_venues(self.read_or_empty("venue_events"))
        )

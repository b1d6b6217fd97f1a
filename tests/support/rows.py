"""Builders for small test tables. Events and venues are specified as flat dicts; omitted fields are null."""

import json
import os
import time
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside import schemas
from kerbside.operators.prepare import flatten_rides, flatten_venues

MONDAY = datetime(2025, 3, 17, tzinfo=UTC)

_serial = count(1)
_STARTED_NS = time.time_ns()


def at(seconds: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(seconds=seconds, **more)


def format_timestamp(seconds: float = 0, **more: float) -> str:
    return f"{at(seconds, **more):%Y-%m-%d %H:%M:%S}"


def place(prefix: str, point: tuple) -> dict:
    return {
        f"{prefix}_latitude": point[0],
        f"{prefix}_longitude": point[1],
        f"{prefix}_city": "Testville",
    }


def make_event(ride_id: str, event_type: str, seconds: float = 0, **fields) -> dict:
    """Build a ride event with a unique, monotonically increasing event ID."""
    base_fields = {
        "event_id": f"e{next(_serial):07}",
        "ride_id": ride_id,
        "event_type": event_type,
        "user_id": "u",
    }
    return (
        base_fields
        | {
            "timestamp": at(seconds),
            "app_version": "1.0",
            "platform": "Web",
            "session_id": "s",
        }
        | fields
    )


def venue(name: str, point: tuple, **fields) -> dict:
    """Build a venue event: by default a 20:00-22:00 concert on ``MONDAY`` with one-hour arrival and departure windows."""
    hours = {
        "arrivals_start": 19,
        "arrivals_end": 20,
        "event_start": 20,
        "event_end": 22,
        "departures_start": 22,
        "departures_end": 23,
    }
    times = {column: format_timestamp(hours=hour) for column, hour in hours.items()}
    attributes = {
        "type": "concert",
        "name": name,
        "venue_zone": "centre",
        "venue_address": "1 Main Street",
    }
    counts = {"arrival_rides": 10, "departure_rides": 20, "estimated_attendees": 100}
    return attributes | place("venue", point) | times | counts | fields


def nest_record(flat_record: Mapping, schema: StructType) -> dict:
    """Nest a flat record to match ``schema``; a struct whose fields are all null becomes null."""
    record = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            prefix = (
                field.name.removesuffix("location")
                if field.name.endswith("_location")
                else ""
            )
            struct = {
                name: flat_record.get(prefix + name) for name in field.dataType.names
            }
            record[field.name] = (
                struct if any(value is not None for value in struct.values()) else None
            )
        else:
            record[field.name] = flat_record.get(field.name)
    return record


def json_record(flat_event: Mapping) -> dict:
    return nest_record(flat_event, schemas.RIDE_EVENT) | {
        "timestamp": round(flat_event["timestamp"].timestamp() * 1000)
    }


def message(content: Mapping | str | bytes | None, enqueued_seconds: float = 0) -> dict:
    """Build a topic message. A flat event is serialized to JSON; any other value is used as the raw payload."""
    value = (
        json.dumps(json_record(content)) if isinstance(content, Mapping) else content
    )
    value = value.encode() if isinstance(value, str) else value
    return {
        "message_id": next(_serial),
        "topic_partition": 0,
        "enqueued_at": at(enqueued_seconds),
        "value": value,
    }


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    schema = schemas.TABLES[table]
    return pa.Table.from_pylist(
        [nest_record(row, schema) for row in rows], to_arrow_schema(schema.toNullable())
    )


def frame(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_flat_events_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return flatten_rides(frame(spark, "ride_events", *rows))


def make_flat_venues_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return flatten_venues(frame(spark, "venue_events", *rows))


def columns(spark: SparkSession, **values: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def append_table_file(data_dir: Path, table: str, *rows: Mapping) -> None:
    """Append rows to a table in the data set as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_number = next(_serial)
    file_name = f"part-{file_number:07}.parquet"
    # File streams ignore hidden files, so writing under a hidden name prevents them from reading a partial file.
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{file_name}")
    # File streams order files by modification time. Set it explicitly, as clock times could tie or be out of order.
    os.utime(table_dir / f".{file_name}", ns=(_STARTED_NS + file_number * 10**6,) * 2)
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_dataset(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write every table, distributing its rows round-robin across ``files`` files. Omitted tables are written empty."""
    for table in schemas.TABLES:
        for index in range(files):
            append_table_file(data_dir, table, *tables.get(table, [])[index::files])
    return str(data_dir)

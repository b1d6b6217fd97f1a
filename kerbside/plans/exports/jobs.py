"""Jobs that validate, merge, publish and export data."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    octet_length,
    struct,
    unix_millis,
)
from pyspark.sql.types import NumericType, StructField, StructType, TimestampType

from kerbside import schemas
from kerbside.operators.frames import named, union_batches
from kerbside.operators.prepare import ALL_TIME, Period
from kerbside.schemas import DIMENSION_TABLES
from kerbside.scratch import resolve_output_dir
from kerbside.session import run_concurrently
from kerbside.sources import avro, messages
from kerbside.sources.conversion import export_avro, get_required_schema
from kerbside.sources.files import export_csv, export_json, snapshot_parquet
from kerbside.sources.ride_log import RideLog
from kerbside.sources.tables import Tables
from kerbside.sources.topics import FolderTopic, Topic
from kerbside.streaming.options import StreamOptions

# Maps each topic to its schema and the names of its ID, type, timestamp and location fields.
_TOPIC_SUMMARY_FIELDS = {
    "rides": (
        schemas.RIDE_EVENT,
        ("event_id", "event_type", "timestamp", "pickup_location"),
    ),
    "venues": (schemas.VENUE_EVENT, ("name", "type", "event_start", "venue_location")),
}


def validate_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw message against the ride schema and report the reason for any failure."""
    return messages.validate_ride_messages(
        Tables(spark, data_dir, spread=True).read("ride_messages")
    )


def merge_topic_into_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
    encoding: messages.Encoding = "json",
) -> DataFrame:
    """Merge messages from the ride topic into a deduplicated event log.

    The first run for an ``output_dir`` bootstraps the log from the dataset's stored events. Later runs are incremental
    and read only new messages.
    """
    tables = Tables(spark, data_dir)
    ride_log = RideLog(spark, resolve_output_dir(spark, output_dir, "ride-log"))
    ride_log.start_from(tables.events)
    ride_log.catch_up(
        StreamOptions(topic=topic).messages(tables, whole_backlog=True), encoding
    )
    return ride_log.events()


def _summarize_messages(
    raw_messages: DataFrame, topic_name: str, encoding: messages.Encoding
) -> DataFrame:
    """Decode each message and return its record ID, type, timestamp and location along with the raw value."""
    schema, fields = _TOPIC_SUMMARY_FIELDS[topic_name]
    id_field, type_field, time_field, location_field = fields
    # JSON can be parsed with a pruned schema; headerless Avro needs the full schema.
    read_schema = (
        StructType([schema[name] for name in fields]) if encoding == "json" else schema
    )
    sent_time = (
        unix_millis(time_field)
        if schema[time_field].dataType == TimestampType()
        else col(time_field)
    )
    summary_cols = named(
        topic=lit(topic_name),
        record_id=col(id_field),
        event_type=col(type_field),
        sent_time=sent_time.cast("string"),
        latitude=col(f"{location_field}.latitude").cast("double"),
        longitude=col(f"{location_field}.longitude").cast("double"),
    )
    return messages.decode_messages(raw_messages, read_schema, encoding).select(
        *summary_cols, "value"
    )


def _read_topic_summaries(
    spark: SparkSession,
    ride_topic: Topic,
    venue_topic: Topic,
    encoding: messages.Encoding,
) -> DataFrame:
    topics = {"rides": ride_topic, "venues": venue_topic}
    return union_batches(
        *[
            _summarize_messages(topic.read(spark), name, encoding)
            for name, topic in topics.items()
        ]
    )


def publish_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ride_topic: Topic | None = None,
    venue_topic: Topic | None = None,
) -> DataFrame:
    """Publish ride and venue events as JSON to their topics (directories by default) and return the topic contents."""
    tables = Tables(spark, data_dir, spread=True)
    output_path = resolve_output_dir(spark, output_dir, "topics")
    topics = ride_topic or FolderTopic(
        f"{output_path}/rides"
    ), venue_topic or FolderTopic(f"{output_path}/venues")
    messages.publish_events(
        tables.read("ride_events"), tables.read("venue_events"), *topics
    )
    return _read_topic_summaries(spark, *topics, "json").withColumn(
        "value", col("value").cast("string")
    )


def avro_topic_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ride_topic: Topic | None = None,
    venue_topic: Topic | None = None,
) -> DataFrame:
    """Publish ride and venue events as headerless Avro, then read them back and return one row per message.

    Rows that violate the schema cannot be serialized to Avro, so they are written to the ``quarantine`` dataset
    instead. Requires Spark's ``spark-avro`` package.
    """
    tables = Tables(spark, data_dir, spread=True)
    output_path = resolve_output_dir(spark, output_dir, "avro-topics")
    topics = ride_topic or FolderTopic(
        f"{output_path}/rides"
    ), venue_topic or FolderTopic(f"{output_path}/venues")
    rides = tables.read("ride_events")
    venues = tables.read("venue_events")
    quarantine = Tables(spark, f"{output_path}/quarantine")
    is_valid_ride = avro.conforms_to_schema(schemas.RIDE_EVENT)
    is_valid_venue = avro.conforms_to_schema(schemas.VENUE_EVENT)
    run_concurrently(
        spark,
        lambda: messages.publish_events(
            rides.filter(is_valid_ride), venues.filter(is_valid_venue), *topics, "avro"
        ),
        lambda: snapshot_parquet(
            rides.filter(~is_valid_ride), quarantine.path("ride_events")
        ),
        lambda: snapshot_parquet(
            venues.filter(~is_valid_venue), quarantine.path("venue_events")
        ),
    )
    return (
        _read_topic_summaries(spark, *topics, "avro")
        .withColumn("value_bytes", octet_length("value"))
        .drop("value")
    )


def _unpivot_fields(df: DataFrame, entity: str) -> DataFrame:
    key_field, *value_fields = df.schema

    def build_field_struct(field: StructField) -> Column:
        value = (
            unix_millis(field.name)
            if field.dataType == TimestampType()
            else col(field.name)
        )
        text, number = (
            (lit(None), value)
            if isinstance(field.dataType, NumericType)
            else (value, lit(None))
        )
        value_cols = named(
            text_value=text.cast("string"), number_value=number.cast("double")
        )
        return struct(lit(field.name).alias("field_name"), *value_cols)

    id_cols = named(entity=lit(entity), record_id=col(key_field.name))
    return df.select(*id_cols, inline(array(*map(build_field_struct, value_fields))))


def export_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the user and driver tables as JSON and Avro, plus a Parquet snapshot of drivers.

    Rows with a null in a non-nullable Avro field are quarantined. Returns one row per field of each Avro record.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "dimensions")

    def export_avro_table(name: str) -> DataFrame:
        schema = get_required_schema(schemas.TABLES[name])
        exported = export_avro(
            tables.read(name),
            schema,
            name,
            f"{output_path}/avro/{name}",
            f"{output_path}/quarantine/{name}",
        )
        return _unpivot_fields(exported, name)

    results = run_concurrently(
        spark,
        *[partial(export_avro_table, name) for name in DIMENSION_TABLES],
        *[
            partial(export_json, tables.read(name), f"{output_path}/json/{name}")
            for name in DIMENSION_TABLES
        ],
        partial(
            snapshot_parquet,
            tables.read("drivers_static"),
            f"{output_path}/parquet/drivers_static",
        ),
    )
    return union_batches(*results[: len(DIMENSION_TABLES)])


def export_rides_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Export flattened ride and venue events as CSV, overwriting previous exports, and return the rides."""
    tables = Tables(spark, data_dir, period, spread=True)
    output_path = resolve_output_dir(spark, output_dir, "csv-export")
    rides, _ = run_concurrently(
        spark,
        lambda: export_csv(tables.events(), f"{output_path}/rides"),
        lambda: export_csv(tables.venues(), f"{output_path}/venues"),
    )
    return rides

"""Encode and decode ride and venue events as topic messages, in JSON or headerless Avro."""

import logging
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from kerbside import schemas, steps
from kerbside.functions.rides import is_event_type
from kerbside.operators.prepare import flatten_rides
from kerbside.session import run_concurrently
from kerbside.sources.avro import decode_avro, encode_avro, conforms_to_schema
from kerbside.sources.json_records import OK, decode_json, encode_json
from kerbside.sources.topics import Topic

log = logging.getLogger(__name__)

Encoding = Literal["json", "avro"]

UNKNOWN_EVENT_TYPE = "unknown_event_type"
# Venue event types that are published to the venue topic.
PUBLISHED_VENUE_TYPES = ("concert", "sports")

# A quarantined message and its rejection reason.
QUARANTINE_SCHEMA = StructType([*schemas.MESSAGE, StructField("verdict", StringType())])

_DECODERS = {"json": decode_json, "avro": decode_avro}


def encode_messages(
    df: DataFrame, schema: StructType, key_column: str, encoding: Encoding = "json"
) -> DataFrame:
    """Serialize nested rows to ``key`` and ``value``. With Avro, a row that does not match the schema fails the job."""
    if encoding == "json":
        return df.select(
            col(key_column).alias("key"), encode_json(schema).alias("value")
        )
    schema_error = raise_error(
        format_string(
            f"A record with {key_column} %s does not fit the Avro schema", key_column
        )
    )
    checked_key = when(conforms_to_schema(schema), col(key_column)).otherwise(
        schema_error
    )
    return df.select(
        checked_key.alias("key"), encode_avro(df.sparkSession, schema).alias("value")
    )


def decode_messages(
    messages_df: DataFrame, schema: StructType, encoding: Encoding = "json"
) -> DataFrame:
    """Add the nested fields of each message and a ``verdict``, which is ``ok`` if the message is well-formed."""
    return _DECODERS[encoding](messages_df, schema)


def decode_messages_compact(
    messages_df: DataFrame, schema: StructType, encoding: Encoding = "json"
) -> DataFrame:
    """Like :func:`decode_messages`, but keep the raw ``value`` only for malformed messages, halving the cached size."""
    decoded_df = decode_messages(messages_df, schema, encoding)
    return decoded_df.withColumn("value", when(col("verdict") != OK, col("value")))


def accepted(
    decoded_df: DataFrame, schema: StructType, *passthrough_columns: str
) -> DataFrame:
    """Return the ``passthrough_columns`` followed by the nested fields of each well-formed message."""
    return decoded_df.filter(col("verdict") == OK).select(
        *passthrough_columns, *schema.names
    )


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the malformed messages unchanged, with their ``verdict``."""
    return decoded_df.filter(col("verdict") != OK).select(
        *schemas.MESSAGE.names, "verdict"
    )


def ride_events(
    messages_df: DataFrame, *passthrough_columns: str, encoding: Encoding = "json"
) -> DataFrame:
    """Return the ``passthrough_columns`` followed by the flattened ride event of each well-formed message."""
    decoded_df = decode_messages(messages_df, schemas.RIDE_EVENT, encoding)
    return flatten_rides(accepted(decoded_df, schemas.RIDE_EVENT, *passthrough_columns))


def validate_ride_messages(messages_df: DataFrame) -> DataFrame:
    """Return each JSON message's ``verdict`` and ``first_missing`` field, also treating unknown event types as invalid."""
    is_unknown_type = (col("verdict") == OK) & ~is_event_type(*steps.SCHEMA_EVENT_TYPES)
    verdict = when(is_unknown_type, UNKNOWN_EVENT_TYPE).otherwise(col("verdict"))
    return decode_json(messages_df, schemas.RIDE_EVENT).select(
        "message_id", verdict.alias("verdict"), "first_missing"
    )


def publish_events(
    rides_df: DataFrame,
    venues_df: DataFrame,
    ride_topic: Topic,
    venue_topic: Topic,
    encoding: Encoding = "json",
) -> tuple[int, int]:
    """Publish nested ride events, keyed by ride, and concert and sports events; return the count sent to each topic."""
    ride_messages_df = encode_messages(
        rides_df, schemas.RIDE_EVENT, "ride_id", encoding
    )
    publishable_df = venues_df.filter(col("type").isin(*PUBLISHED_VENUE_TYPES))
    venue_messages_df = encode_messages(
        publishable_df, schemas.VENUE_EVENT, "name", encoding
    )
    ride_count, venue_count = run_concurrently(
        rides_df.sparkSession,
        lambda: ride_topic.send(ride_messages_df),
        lambda: venue_topic.send(venue_messages_df),
    )
    log.info("Sent %d ride messages and %d venue messages", ride_count, venue_count)
    return ride_count, venue_count

"""Tests for Avro schemas, headerless messages and bulk JSON-to-Avro conversion."""

import json

import pytest
from pyspark.errors import PySparkException

from kerbside import schemas, steps
from kerbside.operators.prepare import flatten_rides
from kerbside.sources import avro, messages
from kerbside.sources.conversion import convert_json_to_avro
from kerbside.sources.tables import Tables
from tests.support.compare import as_values, assert_same_rows
from tests.support.rows import (
    columns,
    make_event,
    make_flat_events_df,
    frame,
    json_record,
    place,
)

RIDE_SCHEMA = avro.to_avro_schema(schemas.RIDE_EVENT, "ride_event")


def read_avro_compatible_rows(spark, data_dir, table):
    return (
        Tables(spark, data_dir)
        .read(table)
        .filter(avro.conforms_to_schema(schemas.TABLES[table]))
    )


def encode_as_avro(df, schema=schemas.RIDE_EVENT):
    return messages.encode_messages(df, schema, schema.names[1], "avro")


def test_schema_round_trips_through_avro():
    assert (
        avro.from_avro_schema(json.loads(json.dumps(RIDE_SCHEMA))) == schemas.RIDE_EVENT
    )


def test_schema_resolves_named_records_and_rejects_mixed_type_unions():
    point_schema = {
        "type": "record",
        "name": "Point",
        "fields": [{"name": "x", "type": "double"}],
    }
    fields = [
        {"name": "origin", "type": point_schema},
        {"name": "target", "type": ["null", "some.space.Point"]},
    ]
    origin, target = avro.from_avro_schema(
        {"type": "record", "name": "Trip", "fields": fields}
    )
    assert (origin.dataType, origin.nullable, target.nullable) == (
        target.dataType,
        False,
        True,
    )
    with pytest.raises(ValueError, match="either"):
        avro.from_avro_schema(
            point_schema | {"fields": [{"name": "either", "type": ["int", "string"]}]}
        )


def test_message_bytes_match_container_file_records(
    spark, avro_package, odd_dir, tmp_path
):
    extreme_event = make_event(
        "r",
        steps.PAID,
        -(10**10),
        estimated_delay_minutes=-(2**31),
        user_comment="long" * 5000,
    )
    df = (
        read_avro_compatible_rows(spark, odd_dir, "ride_events")
        .limit(100)
        .unionByName(frame(spark, "ride_events", extreme_event))
    )
    df = spark.createDataFrame(df.toArrow()).coalesce(1)
    writer = df.write.format(avro.FILE_FORMAT).options(
        avroSchema=json.dumps(RIDE_SCHEMA), compression="uncompressed"
    )
    writer.save(str(tmp_path / "container"))
    (container_file,) = (tmp_path / "container").glob("*.avro")
    sync_marker_bytes = 16
    assert container_file.read_bytes()[:-sync_marker_bytes].endswith(
        b"".join(encode_as_avro(df).toArrow()["value"].to_pylist())
    )


@pytest.mark.parametrize("table", ["ride_events", "venue_events"])
def test_messages_decode_to_source_rows(spark, avro_package, odd_dir, configure, table):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    source_df = read_avro_compatible_rows(spark, odd_dir, table)
    schema = schemas.TABLES[table]
    assert_same_rows(
        messages.accepted(
            messages.decode_messages(encode_as_avro(source_df, schema), schema, "avro"),
            schema,
        ),
        source_df,
    )


def test_corrupt_messages_are_rejected_without_affecting_valid_messages(
    spark, avro_package
):
    event = make_event(
        "r", steps.COMPLETED, distance_km=2.5, **place("pickup", (1.0, 2.0))
    )
    (valid_payload,) = as_values(
        encode_as_avro(frame(spark, "ride_events", event)), "value"
    )
    # Deliberately corrupted copies of the message.
    corrupt_payloads = [
        valid_payload[:length] for length in range(len(valid_payload))
    ] + [None, b"\xff" * 99, b"\x01" + valid_payload]
    decoded_df = messages.decode_messages(
        columns(spark, value=[valid_payload, *corrupt_payloads, valid_payload]),
        schemas.RIDE_EVENT,
        "avro",
    )
    assert (
        as_values(decoded_df, "verdict")
        == ["not_avro"] * len(corrupt_payloads) + ["ok"] * 2
    )
    assert_same_rows(
        messages.accepted(decoded_df, schemas.RIDE_EVENT),
        frame(spark, "ride_events", event, event),
    )


def test_encoding_raises_on_schema_violation(spark, avro_package):
    with pytest.raises(PySparkException, match="r7 does not fit"):
        encode_as_avro(
            frame(spark, "ride_events", make_event("r7", steps.SYSTEM_CANCELED))
        ).collect()


def test_error_names_missing_spark_avro_package(spark, monkeypatch):
    monkeypatch.setattr(avro, "has_avro_functions", lambda _: False)
    with pytest.raises(RuntimeError, match="spark-avro"):
        encode_as_avro(frame(spark, "ride_events"))
    with pytest.raises(RuntimeError, match="spark-avro"):
        messages.decode_messages(
            frame(spark, "ride_messages"), schemas.RIDE_EVENT, "avro"
        )


@pytest.fixture
def convert(spark, tmp_path):
    (tmp_path / "input").mkdir()
    (tmp_path / "ride.avsc").write_text(json.dumps(RIDE_SCHEMA))

    def run_conversion(*file_contents):
        for index, content in enumerate(file_contents):
            (tmp_path / "input" / f"{index}.json").write_text(content)
        return convert_json_to_avro(
            spark, *[str(tmp_path / name) for name in ("input", "ride.avsc", "output")]
        )

    return run_conversion


def test_conversion_quarantines_invalid_records(spark, tmp_path, convert):
    valid_events = [
        make_event(
            "r",
            steps.REQUESTED,
            0.001,
            user_comment="é\n",
            **place("pickup", (40.123456789012345, 1e-7)),
        )
    ] * 2
    invalid_events = [
        make_event("r", steps.SYSTEM_CANCELED),
        make_event("r", steps.STARTED, **place("dropoff", (1.0, None))),
    ]
    items = [
        *map(json_record, valid_events + invalid_events),
        json_record(valid_events[0]) | {"timestamp": "noon"},
        {},
        None,
        7,
    ]
    converted_df = convert(json.dumps(items, indent=2), " []")
    assert_same_rows(
        flatten_rides(converted_df), make_flat_events_df(spark, *valid_events)
    )
    rejection_reasons = as_values(
        spark.read.parquet(str(tmp_path / "output" / "quarantine")), "verdict"
    )
    assert rejection_reasons == [
        "missing_field",
        "not_json",
        "not_json",
        "off_schema",
        "off_schema",
        "wrong_type",
    ]


@pytest.mark.parametrize(
    "content", ['{"event_id": "e"}', '[{"event_id": "e"}', "[]\n[{}]"]
)
def test_conversion_rejects_file_that_is_not_a_single_array(convert, content):
    with pytest.raises(PySparkException, match=r"0\.json does not hold"):
        convert(content)


def test_conversion_of_unsplit_files_checkpoints_once_without_shuffling(
    convert, recorder
):
    converted_df = convert(
        *[json.dumps([json_record(make_event("r", steps.REQUESTED))] * 3)] * 2
    )
    assert (recorder.checkpoints(), recorder.shuffled_rows()) == (1, 0)
    assert converted_df.count() == 6


def test_failed_conversion_preserves_previous_output(convert):
    previous_df = convert(json.dumps([json_record(make_event("r", steps.REQUESTED))]))
    with pytest.raises(PySparkException, match=r"0\.json does not hold"):
        convert("words")
    assert as_values(previous_df, "ride_id") == ["r"]

"""Tests for JSON message validation and decoding, and for topic sources."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from kerbside import schemas, steps
from kerbside.sources import messages
from kerbside.sources.tables import Tables
from kerbside.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support.compare import as_tuples, as_values, assert_same_rows
from tests.support.rows import (
    at,
    columns,
    make_event,
    make_flat_events_df,
    frame,
    json_record,
    message,
)

VALID_RECORD = json_record(make_event("r", steps.STARTED, distance_km=2.5))
VALID_JSON = json.dumps(VALID_RECORD)


def make_json_with_overrides(**fields):
    return json.dumps(VALID_RECORD | fields)


# Synthetic payloads, most of them deliberately malformed, grouped by expected validation verdict.
VALUES_BY_VERDICT = {
    "ok": [
        VALID_JSON,
        f"\n {json.dumps(VALID_RECORD, indent=2)}\r\n",
        make_json_with_overrides(ride_details={"distance_km": 3, "unknown": "x"}),
        make_json_with_overrides(
            ratings={}, TIMESTAMP="text", _seal=[1], _error="x", items=7
        ),
        make_json_with_overrides(timestamp=-1),
    ],
    "not_json": [
        None,
        "",
        "  ",
        "null",
        '"text"',
        f"[{VALID_JSON}]",
        VALID_JSON[:-1],
        VALID_JSON + "}",
        VALID_JSON + " trailing",
        VALID_JSON + VALID_JSON,
        f"{VALID_JSON},{VALID_JSON}",
        VALID_JSON + ',{"_seal":"0"}]}',
        VALID_JSON.replace('"', "'"),
        VALID_JSON.replace("2.5", "NaN"),
        VALID_JSON.replace("2.5", "02.5"),
        VALID_JSON.replace("Web", "line\nbreak"),
        VALID_JSON.encode().replace(b"Web", b"\xff"),
        make_json_with_overrides(timestamp="text")[:-1],
    ],
    "wrong_type": [
        make_json_with_overrides(timestamp="1742169600000"),
        make_json_with_overrides(timestamp=1742169600000.5),
        make_json_with_overrides(timestamp=True),
        make_json_with_overrides(timestamp=10**18),
        make_json_with_overrides(ride_details={"distance_km": "2.5"}),
        make_json_with_overrides(ride_details={"distance_km": "NaN"}),
        make_json_with_overrides(ride_details={"distance_km": ""}),
        make_json_with_overrides(ride_details={"distance_km": [2.5]}),
        make_json_with_overrides(ride_details={"actual_duration_minutes": 1.5}),
        make_json_with_overrides(pickup_location={"latitude": {"degrees": 40}}),
        make_json_with_overrides(ratings=[]),
        make_json_with_overrides(ratings=[{}]),
        make_json_with_overrides(ratings=""),
        make_json_with_overrides(ratings=5, event_type="TIP_ADDED"),
    ],
    "unknown_event_type": [
        make_json_with_overrides(event_type=steps.SYSTEM_CANCELED),
        make_json_with_overrides(event_type="ride_started"),
    ],
}


def get_verdicts(spark, payloads):
    validated_df = messages.validate_ride_messages(
        frame(spark, "ride_messages", *map(message, payloads))
    )
    return [
        (verdict, first_missing)
        for _, verdict, first_missing in as_tuples(validated_df)
    ]


@pytest.mark.parametrize("verdict", VALUES_BY_VERDICT)
def test_validation_assigns_expected_verdict(spark, verdict):
    payloads = VALUES_BY_VERDICT[verdict]
    assert dict(zip(payloads, get_verdicts(spark, payloads))) == dict.fromkeys(
        payloads, (verdict, None)
    )


def test_first_missing_field_takes_precedence_over_wrong_type(spark):
    payloads = [
        "{}",
        VALID_JSON.replace("ride_id", "Ride_ID"),
        make_json_with_overrides(timestamp="x", user_id=None, session_id=None),
    ]
    assert get_verdicts(spark, payloads) == [
        ("missing_field", name) for name in ("event_id", "ride_id", "user_id")
    ]


def test_decodes_well_formed_messages_of_any_event_type(spark):
    events = [
        make_event("r", "TIP_ADDED", 0.001, user_comment='"é"\n\\', total_fare=0.1)
    ] * 2
    messages_df = frame(spark, "ride_messages", *map(message, events), message("{"))
    assert_same_rows(
        messages.ride_events(messages_df), make_flat_events_df(spark, *events)
    )


def test_publish_and_decode_round_trip(spark, odd_dir, tmp_path):
    rides_df, venues_df = map(
        Tables(spark, odd_dir).read, ("ride_events", "venue_events")
    )
    topics = FolderTopic(str(tmp_path / "rides")), FolderTopic(str(tmp_path / "venues"))
    public_venues_df = venues_df.filter("type IN ('concert', 'sports')")
    assert messages.publish_events(rides_df, venues_df, *topics) == (
        rides_df.count(),
        public_venues_df.count(),
    )
    for topic, schema, source_df in zip(
        topics, (schemas.RIDE_EVENT, schemas.VENUE_EVENT), (rides_df, public_venues_df)
    ):
        assert_same_rows(
            messages.accepted(
                messages.decode_messages(topic.read(spark), schema), schema
            ),
            source_df,
        )


def test_folder_topic_assigns_unique_ids_and_partitions_by_key(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    records_df = columns(spark, key=["k"] * 3, value=["a", "b", "c"])
    assert [
        topic.send(records_df),
        topic.send(records_df.limit(0)),
        topic.send(records_df),
    ] == [3, 0, 3]
    assert len(set(as_values(topic.read(spark), "message_id"))) == 6
    assert len(set(as_values(topic.read(spark), "topic_partition"))) == 1


def test_send_raises_on_delivery_failure(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        FolderTopic(str(tmp_path / "file" / "topic")).send(
            columns(spark, key=["k"], value=["v"])
        )


def test_kafka_config_loads_from_file_and_repr_hides_credentials(spark, tmp_path):
    # The broker address and credential are dummy values.
    config_toml = 'servers = "broker.example:9093"\nname = "rides"\n[options]\n"kafka.sasl.jaas.config" = "not-a-secret"\n'
    (tmp_path / "rides.toml").write_text(config_toml)
    topic = open_topic(str(tmp_path / "rides.toml"))
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.sasl.jaas.config": "not-a-secret",
    }
    assert (
        topic.read_options(spark).items()
        >= (
            common_options | {"subscribe": "rides", "startingOffsets": "earliest"}
        ).items()
    )
    assert (
        topic.write_options().items()
        >= (common_options | {"topic": "rides", "kafka.acks": "all"}).items()
    )
    assert "not-a-secret" not in repr(topic)


def test_kafka_message_id_is_unique_per_partition_and_offset(spark):
    records_df = columns(
        spark,
        partition=[0, 0, 1],
        offset=[0, 1, 0],
        timestamp=[at(0)] * 3,
        value=[b"v"] * 3,
    )
    messages_df = KafkaTopic.as_messages(records_df)
    assert messages_df.columns == schemas.MESSAGE.names
    assert len(set(as_values(messages_df, "message_id"))) == 3

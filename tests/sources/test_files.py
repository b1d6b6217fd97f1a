"""Tests for export round trips and for loading mixed-format directories as one table."""

import gzip
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside import steps
from kerbside.sources import avro, files
from kerbside.sources.tables import Tables
from tests.support.compare import as_tuples, as_values, assert_same_rows
from tests.support.rows import (
    at,
    columns,
    make_event,
    make_flat_events_df,
    frame,
    json_record,
    place,
)

SPECIAL_CHARACTERS = ["#", '"', '""', '\\"', "\\", ",", "\n", "\r", "\t", "\0"]
EDGE_CASE_STRINGS = [
    *SPECIAL_CHARACTERS,
    " a ",
    "a\r\nb",
    "null",
    "\\N",
    "\ufeffé",
    "x" * 99_999,
]


@pytest.fixture
def awkward(spark):
    timestamps = [at(0.001), at(-(10**10)), None, at(86_399.999)] * 4
    return columns(
        spark,
        text=EDGE_CASE_STRINGS,
        time=timestamps,
        number=[0.1, -1e-300, None, 2.0**70] * 4,
        last=EDGE_CASE_STRINGS[::-1],
    )


@pytest.mark.parametrize(
    "export", [files.export_csv, files.export_json, files.snapshot_parquet]
)
def test_export_overwrites_previous_output_and_preserves_values(
    awkward, tmp_path, export
):
    export(awkward.limit(3), str(tmp_path / "export"))
    assert_same_rows(export(awkward, str(tmp_path / "export")), awkward)


def test_csv_header_lists_only_requested_columns_that_exist(spark, tmp_path):
    df = columns(spark, a=[1, None], b=["", None], c=[3, 4]).coalesce(1)
    exported_df = files.export_csv(df, str(tmp_path / "csv"), ["b", "absent", "a"])
    (part_file,) = (tmp_path / "csv").glob("*.csv")
    assert part_file.read_text().splitlines()[0] == "b,a"
    assert as_tuples(exported_df) == [(None, 1), (None, None)]


@pytest.fixture
def mixed(spark, tmp_path):
    input_dir = tmp_path / "mixed"
    for df in (
        columns(spark, event_id=["a1"]),
        columns(spark, total_fare=[9.0], event_id=["a2"]),
    ):
        df.write.format(avro.FILE_FORMAT).mode("append").save(str(input_dir))
    pq.write_table(
        pa.table({"event_id": ["p1"], "timestamp": [at(1)]}),
        input_dir / "first.parquet",
    )
    pq.write_table(
        pa.table({"distance_km": [2.5], "event_id": ["p2"]}),
        input_dir / "second.parquet",
    )
    record = {"event_id": "j", "timestamp": 1742169600001, "traffic_level": None}
    (input_dir / "rides.json").write_text(json.dumps([record]))
    (input_dir / "notes.txt").write_text("Not ride data.")
    return input_dir


def test_default_applies_only_when_column_is_missing_from_all_files(spark, mixed):
    requested_cols = [
        "event_id",
        "timestamp",
        "distance_km",
        "total_fare",
        "traffic_level",
        "pickup_latitude",
    ]
    assert as_tuples(files.load_ride_files(spark, [str(mixed)], requested_cols)) == [
        ("a1", None, None, None, None, 40, "avro"),
        ("a2", None, None, 9, None, 40, "avro"),
        ("j", at(0.001), None, None, None, 40, "json"),
        ("p1", at(1), None, None, None, 40, "parquet"),
        ("p2", None, 2.5, None, None, 40, "parquet"),
    ]


def test_all_null_column_in_one_avro_file_stays_null(spark, tmp_path):
    id_only_df = columns(spark, event_id=["a"])
    for df in (
        id_only_df,
        id_only_df.selectExpr("event_id", "CAST(NULL AS STRING) AS traffic_level"),
        id_only_df,
    ):
        df.write.format(avro.FILE_FORMAT).mode("append").save(str(tmp_path))
    loaded_df = files.load_ride_files(
        spark, [str(tmp_path)], ["traffic_level", "dropoff_latitude"]
    )
    assert as_tuples(loaded_df) == [(None, 40, "avro")] * 3


@pytest.mark.parametrize("extension", files.FORMATS)
def test_nested_values_are_preserved_when_loaded_as_files_or_table(
    spark, tmp_path, extension
):
    events = [
        make_event(
            "r", steps.COMPLETED, distance_km=2.3, **place("pickup", (1.5, None))
        ),
        make_event("bare", "TIP_ADDED"),
    ]
    nested_df = frame(spark, "ride_events", *events)
    path = tmp_path / f"ride_events.{extension}"
    if extension == "json":
        path.write_text(
            json.dumps(
                [
                    {key: value for key, value in json_record(e).items() if value}
                    for e in events
                ]
            )
        )
    else:
        nested_df.write.format(
            avro.FILE_FORMAT if extension == "avro" else extension
        ).save(str(path))
    assert_same_rows(
        files.load_ride_files(spark, [str(path)]).drop("source_format"),
        make_flat_events_df(spark, *events),
    )
    assert_same_rows(
        Tables(spark, str(tmp_path)).events(), make_flat_events_df(spark, *events)
    )


def test_unknown_extensions_are_skipped_and_logged(spark, mixed, caplog):
    scan = files.scan_files(spark, [str(mixed)], columns(spark, event_id=["e"]).schema)
    assert [
        path.rpartition("/")[2] for path in as_values(scan.skipped_files, "path")
    ] == ["notes.txt"]
    assert "Skipped 1 " in caplog.text


def test_gzipped_json_is_loaded_but_other_gzipped_files_are_skipped(spark, tmp_path):
    (tmp_path / "plain.json").write_text('[{"event_id": "plain"}]')
    for name in ("packed.json.gz", "notes.txt.gz"):
        (tmp_path / name).write_bytes(gzip.compress(b'[{"event_id": "packed"}]'))
    scan = files.scan_files(
        spark, [str(tmp_path)], columns(spark, event_id=["e"]).schema
    )
    assert as_tuples(scan.rows) == [("packed", "json"), ("plain", "json")]
    assert [
        path.rpartition("/")[2] for path in as_values(scan.skipped_files, "path")
    ] == ["notes.txt.gz"]


def test_loads_first_existing_source(spark, mixed):
    sources = [f"{mixed}/absent/*", f"{mixed}/f*.parquet", str(mixed)]
    assert as_values(files.load_ride_files(spark, sources), "event_id") == ["p1"]


def test_returns_empty_dataframe_with_schema_when_no_source_exists(spark, mixed):
    empty_df = files.load_ride_files(spark, [f"{mixed}/absent"])
    assert empty_df.isEmpty()
    assert empty_df.dtypes == files.load_ride_files(spark, [str(mixed)]).dtypes


def test_event_stream_raises_when_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ride_events"):
        Tables(spark, str(tmp_path)).event_stream()

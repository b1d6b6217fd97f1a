"""Tests for importing a directory of exports. All personal data is synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col

from kerbside import schemas, steps
from kerbside.plans.places.jobs import zone_flows
from kerbside.sources import avro
from kerbside.sources.conversion import convert_json_to_avro
from kerbside.sources.importing import import_data_set
from kerbside.sources.tables import Tables
from tests.support.compare import as_tuples, as_values, assert_same_rows
from tests.support.odd_data import ARENA, make_edge_case_tables
from tests.support.rows import at, make_event, frame, json_record, nest_record, place


def export(export_dir, **files):
    export_dir.mkdir()
    for name, content in files.items():
        (export_dir / f"{name}.json").write_text(json.dumps(content, indent=2))
    return str(export_dir)


def test_json_exports_round_trip_to_source_tables(spark, tmp_path):
    source_tables = make_edge_case_tables()
    users, venues, disruptions = (
        [nest_record(row, schemas.TABLES[table]) for row in source_tables[table]]
        for table in ("users_static", "venue_events", "disruptions")
    )
    # Deliberately invalid records: a user without an ID, and a special event that is neither a venue event nor a disruption.
    export_dir = export(
        tmp_path / "export",
        ride_events=list(map(json_record, source_tables["ride_events"])),
        users_static=[*users, {"age": 30}],
        special_events=[
            *venues,
            {"type": "watch_list", "name": "Suspects"},
            *disruptions,
        ],
    )
    summary_df = import_data_set(spark, export_dir, str(tmp_path / "data"))

    quarantined_counts = {
        "disruptions": 0,
        "ride_events": 0,
        "users_static": 1,
        "venue_events": 1,
    }
    assert as_tuples(summary_df) == [
        (table, len(source_tables[table]), count)
        for table, count in quarantined_counts.items()
    ]
    for table in quarantined_counts:
        assert_same_rows(
            Tables(spark, str(tmp_path / "data")).read(table),
            frame(spark, table, *source_tables[table]),
        )
    assert as_values(
        spark.read.parquet(f"{tmp_path}/data/quarantine/users_static"), "first_missing"
    ) == ["user_id"]


def test_import_checkpoints_json_table_once(spark, tmp_path, recorder):
    export_dir = export(
        tmp_path / "export", ride_events=[json_record(make_event("r", steps.REQUESTED))]
    )
    assert as_tuples(import_data_set(spark, export_dir, str(tmp_path / "data"))) == [
        ("ride_events", 1, 0)
    ]
    assert recorder.checkpoints() == 1


def test_non_array_file_is_rejected_without_creating_table(spark, tmp_path):
    # Deliberately invalid: the users file contains an object instead of an array.
    rides = [json_record(make_event("r", steps.REQUESTED))]
    users = {"user_id": "u"}
    export_dir = export(tmp_path / "export", ride_events=rides, users_static=users)
    with pytest.raises(PySparkException, match=r"users_static\.json does not hold"):
        import_data_set(spark, export_dir, str(tmp_path / "data"))
    assert not Tables(spark, str(tmp_path / "data")).has("users_static")


def test_first_listed_zone_takes_precedence(spark, tmp_path):
    zone = {
        "name": "Around the arena",
        "center": ARENA,
        "radius": 2,
        "streets": ["Main Street"],
    }
    ride = make_event("r", steps.REQUESTED, **place("pickup", ARENA))
    city_map = {"zones": {"listed first": zone, "alphabetically first": zone}}
    export_dir = export(
        tmp_path / "export", testville_map=city_map, ride_events=[json_record(ride)]
    )
    import_data_set(spark, export_dir, str(tmp_path))
    assert as_tuples(zone_flows(spark, str(tmp_path))) == [
        ("listed first", "none", 1, 100)
    ]


def test_avro_import_accepts_narrower_numeric_types_and_missing_columns(
    spark, tmp_path
):
    users_df = frame(
        spark,
        "users_dynamic",
        {"user_id": "u", "money_spent": 12.5, "last_updated": at(0.125)},
    )
    narrowed_df = users_df.drop("platform").withColumn(
        "money_spent", col("money_spent").cast("float")
    )
    narrowed_df.write.format(avro.FILE_FORMAT).save(
        f"{tmp_path}/export/users_dynamic.avro"
    )
    assert as_tuples(import_data_set(spark, f"{tmp_path}/export", str(tmp_path))) == [
        ("users_dynamic", 1, 0)
    ]
    assert_same_rows(Tables(spark, str(tmp_path)).read("users_dynamic"), users_df)
    with pytest.raises(AnalysisException, match="already exists"):
        import_data_set(spark, f"{tmp_path}/export", str(tmp_path))


def test_import_raises_when_directory_has_no_exports(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        import_data_set(spark, str(tmp_path), str(tmp_path / "data"))


def test_conversion_selects_named_record_from_multi_schema_file(spark, tmp_path):
    record_schemas = [
        {"type": "record", "name": name, "fields": [{"name": name, "type": "int"}]}
        for name in ("age", "seats")
    ]
    (tmp_path / "schemas.json").write_text("\n".join(map(json.dumps, record_schemas)))
    paths = (
        export(tmp_path / "export", cars=[{"seats": 4}]),
        f"{tmp_path}/schemas.json",
        f"{tmp_path}/output",
    )
    assert as_tuples(convert_json_to_avro(spark, *paths, record="seats")) == [(4,)]
    with pytest.raises(ValueError, match="age, seats"):
        convert_json_to_avro(spark, *paths)

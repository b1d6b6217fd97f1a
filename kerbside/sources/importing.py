"""Import a directory of JSON or Avro exports as a dataset that every job can read. No data is dropped or overwritten."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, get_json_object, lit, posexplode
from pyspark.sql.types import MapType, StringType, StructField, StructType

from kerbside import schemas
from kerbside.functions import clock
from kerbside.functions.numeric import fill_null
from kerbside.operators.frames import named, cross_join_summaries, union_batches
from kerbside.operators.prepare import add_missing_columns
from kerbside.session import run_concurrently
from kerbside.sources import avro, paths
from kerbside.sources.json_arrays import read_json_array_items
from kerbside.sources.json_records import OK
from kerbside.sources.messages import accepted, decode_messages_compact
from kerbside.sources.tables import Tables

# Special event types that are imported as disruptions. All other types are treated as venue events.
DISRUPTION_TYPES = ("weather", "system_outage")

_SUMMARY_SCHEMA = (
    StructType()
    .add("table_name", "string")
    .add("imported", "long")
    .add("quarantined", "long")
)


def _get_import_schema(table: str) -> StructType:
    """Return the schema used to import ``table``. Dimension tables require only their primary key."""
    key_field, *other_fields = schema = schemas.TABLES[table]
    return (
        StructType([key_field, *StructType(other_fields).toNullable()])
        if table in schemas.DIMENSION_TABLES
        else schema
    )


def _store(rows: DataFrame, tables: Tables, table: str) -> DataFrame:
    """Write a new table and return its summary row. The ride log is partitioned by date."""
    partition_columns = (
        {"event_date": clock.utc_date("timestamp")} if table == "ride_events" else {}
    )
    rows.withColumns(partition_columns).write.partitionBy(*partition_columns).parquet(
        tables.path(table)
    )
    return tables.read(table).agg(*named(table_name=lit(table), imported=count("*")))


def _import_json_table(
    path: str, belongs: Column, tables: Tables, table: str
) -> DataFrame:
    schema = _get_import_schema(table)
    quarantine_path = f"{tables.folder}/quarantine/{table}"
    decoded_df = read_json_array_items(
        tables.spark,
        path,
        lambda items_df: decode_messages_compact(items_df.filter(belongs), schema),
    )
    rejected_df = decoded_df.filter(col("verdict") != OK).select(
        "value", "verdict", "first_missing"
    )
    rejected_df.write.parquet(quarantine_path)
    quarantine_count_df = (
        tables.spark.read.schema(rejected_df.schema)
        .parquet(quarantine_path)
        .agg(count("*").alias("quarantined"))
    )
    return cross_join_summaries(
        _store(accepted(decoded_df, schema), tables, table), quarantine_count_df
    )


def read_city_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read zones from a JSON object whose ``zones`` maps keys to circles. A zone's position sets its ``priority``."""
    circle_schema = StructType(
        [
            field
            for field in schemas.CITY_ZONE
            if field.name not in ("zone_key", "priority")
        ]
    )
    schema = StructType([StructField("zones", MapType(StringType(), circle_schema))])
    city_df = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
    zones_df = city_df.select(
        posexplode("zones").alias("priority", "zone_key", "circle")
    )
    return zones_df.select("zone_key", "priority", "circle.*")


def import_data_set(spark: SparkSession, export_dir: str, data_dir: str) -> DataFrame:
    """Import a directory of JSON or Avro exports into a new dataset and return the record counts per table.

    The ride log and the four dimension tables are read from ``<table>.avro`` or ``<table>.json``, venue events and
    disruptions from ``special_events.json``, and the zones from ``<city>_map.json``. Each input is optional and may
    be a directory of such files. JSON record files hold arrays; invalid items are written to ``quarantine/<table>``.
    """
    tables, importers = Tables(spark, data_dir), {}
    for table in ("ride_events", *schemas.DIMENSION_TABLES):
        if paths.exists(spark, path := f"{export_dir}/{table}.avro"):
            importers[table] = partial(
                _store, avro.read_avro(spark, path, schemas.TABLES[table])
            )
        elif paths.exists(spark, path := f"{export_dir}/{table}.json"):
            importers[table] = partial(_import_json_table, path, lit(True))
    if paths.exists(spark, path := f"{export_dir}/special_events.json"):
        is_disruption = fill_null(
            get_json_object("value", "$.type").isin(*DISRUPTION_TYPES), False
        )
        importers["disruptions"] = partial(_import_json_table, path, is_disruption)
        importers["venue_events"] = partial(_import_json_table, path, ~is_disruption)
    if paths.has_glob_match(spark, path := f"{paths.escape(export_dir)}/*_map.json"):
        importers["city_zones"] = partial(_store, read_city_zones(spark, path))
    if not importers:
        raise FileNotFoundError(f"There is nothing to import in {export_dir}.")

    summary_dfs = run_concurrently(
        spark,
        *[partial(importer, tables, table) for table, importer in importers.items()],
    )
    return add_missing_columns(union_batches(*summary_dfs), _SUMMARY_SCHEMA).fillna(
        {"quarantined": 0}
    )

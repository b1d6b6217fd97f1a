"""Bulk conversion to Avro container files. Records that do not match the schema are quarantined, never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from kerbside.session import run_concurrently
from kerbside.sources import avro
from kerbside.sources.files import snapshot_parquet
from kerbside.sources.json_arrays import read_json_array_items
from kerbside.sources.json_records import OK, decode_json

SCHEMA_MISMATCH = "off_schema"


def get_required_schema(schema: StructType) -> StructType:
    """Return only the non-nullable fields, which form the Avro schema of a user or driver table."""
    return StructType([field for field in schema if not field.nullable])


def export_avro(
    df: DataFrame, schema: StructType, record_name: str, path: str, quarantine_path: str
) -> DataFrame:
    """Write rows matching ``schema`` as Avro records named ``record_name``, and the rest unchanged to ``quarantine_path``."""
    spark = df.sparkSession
    run_concurrently(
        spark,
        lambda: avro.write_avro(
            df.filter(avro.conforms_to_schema(schema)),
            avro.to_avro_schema(schema, record_name),
            path,
        ),
        lambda: snapshot_parquet(
            df.filter(~avro.conforms_to_schema(schema)), quarantine_path
        ),
    )
    return avro.read_avro(spark, path, schema)


def convert_json_to_avro(
    spark: SparkSession,
    input_path: str,
    schema_path: str,
    output_dir: str,
    record: str | None = None,
) -> DataFrame:
    """Convert JSON array files to Avro container files using the schema in ``schema_path``, and read them back.

    Valid items are written to ``records`` under ``output_dir``. Invalid items go to ``quarantine`` with their raw text
    and the rejection reason. ``record`` selects the schema if the schema file defines several.
    """
    avro_schema = avro.load_schema(spark, schema_path, record)
    schema = avro.from_avro_schema(avro_schema)
    verdict = (
        when(col("verdict") != OK, col("verdict"))
        .when(avro.conforms_to_schema(schema), OK)
        .otherwise(SCHEMA_MISMATCH)
    )
    is_valid = col("verdict") == OK

    def decode_and_validate(items_df: DataFrame) -> DataFrame:
        decoded_df = decode_json(items_df, schema).withColumn("verdict", verdict)
        return decoded_df.withColumn("value", when(~is_valid, col("value")))

    validated_df = read_json_array_items(spark, input_path, decode_and_validate)
    rejected_df = validated_df.filter(~is_valid).select(
        "value", "verdict", "first_missing"
    )
    run_concurrently(
        spark,
        lambda: avro.write_avro(
            validated_df.filter(is_valid), avro_schema, f"{output_dir}/records"
        ),
        lambda: snapshot_parquet(rejected_df, f"{output_dir}/quarantine"),
    )
    return avro.read_avro(spark, f"{output_dir}/records", schema)

"""Avro schema conversion, container file I/O and serialization of headerless topic messages."""

import json
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.avro.functions import from_avro, to_avro
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kerbside.operators.frames import create_single_row_df, with_column_evaluated_once
from kerbside.schemas import SYMBOLS_METADATA_KEY
from kerbside.sources.json_records import OK

# The file format ships with Spark itself; only its short name needs the optional Avro package.
FILE_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

NOT_AVRO = "not_avro"

_PRIMITIVE_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
}
_TIMESTAMP_MILLIS_TYPE = {"type": "long", "logicalType": "timestamp-millis"}


def to_avro_schema(schema: StructType, name: str = "record") -> dict:
    """Convert a Spark schema to an Avro schema.

    Headerless messages depend on union branch order: null comes first for records and last for all other types.
    """

    def to_avro_type(field: StructField) -> str | dict | list:
        if isinstance(field.dataType, StructType):
            record = to_avro_schema(field.dataType, field.name)
            return ["null", record] if field.nullable else record
        if SYMBOLS_METADATA_KEY in field.metadata:
            base_type = {
                "type": "enum",
                "name": field.name,
                "symbols": field.metadata[SYMBOLS_METADATA_KEY],
            }
        elif field.dataType == TimestampType():
            base_type = _TIMESTAMP_MILLIS_TYPE
        else:
            base_type = {
                data_type: primitive
                for primitive, data_type in _PRIMITIVE_TYPES.items()
            }[field.dataType]
        return [base_type, "null"] if field.nullable else base_type

    fields = [{"name": field.name, "type": to_avro_type(field)} for field in schema]
    return {"type": "record", "name": name.title().replace("_", ""), "fields": fields}


def from_avro_schema(avro: dict) -> StructType:
    """Convert an Avro schema of records, enums, primitives and nullable unions. Inverse of :func:`to_avro_schema`."""
    known_types: dict[str, tuple[DataType, dict]] = {
        name: (data_type, {}) for name, data_type in _PRIMITIVE_TYPES.items()
    }

    def resolve_type(node: str | dict) -> tuple[DataType, dict]:
        if isinstance(node, str):
            if node.rpartition(".")[2] not in known_types:
                raise ValueError(f"The Avro type {node!r} is not supported.")
            return known_types[node.rpartition(".")[2]]
        if node.get("logicalType") == _TIMESTAMP_MILLIS_TYPE["logicalType"]:
            return TimestampType(), {}
        if node["type"] == "record":
            resolved = (
                StructType(
                    [
                        to_struct_field(field["name"], field["type"])
                        for field in node["fields"]
                    ]
                ),
                {},
            )
        elif node["type"] == "enum":
            resolved = StringType(), {SYMBOLS_METADATA_KEY: node["symbols"]}
        else:
            return resolve_type(node["type"])
        return known_types.setdefault(node["name"].rpartition(".")[2], resolved)

    def to_struct_field(name: str, node: str | dict | list) -> StructField:
        branches = node if isinstance(node, list) else [node]
        non_null_branches = [branch for branch in branches if branch != "null"]
        if len(non_null_branches) != 1:
            raise ValueError(
                f"The field {name!r} must have exactly one type besides null."
            )
        data_type, metadata = resolve_type(non_null_branches[0])
        return StructField(
            name, data_type, nullable="null" in branches, metadata=metadata
        )

    return resolve_type(avro)[0]


def save_schema(spark: SparkSession, avro: dict, path: str) -> None:
    create_single_row_df(spark, value=lit(json.dumps(avro, indent=2))).write.mode(
        "overwrite"
    ).text(path)


def load_schema(spark: SparkSession, path: str, record: str | None = None) -> dict:
    """Read an Avro schema file. If it contains multiple concatenated schemas, ``record`` selects one by name."""
    text = spark.read.text(path, wholetext=True).first()[0]
    schemas_by_name = {}
    while text := text.lstrip():
        schema, end = json.JSONDecoder().raw_decode(text)
        schemas_by_name[schema["name"]], text = schema, text[end:]
    if record is None and len(schemas_by_name) == 1:
        (record,) = schemas_by_name
    if record not in schemas_by_name:
        raise ValueError(
            f"Choose one of the records in {path}: {', '.join(schemas_by_name)}."
        )
    return schemas_by_name[record]


def conforms_to_schema(schema: StructType, prefix: str = "") -> Column:
    """Return a boolean column that is true when all required fields are non-null and all enum values are valid."""
    is_valid = lit(True)
    for field in schema:
        value = col(prefix + field.name)
        if not field.nullable:
            is_valid &= value.isNotNull()
        if SYMBOLS_METADATA_KEY in field.metadata:
            is_valid &= value.isNull() | value.isin(
                field.metadata[SYMBOLS_METADATA_KEY]
            )
        if isinstance(field.dataType, StructType):
            is_valid &= value.isNull() | conforms_to_schema(
                field.dataType, f"{prefix}{field.name}."
            )
    return is_valid


def write_avro(rows: DataFrame, avro: dict, path: str) -> None:
    """Overwrite the container files at ``path``. Rows must conform to the schema; see :func:`conforms_to_schema`."""
    records_df = rows.select(*[field["name"] for field in avro["fields"]])
    records_df.write.format(FILE_FORMAT).option("avroSchema", json.dumps(avro)).mode(
        "overwrite"
    ).save(path)


def read_avro(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.format(FILE_FORMAT).schema(schema).load(path)


def read_header_columns(
    spark: SparkSession, files: Iterable[str]
) -> Iterator[list[str]]:
    """Yield each container file's top-level field names, reading only headers. Spark itself inspects just one file."""
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_cls = apache.hadoop.fs.Path
    input_cls = apache.avro.mapred.FsInput
    reader_cls = apache.avro.file.DataFileReader
    datum_reader = apache.avro.generic.GenericDatumReader()
    for file in files:
        with closing(
            reader_cls(input_cls(path_cls(file), hadoop_conf), datum_reader)
        ) as reader:
            yield [
                field["name"]
                for field in json.loads(reader.getMetaString("avro.schema"))["fields"]
            ]


def has_avro_functions(spark: SparkSession) -> bool:
    return spark._jvm.org.apache.spark.util.Utils.classIsLoadable(
        "org.apache.spark.sql.avro.AvroDataToCatalyst"
    )


def _message_schema_json(spark: SparkSession, schema: StructType) -> str:
    if not has_avro_functions(spark):
        package = f"org.apache.spark:spark-avro_2.13:{spark.version}"
        raise RuntimeError(
            f"Avro messages need Spark's Avro package. Start the session with --packages {package}."
        )
    return json.dumps(to_avro_schema(schema))


def encode_avro(spark: SparkSession, schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as a headerless Avro message. Rows must conform to the schema."""
    return to_avro(struct(*schema.names), _message_schema_json(spark, schema))


def decode_avro(rows: DataFrame, schema: StructType) -> DataFrame:
    """Decode the headerless Avro message in ``value`` into columns and add a ``verdict`` of ``ok`` or ``not_avro``."""
    record_col = from_avro(
        "value", _message_schema_json(rows.sparkSession, schema), {"mode": "PERMISSIVE"}
    )
    decoded_df = with_column_evaluated_once(rows, "_record", record_col).select(
        *rows.columns, "_record.*"
    )
    return decoded_df.withColumn(
        "verdict", when(conforms_to_schema(schema), OK).otherwise(NOT_AVRO)
    )

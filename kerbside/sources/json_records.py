"""JSON serialization and validation of records, with timestamps as epoch milliseconds."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    timestamp_millis,
    to_json,
    try_validate_utf8,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kerbside.functions.numeric import fill_null
from kerbside.operators.frames import named, with_column_evaluated_once

OK = "ok"
NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark stops parsing after the first value and ignores trailing content. To detect it, the text is parsed as an array
# item followed by this sentinel, which is the second and last element only if the text is exactly one value.
_SENTINEL_TOKEN = secrets.token_hex(8)

# The valid timestamp range (years 1 to 9999) in epoch milliseconds.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == TimestampType()]


def to_wire_schema(schema: StructType) -> StructType:
    """Return the wire-format schema: timestamps become epoch milliseconds and all fields are nullable."""
    timestamp_columns = _get_timestamp_columns(schema)
    fields = [
        StructField(f.name, LongType() if f.name in timestamp_columns else f.dataType)
        for f in schema
    ]
    return StructType(fields).toNullable()


def to_wire(schema: StructType) -> list[Column]:
    timestamp_columns = _get_timestamp_columns(schema)
    return [
        unix_millis(name).alias(name) if name in timestamp_columns else col(name)
        for name in schema.names
    ]


def from_wire(rows: DataFrame, schema: StructType) -> DataFrame:
    """Convert epoch milliseconds back to timestamps. Out-of-range values become null."""
    valid_millis = {
        name: when(col(name).between(*_MILLIS_RANGE), col(name))
        for name in _get_timestamp_columns(schema)
    }
    return rows.withColumns(
        {name: timestamp_millis(millis) for name, millis in valid_millis.items()}
    )


def encode_json(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` as one JSON object, omitting null fields."""
    return to_json(struct(*to_wire(schema)))


def _parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with the sentinel appended, for validation by :func:`_is_single_valid_object`."""
    item_schema = StructType([*schema, StructField("_seal", StringType())])
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("_error", StringType()),
        ]
    )
    envelope_json = concat(
        lit('{"items":['), text, lit(f',{{"_seal":"{_SENTINEL_TOKEN}"}}]}}')
    )
    return from_json(
        try_validate_utf8(envelope_json),
        envelope_schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_error"},
    )


def _is_single_valid_object(parsed: Column) -> Column:
    """Check that the text was exactly one object whose values match the schema's types."""
    items = parsed["items"]
    is_single_object = (
        (size(items) == 2)
        & get(items, 0).isNotNull()
        & (get(items, 1)["_seal"] == _SENTINEL_TOKEN)
    )
    return fill_null(parsed["_error"].isNull() & is_single_object, False)


def decode_json(rows: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON object in ``value`` and add its fields, a validation ``verdict`` and ``first_missing``.

    The verdict is the first that applies of ``not_json``, ``missing_field`` (a required top-level field is absent or
    null, and is named in ``first_missing``), ``wrong_type`` (a numeric or struct field holds another type) and ``ok``.
    Keys are case-sensitive and unknown keys are ignored. Only values that fail the typed parse are parsed a second
    time, to classify the error; their fields must not be relied on.
    """
    text = col("value").cast("string")
    required_fields = [field.name for field in schema if not field.nullable]
    untyped_schema = StructType(
        [StructField(name, StringType()) for name in required_fields]
    )
    typed_parse_ok, untyped_parse_ok = (
        _is_single_valid_object(col(name)) for name in ("_typed", "_outline")
    )
    typed_record, untyped_record = (
        get(f"{name}.items", 0) for name in ("_typed", "_outline")
    )
    parsed_df = with_column_evaluated_once(
        rows, "_typed", _parse_with_sentinel(text, to_wire_schema(schema))
    )
    parsed_df = with_column_evaluated_once(
        parsed_df,
        "_outline",
        _parse_with_sentinel(when(~typed_parse_ok, text), untyped_schema),
    )

    def find_first_missing(record: Column) -> Column:
        return coalesce(
            *[when(record[name].isNull(), name) for name in required_fields],
            lit(None).cast("string"),
        )

    first_missing = when(typed_parse_ok, find_first_missing(typed_record)).when(
        untyped_parse_ok, find_first_missing(untyped_record)
    )
    has_valid_types = typed_parse_ok
    for name in _get_timestamp_columns(schema):
        has_valid_types &= fill_null(typed_record[name].between(*_MILLIS_RANGE), True)
    verdict = (
        when(~typed_parse_ok & ~untyped_parse_ok, NOT_JSON)
        .when(first_missing.isNotNull(), MISSING_FIELD)
        .when(~has_valid_types, WRONG_TYPE)
        .otherwise(OK)
    )
    validated_df = parsed_df.select(
        *rows.columns,
        *named(verdict=verdict, first_missing=first_missing, _record=typed_record),
    )
    return from_wire(
        validated_df.select(*rows.columns, "verdict", "first_missing", "_record.*"),
        schema,
    )

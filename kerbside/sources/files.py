"""File I/O for Parquet snapshots, CSV, JSON and mixed-format directories. All writers overwrite existing output."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    json_object_keys,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from kerbside.operators.frames import (
    create_empty_df,
    union_batches,
    with_column_evaluated_once,
)
from kerbside.operators.prepare import (
    RIDE_DEFAULTS,
    add_missing_columns,
    flatten_rides,
    iter_leaf_fields,
)
from kerbside.schemas import RIDE_EVENT
from kerbside.session import run_concurrently
from kerbside.sources import avro, paths
from kerbside.sources.json_arrays import read_json_array_items
from kerbside.sources.json_records import from_wire, to_wire, to_wire_schema

log = logging.getLogger(__name__)

# RFC 4180 quoting and no trimming, so that any text round-trips. Empty strings and nulls both become an empty field.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV is not splittable on read, so cap the size of each file.
_CSV_ROWS_PER_FILE = 1_000_000

# Supported file extensions, ordered from cheapest to most expensive to read.
FORMATS = ("parquet", "avro", "json")
_SPARK_FORMATS = {"parquet": "parquet", "avro": avro.FILE_FORMAT}
_FILE_GLOBS = {"parquet": "*.parquet", "avro": "*.avro", "json": "*.{json,json.gz}"}


def snapshot_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Snappy-compressed Parquet table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path, compression="snappy")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_report(
    spark: SparkSession, output_dir: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each under its name in ``output_dir``, and read them back."""

    def write_table(name: str) -> DataFrame:
        return snapshot_parquet(builders[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, *[partial(write_table, name) for name in builders]),
        )
    )


def export_csv(
    rows: DataFrame, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Write CSV with a header and read it back. If ``columns`` is given, write only those that exist."""
    if columns is not None:
        rows = rows.select(*[name for name in columns if name in rows.columns])
    rows.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .csv(path)
    )


def export_json(rows: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines, including null fields and with timestamps as epoch milliseconds, and read them back."""
    rows.select(*to_wire(rows.schema)).write.mode("overwrite").json(
        path, ignoreNullFields=False
    )
    return from_wire(
        rows.sparkSession.read.schema(to_wire_schema(rows.schema)).json(
            path, mode="FAILFAST"
        ),
        rows.schema,
    )


def _parse_items(items_df: DataFrame, schema: StructType) -> DataFrame:
    record = from_json("value", to_wire_schema(schema), {"mode": "FAILFAST"})
    return from_wire(
        with_column_evaluated_once(items_df, "_record", record).select("_record.*"),
        schema,
    )


def read_files(
    spark: SparkSession, path: str, extension: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the ``parquet``, ``avro`` or ``json`` (one array each) files at ``path``. Columns are matched by name."""
    if extension == "json":
        return _parse_items(read_json_array_items(spark, path, **options), schema)
    return (
        spark.read.format(_SPARK_FORMATS[extension])
        .options(**options)
        .schema(schema)
        .load(path)
    )


class ScanResult(NamedTuple):
    """The loaded rows, the skipped files, and the source they came from (``None`` if no source had data files)."""

    rows: DataFrame
    skipped_files: DataFrame
    source: str | None = None


def _read_format(
    listing_df: DataFrame, path: str, extension: str, schema: StructType
) -> tuple[DataFrame, Iterator[Sequence[str]]]:
    """Return the rows of all files in one format, and a lazy iterator over the column names found in those files."""
    spark = listing_df.sparkSession
    glob_options = {"pathGlobFilter": _FILE_GLOBS[extension]}
    items_df = (
        read_json_array_items(spark, path, **glob_options)
        if extension == "json"
        else None
    )

    def iter_file_columns() -> Iterator[Sequence[str]]:
        if extension == "parquet":
            yield spark.read.parquet(path, mergeSchema=True, **glob_options).columns
        elif extension == "avro":
            files = listing_df.filter(col("format") == extension).toLocalIterator()
            yield from avro.read_header_columns(spark, (file.path for file in files))
        else:
            keys_df = items_df.select(explode(json_object_keys("value")).alias("key"))
            yield [
                key
                for (key,) in keys_df.filter(col("key").isin(schema.names))
                .distinct()
                .collect()
            ]

    rows = (
        read_files(spark, path, extension, schema, **glob_options)
        if items_df is None
        else _parse_items(items_df, schema)
    )
    return rows, iter_file_columns()


def _load_columns(
    listing_df: DataFrame,
    path: str,
    formats: Sequence[str],
    target_schema: StructType,
    nested: StructType,
) -> DataFrame:
    """Load each target column from its flat name or nested path, omitting columns that no file has in either form."""
    nested_paths = {
        name: field_path
        for field_path, name, _ in iter_leaf_fields(nested)
        if "." in field_path and name in target_schema.names
    }
    struct_fields = [
        field for field in nested if isinstance(field.dataType, StructType)
    ]
    read_schema = StructType([*target_schema, *struct_fields]).toNullable()
    missing_columns = set(target_schema.names)
    format_dfs = []
    for extension in formats:
        rows, file_columns = _read_format(listing_df, path, extension, read_schema)
        format_dfs.append(
            rows.select(*read_schema.names, lit(extension).alias("source_format"))
        )
        while (
            missing_columns and (found_columns := next(file_columns, None)) is not None
        ):
            # Nested files may omit a struct that is always null, so no nested field counts as missing for them.
            missing_columns -= {
                *found_columns,
                *(
                    nested_paths
                    if any(field.name in found_columns for field in struct_fields)
                    else ()
                ),
            }
    flat_df = union_batches(*format_dfs).withColumns(
        {name: coalesce(name, field_path) for name, field_path in nested_paths.items()}
    )
    return flat_df.select(*target_schema.names, "source_format").drop(*missing_columns)


def scan_files(
    spark: SparkSession,
    sources: Sequence[str],
    target_schema: StructType,
    defaults: Mapping = RIDE_DEFAULTS,
    nested: StructType | None = None,
) -> ScanResult:
    """Load the first of ``sources`` (files, directories or globs) that has data files, or an empty table if none does.

    Each file's format is inferred from its extension and added as ``source_format``; ``.json.gz`` counts as JSON. Files
    with an unsupported extension are skipped and reported. Files with the ``nested`` schema are flattened. A column of
    ``target_schema`` is null for files that lack it, and takes its default if every file lacks it. An all-null column
    does not count as missing.
    """
    output_schema = StructType(
        [*target_schema, StructField("source_format", StringType())]
    )
    extension = when(col("path").endswith(".json.gz"), "json").otherwise(
        substring_index("path", ".", -1)
    )
    file_format = when(extension.isin(*FORMATS), extension).alias("format")
    for path in (source for source in sources if paths.has_glob_match(spark, source)):
        listing_df = (
            spark.read.format("binaryFile").load(path).select("path", file_format)
        )
        file_counts = dict(listing_df.groupBy("format").count().collect())
        if skipped_count := file_counts.pop(None, 0):
            log.warning("Skipped %d files of unknown format in %s", skipped_count, path)
        if formats := [name for name in FORMATS if name in file_counts]:
            rows = add_missing_columns(
                _load_columns(
                    listing_df, path, formats, target_schema, nested or StructType()
                ),
                target_schema,
                defaults,
            )
            return ScanResult(
                rows.select(*output_schema.names),
                listing_df.filter(col("format").isNull()).select("path"),
                path,
            )
    log.warning("None of the sources has files: %s", ", ".join(sources))
    return ScanResult(
        create_empty_df(spark, output_schema),
        create_empty_df(spark, StructType([StructField("path", StringType())])),
    )


def scan_ride_files(
    spark: SparkSession, sources: Sequence[str], columns: Sequence[str] = ()
) -> ScanResult:
    flat_df = flatten_rides(create_empty_df(spark, RIDE_EVENT))
    return scan_files(
        spark,
        sources,
        flat_df.select(*columns or flat_df.columns).schema,
        nested=RIDE_EVENT,
    )


def load_ride_files(
    spark: SparkSession, sources: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Load flat or nested ride events from the first of ``sources`` that has Parquet, Avro or JSON files.

    ``columns`` selects from the 40 flattened fields. A column that is missing from every file takes its default.
    """
    return scan_ride_files(spark, sources, columns).rows

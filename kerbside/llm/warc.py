"""Read and write web pages as dictionary-compressed WARC files.

Each task streams its records to one file with its own compression dictionary. ``index.parquet``, in the same folder,
stores the ``file``, ``offset`` and ``size`` of each page's record.
"""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    make_valid_utf8,
    nullif,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.storage import (
    create_file,
    resolve_uri,
    create_output_folder,
    open_file,
)
from kerbside.llm.tasks import SLICE_BYTES, batch_by_size, split_batch, to_utf8_bytes
from kerbside.llm.warc_format import (
    parse_page_record,
    build_warcinfo_record,
    build_page_record,
    read_records,
    start_archive,
)
from kerbside.operators.joins import Lookup, salted_join
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

INDEX_FILE = "index.parquet"

# Each file's dictionary is trained on its first records, subject to these total and per-record size limits.
_TRAINING_BYTES = 4 * 2**20
_TRAINING_BYTES_PER_RECORD = 128 * 2**10
_INDEX_ROWS_PER_BATCH = 10_000

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
    }
)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Link each duplicate page to its original. Payloads are compared by SHA-256, as SHA-1 collisions can be forged."""
    content_hash = when(
        length("payload") >= min_revisit_bytes, unhex(sha2("payload", 256))
    )
    pages = pages.withColumn("content", content_hash)
    originals = (
        pages.groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("last"),
            count("content").alias("copies"),
        )
        .where("copies > 1")
        .select(
            "content",
            col("last.page_id").alias("original_id"),
            col("last.url").alias("original_url"),
        )
    )
    joined = Lookup.computed(originals, ["content"]).join(pages).drop("content")
    return joined.withColumn("original_id", nullif("original_id", "page_id"))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[dict]:
    pages = (
        page
        for batch in batches
        for rows in split_batch(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    records = (
        (page["page_id"], build_page_record(date, **page).to_bytes()) for page in pages
    )
    training_records = next(
        batch_by_size(records, lambda record: len(record[1]), _TRAINING_BYTES), None
    )
    if training_records is None:
        return
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.zst"
    with create_file(f"{folder}/{filename}") as file:
        compressor = start_archive(
            file,
            [record[:_TRAINING_BYTES_PER_RECORD] for _, record in training_records],
            level,
        )
        file.write(
            compressor.compress(build_warcinfo_record(filename, date).to_bytes())
        )
        for page_id, record in chain(training_records, records):
            offset = file.tell()
            yield {
                "page_id": page_id,
                "file": filename,
                "offset": offset,
                "size": file.write(compressor.compress(record)),
            }


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    The payload is the full HTML in UTF-8, or empty for null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the largest ``page_id`` gets the response record and the others get revisit records. Duplicate rows
    produce duplicate records, rows with a null ``page_id`` are dropped, and other columns are ignored. Characters not
    allowed in a URI are percent-encoded. Empty input produces only an empty index. Records are timestamped with
    ``captured_at``, which defaults to the current time.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    payloads = pages.select(
        col("page_id").cast("long"), url, to_utf8_bytes("html").alias("payload")
    ).dropna(subset="page_id")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batch_by_size(
            _write_file(batches, folder, date, level),
            lambda _: 1,
            _INDEX_ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    # Sort so that a retried task writes an identical file.
    ordered = _mark_revisits(payloads, min_revisit_bytes).sortWithinPartitions(
        "page_id", "url", "payload"
    )
    ordered.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/{INDEX_FILE}"
    )


def _read_file(uri: str) -> Iterator[dict]:
    with io.BufferedReader(open_file(uri), SLICE_BYTES) as file:
        yield from (
            parse_page_record(record)
            for record in read_records(file)
            if record.fields["WARC-Type"] != "warcinfo"
        )


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read, decompress and verify the page records written by :func:`write_warc`. The index is not required.

    The columns are ``page_id``, ``payload_bytes`` and ``payload_digest`` (hex SHA-1) of the full payload,
    ``record_type``, ``refers_to`` (for revisits), ``url`` and, if ``with_payload`` is set, ``payload`` (for responses).
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _RECORD_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for uri in batch["path"].to_pylist()
            for page in _read_file(uri)
        )
        for chunk in batch_by_size(
            pages, lambda page: page["payload_bytes"] + 512, 4 * SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(resolve_uri(spark, folder))
    )
    return files.select("path").mapInArrow(read_partition, from_arrow_schema(schema))


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each :func:`read_warc` record, resolving revisits to their payload."""
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload")
    originals = responses.select(
        col("page_id").alias("refers_to"), "payload_digest", "payload"
    ).distinct()
    resolved = salted_join(
        revisits, originals, ["refers_to", "payload_digest"], spread_by=["page_id"]
    )
    return responses.unionByName(resolved).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )

"""Read and write documents as files of compressed token ids, sorted by ascending ``doc_id``.

Each ``tokens-<number>.bin`` file is a sequence of independently decodable blocks of whole documents. All integers are
little-endian. A block consists of:

- the header: the magic bytes ``KTB1``, then the body's size and CRC-32 (32 bits each);
- the body: the vocabulary size, document count and CRC-32 of the token ids (32 bits each); each ``doc_id`` (64 bits);
  each document's token count (32 bits); and the token ids, encoded by :mod:`kerbside.llm.range_coder`.

``blocks.parquet`` is the block index. It is written last, so its presence marks the folder as complete.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.range_coder import decode, encode
from kerbside.llm.storage import (
    create_file,
    resolve_uri,
    create_output_folder,
    open_file,
)
from kerbside.llm.tasks import share, split_batch, to_utf8_bytes
from kerbside.llm.tokenizing import TextEncoder
from kerbside.operators.ordering import with_preceding_sum
from kerbside.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

BLOCK_INDEX_FILE = "blocks.parquet"

_MAGIC = b"KTB1"
_HEAD = "<4sII"
_BODY_HEAD = "<III"
_HEAD_BYTES = 12
_FILES_PER_SLICE = 1024

_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(
        ("file", "offset", "size", "first_id", "last_id", "n_docs", "n_tokens"),
        pa.int64(),
    )
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "n_tokens", "ids_crc32"), pa.int64())
)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


class Block(NamedTuple):
    """A batch of documents: their document ids, token counts and concatenated token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self, vocab_size: int) -> bytes:
        body_header = struct.pack(
            _BODY_HEAD, vocab_size, len(self.doc_ids), _checksum(self.ids)
        )
        doc_table = (
            self.doc_ids.astype("<i8").tobytes() + self.lengths.astype("<u4").tobytes()
        )
        body = body_header + doc_table + encode(self.ids, vocab_size)
        return struct.pack(_HEAD, _MAGIC, len(body), zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "Block":
        """Decode a block, verifying the checksums of both the stored bytes and the decoded token ids."""
        body = data[_HEAD_BYTES:]
        if data[:_HEAD_BYTES] != struct.pack(
            _HEAD, _MAGIC, len(body), zlib.crc32(body)
        ):
            raise ValueError("A block of tokens is damaged.")
        vocab_size, num_docs, checksum = struct.unpack_from(_BODY_HEAD, body)
        doc_ids = np.frombuffer(body, "<i8", num_docs, _HEAD_BYTES).astype(np.int64)
        lengths = np.frombuffer(
            body, "<u4", num_docs, _HEAD_BYTES + 8 * num_docs
        ).astype(np.int64)
        ids = decode(
            body[_HEAD_BYTES + 12 * num_docs :], int(lengths.sum()), vocab_size
        )
        if _checksum(ids) != checksum:
            raise ValueError(
                "A block of tokens decodes to other ids than were written."
            )
        return cls(doc_ids, lengths, ids)


def _file_uri(folder: str, file_number: int) -> str:
    return f"{folder}/tokens-{file_number:07d}.bin"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_bytes: int = 4 * 2**20,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the token ids to a new or empty folder.

    The tokenizer is loaded on the driver and sent to the executors. A block holds up to about ``block_bytes`` of text,
    or a single longer document. A null or empty text yields only ``end_id``. Rows with a duplicate ``doc_id``, such as
    the epochs of a data mix, are all written, in an order determined by their text. Rows with a null ``doc_id`` are
    dropped, and other columns are ignored.
    """
    spark = docs.sparkSession
    driver_encoder = TextEncoder(tokenizer_file)
    if not 0 <= end_id < driver_encoder.vocabulary:
        raise ValueError(f"The end id {end_id} is not in the vocabulary.")
    shared_encoder, folder = share(spark, driver_encoder), create_output_folder(
        spark, folder
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in split_batch(batch["text"], block_bytes)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = shared_encoder.value
        partition_id = TaskContext.get().partitionId()
        with create_file(_file_uri(folder, partition_id)) as file:
            for chunk in chain([first_chunk], chunks):
                ids, lengths = encoder.encode(chunk["text"].to_pylist())
                # Arrow would otherwise retain the tokenizer's working memory while the range coder allocates its own.
                pa.default_memory_pool().release_unused()
                block = Block(
                    chunk["doc_id"].to_numpy(),
                    lengths + 1,
                    np.insert(ids, np.cumsum(lengths), end_id),
                )
                offset = file.tell()
                size = file.write(block.to_bytes(encoder.vocabulary))
                entry = (
                    partition_id,
                    offset,
                    size,
                    block.doc_ids[0],
                    block.doc_ids[-1],
                    len(lengths),
                    len(block.ids),
                )
                yield pa.record_batch([[value] for value in entry], _BLOCK_SCHEMA)

    valid = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    )
    # The source partition id is the final tiebreaker, so that even exact duplicates can be spread across files.
    tiebreakers = [
        xxhash64("text").alias("content"),
        spark_partition_id().alias("origin"),
    ]
    keyed = valid.dropna(subset="doc_id").select(
        "doc_id", to_utf8_bytes("text").alias("text"), *tiebreakers
    )
    ordered = keyed.repartitionByRange(
        "doc_id", "content", "origin"
    ).sortWithinPartitions("doc_id", "content")
    ordered.select("doc_id", "text").mapInArrow(
        write_partition, from_arrow_schema(_BLOCK_SCHEMA)
    ).write.parquet(f"{folder}/{BLOCK_INDEX_FILE}")


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode and verify all blocks in a folder in parallel, returning one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` (including the end id), ``ids_crc32``
    (over the token ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``.
    """
    folder = resolve_uri(spark, folder)
    schema = (
        _DOCUMENT_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if with_ids
        else _DOCUMENT_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(_file_uri(folder, entry["file"])) as file:
                block = Block.from_bytes(file.read_at(entry["size"], entry["offset"]))
            offsets = np.concatenate([[0], np.cumsum(block.lengths)])
            checksums = [
                _checksum(block.ids[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            ids = (
                [pa.ListArray.from_arrays(offsets.astype(np.int32), block.ids)]
                if with_ids
                else []
            )
            yield pa.record_batch(
                [
                    block.doc_ids,
                    entry["start"] + offsets[:-1],
                    block.lengths,
                    checksums,
                    *ids,
                ],
                schema,
            )

    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{folder}/{BLOCK_INDEX_FILE}"
    )
    slice_by = floor(col("file") / _FILES_PER_SLICE)
    with_offsets = with_preceding_sum(
        blocks, "start", col("n_tokens"), order=["file", "offset"], slice_by=slice_by
    )
    # Index rows are small but expensive to process, so set the partition count to stop Spark coalescing by size.
    return with_offsets.repartition(
        get_shuffle_partitions(spark), "file", "offset"
    ).mapInArrow(read_partition, from_arrow_schema(schema))

"""Parallel reader for files that each hold one JSON array, of any size and formatting.

Spark's text source splits the files. The first pass counts the quotes and brackets in each split to derive the nesting
depth at which it starts. The second pass cuts the splits into fragments at the top-level commas and brackets. A third
pass, needed only for files with multiple splits, shuffles the boundary fragments to merge them with those of adjacent
splits. Parsing the items themselves is left to Spark.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    raise_error,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.operators.frames import named
from kerbside.scratch import materialize
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Used as the line separator: it is frequent in any array of objects, even a single-line one, and is never part of an
# escape sequence.
_SEPARATOR = b"}"
_ROWS_PER_BATCH = 4096
_HEAD, _WHOLE, _TAIL = range(3)

_FRAGMENT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "split": pa.int64(),
        "part": pa.int8(),
        "is_loose": pa.bool_(),
        "text": pa.binary(),
    }
)
_SPLIT_STATS_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(("split", "quotes", "if_outside", "if_inside"), pa.int64())
)


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[bytes]]]:
    """Yield each split's ``(file, offset)`` key and its text in chunks, with the separators restored."""

    def iter_chunks() -> Iterator[tuple[tuple[str, int], bytes]]:
        previous_key = None
        for files, offsets, lines in (batch.columns for batch in batches if len(batch)):
            key_changed = pc.or_(
                pc.not_equal(files[1:], files[:-1]),
                pc.not_equal(offsets[1:], offsets[:-1]),
            )
            boundaries = {
                *range(0, len(lines), _ROWS_PER_BATCH),
                *(np.flatnonzero(key_changed) + 1).tolist(),
                len(lines),
            }
            for start, stop in pairwise(sorted(boundaries)):
                key = files[start].as_py(), offsets[start].as_py()
                is_file_start = key != previous_key and key[1] == 0
                previous_key = key
                yield key, (b"" if is_file_start else _SEPARATOR) + _SEPARATOR.join(
                    lines[start:stop].to_pylist()
                )

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )


def _scan_structural_chars(
    chunk: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the position, depth delta and preceding quote count of each bracket and comma, and the total quote count."""
    data = np.frombuffer(chunk.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    is_open, is_close = (
        (data == ord(square)) | (data == ord(curly)) for square, curly in ("[{", "]}")
    )
    positions = np.flatnonzero(is_open | is_close | (data == ord(",")))
    quote_positions = np.flatnonzero(data == ord('"'))
    return (
        positions,
        is_open[positions].astype(np.int64) - is_close[positions],
        np.searchsorted(quote_positions, positions),
        len(quote_positions),
    )


def _compute_split_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's quote count and its net depth change for both start states: outside and inside a string."""
    for key, chunks in _iter_splits(batches):
        quote_count, net_deltas = 0, np.zeros(2)
        for _, depth_deltas, quotes_before, chunk_quote_count in map(
            _scan_structural_chars, chunks
        ):
            net_deltas += np.bincount(
                (quote_count + quotes_before) % 2, depth_deltas, 2
            )
            quote_count += chunk_quote_count
        yield pa.record_batch(
            [[value] for value in (*key, quote_count, *map(int, net_deltas))],
            _SPLIT_STATS_SCHEMA,
        )


def _compute_split_start_states(
    lines_df: DataFrame,
) -> dict[tuple[str, int], tuple[int, int]]:
    """Return the quote count and nesting depth at the start of each split of a multi-split file.

    Only one small entry per split planned by Spark is collected to the driver.
    """
    stats_df = (
        lines_df.where("is_parted")
        .drop("is_parted")
        .mapInArrow(_compute_split_stats, from_arrow_schema(_SPLIT_STATS_SCHEMA))
    )
    start_states = {}
    for file, split_stats in groupby(sorted(stats_df.collect()), itemgetter(0)):
        quote_count = depth = 0
        for _, offset, split_quote_count, *net_deltas in split_stats:
            start_states[file, offset] = quote_count, depth
            quote_count, depth = (
                quote_count + split_quote_count,
                depth + net_deltas[quote_count % 2],
            )
    return start_states


def _cut(
    chunks: Iterator[bytes], quote_count: int, depth: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the fragments of a split, each running from one top-level delimiter to the next, inclusive."""
    part, pending_chunks = _HEAD, []
    for chunk in chunks:
        positions, depth_deltas, quotes_before, chunk_quote_count = (
            _scan_structural_chars(chunk)
        )
        is_outside_string = (quote_count + quotes_before) % 2 == 0
        positions = positions[is_outside_string]
        depth_deltas = depth_deltas[is_outside_string]
        delimiters = positions[
            depth + np.cumsum(depth_deltas) + (depth_deltas < 0) <= 1
        ].tolist()
        quote_count = quote_count + chunk_quote_count
        depth = depth + depth_deltas.sum()
        if delimiters:
            yield part, [b"".join([*pending_chunks, chunk[: delimiters[0] + 1]])]
            yield _WHOLE, [
                chunk[start : end + 1] for start, end in pairwise(delimiters)
            ]
            part, pending_chunks, chunk = _WHOLE, [], chunk[delimiters[-1] :]
        pending_chunks.append(chunk)
    yield _HEAD if part == _HEAD else _TAIL, [b"".join(pending_chunks)]


def _merge_boundary_fragments(boundary_df: DataFrame) -> DataFrame:
    """Reassemble fragments that span splits, including the text before a file's first delimiter and after its last."""
    file_window = Window.partitionBy("file")
    is_tail = col("part") == _TAIL
    numbered_df = boundary_df.withColumn(
        "piece", count_if(is_tail).over(file_window.orderBy("split", "part"))
    )
    numbered_df = numbered_df.withColumn(
        "is_last", col("piece") == count_if(is_tail).over(file_window)
    )
    text = array_join(
        sort_array(collect_list(struct("split", "part", "text")))["text"], ""
    )
    merged_df = numbered_df.groupBy("file", "piece", "is_last").agg(text.alias("text"))
    return merged_df.select(
        "file", "text", (col("piece") == 0).alias("is_first"), "is_last"
    )


def read_json_array_items(
    spark: SparkSession,
    path: str,
    decode: Callable[[DataFrame], DataFrame] | None = None,
    **options: str
) -> DataFrame:
    """Return the raw text of each array item as ``value``. A file that is not exactly one JSON array fails the job.

    The result is materialized eagerly, because a later read might split the files at different offsets. If ``decode``
    is given, it is applied to the items first and its output is materialized instead of the raw text.
    """
    lines_df = spark.read.options(**options).text(path, lineSep=_SEPARATOR.decode())
    lines_df = lines_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "CAST(value AS BINARY) AS text",
        "_metadata.file_block_length < _metadata.file_size AS is_parted",
    )
    start_states = _compute_split_start_states(lines_df)

    def iter_fragment_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, chunks in _iter_splits(batches):
            for part, fragments in _cut(chunks, *start_states.get(key, (0, 0))):
                metadata = *key, part, part != _WHOLE and key in start_states
                yield pa.record_batch(
                    [
                        *([field_value] * len(fragments) for field_value in metadata),
                        fragments,
                    ],
                    _FRAGMENT_SCHEMA,
                )

    def extract_fragments(df: DataFrame) -> DataFrame:
        binary_df = df.drop("is_parted").mapInArrow(
            iter_fragment_batches, from_arrow_schema(_FRAGMENT_SCHEMA)
        )
        return binary_df.withColumn("text", col("text").cast("string"))

    position_flags = named(is_first=col("part") == _HEAD, is_last=col("part") == _TAIL)
    fragments_df = (
        extract_fragments(lines_df)
        .where(~col("is_loose"))
        .select("file", "text", *position_flags)
    )
    if start_states:
        fragments_df = fragments_df.unionByName(
            _merge_boundary_fragments(
                extract_fragments(lines_df.where("is_parted")).where("is_loose")
            )
        )
    text = col("text")
    is_item = left(text, lit(1)).isin("[", ",") & (
        text.endswith(",") | text.endswith("]")
    )
    value = (
        when(col("is_first") & ~col("is_last") & text.rlike(r"\A\s*\[\z"), None)
        .when(col("is_last") & text.rlike(r"\A\]\s*\z"), None)
        .when(text.rlike(r"\A\[\s*\]\z"), None)
        .when(is_item & ~col("is_last"), substring(text, 2, length(text) - 2))
        .otherwise(
            raise_error(concat("file", lit(" does not hold exactly one JSON array")))
        )
    )
    items_df = fragments_df.select(
        explode(array_compact(array(btrim(value, lit(" \t\r\n"))))).alias("value")
    )
    return materialize(decode(items_df) if decode else items_df)

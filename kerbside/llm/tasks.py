"""Helpers for processing Arrow batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

Item = TypeVar("Item")

# Target number of text bytes to convert to Python objects at a time.
SLICE_BYTES = 2**20


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, with null as empty. Unlike strings, bytes can carry invalid UTF-8 to Python."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def split_batch(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into evenly sized slices of whole texts, each at most ``target_bytes`` plus one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = int(lengths.sum())
    byte_offsets = np.linspace(0, total_bytes, -(-total_bytes // target_bytes) + 1)
    boundaries = np.unique(np.searchsorted(np.cumsum(lengths) - lengths, byte_offsets))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each batch as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def make_text_udf(
    batch_fn: Callable[[list[bytes]], Iterable], return_type: pa.DataType
) -> Callable[[str], Column]:
    """Wrap ``batch_fn``, which maps a list of UTF-8 texts to one value each, as an Arrow UDF over a text column."""

    @arrow_udf(from_arrow_type(return_type))
    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(batch_fn(texts[text_slice].to_pylist()), return_type)
            for text_slice in split_batch(texts)
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    # The UDF is deterministic. The flag only stops Spark from copying the call into a filter and evaluating it twice.
    text_udf = process_batch.asNondeterministic()
    return lambda column: text_udf(to_utf8_bytes(column))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays holding the range id and the index of every element."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (stops - np.cumsum(sizes))[range_ids]


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object along with its class. Each Python worker deserializes it once and caches it."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))

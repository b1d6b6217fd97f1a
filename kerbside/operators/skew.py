"""Detect hot keys that are too large for one task, so that joins and windows can salt only those keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, pmod, when, xxhash64

from kerbside.functions.numeric import lookup
from kerbside.session import get_shuffle_partitions

# Salting a key with fewer rows than this costs more than it saves. The session config overrides the default.
MIN_HOT_ROWS_SETTING = "spark.kerbside.minHotRows"
MIN_HOT_ROWS = 20_000

_MIN_FANOUT_ROWS = 500
_BUCKETS_PER_PARTITION = 64
_MAX_BUCKETS = 1 << 16
# Salted groups are hash-partitioned, so keep them small enough that several can share a partition without skew.
_SALTS_PER_THRESHOLD = 8


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*keys), num_buckets)


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets that contain hot keys, and the number of salts for each. Falsy if there are none."""

    keys: Sequence[str]
    buckets: int
    pieces_by_bucket: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_bucket)

    def is_hot(self) -> Column:
        return _hash_bucket(self.keys, self.buckets).isin(*self.pieces_by_bucket)

    def pieces(self) -> Column:
        return when(
            self.is_hot(),
            lookup(_hash_bucket(self.keys, self.buckets), self.pieces_by_bucket),
        ).otherwise(1)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], multiplying: bool = False
) -> HotKeys:
    """Find the keys that would each fill more than half of an average shuffle partition.

    Rows are counted per hash bucket rather than per key. This reads only the key columns, keeps the shuffle small and
    bounds the data collected to the driver. The few other keys that share a bucket with a hot key are salted too.

    Set ``multiplying`` before a fan-out join, where far fewer rows can overload a task, to treat any outlier as hot.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = min(num_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
    bucket_sizes = dict(rows.groupBy(_hash_bucket(keys, num_buckets)).count().collect())
    row_count = sum(bucket_sizes.values())
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    base_threshold = (
        min(_MIN_FANOUT_ROWS, min_rows)
        if multiplying
        else max(row_count / (2 * num_partitions), min_rows)
    )
    threshold = max(base_threshold, 4 * row_count / num_buckets)
    salt_counts = {
        bucket: math.ceil(_SALTS_PER_THRESHOLD * size / threshold)
        for bucket, size in bucket_sizes.items()
        if size > threshold
    }
    return HotKeys(tuple(keys), num_buckets, salt_counts)


def with_row_id(
    rows: DataFrame, id_col: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add a unique row ID so that even exact duplicates can be distributed to different tasks.

    Each partition is sorted by all columns, ``order_by`` first, so that IDs are deterministic across task retries.
    Because of this sort, use it only on narrow rows.
    """
    sort_cols = dict.fromkeys([*order_by, *rows.columns])
    return rows.sortWithinPartitions(*sort_cols).withColumn(
        id_col, monotonically_increasing_id()
    )

"""Equi-joins that handle large inputs and skewed join keys."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from kerbside.functions import clock
from kerbside.functions.numeric import fill_null, total
from kerbside.operators.skew import find_hot_keys, with_row_id
from kerbside.scratch import materialize
from kerbside.session import run_concurrently, get_shuffle_partitions

_WORD_BYTES = 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("bkmgtp".index(unit or "b"))


def _field_size_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return fill_null(octet_length(field.name), 0) + _WORD_BYTES
    if isinstance(field.dataType, AtomicType):
        return lit(_WORD_BYTES)
    return fill_null(octet_length(col(field.name).cast("string")), 0) + _WORD_BYTES


def _total_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the uncompressed size of ``df`` in bytes."""
    return total(sum(map(_field_size_bytes, df.schema))).alias("bytes")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured, uncompressed size of ``df`` is within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    return (
        threshold >= 0 and df.agg(_total_size_bytes(df)).first()["bytes"] <= threshold
    )


def _salt_and_replicate(
    skewed_df: DataFrame, other_df: DataFrame, num_buckets: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Map ``salt_col`` in ``skewed_df`` to one of its key's salt buckets, and replicate ``other_df`` to each bucket."""
    return (
        skewed_df.withColumn(salt_col, pmod(salt_col, num_buckets).cast("int")),
        other_df.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1))),
    )


def _join_with_salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    num_buckets: Column,
) -> DataFrame:
    left, right = _salt_and_replicate(
        left.withColumn("_salt", F.hash(spark_partition_id(), *spread_by)),
        right,
        num_buckets,
        "_salt",
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``left``. ``how`` must be ``inner`` or one of the left joins.

    The salt is derived from a row's ``spread_by`` columns and its source partition. Unlike a random salt, it stays
    the same when a task is retried.
    """
    hot_keys = find_hot_keys(left, keys)
    if not hot_keys:
        return left.join(right, list(keys), how)
    # Align the join key types: both sides must produce the same hash, and the hash depends on the data type.
    right = right.withColumns(
        {key: col(key).try_cast(left.schema[key].dataType) for key in keys}
    )
    return _join_with_salt(left, right, keys, how, spread_by, hot_keys.pieces())


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join narrow tables that may be skewed on either side. A key that is hot on both sides gets two salts."""
    detection_tasks = [
        partial(find_hot_keys, side, keys, multiplying=True) for side in (left, right)
    ]
    left_hot_keys, right_hot_keys = run_concurrently(
        left.sparkSession, *detection_tasks
    )
    salt_cols = []
    if left_hot_keys:
        left, right = _salt_and_replicate(
            with_row_id(left, "_left_salt"), right, left_hot_keys.pieces(), "_left_salt"
        )
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right, left = _salt_and_replicate(
            with_row_id(right, "_right_salt"),
            left,
            right_hot_keys.pieces(),
            "_right_salt",
        )
        salt_cols.append("_right_salt")
    if salt_cols:
        # Spark sizes partitions by join input, and would otherwise coalesce the small salt buckets back into one task.
        left, right = (
            side.repartition(
                get_shuffle_partitions(side.sparkSession), *keys, *salt_cols
            )
            for side in (left, right)
        )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def prefilter_by_join_keys(
    df: DataFrame, probe_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` for a join with ``probe_df``.

    If the probe keys are small enough to broadcast, a semi join drops unmatched rows before the shuffle, so that a
    small batch does not cause a large table to be shuffled. Otherwise ``df`` is returned unchanged.
    """
    probe_keys_df = probe_df.select(*keys)
    return (
        df.join(broadcast(probe_keys_df), list(keys), "left_semi")
        if fits_broadcast(probe_keys_df)
        else df
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table that uses a broadcast join if its measured size allows, and a salted join otherwise."""

    rows: DataFrame
    keys: list[str]
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from a DataFrame that is cheap to rescan, such as a few columns of a stored table."""
        return cls(df, list(keys), fits_broadcast(df))

    @classmethod
    def computed(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from a DataFrame that is expensive to compute, materializing and measuring it in one pass."""
        size_observation = Observation()
        materialized_df = materialize(
            df.observe(size_observation, _total_size_bytes(df))
        )
        return cls(
            materialized_df,
            list(keys),
            size_observation.get["bytes"] <= _get_broadcast_threshold(df.sparkSession),
        )

    def join(
        self,
        fact_df: DataFrame,
        how: str = "left",
        sift: bool = False,
        stream_pieces: int = 1,
    ) -> DataFrame:
        """Join ``fact_df`` to the lookup table.

        Set ``sift`` to prefilter the table by join key when ``fact_df`` may be the smaller side, as with a micro-batch.
        Hot keys cannot be detected up front in a stream, so each of its keys is salted into ``stream_pieces`` buckets.
        """
        if self.is_small:
            return fact_df.join(broadcast(self.rows), self.keys, how)
        # Force a sort-merge join: Spark estimates from the compressed file size and might still broadcast the table.
        lookup_df = (
            prefilter_by_join_keys(self.rows, fact_df, self.keys) if sift else self.rows
        ).hint("merge")
        spread_by = [name for name in fact_df.columns if name == "timestamp"]
        if fact_df.isStreaming:
            return _join_with_salt(
                fact_df, lookup_df, self.keys, how, spread_by, lit(stream_pieces)
            )
        return salted_join(fact_df, lookup_df, self.keys, how, spread_by)


def lookup_join(
    fact_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``fact_df`` to a dimension table of unknown size; see :class:`Lookup`."""
    return Lookup.of(dimension_df, keys).join(fact_df, how)


def join_intervals_by_day(
    fact_df: DataFrame,
    time_col: str,
    intervals_df: DataFrame,
    keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each fact row to the intervals that overlap its day; ``in_spell`` flags those that contain ``time_col``.

    An interval runs from ``starts_at`` to ``ends_at`` inclusive, and matches nothing if either bound is null.
    Exploding it into one row per day turns the range join into an equi-join.
    """
    days = sequence(
        clock.period_index("starts_at", clock.DAY),
        clock.period_index("ends_at", clock.DAY),
    )
    daily_intervals_df = intervals_df.filter(
        col("starts_at") <= col("ends_at")
    ).withColumn("_day", explode(days))
    joined_df = lookup_join(
        fact_df.withColumn("_day", clock.period_index(time_col, clock.DAY)),
        daily_intervals_df,
        [*keys, "_day"],
        how,
    )
    in_interval = col(time_col).between(col("starts_at"), col("ends_at"))
    return joined_df.withColumn("in_spell", fill_null(in_interval, False)).drop("_day")


def interval_join(
    fact_df: DataFrame, time_col: str, intervals_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each fact row to the intervals that contain its ``time_col``; see :func:`join_intervals_by_day`."""
    return (
        join_intervals_by_day(fact_df, time_col, intervals_df, keys)
        .filter("in_spell")
        .drop("in_spell")
    )

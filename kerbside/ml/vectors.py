"""Feature vector helpers. ``features`` is a column of fixed-length double arrays, which tasks process as a matrix."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

FEATURES_COL = "features"


def assemble_vector(columns: Iterable[Column]) -> Column:
    return array(*columns).cast("array<double>")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is independent of row order and partitioning."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def repartition_and_group(
    df: DataFrame, group_col: str, num_groups: int
) -> GroupedData:
    """Repartition and group by ``group_col``, an integer ID below ``num_groups``.

    The groups are small but expensive to process, so they are distributed evenly across partitions.
    """
    num_partitions = min(num_groups, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartitionById(num_partitions, col(group_col)).groupBy(group_col)


def draw_sample_candidates(
    points: DataFrame, key_col: str, num_samples: int, sample_size: int, seed: int
) -> DataFrame:
    """Return candidate rows (``sample``, ``draw``, ``features``) for several uniform samples.

    Rows are first filtered to one pool large enough for all samples, so the full scan hashes the unique ``key_col``
    only once per row. See :func:`build_sample_matrix` for the final selection.
    """
    num_rows = max(points.count(), 1)
    # The candidate count is random. Oversample by eight standard deviations so that no sample falls short in practice.
    num_candidates = sample_size + 8 * math.isqrt(sample_size) + 64
    pool_size = min(num_rows, num_samples * num_candidates)
    return (
        points.filter(deterministic_uniform(key_col, lit(seed)) < pool_size / num_rows)
        .withColumn("sample", explode(sequence(lit(0), lit(num_samples - 1))))
        .select(
            "sample",
            deterministic_uniform(key_col, lit(seed), "sample").alias("draw"),
            FEATURES_COL,
        )
        .filter(col("draw") < num_candidates / pool_size)
    )


def build_sample_matrix(candidates: pa.Table, sample_size: int) -> np.ndarray:
    """Return the feature matrix of up to ``sample_size`` candidates with the lowest ``draw`` values."""
    return as_matrix(candidates.sort_by("draw").slice(0, sample_size)[FEATURES_COL])

"""Bounded samples for fitting models."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbside.ml.vectors import deterministic_uniform


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hashing their values, so the result is independent of partitioning.

    Rows are pre-filtered before the shuffle. With only a limit, every task would send its own top ``max_rows`` rows.
    """
    sample_key = deterministic_uniform(*df.columns, lit(seed))
    # Oversample by eight standard deviations, so the sample falls short only when there are duplicate rows.
    fraction = (max_rows + 8 * math.isqrt(max_rows) + 64) / max(df.count(), 1)
    return (
        df.filter(sample_key < fraction).distinct().orderBy(sample_key).limit(max_rows)
    )

"""Ordinal encoding and standard scaling of model features. Both are fitted once and saved with the model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    explode,
    lit,
    nullif,
    size,
    stddev_pop,
    when,
)

from kerbside.functions.numeric import fill_null
from kerbside.operators.frames import collect_distinct_values, create_single_row_df
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordering import with_global_row_number

_MAX_INLINE_LEVELS = 256
# Means of equal values can differ by floating-point error, which must not be scaled up as if it were real variance.
_RELATIVE_TOLERANCE = 1e-12


class Codebook:
    """Ordinal encoder that maps each label to its index in ``levels``, sorted by code point.

    Unseen labels map to the number of levels. Low-cardinality levels are inlined in the query plan as a literal;
    high-cardinality levels stay in a DataFrame that is indexed and joined.
    """

    def __init__(self, levels: DataFrame):
        inline_levels = collect_distinct_values(levels, "level", _MAX_INLINE_LEVELS)
        self._inline = (
            None if inline_levels is None else lit(inline_levels).cast("array<string>")
        )
        # Rebuild collected levels from the literal so that saving them does not rescan the training data.
        self.levels = (
            levels
            if inline_levels is None
            else create_single_row_df(levels.sparkSession, level=explode(self._inline))
        )

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "Codebook":
        return cls(df.select(col(column).alias("level")).dropna().distinct())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebook":
        return cls(spark.read.schema("level string").parquet(path))

    def encode(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Encode ``input_col`` into ``output_col``, preserving nulls."""
        if self._inline is not None:
            position = nullif(array_position(self._inline, col(input_col)), lit(0))
            num_levels = size(self._inline)
        else:
            indexed_levels = with_global_row_number(
                self.levels.toDF("_level"), "_position", ["_level"]
            )
            df = lookup_join(
                df.withColumn("_level", col(input_col)), indexed_levels, ["_level"]
            )
            position = col("_position")
            num_levels = indexed_levels.count()
        code = when(
            col(input_col).isNotNull(), fill_null(position - 1, num_levels).cast("int")
        )
        return df.withColumn(output_col, code).drop("_level", "_position")


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each column's mean and population standard deviation (0 for constant columns)."""

    moments: dict[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        unpivoted_df = df.unpivot([], list(columns), "name", "value")
        mean = avg("value")
        stddev = stddev_pop("value")
        stddev = when(stddev > _RELATIVE_TOLERANCE * F.abs(mean), stddev).otherwise(0.0)
        moments = dict(unpivoted_df.groupBy("name").agg(array(mean, stddev)).collect())
        return cls({name: moments.get(name, [0.0, 0.0]) for name in columns})

    def scaled(self, column: str) -> Column:
        mean, stddev = self.moments[column]
        return (col(column) - mean) / stddev if stddev else lit(0.0)

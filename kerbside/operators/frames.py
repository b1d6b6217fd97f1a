"""DataFrame utilities shared across reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from kerbside.functions.numeric import total
from kerbside.functions.rides import ALL
from kerbside.scratch import materialize


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(*named(**columns))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame from ``schema``. The optimizer detects that it is empty and prunes joins against it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def collect_distinct_values(rows: DataFrame, column: str, limit: int) -> list | None:
    """Collect a column's distinct non-null values in ascending order, or ``None`` if there are more than ``limit``."""
    values = [
        value for (value,) in rows.select(column).dropna().distinct().take(limit + 1)
    ]
    return sorted(values) if len(values) <= limit else None


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter that references it. Wrapping the expression in
    a generator prevents this.
    """
    return rows.withColumn(name, explode(array(expr)))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row summaries with disjoint columns into one row."""
    unioned_df = union_batches(*summaries)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def reindex_by_labels(summary: DataFrame, column: str, labels: Sequence) -> DataFrame:
    """Return exactly one row per label, with nulls for missing labels. ``summary`` must be unique on ``column``."""
    labels_df = create_single_row_df(
        summary.sparkSession, **{column: explode(lit(list(labels)))}
    )
    return labels_df.join(summary, column, "left")


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row without shuffling the data into a single partition."""
    rows = materialize(rows)
    totals = rows.agg(struct(*named(**aggregates))).scalar()
    return rows.withColumn("_totals", totals).select(*rows.columns, "_totals.*")


def with_group_percentage(
    summary: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``value_col`` as a percentage of its group total. Intended for aggregated data with one row per label."""
    return summary.withColumn(
        output_col,
        try_divide(
            100.0 * col(value_col), F.sum(value_col).over(Window.partitionBy(*keys))
        ),
    )


def rollup_hierarchy(
    rows: DataFrame, hierarchy: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum ``measures`` at every level of the ``hierarchy`` columns, e.g. for a treemap.

    Levels deeper than a row's ``depth`` are labelled ``All``. The grand total (depth 0) is present even for empty input.
    """
    sum_aggs = [total(name).alias(name) for name in measures]
    leaf_totals_df = (
        rows.select(*hierarchy, *named(**measures)).groupBy(*hierarchy).agg(*sum_aggs)
    )
    exploded_df = leaf_totals_df.withColumn(
        "depth", explode(sequence(lit(0), lit(len(hierarchy))))
    )
    label_cols = [
        when(col("depth") > level, col(name)).otherwise(ALL).alias(name)
        for level, name in enumerate(hierarchy)
    ]
    return (
        union_batches(
            exploded_df, create_single_row_df(rows.sparkSession, depth=lit(0))
        )
        .groupBy("depth", *label_cols)
        .agg(*sum_aggs)
    )

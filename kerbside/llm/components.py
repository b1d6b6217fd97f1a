"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from kerbside.operators.joins import Lookup
from kerbside.scratch import resolve_output_dir


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize the edges as Parquet. A checkpoint would carry Spark's growing size estimates across iterations."""
    spark = edges.sparkSession
    output_dir = resolve_output_dir(spark, None, "edges")
    edges.write.parquet(output_dir)
    return spark.read.schema(edges.schema).parquet(output_dir)


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``: the minimum neighbour of each edge's ``endpoint_col`` node, or null if none is smaller than it."""
    min_neighbours_df = edges.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("root").alias("lowest")
    )
    return Lookup.computed(min_neighbours_df, [endpoint_col]).join(edges)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star redirects each edge to the minimum neighbour of its smaller endpoint. Small-star then connects each
    node's smaller neighbours to their minimum.
    """
    has_smaller_neighbour = col("lowest").isNotNull()
    large_star_df = _with_min_neighbour(edges, "root").select(
        "node",
        coalesce("lowest", "root").alias("root"),
        has_smaller_neighbour.alias("moved"),
    )
    needs_merge = col("root") != col("lowest")
    small_star_df = _with_min_neighbour(large_star_df, "node").select(
        when(needs_merge, col("root")).otherwise(col("node")).alias("node"),
        col("lowest").alias("root"),
        (col("moved") | needs_merge).alias("moved"),
    )
    return small_star_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given ``left``/``right`` pairs, map each non-root ``node`` to its ``root``, the smallest node in its component.

    The edge count never grows, and a chain of n nodes converges in about log n iterations. No step collects a node's
    neighbours in a single task: minima are aggregated, and the edges of high-degree nodes are split before the join.
    """
    edges = pairs_df.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = _materialize_edges(
        edges.filter("node > root").distinct().withColumn("moved", lit(True))
    )
    while not edges.filter("moved").isEmpty():
        edges = _materialize_edges(_contract_edges(edges))
    return edges.drop("moved")

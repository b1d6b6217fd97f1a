"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Input tables have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null or its
vector is null, empty, all zeros, or has a null or non-finite component. Rows are deduplicated, and vectors are only
compared with others of the same dimension.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from kerbside.functions.numeric import fill_null
from kerbside.llm.vantage_tree import TopKSearch, build_tree
from kerbside.ml.vectors import as_matrix
from kerbside.operators.frames import named
from kerbside.operators.joins import Lookup
from kerbside.scratch import materialize
from kerbside.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

# Keep a shard's norms within a factor of sqrt(2). Much shorter vectors would cluster at a pole when mapped to a sphere.
_BANDS_PER_DOUBLING = 2
_MIN_SHARDS = 8


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_float32 = vectors_df.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = vectors_df.select(col("vec_id").cast("long"), embedding).withColumn(
        "norm", sqrt(squared_norm)
    )
    return df.filter(
        col("vec_id").isNotNull() & (col("norm") > 0) & (col("norm") < float("inf"))
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return as_matrix(table["embedding"]).astype(np.float64)


def _build_shard_tree(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    order, radii = build_tree(_to_embedding_matrix(shard))
    return (
        shard.take(order)
        .append_column("position", [np.arange(len(order))])
        .append_column("radius", [radii])
    )


def build_index(vectors_df: DataFrame, max_shard_values: int = 2**22) -> DataFrame:
    """Build an index of all valid vectors, each with its ``shard`` and its ``position`` and ``radius`` in that tree.

    Vectors with the same dimension and a similar norm are hash-partitioned into shards of up to about
    ``max_shard_values`` components, so identical vectors do not cause skew. The index can be saved as Parquet and reused.
    """
    norm_band = F.round(log2("norm") * _BANDS_PER_DOUBLING).cast("int")
    valid_df = _filter_valid_vectors(vectors_df).select(
        "vec_id", "embedding", *named(size=size("embedding"), band=norm_band)
    )
    valid_df = materialize(valid_df.distinct())
    # These windows process only one row per (size, band).
    even_shard_rows = F.sum("count").over(Window.partitionBy("size")) / _MIN_SHARDS
    n_shards = ceil(
        col("count") / ceil(least(even_shard_rows, max_shard_values / col("size")))
    )
    preceding_window = (
        Window.partitionBy("size")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    layout_df = valid_df.groupBy("size", "band").count().withColumn("shards", n_shards)
    layout_df = layout_df.withColumn(
        "first_shard", fill_null(F.sum("shards").over(preceding_window), 0)
    )
    shard = col("first_shard") + pmod(xxhash64("vec_id", "embedding"), col("shards"))
    banded_df = Lookup.computed(layout_df, ["size", "band"]).join(valid_df)
    sharded_df = banded_df.select("size", shard.alias("shard"), "vec_id", "embedding")
    schema = sharded_df.withColumns(
        {"position": lit(None).cast("long"), "radius": lit(None).cast("double")}
    ).schema
    return materialize(
        sharded_df.groupBy("size", "shard").applyInArrow(_build_shard_tree, schema)
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    relaxation: float = 2.0,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` neighbours, excluding itself: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    The score is the double-precision inner product of the original vectors, and ties go to the smaller id. The search
    is exact when ``relaxation`` is 1; larger values prune more and may miss neighbours (see :func:`recall`). Queries
    are cogrouped with shards in blocks of about ``block_rows``, so a task holds one shard and one block at a time.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("The relaxation and the number of neighbours are at least 1.")

    def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        results = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if tree.num_rows and query_block.num_rows:
            tree = tree.sort_by("position")
            searcher = TopKSearch(
                tree["vec_id"].to_numpy(),
                _to_embedding_matrix(tree),
                tree["radius"].to_numpy(),
                k,
            )
            results = searcher.run(
                query_block["vec_id"].to_numpy(),
                _to_embedding_matrix(query_block),
                relaxation,
            )
        return pa.table(list(results), names=["query_id", "vec_id", "score"])

    queries_df = materialize(
        _filter_valid_vectors(queries_df)
        .select("vec_id", "embedding", size("embedding").alias("size"))
        .distinct()
    )
    n_blocks = max(-(-queries_df.count() // block_rows), 1)
    shard_lookup = Lookup.computed(
        index_df.groupBy("size").agg(F.max("shard").alias("last_shard")), ["size"]
    )
    query_side = (
        shard_lookup.join(queries_df, "inner")
        .withColumn("block", pmod(F.hash("vec_id"), n_blocks))
        .withColumn("shard", explode(sequence(lit(0), "last_shard")))
    )
    index_side = index_df.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    group_keys = ("size", "shard", "block")
    n_partitions = get_shuffle_partitions(index_df.sparkSession)
    index_side, query_side = (
        side.repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for side in (index_side, query_side)
    )
    candidates_df = index_side.cogroup(query_side).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in the search results, or 1 if there are no exact neighbours."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(*join_keys).join(
        results_df.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return joined_df.agg(fill_null(avg(fill_null("hit", 0.0)), 1.0)).first()[0]

import numpy as np
import pytest

from kerbside.llm import jobs, neighbours
from kerbside.llm.vantage_tree import TopKSearch, build_tree
from tests.llm.support import read_sample_rows, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def find_nearest_brute_force(vectors, query_ids, k=20):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).cumsum(axis=1)[:, -1]
        order = [
            position
            for position in np.lexsort((ids, -scores))
            if ids[position] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[position], scores[position])
            for rank, position in enumerate(order, 1)
        )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_unrelaxed_search_is_exact_with_mixed_norms_and_many_ties(spark, as_if_huge):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 4)) * np.exp(rng.normal(size=(6000, 1)))
    matrix[::3] = [9, 9, 0, 1]
    vectors = dict(enumerate(matrix.tolist(), -50))
    vectors_df = table(spark, VECTORS_SCHEMA, list(vectors.items()))
    index = neighbours.build_index(vectors_df)
    queries = vectors_df.filter("vec_id % 100 = 0")
    exact_df = neighbours.search(index, queries, relaxation=1, block_rows=25)
    assert index.count() == 6000
    assert collect_sorted_rows(exact_df) == list(
        find_nearest_brute_force(vectors, range(0, 5950, 100))
    )
    assert neighbours.recall(neighbours.search(index, queries), exact_df) >= 0.9


def test_sample_search_meets_target_recall_with_exact_scores(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    exact_rows = list(
        find_nearest_brute_force(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0]
        )
    )
    result_df = jobs.nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual, expected = (
        {(query, vec_id, score) for query, _, vec_id, score in rows}
        for rows in (collect_sorted_rows(result_df), exact_rows)
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_pruning_and_relaxation_reduce_comparisons():
    points = np.random.default_rng(1).normal(size=(20_000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    order, radii = build_tree(points)
    comparisons, pairs = [], []
    for relaxation in (1, 2):
        search = TopKSearch(order, points[order], radii, count=10)
        pairs.append(
            set(zip(*search.run(np.arange(200), points[:200], relaxation)[:2]))
        )
        comparisons.append(search.comparisons)
    assert 1.5 * comparisons[1] < comparisons[0] < 0.25 * 200 * 20_000
    assert len(pairs[0] & pairs[1]) >= 0.9 * len(pairs[0])


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (2, [-1.0, 0.0]),
        (3, [1.0] * 5000),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows + list(enumerate(invalid_vectors, 10)))
    )
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, -1.0)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    index = neighbours.build_index(empty_df)
    assert neighbours.search(index, empty_df).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        neighbours.search(index, empty_df, relaxation=0.5)

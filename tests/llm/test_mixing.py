from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from kerbside.functions.numeric import lookup
from kerbside.llm import jobs, mixing
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support.compare import as_mapping, as_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, kind string, lang string, source string"
SUPPLY_SCHEMA = "domain string, lang string, source string, n_docs long, supply long"


def make_recipe(budget, max_epochs=1, seed=0):
    levels = [
        mixing.MixLevel(
            "domain", col("kind"), lookup("domain", {"web": 3, "banned": 0}, 1)
        ),
        mixing.MixLevel("lang", col("lang"), lit(1)),
        mixing.MixLevel(
            "source", col("source"), when(col("source") != "unweighted", 1)
        ),
    ]
    return mixing.Recipe(levels, mixing.word_count("text"), budget, max_epochs, seed)


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (32, {"a": 6, "b": 6, "c": 12, "d": 8}),
        (160, {"a": 10, "b": 50, "c": 60, "d": 40}),
        (400, {"a": 10, "b": 100, "c": 190, "d": 100}),
        (1000, {"a": 10, "b": 100, "c": 200, "d": 690}),
        (10**15, {"a": 10, "b": 100, "c": 200, "d": 10**13 + 1}),
    ],
)
def test_redistributes_unused_budget_to_siblings_before_parent(spark, budget, expected):
    leaves = [
        ("web", "en", "a", 1, 10),
        ("web", "en", "b", 1, 100),
        ("web", "de", "c", 1, 200),
    ]
    leaves += [
        ("books", "en", "d", 1, 10**13 + 1),
        ("banned", "en", "e", 1, 500),
        ("web", "de", "unweighted", 1, 500),
    ]
    budgets_df = mixing.compute_leaf_budgets(
        table(spark, SUPPLY_SCHEMA, leaves), make_recipe(budget)
    )
    assert as_mapping(budgets_df, "source", "budget") == expected


def test_fills_each_leaf_budget_in_seeded_epoch_order(spark, as_if_huge):
    rng = Random(0)
    rows = [
        (
            n,
            generate_text(rng.randint(1, 30), n),
            *map(rng.choice, (["web", "books"], ["en"] * 4 + ["de"], "aaaaaabc")),
        )
        for n in range(900)
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    recipe = make_recipe(20_011, max_epochs=3, seed=7)
    assigned_df = recipe.place(docs_df)
    supply_df = assigned_df.groupBy(*recipe.path).agg(F.sum("n_tokens").alias("supply"))
    budgets = {
        row[:3]: row[-1]
        for row in as_tuples(mixing.compute_leaf_budgets(supply_df, recipe))
    }
    assert sum(budgets.values()) == 20_011
    candidates_df = assigned_df.withColumn("epoch", explode(lit([0, 1, 2]))).withColumn(
        "draw", recipe.draw("epoch")
    )
    expected = []
    for *leaf, epoch, _, doc_id, num_tokens in as_tuples(
        candidates_df, *recipe.path, "epoch", "draw", "doc_id", "n_tokens"
    ):
        if budgets[tuple(leaf)] > 0:
            budgets[tuple(leaf)] -= num_tokens
            expected.append((doc_id, epoch, rows[doc_id][1], "extra"))
    mix_df = mixing.mix_sources(docs_df, recipe)
    assert set(Counter(doc_id for doc_id, *_ in expected).values()) == {1, 2, 3}
    assert as_tuples(
        mix_df, "doc_id", "epoch", "document.text", "document.n_tokens"
    ) == sorted(expected)
    assert mix_df.select("document.*").dtypes == docs_df.dtypes


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "web", "en", "a"),
        (2, " ", "web", "en", "a"),
        (None, "no id", "web", "en", "a"),
    ]
    rows += [(3, "two words", None, None, None)] * 2 + [
        (4, "long " * 200_000, "web", "en", "a")
    ]
    mix_df = mixing.mix_sources(table(spark, DOCUMENTS_SCHEMA, rows), make_recipe(1.0))
    assert as_tuples(mix_df, "doc_id", "source", "n_tokens") == [
        (3, "unknown", 2),
        (3, "unknown", 2),
        (4, "a", 200_000),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.mix_sources(table(spark, DOCUMENTS_SCHEMA, []), make_recipe(0.5)).count()
        == 0
    )


def test_sample_mix_meets_budget_without_python_udfs(spark, sample_dir):
    word_counts = {
        row["doc_id"]: len(row["text"].split())
        for row in read_sample_rows(sample_dir, "documents")
    }
    mix_df = jobs.training_mix(spark, sample_dir)
    counts_by_leaf = defaultdict(list)
    for *leaf, _, _, doc_id in as_tuples(
        mix_df, "domain", "lang", "source", "epoch", "draw", "doc_id"
    ):
        counts_by_leaf[tuple(leaf)].append(word_counts[doc_id])
    budget = round(0.9 * sum(word_counts.values()))
    assert (
        sum(sum(counts[:-1]) for counts in counts_by_leaf.values())
        < budget
        <= sum(map(sum, counts_by_leaf.values()))
    )
    assert "Python" not in mix_df._jdf.queryExecution().executedPlan().toString()

"""Mix sources to target weights by allocating a token budget over a hierarchy such as domain, language and source.

Each node splits its budget among its children by weight. Budget that a child cannot fill within the epoch limit is
redistributed to its siblings, and reaches the parent's siblings only when all of them are exhausted. Each leaf then
samples documents epoch by epoch, in a separate seeded order for each epoch, until its budget is met. All steps use
built-in Spark expressions, and only ids and token counts are shuffled, not document contents.

Null labels become ``unknown``. Nodes with a null, NaN or non-positive weight get no budget. Rows with no ``doc_id``
or no tokens are never selected, and rows with the same ``doc_id`` in a leaf are selected together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from kerbside.functions.numeric import number, fill_null, total
from kerbside.operators.frames import named
from kerbside.operators.joins import Lookup
from kerbside.scratch import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def word_count(col_name: str) -> Column:
    """Count tokens without a tokenizer, treating ASCII whitespace as the delimiter."""
    return fill_null(regexp_count(col(col_name).cast("string"), lit(r"\S+")), 0)


@dataclass(frozen=True)
class MixLevel:
    """One level of the mixing hierarchy.

    ``label`` assigns a document to a node and may reference its columns and ``n_tokens``. ``weight`` is relative to the
    node's siblings and may reference this and higher levels by name, as well as ``supply``, the node's total tokens.
    """

    name: str
    label: Column
    weight: Column


@dataclass(frozen=True)
class Recipe:
    """Mixing configuration. ``budget`` is a token count if it is an int, or a fraction of the corpus if it is a float."""

    levels: Sequence[MixLevel]
    tokens: Column
    budget: int | float = 1.0
    max_epochs: int = 4
    seed: int = 0

    @property
    def path(self) -> list[str]:
        return [level.name for level in self.levels]

    def place(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's labels, ``doc_id`` and ``n_tokens``, with the original row as a ``document`` struct."""
        struct_col = "_" * max(map(len, docs_df.columns)) + "row"
        counted_df = docs_df.withColumns(
            {
                struct_col: struct("*"),
                "n_tokens": greatest(self.tokens.cast("long"), lit(0)),
            }
        )
        labels = [
            fill_null(level.label.cast("string"), "unknown").alias(level.name)
            for level in self.levels
        ]
        # The explode stops the optimizer from inlining the count into every filter and join key that uses it.
        exploded_df = counted_df.withColumn("n_tokens", explode(array("n_tokens")))
        labelled_df = exploded_df.select(
            *labels, "doc_id", "n_tokens", col(struct_col).alias("document")
        )
        return labelled_df.filter(col("doc_id").isNotNull() & (col("n_tokens") > 0))

    def draw(self, epoch_col: str) -> Column:
        """Return a document's seeded sort key within an epoch, in the range [0, 2^63)."""
        return shiftrightunsigned(
            xxhash64(lit(self.seed), col(epoch_col).cast("long"), "doc_id"), 1
        )


def _allocate_budget(
    children_df: DataFrame, parent_cols: Sequence[str], level_col: str
) -> DataFrame:
    """Allocate ``available`` tokens by weight, capped at each child's capacity, as integers that sum exactly.

    Children are ordered by capacity per unit of weight. Each yields a candidate rate: the budget left once its
    predecessors are at capacity, divided by the remaining weight. The highest candidate rate exhausts the budget.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    saturation_rate = col("capacity") / col("weight")
    weight = col("weight")
    asc_window = sibling_window.orderBy(saturation_rate, level_col)
    desc_window = sibling_window.orderBy(saturation_rate.desc(), col(level_col).desc())
    remaining = col("available") - fill_null(
        F.sum("capacity").over(asc_window.rowsBetween(*_PRECEDING_FRAME)), 0
    )
    running_total, previous_total = (
        F.round(fill_null(F.sum("share").over(asc_window.rowsBetween(*frame)), 0))
        for frame in (_CUMULATIVE_FRAME, _PRECEDING_FRAME)
    )
    return (
        children_df.withColumn(
            "proposal",
            remaining / F.sum(weight).over(desc_window.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .withColumn(
            "share", least("capacity", weight * F.max("proposal").over(sibling_window))
        )
        .withColumn("budget", (running_total - previous_total).cast("long"))
    )


def compute_leaf_budgets(leaf_stats_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Add ``budget`` to each leaf's row of labels, ``n_docs`` and ``supply``. Leaves with no weight are dropped.

    The budgets sum to the recipe's budget, or to the corpus capacity if that is smaller. Only one row per node is
    processed, and a task handles at most one node's children at a time.
    """
    target_tokens = recipe.budget
    if isinstance(target_tokens, float):
        target_tokens = round(
            target_tokens * leaf_stats_df.agg(total("supply")).first()[0]
        )
    level_dfs = []
    nodes_df = leaf_stats_df.withColumn("capacity", col("supply") * recipe.max_epochs)
    for depth in reversed(range(len(recipe.levels))):
        nodes_df = nodes_df.withColumn("weight", number(recipe.levels[depth].weight))
        level_dfs.insert(0, nodes_df.filter("weight > 0"))
        usable_capacity = total(when(col("weight") > 0, col("capacity")))
        nodes_df = nodes_df.groupBy(*recipe.path[:depth]).agg(
            *named(supply=F.sum("supply"), capacity=usable_capacity)
        )
    allocated_df = _allocate_budget(
        level_dfs[0].withColumn("available", lit(target_tokens)), [], recipe.path[0]
    )
    for depth, level_df in enumerate(level_dfs[1:], 1):
        parent_cols = recipe.path[:depth]
        parent_budgets_df = allocated_df.select(
            *parent_cols, col("budget").alias("available")
        )
        allocated_df = _allocate_budget(
            level_df.join(parent_budgets_df, parent_cols),
            parent_cols,
            recipe.path[depth],
        )
    return allocated_df.select(*leaf_stats_df.columns, "budget")


def _find_cutoff_step(
    df: DataFrame, leaf_cols: Sequence[str], step_col: str
) -> DataFrame:
    """Find the step at which each leaf's running token total reaches ``missing``, and the shortfall before that step."""
    steps_df = df.groupBy(*leaf_cols, step_col, "missing").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = fill_null(
        F.sum("n_tokens").over(
            Window.partitionBy(*leaf_cols)
            .orderBy(step_col)
            .rowsBetween(*_PRECEDING_FRAME)
        ),
        0,
    )
    steps_df = steps_df.withColumn("missing", col("missing") - preceding_tokens)
    return steps_df.filter("missing BETWEEN 1 AND n_tokens").select(
        *leaf_cols, step_col, "missing"
    )


def _compute_leaf_cutoffs(token_counts_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each leaf's ``whole_epochs`` and the ``last_draw`` to include from the following partial epoch.

    To avoid sorting a whole leaf, its n draws are aggregated into sqrt(n) range buckets and only the bucket containing
    the cutoff is searched. A task therefore sees about sqrt(n) rows, even if one leaf holds most of the corpus.
    """
    leaf_cols = recipe.path
    leaf_stats_df = materialize(
        token_counts_df.groupBy(*leaf_cols).agg(
            *named(n_docs=count("*"), supply=F.sum("n_tokens"))
        )
    )
    plans_df = compute_leaf_budgets(leaf_stats_df, recipe).selectExpr(
        *leaf_cols,
        "budget div supply AS whole_epochs",
        "budget % supply AS missing",
        "ceil(sqrt(n_docs)) AS ranges"
    )
    leaf_lookup = Lookup.computed(plans_df, leaf_cols)
    draws_df = leaf_lookup.join(token_counts_df, "inner").withColumn(
        "draw", recipe.draw("whole_epochs")
    )
    draws_df = draws_df.withColumn(
        "range", floor(col("draw") / 2.0**63 * col("ranges"))
    )
    cutoff_range_lookup = Lookup.computed(
        _find_cutoff_step(draws_df, leaf_cols, "range"), [*leaf_cols, "range"]
    )
    cutoffs_df = _find_cutoff_step(
        cutoff_range_lookup.join(draws_df.drop("missing"), "inner"), leaf_cols, "draw"
    )
    return leaf_lookup.rows.join(cutoffs_df, leaf_cols, "left").select(
        *leaf_cols, "whole_epochs", col("draw").alias("last_draw")
    )


def mix_sources(docs_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row per sample with its labels, ``doc_id``, ``n_tokens``, ``epoch``, ``draw`` and ``document``.

    Each leaf is sampled in order of ``epoch`` (zero-based) and ``draw``, up to and including the document that fills
    its budget. Documents are never truncated, so a leaf may exceed its budget by less than one document. ``document``
    is a struct of the entire input row, regardless of its column names.
    """
    labelled_df = recipe.place(docs_df)
    cutoff_lookup = Lookup.computed(
        _compute_leaf_cutoffs(materialize(labelled_df.drop("document")), recipe),
        recipe.path,
    )
    n_epochs = col("whole_epochs") + fill_null(
        (recipe.draw("whole_epochs") <= col("last_draw")).cast("long"), 0
    )
    return (
        cutoff_lookup.join(labelled_df, "inner")
        .withColumn(
            "epoch",
            explode(when(n_epochs > 0, sequence(lit(0), n_epochs.cast("int") - 1))),
        )
        .select(
            *recipe.path,
            "doc_id",
            "n_tokens",
            "epoch",
            recipe.draw("epoch").alias("draw"),
            "document"
        )
    )

"""Render chat logs as training text, dropping conversations that are prefixes of longer ones.

Many services log the whole conversation again after every turn, so a chat of n turns is stored n times, each copy a
prefix of the next. Only the maximal conversations are rendered here. All steps are built-in Spark expressions.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows with a
null ``conv_id`` are dropped. A null role defaults to ``unknown``, null text to an empty string, and null turn numbers
sort last. Duplicate rows are removed; distinct rows with the same turn number are all kept, ordered by role and digest.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from kerbside.functions.numeric import fill_null
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordering import with_preceding_sum
from kerbside.scratch import materialize

_MAX_TURN_INDEX = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not self.closing:
            raise ValueError(
                "A template needs a closing, or turns would run into each other."
            )

    def render(self, role: Column, text: Column) -> Column:
        return concat(
            lit(self.opening), role, lit(self.separator), text, lit(self.closing)
        )


CHATML = ChatTemplate()


def _normalize_turns(turns: DataFrame) -> DataFrame:
    normalized_df = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        fill_null(col("turn").cast("long"), _MAX_TURN_INDEX).alias("turn"),
        fill_null(col("role").cast("string"), "unknown").alias("role"),
        fill_null(col("text").cast("string"), "").alias("text"),
    )
    return normalized_df.withColumn(
        "digest",
        sha2(concat_ws(":", length("role"), "role", "text"), 256).substr(1, 32),
    )


def _hash_term(offset_col: str, digest_col: str) -> Column:
    """Return an 88-bit hash of a turn's offset and digest. Billions of these can be summed without overflow."""
    hex_hash = sha2(concat_ws(":", offset_col, digest_col), 256)
    high, low = (
        conv(hex_hash.substr(start, 11), 16, 10).cast("decimal(14,0)")
        for start in (1, 12)
    )
    return (high * lit(2**44).cast("decimal(14,0)") + low).cast("decimal(28,0)")


def compute_prefix_hashes(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return each distinct turn's rendered ``offset``, hash ``term`` and prefix hash (``before``), without its text.

    The rolling hash of a prefix is the sum of its turns' terms. Sums can be computed in chunks, so even a skewed
    conversation with a third of all rows is distributed across the cluster. Turn numbers only determine the order and
    need not match between conversations.
    """
    rendered_length = length(template.render(col("role"), col("text")))
    metadata_df = materialize(
        _normalize_turns(turns)
        .select("conv_id", "turn", "role", "digest", rendered_length.alias("size"))
        .distinct()
    )
    window_kwargs = {"keys": ["conv_id"], "order": ["turn", "role", "digest"]}
    terms_df = with_preceding_sum(
        metadata_df, "offset", col("size"), **window_kwargs
    ).withColumn("term", _hash_term("offset", "digest"))
    return with_preceding_sum(terms_df, "before", col("term"), **window_kwargs).drop(
        "role", "size"
    )


def find_maximal_conversations(hashes_df: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of every conversation that is not a prefix of a longer one.

    Takes the output of :func:`compute_prefix_hashes`. Identical conversations are deduplicated to the smallest ID, and
    ``copies`` holds their count.
    """
    conversation_hashes_df = hashes_df.groupBy("conv_id").agg(
        F.sum("term").alias("hash")
    )
    deduplicated_df = conversation_hashes_df.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    proper_prefixes_df = (
        hashes_df.filter("offset > 0").select(col("before").alias("hash")).distinct()
    )
    return deduplicated_df.join(proper_prefixes_df, "hash", "left_anti").drop("hash")


def _compute_trained_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc.end + length(template.render(turn.role, turn.text))
        span = struct(
            (end - length(turn.text) - len(template.closing)).alias("start"),
            end.alias("end"),
        )
        spans = when(
            turn.role == template.trained_role, array_append(acc.spans, span)
        ).otherwise(acc.spans)
        return struct(end.alias("end"), spans.alias("spans"))

    initial_value = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return aggregate(turns, initial_value, accumulate_spans).spans


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, part_chars: int = 1_000_000
) -> DataFrame:
    """Render the maximal conversations: ``conv_id``, ``part``, ``copies``, ``n_turns``, ``text``, ``trained_spans``.

    A conversation is normally one row, part 0. To bound row size, a turn that starts at character c is assigned to
    part ``c // part_chars``; concatenating the parts in order gives the full text. ``trained_spans`` is the loss mask:
    half-open code point ranges within the part, covering each reply of the trained role and its closing delimiter.
    """
    hashes_df = materialize(compute_prefix_hashes(turns, template)).withColumn(
        "part", floor(col("offset") / part_chars)
    )
    maximal_parts_df = (
        hashes_df.select("conv_id", "part")
        .distinct()
        .join(find_maximal_conversations(hashes_df), "conv_id")
    )
    join_keys = ["conv_id", "turn", "digest"]
    grouped_turns_df = (
        lookup_join(
            _normalize_turns(turns),
            hashes_df.filter("part > 0").select(*join_keys, "part"),
            join_keys,
        )
        .groupBy("conv_id", fill_null("part", 0).alias("part"))
        .agg(
            sort_array(collect_set(struct("turn", "role", "digest", "text"))).alias(
                "turns"
            )
        )
    )
    return grouped_turns_df.join(maximal_parts_df, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        "copies",
        size("turns").alias("n_turns"),
        array_join(
            transform("turns", lambda turn: template.render(turn.role, turn.text)), ""
        ).alias("text"),
        _compute_trained_spans(col("turns"), template).alias("trained_spans"),
    )

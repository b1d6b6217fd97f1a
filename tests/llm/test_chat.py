"""Tests for conversation formatting. All chat turns in this module are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from kerbside.llm import jobs
from kerbside.llm.chat import ChatTemplate, format_conversations
from tests.llm.support import read_sample_rows, table, with_conflicting_columns
from tests.support.compare import as_mapping, as_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(opening="", separator=":", closing=";")


def render_maximal_chats_brute_force(rows):
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        chats[conv_id].append((role, text))

    def is_superseded(conv_id, turns):
        prefix_matches = (
            other_id
            for other_id, other_turns in chats.items()
            if other_turns[: len(turns)] == turns
        )
        return any(
            chats[other_id] != turns or other_id < conv_id
            for other_id in prefix_matches
        )

    return {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        for conv_id, turns in chats.items()
        if not is_superseded(conv_id, turns)
    }


def test_renders_only_maximal_conversations(spark, as_if_huge):
    rng = Random(1)
    rows = [
        (
            conv_id,
            conv_id + 2 * turn,
            rng.choice(["user", "assistant"]),
            rng.choice("ab"),
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 4))
    ]
    expected = render_maximal_chats_brute_force(rows)
    assert 20 < len(expected) < 100
    turns_df = with_conflicting_columns(table(spark, TURNS_SCHEMA, rows + rows[:40]))
    assert as_mapping(format_conversations(turns_df), "conv_id", "text") == expected


def test_sample_matches_brute_force_without_python_udfs(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    rendered_df = jobs.formatted_conversations(spark, sample_dir)
    assert as_mapping(
        rendered_df, "conv_id", "text"
    ) == render_maximal_chats_brute_force(rows)
    assert "Python" not in rendered_df._jdf.queryExecution().executedPlan().toString()


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "u"),
        (1, 1, "assistant", "é😀"),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 0, "a", "b:c"),
        (3, 0, "a:b", "c"),
        (5, 7, "a", "b:c"),
    ]
    rendered_df = format_conversations(table(spark, TURNS_SCHEMA, rows), PLAIN_TEMPLATE)
    assert as_tuples(
        rendered_df, "conv_id", "copies", "n_turns", "text", "trained_spans"
    ) == [
        (
            1,
            1,
            4,
            "unknown:;assistant:é😀;user:u;user:last;",
            [{"start": 19, "end": 22}],
        ),
        (2, 2, 1, "a:b:c;", []),
        (3, 1, 1, "a:b:c;", []),
    ]


def test_splits_large_conversation_losslessly_into_bounded_parts_and_drops_its_prefixes(
    spark, as_if_huge
):
    texts = [f"turn {turn}" for turn in range(900)] + ["long " * 100_000]
    rows = [
        (conv_id, turn, "user", texts[turn])
        for conv_id, size in enumerate([3, 901, 700])
        for turn in range(size)
    ]
    rendered_df = format_conversations(
        table(spark, TURNS_SCHEMA, rows), PLAIN_TEMPLATE, part_chars=1000
    )
    parts = as_tuples(rendered_df, "conv_id", "part", "text")
    assert {conv_id for conv_id, _, _ in parts} == {1}
    assert "".join(text for _, _, text in parts) == "".join(
        f"user:{text};" for text in texts
    )
    assert max(len(text) for _, _, text in parts[:-1]) < 1020


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(table(spark, TURNS_SCHEMA, [])).count() == 0


def test_template_rejects_empty_closing_delimiter():
    with pytest.raises(ValueError, match="closing"):
        ChatTemplate(closing="")

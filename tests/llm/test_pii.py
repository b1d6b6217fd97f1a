"""Tests for PII detection and redaction. All addresses, numbers, keys and passwords are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import jobs, pii, pii_patterns
from kerbside.llm.boosting import CalibratedForest
from kerbside.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support.compare import as_tuples

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    " ",
    *"a _ @ b.c . - + ( 1 0255 256 1.2.3 4111111111111111 55501 é ٣".split(),
]


def is_valid(kind, value):
    digits = [int(character) for character in value if character in "0123456789"]
    luhn_sum = sum(
        digit if position % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for position, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def find_base_spans_brute_force(text):
    matches = [
        (kind, match)
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [generate_text(80, seed) for seed in range(50)])


@pytest.fixture(scope="module")
def model(corpus):
    return pii.SpanModel.fit(generate_synthetic_examples(corpus))


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert sorted(
        pii_patterns.find_base_spans(text), key=pii_patterns.in_text_order
    ) == find_base_spans_brute_force(text)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, " at ", " dot ", "[dot]", ". ", "ABCDEFGH"]),
        max_size=8,
    ).map("".join)
)
def test_prefilter_has_no_false_negatives(text):
    if not pc.match_substring_regex(text, pii_patterns.PREFILTER_PATTERN).as_py():
        assert not [
            *pii_patterns.find_base_spans(text),
            *pii_patterns.find_candidates(text),
        ]


def test_sample_includes_base_spans_and_has_no_spans_in_texts_without_numbers_or_keys(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = jobs.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        base_spans = find_base_spans_brute_force(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASE_PATTERNS] == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search(r"\d\d|AKIA", texts[row.doc_id])


def test_model_has_high_recall_and_precision_on_unseen_examples(corpus, model):
    examples = generate_synthetic_examples(corpus, 1500, seed=99).collect()
    predictions = model.find([example.text for example in examples])
    expected = {
        (index, *span)
        for index, example in enumerate(examples)
        for span in example.spans
    }
    actual = {
        (n, s["kind"], s["start"], s["end"]): s["is_base"]
        for n, spans in enumerate(predictions)
        for s in spans
    }
    model_spans = {span for span, is_base in actual.items() if not is_base}
    assert len(expected & actual.keys()) > 0.95 * len(expected) and len(
        model_spans & expected
    ) > 0.97 * len(model_spans)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("Write to jo.doe@example.org or 192.0.2.7.", "Write to [EMAIL] or [IP]."),
        ("I am jodoe at example dot com on most days", "I am [EMAIL] on most days"),
        ("Please call (202) 555-0143 today", "Please call [PHONE] today"),
        ("both +1 (202) 555-0143 4111111111111111 here", "both [PHONE] [CARD] here"),
        (
            "SSN 219-09-9999, IBAN GB82 WEST 1234 5698 7654 32 please",
            "SSN [NATIONAL_ID], IBAN [IBAN] please",
        ),
        ("set password=0f3c9a7be2d41c88 first", "set password=[SECRET] first"),
        (
            "see commit 0f3c9a7be2d41c880f3c9a7be2d41c88 of 2024-03-15, order 2025550143, version 2.0",
            None,
        ),
        ("We met at noon.Then ISBN 978-3-161-48410-0 cost 1 250 000 at 12:30:05", None),
    ],
)
def test_redaction_depends_on_format_and_context(spark, model, text, redacted):
    assert pii.redact_personal_data(documents(spark, [text]), model).first().text == (
        redacted or text
    )


def test_handles_edge_case_rows_and_scans_long_texts_in_full(spark, model):
    long_text = (
        "a" * 300_000 + " " + "7" * 300_000 + " " + "@" * 50_000 + " 😀 jo@example.org"
    )
    rows = [(1, None), (2, ""), (3, long_text), (None, "jo@example.org"), (2, "")]
    result_df = pii.find_personal_data(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)), model
    )
    assert as_tuples(result_df, "doc_id", "spans.end") == [
        (1, []),
        (2, []),
        (2, []),
        (3, [len(long_text)]),
        (None, [14]),
    ]
    assert (
        pii.redact_personal_data(documents(spark, [None]), model).first().text is None
    )


def test_handles_empty_corpus_and_empty_training_set(spark):
    empty_df = documents(spark, [])
    untrained_model = pii.SpanModel.fit(generate_synthetic_examples(empty_df, count=0))
    assert pii.find_personal_data(empty_df, untrained_model).count() == 0
    assert [
        span["kind"]
        for span in untrained_model.find(["jo@example.org, call 202-555-0143"])[0]
    ] == ["email"]


def test_forest_learns_feature_interaction_and_threshold_generalizes():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (9000, 5)).astype(float)
    true_probabilities = np.select(
        [(features[:, 0] > 1) & (features[:, 1] > 1), features[:, 2] > 2],
        [0.98, 0.6],
        0.05,
    )
    labels = (rng.random(9000) < true_probabilities).astype(int)
    classifier = CalibratedForest.fit(
        features[:6000], labels[:6000], np.arange(6000) % 3 == 0, precision=0.95
    )
    probabilities = classifier.chances(features[6000:])
    assert np.abs(probabilities - true_probabilities[6000:]).mean() < 0.05
    assert (
        classifier.threshold > 0.6
        and labels[6000:][probabilities >= classifier.threshold].mean() > 0.92
    )

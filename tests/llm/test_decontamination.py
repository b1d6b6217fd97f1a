import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from kerbside.llm import decontamination, jobs
from kerbside.llm.decontamination import Benchmark
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support.compare import as_tuples

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def compute_overlap_brute_force(docs, items, size=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - size + 1, bool(words))):
            ngram_index[tuple(words[start : start + size])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        )


def test_sample_matches_brute_force(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    )
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, num_words, num_matched, item_ids, is_contaminated in compute_overlap_brute_force(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert as_tuples(jobs.benchmark_overlap(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("broadcast_bytes", "multiplier"), [(2**20, 0), (2000, 0x9E3779B97F4A7C15)]
)
def test_result_is_unaffected_by_hash_collisions_or_broadcast_sharding(
    spark, monkeypatch, broadcast_bytes, multiplier
):
    monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(multiplier))
    rng = Random(0)

    def make_random_text(num_words):
        return "".join(
            rng.choice("aAbcÉé7") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [(n, make_random_text(rng.randint(2, 7))) for n in range(25)] + [
        (30, None),
        (31, "?!"),
        (None, "orphan"),
    ]
    items += [items[0], (100, items[1][1]), (32, generate_text(700, 1))]
    texts = [make_random_text(rng.randint(0, 30)) for _ in range(80)] + [
        None,
        "",
        "An ORPHAN.",
        f"so {generate_text(700, 1)}",
    ]
    docs = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, "orphan")]
    benchmark = Benchmark(
        with_conflicting_columns(table(spark, ITEMS_SCHEMA, items)), 4, broadcast_bytes
    )
    result_df = decontamination.find_contamination(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, docs)), benchmark
    )
    assert as_tuples(result_df) == list(
        compute_overlap_brute_force(docs, items, size=4)
    )


def test_removes_only_contaminated_spans_or_documents(spark):
    benchmark = Benchmark(
        table(spark, ITEMS_SCHEMA, [(1, "one two three four"), (2, "café")]),
        window_words=3,
    )
    long_text = generate_text(300_000, 1)
    texts = [
        "é One, two; THREE four! five café",
        "one two",
        "three four",
        None,
        f"{long_text} two three four",
        "café",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark)
    redacted_df = decontamination.remove_contaminated_spans(docs_df, benchmark)
    assert filtered_df.dtypes == redacted_df.dtypes == docs_df.dtypes
    assert as_tuples(filtered_df, "doc_id", "text") == [
        (1, "one two"),
        (2, "three four"),
        (3, None),
    ]
    assert as_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(["é ! five ", *texts[1:4], f"{long_text} ", ""])
    )


def test_empty_inputs_report_no_contamination(spark):
    empty_benchmark = Benchmark(table(spark, ITEMS_SCHEMA, []))
    single_item_benchmark = Benchmark(table(spark, ITEMS_SCHEMA, [(1, "a")]))
    assert as_tuples(
        decontamination.find_contamination(documents(spark, ["a b"]), empty_benchmark)
    ) == [(0, 2, 0, [], False)]
    assert (
        decontamination.find_contamination(
            documents(spark, []), single_item_benchmark
        ).count()
        == 0
    )

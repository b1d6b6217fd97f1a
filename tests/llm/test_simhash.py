import re
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import xxhash

from kerbside.llm import jobs, simhash
from kerbside.llm.components import connected_components
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support.compare import as_mapping, as_tuples, as_values


def compute_fingerprint_brute_force(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_duplicate_groups_brute_force(texts):
    fingerprints = {
        doc_id: compute_fingerprint_brute_force(text) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, fingerprints[doc_id], min(groups[doc_id]))
        for doc_id in sorted(fingerprints)
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = find_duplicate_groups_brute_force(
        {
            row["doc_id"]: row["text"]
            for row in read_sample_rows(sample_dir, "documents")
        }
    )
    actual = as_tuples(jobs.near_duplicates(spark, sample_dir))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    ]


def test_edge_cases_and_large_groups_match_brute_force_and_are_deduplicated(
    spark, as_if_huge
):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b",
        "a\x0bb",
        "a b",
        generate_text(70_000, 1),
    ]
    texts += [generate_text(500, 2)] * 40 + [
        f"{generate_text(500, 2)} {generate_text(3, seed)}" for seed in range(40)
    ]
    expected = find_duplicate_groups_brute_force(dict(enumerate(texts)))
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*enumerate(texts), (3, "One"), (None, "no id")])
    )
    actual = [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root in as_tuples(
            simhash.find_near_duplicate_groups(docs)
        )
    ]
    assert actual == sorted([*expected, expected[3]])
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert as_values(deduplicated_df, "doc_id") == sorted(
        {root for _, _, root in expected}
    )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (2, 4), (3, 8), (4, 16)]
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, max_distance, segment_bits
):
    rng = Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flippable_bits = [0, 1, 2, 3, 17, 40, 62, 63]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
        for _ in range(40)
    ]
    fingerprints = sorted(
        {(centre ^ mask ^ 2**63) - 2**63 for centre in centres for mask in flip_masks}
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = table(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    assert (
        as_tuples(
            simhash.find_similar_fingerprint_pairs(
                fingerprints_df, max_distance, segment_bits
            )
        )
        == expected_pairs
    )


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
        (2000, 1000),
    ]
    roots = as_mapping(
        connected_components(table(spark, "left long, right long", edges)),
        "node",
        "root",
    )
    assert roots == dict.fromkeys(range(-99, 100), -100) | dict.fromkeys(
        [*range(1001, 1300), 2000], 1000
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0

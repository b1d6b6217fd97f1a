import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm import jobs, range_coder, token_files
from kerbside.llm.tokenizing import TextEncoder
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    read_sample_rows,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support.compare import as_tuples

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "a",
    "é",
    "×",
    "語",
]
FRAGMENTS += ["😀", "1", "'", "'s", "ll", ".", "!", "—", "\0", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def forgetful_encoder():
    return TextEncoder(get_tokenizer_path(), memory_bytes=2000)


def build_token_stream_brute_force(tokenizer, docs):
    offset = 0
    for doc_id, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        yield doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids
        offset += len(ids)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(
    library, forgetful_encoder, texts
):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids, lengths = forgetful_encoder.encode([text.encode() for text in texts])
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    text = "Mixed CASE,  and more."
    ids, _ = TextEncoder(tokenizer_path).encode([text.encode(), b""])
    assert (
        ids.tolist()
        == Tokenizer.from_file(tokenizer_path)
        .encode(text, add_special_tokens=False)
        .ids
    )


@pytest.mark.parametrize("vocabulary", [1, 2, 50_257, range_coder.MAX_VOCABULARY])
@pytest.mark.parametrize("count", [0, 1, 385, 30_000])
def test_range_coder_round_trip_is_lossless(vocabulary, count):
    rng = np.random.default_rng(count)
    uniform = rng.integers(vocabulary, size=count)
    skewed = vocabulary - 1 - rng.zipf(1.5, count) % vocabulary
    ids = np.concatenate([uniform, skewed, np.full(count, vocabulary - 1)])
    assert (
        range_coder.decode(
            range_coder.encode(ids, vocabulary), len(ids), vocabulary
        ).tolist()
        == ids.tolist()
    )


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(range_coder.encode(ids.ravel(), 1000)) / ids.size

    first, second = np.random.default_rng(0).integers(16, size=(2, 100_000))
    assert 4 < bits_per_id(first) < 4.4
    # An order-0 model alone would need 5 bits per ID for the first stream below and 5.6 for the second.
    assert bits_per_id(np.column_stack([first, 16 + first])) < 3
    assert (
        bits_per_id(np.column_stack([first, 16 + second, 32 + (first ^ second)])) < 4.3
    )


def test_rejects_out_of_vocabulary_ids_and_corrupt_blocks():
    with pytest.raises(ValueError, match="vocabulary"):
        range_coder.encode(np.array([5]), 5)
    serialized = token_files.Block(
        np.array([7]), np.array([3]), np.array([1, 2, 0])
    ).to_bytes(10)
    # Corrupt the block on purpose: once by truncation and once by flipping a bit.
    for corrupted in (
        serialized[:-1],
        serialized[:-6] + bytes([serialized[-6] ^ 1]) + serialized[-5:],
    ):
        with pytest.raises(ValueError, match="damaged"):
            token_files.Block.from_bytes(corrupted)


def test_sample_round_trip_is_lossless(spark, sample_dir, library):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [row[:4] for row in build_token_stream_brute_force(library, docs)]
    assert as_tuples(jobs.encoded_documents(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip_across_multiple_files_and_blocks(
    spark, tmp_path, library, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = [
        (-5, None),
        (2**40, ""),
        (3, "!!! is id 0 ! <|endoftext|>"),
        (4, generate_text(100_000, 1)),
        *[(9, "again")] * 40,
    ]
    docs += [(100 - seed, generate_text(100, seed)) for seed in range(40)]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*docs, (None, "no id")])
    )
    token_files.write_tokens(
        docs_df, str(tmp_path), get_tokenizer_path(), block_bytes=3000
    )
    assert as_tuples(token_files.read_tokens(spark, str(tmp_path))) == list(
        build_token_stream_brute_force(library, docs)
    )
    assert (
        pq.read_table(tmp_path / token_files.BLOCK_INDEX_FILE).num_rows
        > len(list(tmp_path.glob("*.bin")))
        > 4
    )


def test_empty_input_returns_no_tokens(spark):
    assert jobs.tokenize_and_store(documents(spark, [])).count() == 0

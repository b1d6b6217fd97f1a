"""Detect and remove benchmark contamination in training documents by n-gram matching.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. An n-gram is a run of
``window_words`` consecutive words of a benchmark item; a shorter item forms a single n-gram. The n-gram hashes are
broadcast and probed at every position of every document. Each match is verified word by word, so hash collisions do
not affect the result.

Null texts have no words. Duplicate items count once, and an item with a null ``item_id`` still matches but is omitted
from ``item_ids``. Each document row is scanned independently, without being split or shuffled.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from kerbside.functions.numeric import total
from kerbside.llm.tasks import expand_ranges, share, make_text_udf, to_utf8_bytes
from kerbside.operators.frames import union_batches
from kerbside.operators.joins import Lookup
from kerbside.scratch import materialize
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = re.compile(f"[^{_SEPARATORS}]+".encode())
_NORMALISATION_TABLE = bytes(
    ord(bytes([byte]).lower()) if _WORD.match(bytes([byte])) else ord(" ")
    for byte in range(256)
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_PASSAGE = 256

_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "ranges": _RANGES_TYPE, "item_ids": pa.list_(pa.string())}
)


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = (hashes + column) * _MULTIPLIER
    return hashes


class _NgramHashTable:
    """Hash table of distinct fixed-length n-grams, stored as rows of word IDs, and the items that contain each."""

    def __init__(self, ngrams: np.ndarray, items: np.ndarray) -> None:
        self.windows, ngram_ids = np.unique(ngrams, axis=0, return_inverse=True)
        sorted_ngram_ids, self.items = np.unique(
            np.stack([ngram_ids.ravel(), items]), axis=1
        )
        self.item_starts = np.searchsorted(
            sorted_ngram_ids, np.arange(len(self.windows) + 1)
        )
        bucket_bits = len(self.windows).bit_length() + 1
        self.shift = np.uint64(64 - bucket_bits)
        hashes = _hash_rows(self.windows)
        self.by_hash = np.argsort(hashes)
        self.hashes = hashes[self.by_hash]
        self.buckets = np.searchsorted(
            self.hashes >> self.shift, np.arange(2**bucket_bits + 1, dtype=np.uint64)
        )

    def find(
        self, word_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` at which ``word_ids`` matches an indexed n-gram, and the IDs of those n-grams."""
        hashes = _hash_rows(
            candidates := word_ids[starts[:, None] + np.arange(self.windows.shape[1])]
        )
        bucket = (hashes >> self.shift).astype(np.int64)
        probes, entries = expand_ranges(self.buckets[bucket], self.buckets[bucket + 1])
        same_hash = hashes[probes] == self.hashes[entries]
        probes = probes[same_hash]
        ngram_ids = self.by_hash[entries[same_hash]]
        verified = (candidates[probes] == self.windows[ngram_ids]).all(axis=1)
        return starts[probes[verified]], ngram_ids[verified]


class _NgramIndex:
    """N-gram index over benchmark passages. Word IDs start at 1; out-of-vocabulary (OOV) words map to 0."""

    def __init__(
        self, passages: Sequence[tuple[str | None, bytes]], window_words: int
    ) -> None:
        self.item_ids = [item_id for item_id, _ in passages]
        self.numbers: dict[bytes, int] = {}
        ngrams_by_length = defaultdict(list)
        items_by_length = defaultdict(list)
        for item_idx, (_, passage) in enumerate(passages):
            word_ids = [
                self.numbers.setdefault(word, len(self.numbers) + 1)
                for word in passage.split()
            ]
            length = min(window_words, len(word_ids))
            ngrams_by_length[length].append(
                sliding_window_view(np.array(word_ids, np.uint32), length)
            )
            items_by_length[length].append(
                np.full(len(word_ids) - length + 1, item_idx)
            )
        self.sets = {
            n: _NgramHashTable(
                np.concatenate(ngrams_by_length[n]), np.concatenate(items_by_length[n])
            )
            for n in ngrams_by_length
        }

    def scan(self, texts: list[bytes]) -> list[dict]:
        # Append an empty sentinel word to each text so that no n-gram crosses a document boundary.
        tokenized_docs = [
            [*text.translate(_NORMALISATION_TABLE).split(), b""] for text in texts
        ]
        doc_offsets = np.cumsum([0, *map(len, tokenized_docs)])
        word_ids = np.fromiter(
            map(self.numbers.get, chain.from_iterable(tokenized_docs), repeat(0)),
            np.uint32,
            doc_offsets[-1],
        )
        oov_cumsum = np.concatenate([[0], np.cumsum(word_ids == 0)])
        item_ids = defaultdict(set)
        coverage_deltas = np.zeros(len(word_ids) + 1, np.int64)
        for length, table in self.sets.items():
            starts, ngram_ids = table.find(
                word_ids, np.flatnonzero(oov_cumsum[length:] == oov_cumsum[:-length])
            )
            coverage_deltas[starts] += 1
            coverage_deltas[starts + length] -= 1
            doc_indices, ngram_ids = np.unique(
                np.stack(
                    [np.searchsorted(doc_offsets, starts, "right") - 1, ngram_ids]
                ),
                axis=1,
            )
            match_indices, entries = expand_ranges(
                table.item_starts[ngram_ids], table.item_starts[ngram_ids + 1]
            )
            for doc_idx, item_idx in zip(
                doc_indices[match_indices].tolist(), table.items[entries].tolist()
            ):
                item_ids[doc_idx].add(self.item_ids[item_idx])
        ranges = defaultdict(list)
        for start, end in np.flatnonzero(
            np.diff(np.cumsum(coverage_deltas) > 0, prepend=False)
        ).reshape(-1, 2):
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            ranges[doc_idx].append(
                (start - doc_offsets[doc_idx], end - doc_offsets[doc_idx])
            )
        return [
            {
                "n_words": len(doc_words) - 1,
                "ranges": ranges[doc_idx],
                "item_ids": list(item_ids[doc_idx] - {None}),
            }
            for doc_idx, doc_words in enumerate(tokenized_docs)
        ]


@dataclass(frozen=True)
class Benchmark:
    """Benchmark ``items`` (``item_id``, ``text``) and the n-gram length in words.

    At most about ``broadcast_bytes`` of item text is broadcast at a time; its index is roughly twenty times as large.
    A larger benchmark is hash-partitioned into shards of that size, and the documents are scanned once per shard.
    """

    items: DataFrame
    window_words: int = 10
    broadcast_bytes: int = 4 * 2**20

    def _passages(self) -> DataFrame:
        """Split items into passages that overlap enough to preserve every n-gram and are too short to skew a shard."""
        lowercase_text = translate(
            col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
        )
        words = regexp_extract_all(lowercase_text, lit(f"[^{_SEPARATORS}]+"), 0)
        last_start = greatest(size("words") - self.window_words + 1, lit(1))
        passages = transform(
            sequence(lit(1), last_start, lit(_WINDOWS_PER_PASSAGE)),
            lambda start: array_join(
                F.slice("words", start, _WINDOWS_PER_PASSAGE + self.window_words - 1),
                " ",
            ),
        )
        tokenized_df = self.items.select(
            col("item_id").cast("string"), words.alias("words")
        ).filter("size(words) > 0")
        return tokenized_df.select(
            "item_id", explode(passages).alias("passage")
        ).distinct()

    def shares(self) -> list[DataFrame]:
        passages_df = materialize(self._passages())
        total_bytes = passages_df.agg(
            total(octet_length(concat_ws(" ", "item_id", "passage")))
        ).first()[0]
        num_shards = max(-(-total_bytes // self.broadcast_bytes), 1)
        return [
            passages_df.filter(
                pmod(xxhash64("item_id", "passage"), num_shards) == shard_id
            )
            for shard_id in range(num_shards)
        ]


def _scan_for_passages(
    rows: DataFrame, passages_df: DataFrame, window_words: int
) -> DataFrame:
    index = _NgramIndex(
        [(item_id, passage.encode()) for item_id, passage in passages_df.collect()],
        window_words,
    )
    broadcast_index = share(rows.sparkSession, index)
    scan_result = make_text_udf(
        lambda texts: broadcast_index.value.scan(texts), _SCAN_RESULT_TYPE
    )("text")
    return rows.select(
        struct("*").alias("document"), scan_result.alias("found")
    ).select("document", "found.*")


def _scan_for_benchmark(rows: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return each row as a ``document`` struct, with ``n_words``, the matched word ``ranges`` and ``item_ids``.

    Scans for all shards but the last are materialized sequentially, so a worker holds only one index in memory at a
    time. Only their matches are stored, keyed by the digest of the text.
    """
    *earlier_shards, last_shard = benchmark.shares()
    digest = sha2(to_utf8_bytes("document.text"), 256).alias("digest")
    array_cols = ("ranges", "item_ids")

    def materialize_matches(passages_df: DataFrame) -> DataFrame:
        shard_scan_df = _scan_for_passages(
            rows.select("text"), passages_df, benchmark.window_words
        )
        return materialize(
            shard_scan_df.filter("size(ranges) > 0")
            .select(digest, *array_cols)
            .distinct()
        )

    match_dfs = list(map(materialize_matches, earlier_shards))
    scanned_df = _scan_for_passages(rows, last_shard, benchmark.window_words)
    if match_dfs:
        agg_exprs = [
            flatten(collect_list(name)).alias(f"earlier_{name}") for name in array_cols
        ]
        matches_by_digest = Lookup.computed(
            union_batches(*match_dfs).groupBy("digest").agg(*agg_exprs), ["digest"]
        )
        merged_cols = {
            name: coalesce(array_union(name, f"earlier_{name}"), name)
            for name in array_cols
        }
        scanned_df = matches_by_digest.join(scanned_df.select("*", digest)).withColumns(
            merged_cols
        )
    return scanned_df.select(
        "document", "n_words", *[sort_array(name).alias(name) for name in array_cols]
    )


def _count_covered_words(ranges: str) -> Column:
    """Count the words covered by sorted, possibly overlapping ranges."""

    def accumulate_coverage(acc: Column, span: Column) -> Column:
        max_end = greatest(acc[1], span.end)
        return array(acc[0] + max_end - greatest(acc[1], span.start), max_end)

    return aggregate(ranges, lit([0, 0]).cast("array<long>"), accumulate_coverage)[0]


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (matched word count), ``item_ids`` and ``contaminated`` per row."""
    return _scan_for_benchmark(docs.select("doc_id", "text"), benchmark).select(
        "document.doc_id",
        "n_words",
        _count_covered_words("ranges").alias("n_hit"),
        "item_ids",
        (size("ranges") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram, preserving all columns."""
    return (
        _scan_for_benchmark(docs, benchmark)
        .filter("size(ranges) = 0")
        .select("document.*")
    )


def _remove_word_ranges(text: bytes, ranges: list[dict]) -> bytes:
    word_spans = [match.span() for match in _WORD.finditer(text)]
    clean_segments, max_end = [], 0
    for span in ranges:
        if not clean_segments or span["start"] > max_end:
            clean_segments.append(
                text[
                    word_spans[max_end - 1][1] if max_end else 0 : word_spans[
                        span["start"]
                    ][0]
                ]
            )
        max_end = max(max_end, span["end"])
    return b"".join([*clean_segments, text[word_spans[max_end - 1][1] :]])


def remove_contaminated_spans(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Remove each span of matched words from ``text``, preserving the surrounding text and all rows and columns."""

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), ranges.to_pylist())
        return pa.array(
            [
                _remove_word_ranges(text, spans) if spans else None
                for text, spans in pairs
            ],
            pa.binary(),
        )

    text = col("document.text")
    cleaned_text = remove_spans(
        when(size("ranges") > 0, to_utf8_bytes("document.text")), "ranges"
    ).cast("string")
    document = col("document").withField("text", coalesce("cleaned", text))
    return (
        _scan_for_benchmark(docs, benchmark)
        .withColumn("cleaned", cleaned_text)
        .select(document.alias("row"))
        .select("row.*")
    )

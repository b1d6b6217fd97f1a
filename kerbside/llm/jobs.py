"""Jobs that run the text operators on a data directory with production settings.

The directory contains Parquet tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations``
(conv_id, turn, role, text). Each job requires only the tables it reads.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sqrt,
    transform,
    when,
)

from kerbside.functions.numeric import lookup
from kerbside.llm import (
    chat,
    decontamination,
    html_text,
    mixing,
    neighbours,
    pii,
    quality,
    simhash,
    token_files,
    warc,
)
from kerbside.llm.pii_examples import generate_synthetic_examples
from kerbside.llm.pii_patterns import BASE_KINDS
from kerbside.llm.text_classifier import train_classifier
from kerbside.scratch import resolve_output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"

# Domains are assigned by word count. The weights oversample long documents and lower-resource languages.
ARTICLE_WORDS, LONG_FORM_WORDS = 200, 2000
DOMAIN_WEIGHTS = {"short-form": 5, "article": 65, "long-form": 30}
LANGUAGE_WEIGHTS = {"en": 50, "de": 18, "fr": 17, "es": 15}
OTHER_LANGUAGE_WEIGHT = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def score_documents(
    docs_df: DataFrame, labels_df: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Score documents with a classifier trained to detect low-quality and toxic text.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    classifier = train_classifier(
        docs_df, labels_df, defects=[col("quality") == 0, col("toxic") == 1]
    )
    return quality.score_quality(
        docs_df, classifier, col("source"), col("lang"), threshold
    )


def build_training_recipe(
    budget: float = 0.9, max_epochs: int = 2, seed: int = 0
) -> mixing.Recipe:
    """Build a recipe with fixed domain and language weights. Sources are weighted by sqrt(size) to limit dominance."""
    is_long = col("n_tokens") >= LONG_FORM_WORDS
    is_short = col("n_tokens") < ARTICLE_WORDS
    domain = (
        when(is_long, "long-form").when(is_short, "short-form").otherwise("article")
    )
    levels = [
        mixing.MixLevel("domain", domain, lookup("domain", DOMAIN_WEIGHTS)),
        mixing.MixLevel(
            "lang", col("lang"), lookup("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT)
        ),
        mixing.MixLevel("source", col("source"), sqrt("supply")),
    ]
    return mixing.Recipe(levels, mixing.word_count("text"), budget, max_epochs, seed)


def tokenize_and_store(
    docs_df: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files and read back per-document metadata. The default tokenizer is in ``TOKENIZER_DIR``."""
    spark = docs_df.sparkSession
    output_path = resolve_output_dir(spark, output_dir, "tokens")
    token_files.write_tokens(
        docs_df,
        output_path,
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return token_files.read_tokens(spark, output_path, with_ids=False)


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *[span[field] for field in fields])
        ),
        ",",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with their training spans, dropping any that are a prefix of a longer one."""
    rendered_df = chat.format_conversations(
        read_table(spark, data_dir, "conversations")
    )
    return rendered_df.withColumn(
        "trained_spans", _format_spans(col("trained_spans"), "start", "end")
    )


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document on its text and its source's reputation, and flag whether to keep it."""
    return score_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
        threshold,
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as dictionary-compressed WARC files and read back the record metadata."""
    output_path = resolve_output_dir(spark, output_dir, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_path)
    return warc.read_warc(spark, output_path, with_payload=False)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a SHA-256 digest of the rule-based matches."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = pii.find_personal_data(
        docs_df, pii.SpanModel.fit(generate_synthetic_examples(docs_df))
    )
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    query_step: int = 20,
    count: int = 20,
    relaxation: float = 2.0,
) -> DataFrame:
    """Find the nearest neighbours by inner product of each vector whose id is a multiple of ``query_step``."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % query_step == 0)
    return neighbours.search(
        neighbours.build_index(vectors_df), queries_df, count, relaxation
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and the benchmark items they match."""
    benchmark = decontamination.Benchmark(
        read_table(spark, data_dir, "benchmark"), window_words
    )
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def encoded_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as range-coded token ids and read back each document's location and checksum."""
    return tokenize_and_store(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file
    )


def training_mix(
    spark: SparkSession,
    data_dir: str,
    budget: float = 0.9,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` times the corpus size by domain, language and source, with one row per document and epoch."""
    mix_df = mixing.mix_sources(
        read_table(spark, data_dir, "documents"),
        build_training_recipe(budget, max_epochs, seed),
    )
    return mix_df.select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


JOBS = (
    formatted_conversations,
    document_quality,
    archived_pages,
    personal_data_spans,
    nearest_embeddings,
    near_duplicates,
    benchmark_overlap,
    encoded_documents,
    training_mix,
    page_main_text,
)

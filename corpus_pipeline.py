"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage reads the previous stage's output, and all but the last preserve the input schema. Intermediate results are
written to Parquet, so losing an executor never requires recomputing more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import decontamination, jobs, mixing, quality, simhash
from kerbside.scratch import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the ``labels`` table and drop the documents it rejects."""
    return quality.drop_rejected(
        docs, jobs.score_documents(docs, jobs.read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the ``benchmark`` table."""
    benchmark = decontamination.Benchmark(
        jobs.read_table(spark, sf_dir, "benchmark"), window_words=10
    )
    return decontamination.drop_contaminated(docs, benchmark)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture weights. A document used in two epochs is returned twice."""
    return mixing.mix_sources(docs, jobs.build_training_recipe()).select("document.*")


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location and checksum."""
    return jobs.tokenize_and_store(docs, output_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to a subdirectory of ``output_dir``."""
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    for name, stage in intermediate_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return final_stage(spark, docs, sf_dir, f"{base_dir}/{final_name}")

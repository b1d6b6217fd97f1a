"""DataFrame builders and synthetic text for the text operator tests."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "_salt a.b content digest document domain draw epoch evidence fingerprint found host item_ids keep n_tokens part "
    "payload ranges row shard size tie timestamp"
).split()


def table(
    spark: SparkSession, schema: str, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def generate_text(num_words: int, seed: int) -> str:
    """Generate deterministic synthetic text from random syllables."""
    rng = Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "pe", "ri", "so", "tu", "ve", "zé"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )

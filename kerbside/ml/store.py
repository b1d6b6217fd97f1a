"""Model persistence: Parquet tables and a JSON parameter file, written through Spark to any supported file system."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbside.sources import paths


def save_model(
    spark: SparkSession, path: str, parameters: dict, **tables: DataFrame
) -> None:
    """Save a model to ``path``. Parameters are written last, so an interrupted first save leaves no loadable model."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")
    parameters_df = spark.createDataFrame(pa.table({"value": [json.dumps(parameters)]}))
    parameters_df.write.mode("overwrite").text(f"{path}/parameters")


def load_parameters(spark: SparkSession, path: str) -> dict | None:
    """Load the model parameters from ``path``, or return ``None`` if there is no saved model."""
    if not paths.has_glob_match(spark, f"{paths.escape(path)}/parameters/part-*"):
        return None
    return json.loads(spark.read.text(f"{path}/parameters").first()[0])

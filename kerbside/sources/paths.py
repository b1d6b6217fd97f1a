"""Path utilities built on the Hadoop FileSystem API, so they support any URI that Spark can read."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape(path: str) -> str:
    """Escape glob metacharacters so that a literal path can be used inside a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def version(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Return the modification time and size of a file, given its URI from ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    status = file_system.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def get_row_group_sizes(
    spark: SparkSession, path: str, max_row_groups: int
) -> list[int] | None:
    """Return the row count of each row group in a Parquet file.

    Return ``None`` if ``path`` is not a single file or has more than ``max_row_groups`` row groups.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.isFile(hadoop_path):
        return None
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        file_system.getConf(), hadoop_path
    )
    row_groups = footer.getBlocks()
    return (
        [row_group.getRowCount() for row_group in row_groups]
        if len(row_groups) <= max_row_groups
        else None
    )

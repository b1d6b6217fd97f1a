"""Binary file I/O on shared cluster storage, for use in Spark tasks."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

_URI_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder, or reuse an empty one, and return its fully qualified URI for use on any node."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    if filesystem.exists(hadoop_path) and len(filesystem.listStatus(hadoop_path)):
        raise FileExistsError(f"{folder} is not empty.")
    filesystem.mkdirs(hadoop_path)
    return resolve_uri(spark, folder)


def resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI of an existing folder, applying the default filesystem and resolving mount points."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        .resolvePath(hadoop_path)
        .toString()
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by writing to a temporary file and renaming it.

    A failed task leaves at most a hidden temporary file. The write is idempotent across task attempts, provided that
    every attempt writes the same bytes to a given URI.
    """
    filesystem, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)

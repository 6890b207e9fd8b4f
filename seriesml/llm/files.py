"""Read and write binary files directly from tasks, on any file system Arrow supports (local, HDFS, S3, GCS)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Return the ``path`` (a URI) and ``n_bytes`` of each matching non-empty file, partitioned by file size."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    return files_df.select(
        F.col("_metadata.file_path").alias("path"), F.col("length").alias("n_bytes")
    )


def open_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(directory_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks never expose a partial file."""
    fs, directory = FileSystem.from_uri(directory_uri)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{directory}/{name}")

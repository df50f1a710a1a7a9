"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from clicktraits.sources import files

_BUFFER_BYTES = 1 << 20


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the URI of ``folder``, which must be missing or empty to avoid mixing output from different runs."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.to_uri(spark, folder)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list matching URIs in a ``file`` column, partitioned by file size, without reading any content."""
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.selectExpr("_metadata.file_path AS file")


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename on success, so failed or retried tasks leave no partial output."""
    file_system, path = FileSystem.from_uri(uri)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = posixpath.join(folder, f".draft-{uuid.uuid4().hex}")
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)

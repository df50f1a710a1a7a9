"""Utilities for small files and directory listings on any Hadoop-compatible file system."""

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a URI with scheme and authority, so it resolves the same way in any process on any host."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` like ``to_uri``, but without percent-encoding, as Spark options expect."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def default_scratch_uri(spark: SparkSession) -> str:
    """Return ``hadoop.tmp.dir`` qualified against the session's default file system."""
    return qualify_path(
        spark, spark._jsparkSession.sessionState().newHadoopConf().get("hadoop.tmp.dir")
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move(spark: SparkSession, source: str, destination: str) -> None:
    file_system, source_path = _resolve_path(spark, source)
    _, destination_path = _resolve_path(spark, destination)
    file_system.mkdirs(destination_path.getParent())
    if not file_system.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by ``discard`` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"clicktraits-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error) -> None:
        self.discard()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = True
) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the file's contents, or None if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, record: dict, overwrite: bool = True
) -> None:
    write_bytes(spark, path, json.dumps(record, indent=1).encode(), overwrite)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Return the parsed JSON, or None if the file is missing or partially written."""
    try:
        return json.loads(read_bytes(spark, path) or "null")
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise

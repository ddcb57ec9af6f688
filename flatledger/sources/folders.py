"""File operations that Spark's readers and writers lack, built on the Hadoop FileSystem API."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto a directory, which may be a URI."""
    return posixpath.join(str(directory), *parts)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as required by Spark's catalog."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_modification_times(spark: SparkSession, directory: str) -> dict[str, float]:
    """Map the name of each directory entry to its modification time in epoch seconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in file_system.listStatus(hadoop_path)
    }


def list_suffixes(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """Return the sorted names of entries that start with ``prefix``, with the prefix removed."""
    file_system, pattern = _resolve_hadoop_path(
        spark, join_path(directory, f"{prefix}*")
    )
    statuses = file_system.globStatus(pattern)
    return sorted(
        status.getPath().getName().removeprefix(prefix) for status in statuses
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create or overwrite an empty file, updating its modification time."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, True).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a directory, failing if the destination already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    if file_system.exists(destination_path):
        raise FileExistsError(destination)
    file_system.mkdirs(destination_path.getParent())
    if not file_system.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")


@contextmanager
def temporary_path(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique temporary path and delete it recursively on exit."""
    temp_path = f"{prefix}{uuid4().hex}"
    try:
        yield temp_path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    configuration = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(configuration), hadoop_path

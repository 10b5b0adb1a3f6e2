"""Utilities for accessing small files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, since PySpark has no Python API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of all paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, which must not already exist."""
    fs, hadoop_path = resolve(spark, source)
    if not fs.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file as bytes."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(".partial")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and deserialize a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file atomically."""
    write_bytes(spark, path, json.dumps(value).encode())


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()

"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def paths_overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether the fully qualified paths are equal or one is nested under the other."""
    resolved = (_resolve(spark, path) for path in (path_a, path_b))
    outer, inner = sorted(
        f"{fs.makeQualified(hadoop_path)}/" for fs, hadoop_path in resolved
    )
    return inner.startswith(outer)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a file stream source path: a directory unchanged, or a glob for a single file."""
    if is_folder(spark, path):
        return path
    return re.sub(r"[^/]+$", r"{\g<0>}", path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the URI of `path`, using Spark's default file system if it has no scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version id from the file's modification time and size, to detect replacement."""
    fs, hadoop_path = _resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def find_empty_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the URIs of zero-byte files under `folder`."""
    fs, hadoop_path = _resolve(spark, folder)
    for entry in fs.listStatus(hadoop_path):
        if entry.isDirectory():
            yield from find_empty_files(spark, entry.getPath().toString())
        elif entry.getLen() == 0:
            yield entry.getPath().toUri().toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at `path`, or of all files under it."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` and delete it on exit."""
    path = f"{parent.rstrip('/')}/chartmill-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""File utilities built on the Hadoop FileSystem API, using the Spark session's configuration."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree, or zero if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def get_parquet_bytes_by_folder(
    spark: SparkSession, folder: str, depth: int
) -> dict[str, int]:
    """Sum Parquet file sizes per directory ``depth`` levels below ``folder``, keyed by path relative to its parent."""
    fs, glob_pattern = _resolve_hadoop_path(spark, f"{folder}{'/*' * depth}/*.parquet")
    sizes = Counter()
    for status in fs.globStatus(glob_pattern):
        sizes[
            "/".join(status.getPath().toString().split("/")[-depth - 2 : -1])
        ] += status.getLen()
    return dict(sizes)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"can't move {path} to {target}")


class TemporaryFolder:
    """Context manager that creates a temporary directory under ``parent`` and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self._path = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self._path)

    def __enter__(self) -> str:
        self._system.mkdirs(self._location)
        return self._path

    def __exit__(self, *_) -> None:
        self._system.delete(self._location, True)

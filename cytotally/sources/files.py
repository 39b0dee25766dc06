"""File utilities built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of matching files and directories."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def require_exists(spark: SparkSession, pattern: str) -> None:
    if not glob(spark, pattern):
        raise FileNotFoundError(f"No input at {pattern}")


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List each data file's `path`, `length` and `modificationTime` without reading its content."""
    require_exists(spark, pattern)
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select("path", "length", "modificationTime")
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, path = _resolve(spark, target)
    if fs.exists(path) or not fs.rename(_resolve(spark, source)[1], path):
        raise FileExistsError(f"Cannot create {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    fs, path = _resolve(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_location, location)


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or the total size of a directory's contents."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def make_dir(spark: SparkSession, location: str) -> None:
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)


def remove(spark: SparkSession, owned_dir: str) -> None:
    """Recursively delete a directory, which the caller must have named and created during this run."""
    fs, path = _resolve(spark, owned_dir)
    fs.delete(path, True)

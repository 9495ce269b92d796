"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI. Locations without a scheme resolve to the cluster's default file system."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def arrow_filesystem(spark: SparkSession, location: str) -> tuple[fs.FileSystem, str]:
    """Return an Arrow file system that can be serialized to executors, and the location's path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", qualify_uri(spark, location)))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing file."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isFile()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    filesystem, path = _resolve(spark, folder)
    return (
        [status.getPath().getName() for status in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, path = _resolve(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = _resolve(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temp file and renaming it."""
    filesystem, path = _resolve(spark, location)
    _, temp_path = _resolve(spark, f"{location}.pending")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not filesystem.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

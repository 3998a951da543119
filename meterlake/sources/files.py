"""File utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark treats names that start with an underscore or a dot as metadata rather than data.
_VISIBLE_GLOB = "[^_.]*"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(status.getPath().toString() for status in _entries(spark, pattern))


def subfolder_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subdirectory names, excluding those that Spark ignores."""
    statuses = _entries(spark, f"{folder}/{_VISIBLE_GLOB}")
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each data file in a directory."""
    return [status.getLen() for status in _entries(spark, f"{folder}/{_VISIBLE_GLOB}")]


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Return the mtime (epoch ms) of a file or a directory's newest data file; None if absent."""
    pattern = path if is_file(spark, path) else f"{path}/{_VISIBLE_GLOB}"
    return max(
        (status.getModificationTime() for status in _entries(spark, pattern)),
        default=None,
    )


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a directory that is deleted on application exit. It must not already exist."""
    path = f"{parent}/{name}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Can't make a new folder at {path}")
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Create a directory that is deleted on context exit. It must not already exist."""
    path = make_temporary_folder(spark, parent, name)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _entries(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return list(fs.globStatus(hadoop_path) or ())


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path for ``path``, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )

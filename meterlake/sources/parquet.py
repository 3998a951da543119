"""Shared helpers for all of the lake's Parquet writes and its reads of optional Parquet data."""

import secrets
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count, struct

from meterlake.functions.sql import quoted
from meterlake.session import default_settings
from meterlake.sources import files
from meterlake.sources.partitions import Partition

# Each task writes to few partitions, so it can keep their files open instead of sorting its rows.
OPEN_FILES_PER_TASK = 32
# A month covers only part of a feed, so one split per core would leave most cores idle.
SPLITS_PER_CORE = 3

_AGGREGATE_PUSHDOWN_SETTINGS = {
    # Only the DataSource V2 Parquet reader can compute aggregates from file footers.
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    # Unioned counts would otherwise be summed in a single task, using one memory page each.
    "spark.sql.unionOutputPartitioning": "false",
}


class WriteResult(NamedTuple):
    """The number of rows written and the partitions that received them."""

    row_count: int
    partitions: list[Partition]


def read_if_present(spark: SparkSession, path: str, **options) -> DataFrame | None:
    """Read Parquet, or return None if ``path`` has no files. Unreadable files still raise."""
    if not files.glob_paths(spark, path):
        return None
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        if error.getCondition() == "COLUMN_ALREADY_EXISTS":
            raise ValueError(
                f"Column names collide once lower-cased in {path}"
            ) from error
        raise


def create_count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Copy the session with aggregate pushdown enabled, so per-partition counts read only footers.

    Scans in this session have no ``_metadata`` column, so its settings are isolated from jobs in
    the original session.
    """
    pushdown_session = spark.newSession()
    settings = spark.conf.getAll | _AGGREGATE_PUSHDOWN_SETTINGS
    for key, value in settings.items() - pushdown_session.conf.getAll.items():
        pushdown_session.conf.set(key, value)
    return pushdown_session


def write_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that speed up partitioned writes without affecting results."""
    num_splits = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return {
        "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK),
        "spark.sql.files.minPartitionNum": str(num_splits),
        # INT96, Spark's default for timezone-aware timestamps, is deprecated and slow to encode.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }


def write_rows(df: DataFrame, path: str, keys: Sequence[str], mode: str) -> int:
    """Append to or overwrite only the partitions present in ``df``, and return the row count."""
    return _write(df, path, keys, mode)["rows"]


def write_tracked(
    df: DataFrame, path: str, keys: Sequence[str], mode: str
) -> WriteResult:
    """Like :func:`write_rows`, but also track the partitions written, which slows narrow writes."""
    partitions_metric = collect_set(struct(*map(quoted, keys))).alias("partitions")
    metrics = _write(df, path, keys, mode, partitions_metric)
    return WriteResult(
        metrics["rows"],
        [dict(zip(keys, values)) for values in sorted(metrics["partitions"])],
    )


def write_empty_partition(df: DataFrame, partition_dir: str) -> None:
    """Truncate a partition, keeping its schema. Dynamic overwrite skips those that get no rows."""
    df.limit(0).write.parquet(partition_dir, mode="overwrite")


def write_empty_table(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Truncate a table, removing all partitions, without writing a ``_SUCCESS`` marker."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    df.limit(0).write.options(**options).parquet(
        path, "overwrite", partitionBy=list(keys)
    )


def _write(
    df: DataFrame, path: str, keys: Sequence[str], mode: str, *extra_metrics: Column
) -> dict[str, Any]:
    """Write ``df`` and return the row count and ``extra_metrics``, observed in the same pass."""
    spark = df.sparkSession
    observation = Observation()
    options = {
        "partitionOverwriteMode": "dynamic",
        # Appends share a staging directory by default, so one would commit a crashed one's files.
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
    }
    writer = df.observe(
        observation, count("*").alias("rows"), *extra_metrics
    ).write.options(**options)
    with default_settings(spark, write_settings(spark)):
        writer.parquet(path, mode, partitionBy=list(keys))
    return observation.get

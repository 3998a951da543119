"""Session defaults, shared scratch space and other SparkSession helpers."""

import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")
Store = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Without this, a long-running stream would retain every batch's checkpoint data.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Shuffle files aren't needed once a result is written, so delete them without waiting for the cleaner.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_settings_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the lake's jobs. The defaults don't affect results."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    User-set values are never overridden. Applied settings are reference-counted and unset when the
    last thread using them exits the context.
    """
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if _settings_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _settings_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _settings_ref_counts[spark, key] -= 1
                if not _settings_ref_counts[spark, key]:
                    del _settings_ref_counts[spark, key]
                    spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a folder that goes when the application ends. On a
    cluster that would lose data with the machine, so there the missing setting is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = files.make_temporary_folder(
            spark, tempfile.gettempdir(), _generate_unique_name()
        )
        sc.setCheckpointDir(temp_folder)
        folder = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, shared_folder(spark), _generate_unique_name()
    )


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics for
    choosing a join strategy.
    """
    return _materialize_in(create_scratch_folder(rows.sparkSession), rows)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose intermediate results are deleted on context exit."""
    with files.short_lived_folder(
        spark, shared_folder(spark), _generate_unique_name()
    ) as folder:
        yield partial(_materialize_in, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def estimate_num_partitions(spark: SparkSession, size_bytes: int) -> int:
    """Return the partition count for ``size_bytes`` at Spark's advisory size, at least one per core."""
    setting = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / advisory_bytes)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run report, without Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent job per item concurrently and return the results in input order."""
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _generate_unique_name() -> str:
    return f"meterlake_{uuid.uuid4().hex}"


def _materialize_in(folder: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{_generate_unique_name()}"
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

"""Helpers for running NumPy code over a DataFrame in size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.functions.sql import quoted
from meterlake.session import create_scratch_folder
from meterlake.sources import files

SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_EMPTY_ROW = 32
_PACKAGE_DIR = Path(__file__).parent.parent

_prepared_app_ids: set[str] = set()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed.

    Also sets the session's Arrow batch size to half of ``SLICE_BYTES`` if it is unset. With
    Spark's default, each task would buffer up to 64 MB in both the JVM and Python.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES // 2)
    sc = spark.sparkContext
    with _prepare_lock:
        # If the package isn't a directory, it came from an archive that Spark already distributes.
        if sc.applicationId in _prepared_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark)}/{_PACKAGE_DIR.name}_modules.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _prepared_app_ids.add(sc.applicationId)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(quoted(name)).cast("string"), lit("")).alias(name)


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from documents with a non-null id."""
    return docs.select(col("doc_id").cast("long"), text_or_empty()).where(
        "doc_id IS NOT NULL"
    )


def row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate the in-memory size of each row in bytes."""
    sizes = np.full(len(batch), _BYTES_PER_EMPTY_ROW)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
                np.int64
            )
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], np.ndarray] = row_bytes,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row that brings it to ``target_size`` or more."""
    pending, remaining = [], target_size
    for batch in batches:
        cumulative_sizes = np.cumsum(size_fn(batch))
        start = 0
        consumed = 0
        while start < len(batch):
            stop = min(
                cumulative_sizes.searchsorted(consumed + remaining) + 1, len(batch)
            )
            pending.append(batch[start:stop])
            remaining -= cumulative_sizes[stop - 1] - consumed
            start, consumed = stop, cumulative_sizes[stop - 1]
            if remaining <= 0:
                full_batch = pa.concat_batches(pending)
                pending = []
                remaining = target_size
                yield full_batch
    if pending:
        yield pa.concat_batches(pending)


def make_batch_builder(schema: StructType) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a batch with ``schema`` from one array or list per column."""
    arrow_schema = to_arrow_schema(schema)
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def map_slices(
    df: DataFrame,
    map_fn: Callable[..., Sequence],
    schema: str | StructType,
    target_size: int = SLICE_BYTES,
    size_fn: Callable[[pa.RecordBatch], np.ndarray] = row_bytes,
) -> DataFrame:
    """Apply ``map_fn`` to each slice's columns. It must return columns matching ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, target_size, size_fn):
            yield build_batch(map_fn(*batch.columns))
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    inputs: Sequence[Column],
    map_fn: Callable[..., Sequence],
    output_ddl: str,
    target_size: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``keep_cols``, then the ``output_ddl`` columns computed from ``inputs``.

    An output column replaces a passthrough column of the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    passthrough = [
        col(quoted(name))
        for name in keep_cols
        if name.lower() not in output_schema.names
    ]
    schema = StructType(df.select(*passthrough).schema.fields + output_schema.fields)
    n_passthrough = len(passthrough)
    input_df = df.select(
        *(column.alias(f"_{i}") for i, column in enumerate([*passthrough, *inputs]))
    )
    return map_slices(
        input_df,
        lambda *columns: (*columns[:n_passthrough], *map_fn(*columns[n_passthrough:])),
        schema,
        target_size,
    )

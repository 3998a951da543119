"""Partitioned Parquet tables with partition-level overwrites.

Writes use Spark's dynamic partition overwrite, which stages the output and swaps directories only
after every task has succeeded. A failed or rejected write therefore leaves the existing data
readable, and overwrites are idempotent.
"""

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterlake.functions.sql import literal, quoted
from meterlake.operators.schema import (
    cast_columns_lossless,
    conform_to_schema,
    lower_names,
)
from meterlake.schemas import Columns
from meterlake.session import scratch_tables, run_concurrently
from meterlake.sources import catalog, files
from meterlake.sources.layout import Layout, infer_layout, read_layout, write_layout
from meterlake.sources.parquet import (
    WriteResult,
    write_empty_table,
    write_empty_partition,
    write_rows,
    write_tracked,
)
from meterlake.sources.partitions import (
    WHOLE_TABLE,
    Partition,
    build_partition_predicate,
    common_partition_spec,
    partition_to_path,
    partitions_overlap,
    path_to_partition,
)

_SUCCESS_MARKER = "_SUCCESS"
_STREAM_LOG = "_spark_metadata"
_PARTITION_MISMATCH_MESSAGE = "A row lies outside the partitions being replaced"

# Threads may write different partitions concurrently, but not a table's layout or catalog entry.
_metadata_lock = threading.Lock()


class PartitionMismatchError(ValueError):
    """Raised when a write contains a row outside the partitions being replaced."""


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``. Writes register it in the catalog if it has a ``name``."""

    spark: SparkSession
    path: str
    name: str | None = None

    def layout(self) -> Layout | None:
        """The table's columns and partition keys, or None if there is no table yet."""
        with _metadata_lock:
            stored_layout = read_layout(self.spark, self.path)
        return stored_layout or infer_layout(self.spark, self.path)

    def exists(self) -> bool:
        return self.layout() is not None

    def belongs_to_stream(self) -> bool:
        """Return whether the table is a streaming file sink. Readers then see only logged files."""
        return files.exists(self.spark, f"{self.path}/{_STREAM_LOG}")

    def partitions(
        self, partition_specs: Sequence[Partition] = WHOLE_TABLE
    ) -> list[Partition]:
        """List the existing partitions that match any of the specs, including empty ones."""
        layout = self.layout()
        return self._stored(layout, partition_specs) if layout else []

    def read(self, partitions: Sequence[Partition] = WHOLE_TABLE) -> DataFrame:
        """Read the given partitions without listing the files of other partitions."""
        layout = self._existing_layout()
        reader = self.spark.read.schema(layout.schema)
        if not all(partitions) or not layout.keys or self.belongs_to_stream():
            df = reader.parquet(self.path)
        else:
            existing_partitions = self._stored(layout, partitions)
            partition_dirs = [
                partition_to_path(self.path, layout.keys, partition)
                for partition in existing_partitions
            ]
            df = reader.option("basePath", self.path).parquet(*partition_dirs)
        return (
            df.filter(build_partition_predicate(partitions)) if all(partitions) else df
        )

    def read_keys_first(self) -> DataFrame:
        """Read the whole table with partition columns first, the order used in reports."""
        layout = self._existing_layout()
        column_names = [*layout.keys, *(field.name for field in layout.fields)]
        return self.read().selectExpr(*map(quoted, column_names))

    def read_as(
        self, columns: Columns, partitions: Sequence[Partition] = WHOLE_TABLE
    ) -> DataFrame:
        """Read rows conformed to ``columns``. The result is empty if the table doesn't exist."""
        return conform_to_schema(
            self.read(partitions) if self.exists() else self.spark.range(0), columns
        )

    def finished_at(self, partition: Partition) -> int | None:
        """Return the mtime (epoch ms) of the partition's success marker, or None if absent."""
        return files.modified_at(self.spark, self._marker(tuple(partition), partition))

    def changed_at(self, partition: Partition) -> int | None:
        """Like :meth:`finished_at`, but also cover partitions written by other tools or streams."""
        partition_dir = partition_to_path(self.path, tuple(partition), partition)
        return self.finished_at(partition) or files.modified_at(
            self.spark, partition_dir
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[Partition] | None,
        partition_by: Sequence[str] = (),
    ) -> WriteResult:
        """Overwrite ``partitions`` with ``df``. If None, overwrite those present in ``df``.

        A target partition that receives no rows is truncated, and a row outside the targets raises
        :class:`PartitionMismatchError`. Existing columns keep their types, and a lossy cast fails
        the write; new columns are added without rewriting other partitions. A new table is
        partitioned by ``partition_by``, falling back to the keys of ``partitions``. Replacing the
        whole table delegates to :meth:`overwrite`.
        """
        target_partitions = partitions or ()
        if not all(target_partitions):
            return self.overwrite(df, partition_by)
        requested_keys = tuple(
            dict.fromkeys(key for partition in target_partitions for key in partition)
        )
        layout, df = self._prepare(
            df, self.layout() or Layout(keys=(*partition_by,) or requested_keys)
        )
        if not set(requested_keys) <= set(layout.keys):
            raise ValueError(
                f"{self.path} is partitioned by {layout.keys}, not by {requested_keys}"
            )
        if not layout.keys:
            return self.overwrite(df)
        existing_partitions = self._stored(layout, target_partitions)

        result = self._write(df, layout, partitions, "overwrite")
        stale_partitions = [
            partition
            for partition in existing_partitions
            if partition not in result.partitions
        ]
        for partition in stale_partitions:
            write_empty_partition(
                df.drop(*layout.keys),
                partition_to_path(self.path, layout.keys, partition),
            )
        self._publish(layout, result.partitions)
        self._mark_finished(
            layout, [*result.partitions, *stale_partitions, *target_partitions]
        )
        return result

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> WriteResult:
        """Overwrite the whole table with ``df``, replacing its schema and all its partitions.

        Without ``partition_by``, existing partition keys that are present in ``df`` are kept. Spark
        clears the directory first, so if the table exists, ``df`` is staged in shared storage.
        """
        old_layout, df = self.layout(), lower_names(df)
        keys = partition_by or [
            key for key in (old_layout.keys if old_layout else ()) if key in df.columns
        ]
        layout, df = self._prepare(df, Layout(keys=tuple(keys)))
        if old_layout is None:
            result = self._write(df, layout, None, "overwrite")
        else:
            with scratch_tables(self.spark) as store:
                staged_df = store(_with_partition_check(df, layout, WHOLE_TABLE))
                self.unregister()
                if layout.keys:
                    write_empty_table(staged_df, self.path, layout.keys)
                result = self._write(staged_df, layout, None, "overwrite")
        self._publish(layout, result.partitions)
        self._mark_finished(layout, [*result.partitions, *WHOLE_TABLE])
        return result

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> WriteResult:
        """Append ``df`` to the table. Not idempotent: repeating the call duplicates the rows."""
        layout, df = self._prepare(
            df, self.layout() or Layout(keys=tuple(partition_by))
        )
        result = self._write(df, layout, None, "append")
        self._publish(layout, result.partitions)
        self._mark_finished(layout, result.partitions)
        return result

    def register(self, layout: Layout | None = None) -> None:
        """Register the table and all its partitions in the catalog, without rewriting any data.

        ``layout`` supplies the schema for a table that has no files to infer it from yet.
        """
        if self.name:
            catalog.check_name(self.spark, self.name, self.path)
        layout = layout or self._existing_layout()
        self._publish(layout, self._stored(layout, WHOLE_TABLE))

    def unregister(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        if self.name:
            catalog.check_name(self.spark, self.name, self.path)
            catalog.drop_external_table(self.spark, self.name)

    def _prepare(self, df: DataFrame, layout: Layout) -> tuple[Layout, DataFrame]:
        """Validate the write; return the updated layout and ``df`` cast to the table's types."""
        if self.belongs_to_stream():
            raise ValueError(
                f"{self.path} is written by a stream, which would hide other writes"
            )
        if self.name:
            catalog.check_name(self.spark, self.name, self.path)
        df = cast_columns_lossless(df, layout.columns)
        missing_keys = [key for key in layout.keys if key not in df.columns]
        if missing_keys:
            raise ValueError(
                f"Rows for {self.path} lack the partition columns {missing_keys}"
            )
        return layout.extended(df.schema), df

    def _write(
        self,
        df: DataFrame,
        layout: Layout,
        allowed_partitions: Sequence[Partition] | None,
        mode: str,
    ) -> WriteResult:
        allowed_partitions = (
            WHOLE_TABLE if allowed_partitions is None else allowed_partitions
        )
        checked_df = _with_partition_check(df, layout, allowed_partitions)
        try:
            if not self._folders_will_tell(layout, allowed_partitions):
                return write_tracked(checked_df, self.path, layout.keys, mode)
            row_count = write_rows(checked_df, self.path, layout.keys, mode)
            return WriteResult(
                row_count, self._stored(layout, allowed_partitions) if row_count else []
            )
        except (PySparkException, Py4JJavaError) as error:
            if f"[USER_RAISED_EXCEPTION] {_PARTITION_MISMATCH_MESSAGE}" in str(error):
                raise PartitionMismatchError(
                    f"{_PARTITION_MISMATCH_MESSAGE} in {self.path}"
                ) from error
            raise

    def _folders_will_tell(
        self, layout: Layout, partitions: Sequence[Partition]
    ) -> bool:
        """Return whether a directory listing can identify a non-empty write's output partitions."""
        is_single_partition = len(partitions) == 1 and len(partitions[0]) == len(
            layout.keys
        )
        return is_single_partition or not self._stored(layout, partitions)

    def _publish(self, layout: Layout, partitions: Sequence[Partition]) -> None:
        with _metadata_lock:
            stored_layout = read_layout(self.spark, self.path)
            layout = stored_layout.extended(layout.schema) if stored_layout else layout
            if layout != stored_layout:
                write_layout(self.spark, self.path, layout)
            if self.name:
                if catalog.create_or_extend(self.spark, self.name, self.path, layout):
                    partitions = self._stored(layout, WHOLE_TABLE)
                catalog.register_partitions(self.spark, self.name, partitions)

    def _stored(
        self, layout: Layout, partition_specs: Sequence[Partition]
    ) -> list[Partition]:
        """List the partitions that have a directory and match any of the specs."""
        if not partition_specs:
            return []
        pattern = partition_to_path(
            self.path, layout.keys, common_partition_spec(partition_specs)
        )
        candidates = (
            path_to_partition(path, layout.keys)
            for path in files.glob_paths(self.spark, pattern)
        )
        return [
            partition
            for partition in candidates
            if any(partitions_overlap(partition, spec) for spec in partition_specs)
        ]

    def _existing_layout(self) -> Layout:
        layout = self.layout()
        if layout is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return layout

    def _mark_finished(self, layout: Layout, partitions: Sequence[Partition]) -> None:
        marker_paths = set()
        for partition in partitions:
            leading_keys = layout.keys[: len(partition)]
            if set(partition) == set(leading_keys):
                marker_paths.add(self._marker(leading_keys, partition))
        run_concurrently(
            self.spark,
            lambda path: files.write_bytes(self.spark, path, b""),
            marker_paths,
        )

    def _marker(self, keys: Sequence[str], partition: Partition) -> str:
        return f"{partition_to_path(self.path, keys, partition)}/{_SUCCESS_MARKER}"


def _with_partition_check(
    df: DataFrame, layout: Layout, partitions: Sequence[Partition]
) -> DataFrame:
    """Add a check that fails the write on the first row outside the given partitions.

    The check is embedded in a data column so that the optimizer can't remove or reorder it.
    """
    if not layout.keys:
        return df
    has_keys = " AND ".join(f"{quoted(key)} <> ''" for key in layout.keys)
    data_col = next(name for name in df.columns if name not in layout.keys)
    check_expr = expr(
        f"IF({has_keys} AND ({build_partition_predicate(partitions)}), {quoted(data_col)}, "
        f"raise_error({literal(_PARTITION_MISMATCH_MESSAGE)}))"
    )
    return df.withColumn(data_col, check_expr)

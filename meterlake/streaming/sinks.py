"""Streaming sinks for lake tables, with exactly-once writes across restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterlake.sources import merge
from meterlake.sources.layout import Layout
from meterlake.sources.table import Table


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from ``checkpoint``, process all available data, then stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


def create_table_if_missing(
    table: Table, df: DataFrame, partition_by: Sequence[str]
) -> None:
    """Create the table from ``df``'s schema if needed, so it is readable before the first batch."""
    table.register(Layout(keys=tuple(partition_by)).extended(df.schema))


def build_append_writer(
    df: DataFrame, table: Table, partition_by: Sequence[str]
) -> DataStreamWriter:
    """Append ``df`` using Spark's file sink, whose metadata log hides uncommitted files."""
    create_table_if_missing(table, df, partition_by)
    return (
        df.writeStream.format("parquet")
        .option("path", table.path)
        .partitionBy(*partition_by)
    )


def build_upsert_writer(
    aggregated_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    partition_by: Sequence[str],
    version: Sequence[str] = (),
) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregation after each micro-batch."""
    create_table_if_missing(table, aggregated_df, partition_by)
    return build_foreach_batch_writer(
        aggregated_df, lambda df: merge.upsert(table, df, keys, partition_by, version)
    )


def build_foreach_batch_writer(
    df: DataFrame, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Pass each micro-batch's new or changed rows to ``write_batch``, which must be idempotent."""
    return df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )

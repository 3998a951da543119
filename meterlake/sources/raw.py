"""The raw zone, which stores each month's delivery unmodified under ``ano=YYYY/mes=MM``."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import MONTH_KEYS
from meterlake.session import run_concurrently
from meterlake.sources import files
from meterlake.sources.feeds import by_month
from meterlake.sources.layout import Layout
from meterlake.sources.parquet import write_empty_partition, write_rows, write_tracked
from meterlake.sources.partitions import (
    Month,
    partition_to_path,
    with_partition_columns,
    partitions_to_months,
    path_to_partition,
)


def month_folder(root: str, month: Month) -> str:
    """Return the month's partition directory."""
    return partition_to_path(root, MONTH_KEYS, month.partition)


def list_landed_months(spark: SparkSession, root: str) -> list[Month]:
    """List the months that have a partition directory, oldest first."""
    partition_dirs = files.glob_paths(spark, partition_to_path(root, MONTH_KEYS, {}))
    return partitions_to_months(
        [path_to_partition(path, MONTH_KEYS) for path in partition_dirs]
    )


def land_feed(feed_df: DataFrame, root: str) -> list[Month]:
    """Write each ``file_month`` of a feed to its partition, preserving column names and types.

    All months are written in a single pass, overwriting any earlier delivery for the same month.
    Returns the months written, oldest first.
    """
    return partitions_to_months(
        write_tracked(by_month(feed_df), root, MONTH_KEYS, "overwrite").partitions
    )


def land_file(spark: SparkSession, source_path: str, root: str, month: Month) -> int:
    """Overwrite the month's partition with the unmodified source data and return the row count."""
    df = spark.read.parquet(source_path)
    row_count = write_rows(
        with_partition_columns(df, month.partition), root, MONTH_KEYS, "overwrite"
    )
    if not row_count:
        write_empty_partition(df, month_folder(root, month))
    return row_count


def read_months(
    spark: SparkSession, root: str, months: Sequence[Month], keys_only: bool = False
) -> list[DataFrame]:
    """Read landed months, including the ``ano`` and ``mes`` partition columns.

    A single scan can't span a column type change, so this returns one DataFrame per schema, oldest
    first. The query plan therefore grows with the number of schemas, not the number of months.
    ``keys_only`` reads just the partition columns, which skips each month's schema inference job.
    """

    def get_layout(path: str) -> Layout:
        base_layout = Layout(keys=MONTH_KEYS)
        return (
            base_layout
            if keys_only
            else base_layout.extended(spark.read.parquet(path).schema)
        )

    partition_dirs = [month_folder(root, month) for month in sorted(months)]
    paths_by_layout = defaultdict(list)
    for path, layout in zip(
        partition_dirs, run_concurrently(spark, get_layout, partition_dirs)
    ):
        paths_by_layout[layout].append(path)
    return [
        spark.read.schema(layout.schema).option("basePath", root).parquet(*paths)
        for layout, paths in paths_by_layout.items()
    ]

"""Discover a dataset's monthly files in the raw zone or in its published feeds."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from meterlake.functions.sql import named
from meterlake.session import run_concurrently
from meterlake.sources import files, raw
from meterlake.sources.feeds import (
    Delivery,
    by_month,
    delivery_keys,
    filter_by_months,
    filter_by_deliveries,
)
from meterlake.sources.partitions import Month


@dataclass(frozen=True)
class MonthlyFiles:
    """The available monthly files and a function to read them.

    Attributes:
        changed_at: Last modification time of each month's file, in epoch milliseconds.
        read: Reads the given months, with ``ano`` and ``mes``, into one DataFrame per schema.
            The DataFrame with the oldest month comes first.
    """

    changed_at: Mapping[Month, int]
    read: Callable[[Sequence[Month]], list[DataFrame]]


def find_raw_files(
    spark: SparkSession,
    root: str,
    months: Sequence[Month] | None,
    keys_only: bool = False,
) -> MonthlyFiles:
    """Find the files landed under ``root`` for the given months, or for all months if None.

    With ``keys_only``, reads return only the ``ano`` and ``mes`` columns.
    """
    target_months = raw.list_landed_months(spark, root) if months is None else months
    mtimes = {
        month: files.modified_at(spark, raw.month_folder(root, month))
        for month in target_months
    }
    landed_mtimes = {
        month: mtime for month, mtime in mtimes.items() if mtime is not None
    }
    return MonthlyFiles(
        landed_mtimes, partial(raw.read_months, spark, root, keys_only=keys_only)
    )


def find_feed_files(
    spark: SparkSession, paths: Sequence[str], months: Sequence[Month] | None
) -> MonthlyFiles:
    """Find the current files in the feeds at ``paths`` for the given months, or for all if None.

    A month's current file is its latest delivery in the last feed that contains the month. Reading
    it in place avoids a copy into the raw zone, and superseded files are never loaded.
    """

    def collect_latest_files(feed_df: DataFrame) -> list[Row]:
        filtered_df = feed_df if months is None else filter_by_months(feed_df, months)
        written_at = named(written_at="unix_millis(_metadata.file_modification_time)")
        grouped = filtered_df.select(*delivery_keys(feed_df), *written_at).groupBy(
            "month"
        )
        aggregates = named(landed_at="max(landed_at)", written_at="max(written_at)")
        return grouped.agg(*aggregates).collect()

    feeds = run_concurrently(spark, lambda path: spark.read.parquet(path), paths)
    current_files: dict[Month, tuple[int, Row]] = {
        Month.of(file.month): (index, file)
        for index, latest_files in enumerate(
            run_concurrently(spark, collect_latest_files, feeds)
        )
        for file in latest_files
    }

    def read(target_months: Sequence[Month]) -> list[DataFrame]:
        by_feed = defaultdict(list)
        for month in sorted(target_months):
            index, file = current_files[month]
            by_feed[index].append(Delivery(month, file.landed_at))
        return [
            by_month(filter_by_deliveries(feeds[index], deliveries))
            for index, deliveries in by_feed.items()
        ]

    return MonthlyFiles(
        {month: file.written_at for month, (_, file) in current_files.items()}, read
    )

"""Readers for the source tables, each a Parquet file or directory named ``<table>.parquet``.

Every trip table (feed) has a ``file_month`` column, the month its source file was published for.
Republished months also have ``landed_at``, which distinguishes their deliveries. Feeds are always
filtered with simple comparisons so that predicate pushdown can skip other deliveries' row groups.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc

from meterlake.functions.clock import month_partition_columns
from meterlake.functions.sql import named
from meterlake.operators.schema import lower_names, union_by_name
from meterlake.schemas import SOURCE_FILE, YELLOW_COLUMNS
from meterlake.session import run_concurrently
from meterlake.sources.partitions import Month, months_to_periods

EARLY_FEED = "yellow_trips_early"
CURRENT_FEED = "yellow_trips"
RESENT_FEED = "yellow_trips_resent"
TEXT_FEED = "yellow_trips_text"
GREEN_FEED = "green_trips"
FOR_HIRE_FEED = "fhv_trips"
ZONES_TABLE = "taxi_zones"
TRIP_TABLES = (
    EARLY_FEED,
    CURRENT_FEED,
    RESENT_FEED,
    TEXT_FEED,
    GREEN_FEED,
    FOR_HIRE_FEED,
)

# Delivery metadata columns, as opposed to trip data.
DELIVERY_COLUMNS = ("file_month", "landed_at")


@dataclass(frozen=True)
class Feeds:
    """Reader for the source tables in a directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def paths(self, *tables: str) -> tuple[str, ...]:
        return tuple(map(self.path, tables))

    def read(self, table: str) -> DataFrame:
        """Read a table with its original column names and types."""
        return self.spark.read.parquet(self.path(table))

    def read_each(self, tables: Sequence[str]) -> list[DataFrame]:
        """Read several tables concurrently, each with its own schema."""
        return run_concurrently(self.spark, self.read, tables)

    def yellow(self, *tables: str) -> DataFrame:
        """Union yellow taxi tables using the declared types. Defaults to all initial deliveries."""
        return union_by_name(
            self.read_each(tables or (EARLY_FEED, CURRENT_FEED)), YELLOW_COLUMNS
        )

    def located_yellow(self) -> DataFrame:
        """Like :meth:`yellow`, but add ``SOURCE_FILE`` and a unique row identifier, ``origin``."""
        tables = (EARLY_FEED, CURRENT_FEED)
        source_file_col = col("_metadata.file_path").alias(SOURCE_FILE)
        origin_cols = named(file="_metadata.file_name", row="_metadata.row_index")
        dfs_with_origin = (
            df.select(
                "*",
                source_file_col,
                struct(lit(table).alias("table"), *origin_cols).alias("origin"),
            )
            for table, df in zip(tables, self.read_each(tables))
        )
        return union_by_name(dfs_with_origin, YELLOW_COLUMNS)

    def zones(self) -> DataFrame:
        return lower_names(self.read(ZONES_TABLE))


class Delivery(NamedTuple):
    """One source file of a feed. ``landed_at`` is None if the feed has only one file per month."""

    month: Month
    landed_at: datetime | None = None


def by_month(feed_df: DataFrame) -> DataFrame:
    """Replace the delivery columns with the lake's partition columns, ``ano`` and ``mes``."""
    return feed_df.withColumns(month_partition_columns("file_month")).drop(
        *DELIVERY_COLUMNS
    )


def delivery_keys(feed_df: DataFrame) -> list[Column]:
    """Return the ``month`` and ``landed_at`` columns, which together identify a row's delivery."""
    landed_at = (
        "landed_at" if "landed_at" in feed_df.columns else "CAST(NULL AS TIMESTAMP_NTZ)"
    )
    return named(month="trunc(file_month, 'month')", landed_at=landed_at)


def list_deliveries(feed_df: DataFrame) -> list[Delivery]:
    """List all deliveries in the feed, in arrival order."""
    return _collect_sorted_deliveries(
        feed_df.select(*delivery_keys(feed_df)).distinct()
    )


def get_latest_deliveries(feed_df: DataFrame) -> list[Delivery]:
    """Return the latest delivery for each month, in arrival order."""
    keys_df = feed_df.select(*delivery_keys(feed_df))
    return _collect_sorted_deliveries(keys_df.groupBy("month").agg(F.max("landed_at")))


def filter_by_deliveries(
    feed_df: DataFrame, deliveries: Iterable[Delivery]
) -> DataFrame:
    """Filter the feed to the given deliveries. Consecutive months share one range predicate."""
    months_by_predicate = defaultdict(list)
    for month, landed_at in deliveries:
        landed_at_predicate = (
            f"landed_at = TIMESTAMP_NTZ '{landed_at}'" if landed_at else "true"
        )
        months_by_predicate[landed_at_predicate].append(month)
    predicates = (
        f"file_month >= DATE '{period.start}' AND file_month < DATE '{period.end}' AND {landed_at_predicate}"
        for landed_at_predicate, months in months_by_predicate.items()
        for period in months_to_periods(months)
    )
    return feed_df.filter(" OR ".join(predicates) or "false")


def filter_latest_deliveries(feed_df: DataFrame) -> DataFrame:
    """Keep only the rows from each month's latest delivery."""
    return filter_by_deliveries(feed_df, get_latest_deliveries(feed_df))


def list_feed_months(feed_df: DataFrame) -> list[Month]:
    """List the months that have a delivery, oldest first."""
    return [
        delivery.month for delivery in list_deliveries(feed_df.select("file_month"))
    ]


def filter_by_months(feed_df: DataFrame, months: Iterable[Month]) -> DataFrame:
    """Filter the feed to all deliveries for the given months."""
    return filter_by_deliveries(feed_df, map(Delivery, months))


def get_latest_month_start(feed_df: DataFrame) -> date:
    """Return the first day of the latest ``file_month``, or ``date.max`` if the feed is empty."""
    return feed_df.agg(trunc(F.max("file_month"), "month")).first()[0] or date.max


def split_at_latest_month(feed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into rows from earlier months and rows from the latest month."""
    is_earlier = f"file_month < DATE '{get_latest_month_start(feed_df)}'"
    return feed_df.filter(is_earlier), feed_df.filter(f"NOT {is_earlier}")


def _collect_sorted_deliveries(keys_df: DataFrame) -> list[Delivery]:
    deliveries = (
        Delivery(Month.of(month_start), landed_at)
        for month_start, landed_at in keys_df.collect()
    )
    return sorted(
        deliveries,
        key=lambda delivery: (delivery.landed_at or datetime.min, delivery.month),
    )

"""Bronze ingestion queries that run on a directory of published tables.

Each function takes ``(spark, data_dir)``, runs in its own scratch lake, and returns results read
back from the stored table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import trunc

from meterlake.functions.clock import month_partition_columns
from meterlake.functions.sql import named
from meterlake.operators.schema import BAD_VALUES
from meterlake.plans import jobs
from meterlake.plans.lake import Lake
from meterlake.plans.layers import INGESTED_AT, load_feed
from meterlake.plans.reconcile import aggregate_by_month
from meterlake.profiling.columns import filled_counts
from meterlake.quality.checksums import compare_copy
from meterlake.schemas import MONTH_KEYS, MONTH_COLUMNS, PICKUP, YELLOW_COLUMNS
from meterlake.session import run_concurrently, create_small_dataframe
from meterlake.sources import raw
from meterlake.sources.feeds import (
    CURRENT_FEED,
    EARLY_FEED,
    GREEN_FEED,
    RESENT_FEED,
    TEXT_FEED,
    Feeds,
    by_month,
    filter_by_months,
    filter_latest_deliveries,
)
from meterlake.sources.partitions import Month
from meterlake.sources.table import PartitionMismatchError, Table

BRONZE_COLUMNS = {**YELLOW_COLUMNS, **MONTH_COLUMNS}


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly files and load them into bronze, legacy schema first, then current.

    Returns every loaded row, unfiltered. The first file sets the column types, and later files
    are conformed to the table even if their column casing or types have drifted.
    """
    lake = Lake.scratch(spark)
    for feed_df in Feeds(spark, data_dir).read_each([EARLY_FEED, CURRENT_FEED]):
        _load_raw_months(lake, "yellow", raw.land_feed(feed_df, lake.raw("yellow")))
    return lake.bronze("yellow").read_as(BRONZE_COLUMNS)


def skip_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green taxi feed on a monthly schedule that runs one month past its latest file.

    An unpublished month must not block later months. Returns one row per scheduled month, with
    its status and stored row count.
    """
    lake = Lake.scratch(spark)
    landed_months = raw.land_feed(
        Feeds(spark, data_dir).read(GREEN_FEED), lake.raw("green")
    )
    schedule = (
        landed_months[0].through(landed_months[-1].plus(1)) if landed_months else []
    )
    statuses = [
        (*month.partition.values(), "no_input" if row_count is None else "loaded")
        for month, row_count in zip(schedule, _load_raw_months(lake, "green", schedule))
    ]
    row_counts_df = aggregate_by_month(
        lake.bronze("green").read_as(MONTH_COLUMNS), bronze_rows="count(*)"
    )
    status_df = create_small_dataframe(
        spark, statuses, "ano string, mes string, status string"
    )
    return status_df.join(row_counts_df, list(MONTH_KEYS), "left").fillna(0)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load republished months that add one column and drop another, and report completeness.

    Returns one row per month and column. An added column is null in the months that weren't
    overwritten, and a dropped column is null in those that were.
    """
    current_df, resent_df = Feeds(spark, data_dir).read_each(
        [CURRENT_FEED, RESENT_FEED]
    )
    bronze = Lake.scratch(spark).bronze("yellow")
    load_feed(bronze, current_df)
    load_feed(bronze, filter_latest_deliveries(resent_df))
    counts_df = filled_counts(spark.table(bronze.name).drop(INGESTED_AT), MONTH_KEYS)
    return counts_df.withColumnRenamed("all_rows", "month_rows")


def bronze_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest feed before the oldest, using a declared schema to prevent type narrowing.

    Returns every loaded row with exactly the declared columns, so the bronze schema doesn't depend
    on load order.
    """
    resent_df, early_df = Feeds(spark, data_dir).read_each([RESENT_FEED, EARLY_FEED])
    bronze = Lake.scratch(spark).bronze("yellow")
    for feed_df in (filter_latest_deliveries(resent_df), early_df):
        load_feed(bronze, feed_df, declared=YELLOW_COLUMNS)
    return bronze.read().drop(INGESTED_AT)


def text_file_to_bronze(
    spark: SparkSession, data_dir: str, lenient: bool = True
) -> DataFrame:
    """Load an all-string file into a typed bronze table, counting unparseable values per row.

    Unless ``lenient``, the first unparseable value fails the load and nothing is written.
    """
    bronze = Lake.scratch(spark).bronze("yellow")
    load_feed(
        bronze,
        Feeds(spark, data_dir).read(TEXT_FEED),
        declared=YELLOW_COLUMNS,
        lenient=lenient,
    )
    return bronze.read_as({**BRONZE_COLUMNS, BAD_VALUES: "int"})


def verify_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy feed into a bronze table with the current schema, and verify every column.

    The load is lenient, so failed casts don't abort it; checksums show which columns were altered.
    """
    early_df, current_df = Feeds(spark, data_dir).read_each([EARLY_FEED, CURRENT_FEED])
    bronze = Lake.scratch(spark).bronze("yellow")
    initial_months = load_feed(bronze, current_df)
    replaced_months = load_feed(bronze, early_df, lenient=True)
    retained_df = filter_by_months(
        current_df, set(initial_months) - set(replaced_months)
    )
    return compare_copy([by_month(early_df), by_month(retained_df)], bronze.read())


def register_existing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-register an existing bronze directory in the catalog and query it by table name.

    A new session needs this step, which rewrites no data. Returns each month's row count and its
    first and last pickup times.
    """
    bronze = Lake.scratch(spark).bronze("green")
    load_feed(bronze, Feeds(spark, data_dir).read(GREEN_FEED))
    bronze.unregister()
    bronze.register()
    return aggregate_by_month(
        spark.table(bronze.name),
        row_count="count(*)",
        first_pickup="min(lpep_pickup_datetime)",
        last_pickup="max(lpep_pickup_datetime)",
    )


def guard_month_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try writing each file to its pickup month partition, without and then with out-of-month rows.

    Reports whether each write was accepted, and the partition's row count afterwards.
    """
    feed_df = Feeds(spark, data_dir).yellow(CURRENT_FEED)
    table = Lake.scratch(spark).bronze("yellow_by_pickup")
    counts_df = feed_df.groupBy(trunc("file_month", "month").alias("month")).agg(
        *named(
            total="count(*)",
            own=f"count_if(last_day(DATE({PICKUP})) = last_day(file_month))",
        )
    )

    def attempt_writes(file_stats: Row) -> list[tuple]:
        month = Month.of(file_stats.month)
        file_df = by_month(filter_by_months(feed_df, [month])).withColumns(
            month_partition_columns(PICKUP)
        )
        attempts = [
            ("own_rows", file_df.filter(month.period.holds(PICKUP)), file_stats.own),
            ("whole_file", file_df, file_stats.total),
        ]
        return [
            (
                *month.partition.values(),
                label,
                row_count,
                row_count - file_stats.own,
                *_try_replace_month(table, month, df),
            )
            for label, df, row_count in attempts
        ]

    results = run_concurrently(spark, attempt_writes, counts_df.collect())
    return create_small_dataframe(
        spark,
        [result for month_results in results for result in month_results],
        "ano string, mes string, offer string, offered_rows bigint, foreign_rows bigint, "
        "accepted boolean, stored_rows bigint",
    )


def _try_replace_month(table: Table, month: Month, df: DataFrame) -> tuple[bool, int]:
    """Try to overwrite a month partition; return whether it succeeded and its current row count."""
    try:
        table.replace(df, [month.partition])
        accepted = True
    except PartitionMismatchError:
        accepted = False
    return accepted, table.read([month.partition]).count()


def _load_raw_months(
    lake: Lake, dataset: str, months: Sequence[Month]
) -> list[int | None]:
    """Run one load per month concurrently. The files share a schema, so order doesn't matter."""
    bronze = lake.bronze(dataset)

    def load_month(month: Month) -> int | None:
        raw_path = raw.month_folder(lake.raw(dataset), month)
        return jobs.raw_to_bronze(
            lake.spark, dataset, raw_path, bronze.path, bronze.name, *month.arguments
        )

    return run_concurrently(lake.spark, load_month, months)

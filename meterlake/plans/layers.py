"""Bronze, silver and gold transformations. Each handles any number of months in one write.

Bronze and silver use only narrow transformations: scan, project, filter and write, with no shuffle.
"""

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    current_timestamp,
    explode,
    struct,
    to_date,
    xxhash64,
)
from pyspark.sql.types import DataType

from meterlake.functions.sql import quoted
from meterlake.marts.mart import Mart
from meterlake.operators.schema import (
    cast_columns_checked,
    conform_to_schema,
    lower_names,
    count_rounded_values,
    union_by_name,
)
from meterlake.quality import rules
from meterlake.schemas import DROPOFF, MONTH_KEYS, PICKUP, SOURCE_FILE, Columns
from meterlake.session import stored
from meterlake.sources.feeds import by_month
from meterlake.sources.parquet import WriteResult
from meterlake.sources.partitions import (
    WHOLE_TABLE,
    Month,
    Partition,
    partitions_to_months,
)
from meterlake.sources.table import Table

log = logging.getLogger(__name__)

INGESTED_AT = "_ingestion_timestamp"
SUMMARY_SUFFIX = ".summary"
DAYS_SUFFIX = ".days"


def bronze_rows(
    bronze: Table,
    deliveries: Iterable[DataFrame],
    declared: Columns | None = None,
    lenient: bool = False,
    partition_by: Sequence[str] = MONTH_KEYS,
) -> DataFrame:
    """Union the deliveries for bronze, with lowercase column names and an ingestion timestamp.

    ``deliveries`` has one DataFrame per source schema, each with its partition columns. If
    ``declared`` is given, the result is conformed to that schema. Otherwise each column keeps its
    first-seen type and new columns are added. A failed cast fails the load unless ``lenient`` is
    set. Numbers truncated or rounded by a narrowing cast are kept, and counted in a warning.
    """
    types = _merge_column_types(bronze, declared or {})
    typed_dfs = []
    for df in map(lower_names, deliveries):
        if declared:
            columns = [
                name for name in df.columns if name in declared or name in partition_by
            ]
            df = df.selectExpr(*map(quoted, columns))
        types = dict(df.dtypes) | types
        for name, count in count_rounded_values(df, types).items():
            log.warning(
                "%s: %d values of %s change as %s",
                bronze.path,
                count,
                name,
                types[name],
            )
        typed_dfs.append(cast_columns_checked(df, types, lenient))
    df = union_by_name(typed_dfs)
    if declared:
        df = conform_to_schema(df, {**declared, **dict(df.dtypes)})
    return df.withColumn(INGESTED_AT, current_timestamp())


def load_feed(
    bronze: Table,
    feed_df: DataFrame,
    partitions: Sequence[Partition] | None = None,
    declared: Columns | None = None,
    lenient: bool = False,
) -> list[Month]:
    """Overwrite bronze ``partitions`` (default: the feed's own) and return the feed's months."""
    df = bronze_rows(bronze, [by_month(feed_df)], declared, lenient)
    return partitions_to_months(bronze.replace(df, partitions, MONTH_KEYS).partitions)


def clean_to_silver(
    rule: rules.Step,
    bronze: Table,
    silver: Table,
    partitions: Sequence[Partition],
    quarantine: Table | None = None,
) -> WriteResult:
    """Write the bronze partitions' valid rows to silver, and rejects to ``quarantine`` if given."""
    if quarantine:
        # Write silver last, so a completed silver month implies its quarantine is complete too.
        _promote(rules.declared(rule).rejects, bronze, quarantine, partitions)
    return _promote(rule, bronze, silver, partitions)


def build_mart(
    mart: Mart,
    source: Table,
    target: Table,
    partitions: Sequence[Partition],
    lookup: Callable[[str], DataFrame] | None = None,
) -> WriteResult:
    """Build and write a mart from source partitions. ``lookup`` defaults to the Spark catalog."""
    lookup_dfs = [(lookup or source.spark.table)(name) for name in mart.lookups]
    if mart.per_day:
        daily_df = _refresh_daily_rows(mart.per_day, source, target, partitions)
        return target.overwrite(mart.build(daily_df, *lookup_dfs))
    if mart.summarize:
        source = _refresh_summary(mart.summarize, source, target, partitions)

    def build(trips_df: DataFrame) -> DataFrame:
        return mart.build(trips_df.drop(INGESTED_AT), *lookup_dfs)

    return _promote(build, source, target, partitions if mart.by_month else WHOLE_TABLE)


def _refresh_summary(
    summarize: rules.Step, source: Table, target: Table, partitions: Sequence[Partition]
) -> Table:
    """Refresh requested and stale partitions of the summary table stored next to ``target``."""
    summary = Table(target.spark, target.path.rstrip("/") + SUMMARY_SUFFIX)
    requested = source.partitions(partitions)
    existing = source.partitions()
    to_refresh = [
        partition
        for partition in existing
        if partition in requested
        or (summary.finished_at(partition) or 0) < (source.changed_at(partition) or 0)
    ]
    # Overwriting the source may have dropped partitions, which requires a full refresh.
    is_incremental = all(partitions) and all(
        partition in existing for partition in summary.partitions()
    )
    _promote(summarize, source, summary, to_refresh if is_incremental else WHOLE_TABLE)
    return summary


def _refresh_daily_rows(
    per_day: rules.Step, source: Table, target: Table, partitions: Sequence[Partition]
) -> DataFrame:
    """Incrementally refresh and return the daily rows stored next to ``target``.

    The summary records the dates each partition covers and when it was read. A stored date is
    reused only while its version hash matches that metadata, so an interrupted run cannot cause
    stale rows to be reused.
    """
    keys = source.layout().keys
    date_cols = [to_date(PICKUP), to_date(DROPOFF)]

    def get_partition_dates(trips_df: DataFrame) -> DataFrame:
        dates_df = trips_df.select(*keys, explode(array(*date_cols)).alias("trip_date"))
        return dates_df.dropna().distinct().withColumn("read_at", current_timestamp())

    partition_dates_df = _refresh_summary(
        get_partition_dates, source, target, partitions
    ).read()
    version = bit_xor(xxhash64(*keys, "read_at")).alias("version")
    versions_df = partition_dates_df.groupBy("trip_date").agg(version)
    daily_table = Table(target.spark, target.path.rstrip("/") + DAYS_SUFFIX)
    existing_df = daily_table.read() if daily_table.exists() else versions_df.limit(0)
    unchanged_df = existing_df.join(versions_df, versions_df.columns, "semi")
    stale_df = stored(versions_df.join(unchanged_df, "trip_date", "anti"))

    partitions_to_read = (
        partition_dates_df.join(stale_df, "trip_date")
        .select(*keys)
        .distinct()
        .collect()
    )
    stale_dates = [row.trip_date for row in stale_df.collect()]
    recomputed_df = per_day(
        source.read([row.asDict() for row in partitions_to_read])
        .withColumn(SOURCE_FILE, col("_metadata.file_path"))
        .filter(date_cols[0].isin(stale_dates) | date_cols[1].isin(stale_dates))
        .drop(INGESTED_AT)
    )
    updates_df = stale_df.join(
        recomputed_df.select("trip_date", struct("*").alias("found")),
        "trip_date",
        "left",
    )
    daily_table.overwrite(
        updates_df if unchanged_df.isEmpty() else updates_df.unionByName(unchanged_df)
    )
    return daily_table.read().filter("found IS NOT NULL").select("found.*")


def _merge_column_types(bronze: Table, declared: Columns) -> dict[str, str]:
    """Merge the stored and declared column types, raising ``ValueError`` on a conflict."""
    layout = bronze.layout()
    types = dict(layout.columns) if layout else {}
    for name, data_type in declared.items():
        normalized_type = DataType.fromDDL(data_type).simpleString()
        if types.setdefault(name, normalized_type) != normalized_type:
            raise ValueError(
                f"{name} is declared {normalized_type}, but {bronze.path} stores {types[name]}"
            )
    return types


def _promote(
    step: rules.Step, source: Table, target: Table, partitions: Sequence[Partition]
) -> WriteResult:
    """Apply ``step`` to the source partitions and overwrite them in the target.

    A new target inherits the source's partitioning.
    """
    df = lower_names(step(source.read(partitions)))
    required_keys = {key for partition in partitions for key in partition}
    keys = [
        key for key in source.layout().keys if key in required_keys or key in df.columns
    ]
    return target.replace(df, partitions, keys)

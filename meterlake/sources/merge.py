"""Upserts and deduplicating appends that read only the affected partitions.

Both operations are idempotent, so replaying a micro-batch is safe. A row's partition must be
determined by the columns that identify the row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, max_by, struct

from meterlake.functions.clock import SECONDS_PER_DAY
from meterlake.functions.sql import named, quoted
from meterlake.operators import prefilter
from meterlake.operators.spans import build_range_predicate
from meterlake.schemas import Columns
from meterlake.session import Store, default_settings, scratch_tables
from meterlake.sources.partitions import WHOLE_TABLE, Partition
from meterlake.sources.table import Table

# Parquet skips pages using min/max statistics, so a late row needs only one existing page read.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_SECONDS_PER_HOUR = 3_600


def get_backup_table(table: Table) -> Table:
    """Return the backup table for :func:`read_for_rewrite`, in a hidden sibling directory."""
    parent, separator, name = table.path.rstrip("/").rpartition("/")
    return Table(table.spark, f"{parent}{separator}_previous/{name}")


def read_for_rewrite(
    table: Table, columns: Columns, partitions: Sequence[Partition] = WHOLE_TABLE
) -> DataFrame:
    """Back up and read partitions that are about to be rewritten from their own contents.

    Spark deletes a partition directory just before moving its replacement in, so a crash in
    between would lose data that a rerun can't recover. The rows are therefore backed up first. If
    a partition's last rewrite didn't complete, its existing backup is used instead.
    """
    backup = get_backup_table(table)
    partitions_to_back_up = [
        partition
        for partition in table.partitions(partitions)
        if table.finished_at(partition) or not backup.finished_at(partition)
    ]
    if partitions_to_back_up:
        backup.replace(table.read(partitions_to_back_up), partitions_to_back_up)
    return backup.read_as(columns, backup.partitions(partitions))


def upsert(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    version_cols: Sequence[str] = (),
) -> None:
    """Merge ``updates_df`` into the table on ``keys``, updating matches and inserting the rest.

    For each key, the row with the highest ``version_cols`` is kept, whether existing or new. On a
    tie, or without version columns, the new row is kept. Key matching is null-safe.
    """
    updates_df.persist()
    try:
        partitions = _collect_partitions(updates_df, partition_by)
        if partitions:
            existing_df = read_for_rewrite(table, dict(updates_df.dtypes), partitions)
            combined_df = _union_stored_and_new(existing_df, updates_df)
            latest_row = max_by(
                struct(*updates_df.columns), struct(*version_cols, "_is_new")
            )
            merged_df = (
                combined_df.groupBy(*keys)
                .agg(latest_row.alias("winner"))
                .select("winner.*")
            )
            table.replace(merged_df, partitions, partition_by)
    finally:
        updates_df.unpersist()


def append_new_rows(
    table: Table, df: DataFrame, partition_by: Sequence[str], seconds_col: str
) -> None:
    """Append the distinct rows that aren't already in the table, using :func:`append_sorted`."""
    with scratch_tables(table.spark) as store:
        existing_df = read_candidate_matches(
            table, df, partition_by, seconds_col, df.columns, store
        )
        new_df = (
            deduplicate_and_flag_new(existing_df, df).filter("_is_new").drop("_is_new")
        )
        append_sorted(table, new_df, partition_by, seconds_col)


def deduplicate_and_flag_new(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Union and deduplicate both inputs, setting ``_is_new`` for rows not in ``existing_df``.

    This uses a single aggregation which, unlike a join, removes duplicates before the shuffle and
    treats nulls as equal.
    """
    grouped = _union_stored_and_new(existing_df, incoming_df).groupBy(
        *map(quoted, incoming_df.columns)
    )
    return grouped.agg(*named(_is_new="bool_and(_is_new)"))


def append_sorted(
    table: Table, df: DataFrame, partition_by: Sequence[str], seconds_col: str
) -> None:
    """Append ``df`` in files clustered by day and sorted by time.

    ``seconds_col`` holds the time as integer seconds, because Spark can't skip Parquet pages on a
    TIMESTAMP_NTZ column.
    """
    day = floor(col(seconds_col) / SECONDS_PER_DAY)
    rebalanced_df = df.withColumn("_day", day).hint("rebalance", "_day").drop("_day")
    with default_settings(df.sparkSession, _SMALL_PAGE_OPTIONS):
        table.append(
            rebalanced_df.sortWithinPartitions(*partition_by, seconds_col), partition_by
        )


def read_candidate_matches(
    table: Table,
    df: DataFrame,
    partition_by: Sequence[str],
    seconds_col: str,
    match_cols: Sequence[str],
    store: Store,
) -> DataFrame:
    """Read a superset of the existing rows that match ``df`` on ``seconds_col`` and ``match_cols``.

    Only the time ranges covered by ``df`` are scanned. A hash prefilter then drops non-matching
    rows in those ranges before the shuffle.
    """
    grouped_by_hour = df.groupBy(
        *partition_by, floor(col(seconds_col) / _SECONDS_PER_HOUR)
    )
    existing_partitions = table.partitions()
    affected_partitions = {}
    time_ranges = []
    hourly_bounds = (
        grouped_by_hour.agg(F.min(seconds_col), F.max(seconds_col)).collect()
        if existing_partitions
        else []
    )
    for *partition_values, _, min_seconds, max_seconds in hourly_bounds:
        if (
            partition := dict(zip(partition_by, partition_values))
        ) in existing_partitions:
            affected_partitions[tuple(partition_values)] = partition
            time_ranges.append((min_seconds, max_seconds))
    existing_df = table.read_as(dict(df.dtypes), list(affected_partitions.values()))
    candidates_df = existing_df.filter(
        build_range_predicate(seconds_col, time_ranges, _SECONDS_PER_HOUR)
    )
    return (
        prefilter.prefilter_matches(candidates_df, df, match_cols, store)
        if time_ranges
        else candidates_df
    )


def _union_stored_and_new(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union both inputs. The result uses the table's session, not a stream's more limited one."""
    flagged_df = incoming_df.selectExpr("*", "true AS _is_new")
    return existing_df.selectExpr("*", "false AS _is_new").unionByName(flagged_df)


def _collect_partitions(df: DataFrame, partition_by: Sequence[str]) -> list[Partition]:
    return [row.asDict() for row in df.select(*partition_by).distinct().collect()]

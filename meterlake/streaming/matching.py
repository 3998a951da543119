"""Streaming jobs with unbounded state: deduplication and refund matching.

A state store would have to hold the full history on the executors and reload it on every restart.
These jobs keep their state in lake tables instead, partitioned by pickup month and sorted by pickup
time. A duplicate or refund always has the same pickup time as its original, so a batch reads only
the Parquet pages that cover its own pickup times, and the state survives restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterlake.functions.clock import month_partition_columns, to_epoch_seconds
from meterlake.functions.numbers import is_finite
from meterlake.functions.sql import named, all_not_null
from meterlake.schemas import JOURNEY_KEYS, MONTH_KEYS, PICKUP
from meterlake.session import scratch_tables
from meterlake.sources import merge
from meterlake.sources.feeds import DELIVERY_COLUMNS
from meterlake.sources.table import Table
from meterlake.streaming.sinks import (
    create_table_if_missing,
    build_foreach_batch_writer,
)

PICKUP_MONTH_KEYS = ("pickup_year", "pickup_month")
PICKUP_SECOND = "pickup_second"
NULL_PICKUP_PARTITION = "none"

_LAYOUT = PICKUP_MONTH_KEYS, PICKUP_SECOND


def drop_repeats(arrivals: DataFrame, table: Table) -> DataStreamWriter:
    """Deduplicate against the full history, appending only the first occurrence of each record."""
    records = _with_pickup_partitions(arrivals.drop(*DELIVERY_COLUMNS))
    create_table_if_missing(table, records, PICKUP_MONTH_KEYS)
    return build_foreach_batch_writer(
        records, lambda batch_df: merge.append_new_rows(table, batch_df, *_LAYOUT)
    )


def report_refunds(
    arrivals: DataFrame, table: Table, ledger: Table
) -> DataStreamWriter:
    """Append a journey once both its charge and its reversal have arrived, in either order.

    ``ledger`` stores each distinct journey and signed amount seen so far, and is queried once per
    batch for that batch's journeys. It is written last, so a replayed batch finds the same pairs
    again, and only those missing from ``table`` are appended.
    """
    valid_df = arrivals.filter(all_not_null(JOURNEY_KEYS)).filter(
        is_finite("total_amount")
    )
    entries = _with_pickup_partitions(
        valid_df.filter("total_amount <> 0").select(*JOURNEY_KEYS, "total_amount")
    )
    refund_columns = [
        *JOURNEY_KEYS,
        *named(amount="abs(total_amount)"),
        PICKUP_SECOND,
        *PICKUP_MONTH_KEYS,
    ]
    create_table_if_missing(table, entries.select(*refund_columns), PICKUP_MONTH_KEYS)

    def process_batch(batch_df: DataFrame) -> None:
        with scratch_tables(ledger.spark) as store:
            existing_df = merge.read_candidate_matches(
                ledger, batch_df, *_LAYOUT, JOURNEY_KEYS, store
            )
            flagged_df = store(merge.deduplicate_and_flag_new(existing_df, batch_df))
            pairs = (
                flagged_df.groupBy(*refund_columns)
                .agg(*named(completed="count(*) = 2 AND bool_or(_is_new)"))
                .filter("completed")
            )
            merge.append_new_rows(table, store(pairs.drop("completed")), *_LAYOUT)
            merge.append_sorted(
                ledger, flagged_df.filter("_is_new").drop("_is_new"), *_LAYOUT
            )

    return build_foreach_batch_writer(entries, process_batch)


def _with_pickup_partitions(df: DataFrame) -> DataFrame:
    month_columns = month_partition_columns(PICKUP)
    with_month = df.withColumns(
        {name: month_columns[key] for name, key in zip(PICKUP_MONTH_KEYS, MONTH_KEYS)}
    )
    with_sort_key = with_month.withColumn(PICKUP_SECOND, to_epoch_seconds(PICKUP))
    return with_sort_key.fillna(NULL_PICKUP_PARTITION, list(PICKUP_MONTH_KEYS))

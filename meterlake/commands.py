"""CLI commands for a configured lake. Each returns named DataFrames or task results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from meterlake.marts import answers
from meterlake.operators.schema import union_by_name
from meterlake.plans import runs
from meterlake.plans.lake import Lake
from meterlake.plans.layers import INGESTED_AT
from meterlake.plans.reconcile import find_stale_months
from meterlake.plans.tasks import DatasetTasks
from meterlake.profiling.report import build_full_profile
from meterlake.quality import rules
from meterlake.quality.checksums import compare_copy
from meterlake.schemas import MONTH_KEYS, YELLOW_COLUMNS
from meterlake.session import create_small_dataframe
from meterlake.sources import compaction
from meterlake.sources.partitions import (
    Month,
    partition_to_path,
    partitions_to_months,
    months_to_partitions,
    period_between,
)
from meterlake.streaming.registry import STREAMS
from meterlake.streaming.sources import read_file_stream, create_stream_session

Months = Sequence[Month] | None
Frames = Mapping[str, DataFrame]


def fetch(lake: Lake, months: Months, resume: bool) -> list[runs.TaskResult]:
    """Fetch the publisher's files into the raw zone."""
    if months is None:
        raise ValueError("Say which months to fetch")
    return runs.fetch_months(lake, months, resume)


def run(
    lake: Lake, months: Months, resume: bool, layers: Sequence[str]
) -> list[runs.TaskResult]:
    """Fetch the given months and process them through to the gold layer for every dataset."""
    return runs.run_months(lake, months, resume, layers)


def stream(
    lake: Lake, dataset: str, name: str, every: str | None, batch_bytes: int
) -> Frames:
    """Stream new files from a dataset's inbox directories into live tables."""
    dataset_config = lake.dataset(dataset)
    if not dataset_config.inboxes:
        raise ValueError(f"The dataset {dataset} has no inboxes to watch")
    columns = dataset_config.columns or YELLOW_COLUMNS
    session = create_stream_session(lake.spark)
    stream_df = union_by_name(
        read_file_stream(
            session, inbox, layout, columns, maxBytesPerTrigger=batch_bytes
        )
        for inbox, layout in dataset_config.inboxes.items()
    )
    writer = (
        STREAMS.get(name).build(lake, dataset, stream_df).queryName(f"{dataset}_{name}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.start(checkpointLocation=lake.checkpoint(dataset, name)).awaitTermination()
    return {}


def register(lake: Lake) -> Frames:
    """Register all stored tables in the catalog without rewriting any data."""
    tables = lake.tables()
    for table in tables:
        table.register()
    entries = [(table.name, table.path) for table in tables]
    return {
        "registered": create_small_dataframe(
            lake.spark, entries, "name string, path string"
        )
    }


def compact(lake: Lake) -> Frames:
    """Compact partitions that have too many small files. Stop all writers first."""
    compacted_partitions = [
        (
            partition_to_path(table.path, tuple(partition), partition),
            files_before,
            files_after,
        )
        for table in lake.tables()
        if not table.belongs_to_stream()
        for partition, files_before, files_after in compaction.compact(table)
        if files_before != files_after
    ]
    schema = "folder string, files_before int, files_after int"
    return {
        "compacted": create_small_dataframe(lake.spark, compacted_partitions, schema)
    }


def profile(lake: Lake, dataset: str, months: Months) -> Frames:
    """Profile the given months of a street-taxi bronze table and count data quality issues."""
    bronze = lake.bronze(dataset)
    months = months or partitions_to_months(bronze.partitions())
    trips = bronze.read(months_to_partitions(months)).drop(INGESTED_AT, *MONTH_KEYS)
    if not months:
        raise ValueError(f"{bronze.path} has no months to profile")
    return build_full_profile(trips, period_between(min(months), max(months)))


def verify(lake: Lake, dataset: str, months: Months) -> Frames:
    """Compare checksums to find columns where bronze differs from the source files."""
    source = DatasetTasks(lake, lake.dataset(dataset), months).delivered()
    months = sorted(source.changed_at)
    if not months:
        raise ValueError(
            f"The dataset {dataset} has no delivered files to compare with"
        )
    bronze_df = lake.bronze(dataset).read(months_to_partitions(months))
    comparison_df = compare_copy(source.read(months), bronze_df)
    return {
        "altered": comparison_df.filter("NOT intact").orderBy(
            *MONTH_KEYS, "column_name"
        )
    }


def reconcile(lake: Lake, dataset: str) -> Frames:
    """Find months where silver or the monthly revenue mart is out of sync with bronze."""
    rule = rules.declared(lake.rule(lake.dataset(dataset).rule_name))
    layers = (
        lake.bronze(dataset),
        lake.silver(dataset),
        lake.gold(dataset, "monthly_revenue"),
    )
    return {
        "months": find_stale_months(*(table.read() for table in layers), rule).orderBy(
            *MONTH_KEYS
        )
    }


def answer(lake: Lake, dataset: str, months: Months) -> Frames:
    """Query gold for the mean amount by month and each month's mean passenger count by hour."""
    monthly_table = lake.gold(dataset, "monthly_revenue")
    hourly_table = lake.gold(dataset, "hourly_passengers")
    monthly_table.register()
    hourly_table.register()
    results = {
        "amount_by_month": answers.mean_amount_by_month(lake.spark, monthly_table.name)
    }
    for month in months or partitions_to_months(hourly_table.partitions())[-1:]:
        hourly_df = answers.mean_passengers_by_hour(
            lake.spark, hourly_table.name, month
        )
        results[f"passengers_by_hour_{month}"] = hourly_df
    return results

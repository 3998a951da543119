"""Scheduled runs from the manually maintained ``dataset_config`` table, with monthly reports."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from meterlake.operators.schema import union_by_name
from meterlake.plans import runs
from meterlake.plans.config import DatasetConfig, datasets_from_table
from meterlake.plans.lake import Lake
from meterlake.schemas import MONTH_KEYS, MONTH_COLUMNS
from meterlake.session import run_concurrently, create_small_dataframe
from meterlake.sources import arrivals
from meterlake.sources.feeds import Feeds
from meterlake.sources.parquet import create_count_pushdown_session
from meterlake.sources.partitions import Month, months_to_partitions

# Rules and marts that dataset_config is allowed to reference.
SCHEDULED_RULES = ("yellow_taxi", "green")
SCHEDULED_MARTS = ("monthly_revenue", "hourly_passengers")

_INGEST_STATUS_LABELS = {runs.WRITTEN: "landed"}
_COUNTED_LAYERS = ("raw", "bronze", "silver")
_RUN_REPORT_SCHEMA = (
    "dataset_name string, ano string, mes string, ingest_status string, bronze_status string, "
    "raw_rows bigint, bronze_rows bigint, silver_rows bigint"
)


def create_scheduled_lake(
    feeds: Feeds, get_source_settings: Callable[[str], Mapping]
) -> Lake:
    """Create a scratch lake from ``dataset_config``, applying each dataset's source settings."""
    datasets = datasets_from_table(feeds.read("dataset_config"))
    lake = Lake.scratch(
        feeds.spark,
        *(replace(cfg, **get_source_settings(cfg.name)) for cfg in datasets),
    )
    return replace(
        lake,
        rules=lake.rules.only(*SCHEDULED_RULES),
        marts=lake.marts.only(*SCHEDULED_MARTS),
    )


def ingest_and_promote(lake: Lake, months: Sequence[Month]) -> DataFrame:
    """Ingest the months, promote them to gold, and return one report row per dataset and month.

    Each row has the ingestion status (``landed`` or ``failed``), the bronze status, and the current
    raw, bronze and silver row counts. A failed fetch leaves those counts unchanged.
    """
    results = runs.run_months(lake, months)
    statuses = {
        (result.dataset_name, result.task, month): result.status
        for result in results
        for month in result.months
    }
    pushdown_lake = replace(lake, spark=create_count_pushdown_session(lake.spark))

    def build_report_rows(dataset: DatasetConfig) -> list[tuple]:
        counts = _count_rows_by_layer(pushdown_lake, dataset.name, months)
        return [
            (
                dataset.name,
                *month.partition.values(),
                _INGEST_STATUS_LABELS.get(
                    statuses.get((dataset.name, "raw", month)), runs.FAILED
                ),
                statuses.get((dataset.name, "bronze", month), runs.FAILED),
                *(
                    counts.get((layer, *month.partition.values()), 0)
                    for layer in _COUNTED_LAYERS
                ),
            )
            for month in months
        ]

    reports = run_concurrently(lake.spark, build_report_rows, lake.config.datasets)
    return create_small_dataframe(
        lake.spark, (row for rows in reports for row in rows), _RUN_REPORT_SCHEMA
    )


def _count_rows_by_layer(
    lake: Lake, dataset: str, months: Sequence[Month]
) -> dict[tuple, int]:
    """Return row counts keyed by layer, ``ano`` and ``mes``."""
    raw_files = arrivals.find_raw_files(
        lake.spark, lake.raw(dataset), months, keys_only=True
    )
    layer_dfs = [("raw", df) for df in raw_files.read(list(raw_files.changed_at))]
    for layer, table in (
        ("bronze", lake.bronze(dataset)),
        ("silver", lake.silver(dataset)),
    ):
        layer_dfs.append(
            (layer, table.read_as(MONTH_COLUMNS, months_to_partitions(months)))
        )
    # Count each layer first, because Spark does not push counts down through a union.
    counts_df = union_by_name(
        df.groupBy(*MONTH_KEYS).count().selectExpr(f"'{layer}' AS layer", "*")
        for layer, df in layer_dfs
    )
    return {row[:-1]: row[-1] for row in counts_df.collect()}

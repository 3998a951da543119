"""The three single-step jobs, with arguments that an orchestrator can pass as strings.

Partition keys and values are comma-separated, like ``"ano,mes"`` and ``"2023,01"``; empty strings
select the whole table. Each job overwrites only that partition, so it is idempotent. It returns
the number of rows written. If its input doesn't exist, it logs a warning and returns None, because
an unpublished month must not halt a schedule.

Rules and marts that cover a reporting period take it as its first and last month, like
``"2024-01,2024-12"``.
"""

import logging

from pyspark.sql import SparkSession

from meterlake.marts.registry import MARTS
from meterlake.operators.schema import lower_names
from meterlake.plans import layers
from meterlake.quality.rules import RULES, for_period
from meterlake.schemas import REPORTING_PERIOD, Columns, Period
from meterlake.sources.parquet import read_if_present
from meterlake.sources.partitions import (
    Month,
    with_partition_columns,
    parse_partition,
    period_between,
)
from meterlake.sources.table import Table

log = logging.getLogger(__name__)


def raw_to_bronze(
    spark: SparkSession,
    dataset: str,
    raw_path: str,
    bronze_path: str,
    table_name: str,
    partition_keys: str = "",
    partition_values: str = "",
    *,
    declared: Columns | None = None,
    lenient: bool = False,
) -> int | None:
    """Load the Parquet at ``raw_path`` into bronze, adding the partition values to every row."""
    partition = parse_partition(partition_keys, partition_values)
    raw_df = read_if_present(spark, raw_path)
    if raw_df is None:
        log.warning("%s: no raw file at %s, so nothing is written", dataset, raw_path)
        return None
    bronze = Table(spark, bronze_path, table_name)
    partition_df = with_partition_columns(lower_names(raw_df), partition)
    bronze_df = layers.bronze_rows(
        bronze, [partition_df], declared, lenient, list(partition)
    )
    return bronze.replace(bronze_df, [partition]).row_count


def bronze_to_silver(
    spark: SparkSession,
    dataset: str,
    rule_name: str,
    bronze_path: str,
    silver_path: str,
    table_name: str,
    partition_keys: str = "",
    partition_values: str = "",
    period: str = "",
) -> int | None:
    """Apply the named cleaning rule to a bronze partition and write the result to silver."""
    rule = for_period(RULES.get(rule_name), _parse_period(period))
    partition = parse_partition(partition_keys, partition_values)
    bronze = Table(spark, bronze_path)
    if not bronze.exists():
        log.warning(
            "%s: no bronze table at %s, so nothing is written", dataset, bronze_path
        )
        return None
    silver = Table(spark, silver_path, table_name)
    row_count = layers.clean_to_silver(rule, bronze, silver, [partition]).row_count
    if not row_count and not bronze.read([partition]).isEmpty():
        log.warning(
            "%s: the rule %s rejected every row; is its period right?",
            dataset,
            rule_name,
        )
    return row_count


def silver_to_gold(
    spark: SparkSession,
    mart_name: str,
    silver_path: str,
    gold_path: str,
    table_name: str,
    partition_keys: str = "",
    partition_values: str = "",
    period: str = "",
) -> int | None:
    """Build the named mart from a silver partition and write it to gold."""
    mart = MARTS.get(mart_name).for_period(_parse_period(period))
    partition = parse_partition(partition_keys, partition_values)
    silver = Table(spark, silver_path)
    if not silver.exists():
        log.warning(
            "%s: no silver table at %s, so nothing is written", mart_name, silver_path
        )
        return None
    gold = Table(spark, gold_path, table_name)
    return layers.build_mart(mart, silver, gold, [partition]).row_count


def _parse_period(text: str) -> Period:
    months = [Month.parse(part.strip()) for part in text.split(",", 1) if part.strip()]
    return period_between(months[0], months[-1]) if months else REPORTING_PERIOD

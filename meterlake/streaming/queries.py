"""Run the streaming jobs against a directory of source tables.

Each function takes ``(spark, data_dir)``, replays the tables through its job with one restart from
the checkpoint, and returns the contents of the job's output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans.config import DatasetConfig
from meterlake.plans.lake import Lake
from meterlake.plans.layers import INGESTED_AT
from meterlake.sources.feeds import (
    CURRENT_FEED,
    EARLY_FEED,
    RESENT_FEED,
    ZONES_TABLE,
    Feeds,
)
from meterlake.sources.table import Table
from meterlake.streaming.closing import HourlyWindowFinalizer
from meterlake.streaming.jobs import PICKUP_YEAR
from meterlake.streaming.matching import PICKUP_MONTH_KEYS, PICKUP_SECOND
from meterlake.streaming.registry import STREAMS
from meterlake.streaming.replay import replay


def stream_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files into bronze as they arrive.

    Every row is written exactly once, regardless of batch boundaries and restarts.
    """
    [bronze] = _run_stream(Feeds(spark, data_dir), "bronze", CURRENT_FEED)
    return bronze.read().drop(INGESTED_AT)


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feeds with two different schemas into one silver table, using the batch job's rule.

    Produces the same rows as the batch promotion, without waiting for the end of the month.
    """
    [silver] = _run_stream(Feeds(spark, data_dir), "silver", EARLY_FEED, CURRENT_FEED)
    return silver.read()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated trip records.

    Duplicates are dropped no matter how late they arrive, including across restarts.
    """
    [deduplicated] = _run_stream(Feeds(spark, data_dir), "first_copies", CURRENT_FEED)
    return deduplicated.read().drop(*PICKUP_MONTH_KEYS, PICKUP_SECOND)


def stream_reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journeys that have both a charge and a matching reversal.

    Each pair is emitted once, regardless of arrival order or the delay between its two rows.
    """
    refunds, _ = _run_stream(Feeds(spark, data_dir), "refunds", CURRENT_FEED)
    return refunds.read().drop(*PICKUP_MONTH_KEYS, PICKUP_SECOND)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue mart incrementally.

    Each batch rewrites only the months it changes.
    """
    [gold] = _run_stream(Feeds(spark, data_dir), "monthly_revenue", CURRENT_FEED)
    return gold.read_keys_first()


def stream_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and passengers by pickup hour, including late-arriving trips.

    Returns one row per date and hour. Past hours are updated in place, with no lateness limit.
    """
    [gold] = _run_stream(Feeds(spark, data_dir), "hourly_passengers", CURRENT_FEED)
    return gold.read().drop(PICKUP_YEAR)


def stream_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per borough over a one-hour sliding window.

    A window starts every 15 minutes, so each valid trip falls into four windows.
    """
    [gold] = _run_stream(
        Feeds(spark, data_dir),
        "borough_demand",
        CURRENT_FEED,
        rule="yellow_taxi_detailed",
    )
    return gold.read().drop(PICKUP_YEAR)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the standard rule's rejections per month and vendor, flagging rates above 10%.

    Every input row is counted once: as kept, or under the first requirement it fails.
    """
    [rejections] = _run_stream(Feeds(spark, data_dir), "rejections", CURRENT_FEED)
    return rejections.read_keys_first()


def stream_resent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each republished month's totals from its latest file.

    Files may arrive out of order or span batches; an older file never overwrites a newer one.
    """
    [gold] = _run_stream(Feeds(spark, data_dir), "newest_delivery", RESENT_FEED)
    return gold.read_keys_first()


def stream_close_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals by status: closed, open, or quarantined as late or ahead.

    Unlike the other streams, this one never updates emitted results, and its state is bounded.
    Every valid trip is counted in exactly one row.
    """
    return HourlyWindowFinalizer(
        *_run_stream(Feeds(spark, data_dir), "closed_hours", CURRENT_FEED)
    ).account()


def _run_stream(
    feeds: Feeds, name: str, *tables: str, rule: str = "yellow_taxi"
) -> list[Table]:
    """Replay ``tables`` through the named stream in a scratch lake; return its live tables."""
    lake = Lake.scratch(
        feeds.spark,
        DatasetConfig("yellow", rule),
        lookups={ZONES_TABLE: feeds.path(ZONES_TABLE)},
    )
    stream = STREAMS.get(name)
    replay(
        feeds,
        tables,
        partial(stream.build, lake, "yellow"),
        lake.checkpoint("yellow", name),
    )
    return [lake.live("yellow", table) for table in stream.tables]

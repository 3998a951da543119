"""Config-driven raw-to-gold pipeline runs over a directory of published tables.

Each function takes ``(spark, data_dir)`` and configures its datasets in a scratch lake. That
configuration alone determines how their files are processed.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans import runs
from meterlake.plans.config import DatasetConfig
from meterlake.plans.lake import Lake
from meterlake.plans.reconcile import join_monthly_metrics, aggregate_by_month
from meterlake.plans.schedule import create_scheduled_lake
from meterlake.quality import rules
from meterlake.schemas import MONTH_KEYS, MONTH_COLUMNS, YELLOW_COLUMNS
from meterlake.sources.feeds import (
    CURRENT_FEED,
    EARLY_FEED,
    FOR_HIRE_FEED,
    GREEN_FEED,
    RESENT_FEED,
    Feeds,
)
from meterlake.sources.partitions import Month

# Source table containing each dataset's published monthly files.
FEED_BY_DATASET = {"yellow": CURRENT_FEED, "green": GREEN_FEED, "fhv": FOR_HIRE_FEED}

BOTH_MARTS = {"monthly_revenue": None, "hourly_passengers": None}

_HOURLY_SCHEMA = {
    **MONTH_COLUMNS,
    "hora": "int",
    "total_trips": "bigint",
    "sum_passengers": "double",
}
_REVENUE_SCHEMA = {
    **MONTH_COLUMNS,
    "total_trips": "bigint",
    "sum_total_amount": "double",
}


def configured_monthly_run(
    spark: SparkSession, data_dir: str, month: str = "2023-05"
) -> DataFrame:
    """Run one month for every dataset in the ``dataset_config`` table and report task statuses.

    The status is ``written``, ``no_input``, ``failed`` (unknown rule or mart), or ``blocked``
    (an upstream task failed).
    """
    feeds = Feeds(spark, data_dir)
    paths = {name: feeds.paths(table) for name, table in FEED_BY_DATASET.items()}
    lake = create_scheduled_lake(feeds, lambda name: {"feeds": paths.get(name, ())})
    return runs.report(spark, runs.run_month(lake, Month.parse(month)))


def bulk_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill files from three source schemas in one run and return the hourly passengers mart.

    Only the latest file for each month is loaded. The result matches running each month
    separately, with far fewer writes.
    """
    columns = {**YELLOW_COLUMNS, "district_fee": "double"}
    paths = Feeds(spark, data_dir).paths(EARLY_FEED, CURRENT_FEED, RESENT_FEED)
    dataset = DatasetConfig(
        "yellow", "yellow_taxi", BOTH_MARTS, feeds=paths, columns=columns
    )
    lake = _build_backfilled_lake(spark, dataset)
    hourly_table = lake.gold("yellow", "hourly_passengers")
    return hourly_table.read_as({**_HOURLY_SCHEMA, "avg_passenger_count": "double"})


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted run and return monthly metrics per layer.

    The first run stops after bronze for the latest month. The second receives only the
    configuration and infers the remaining work from the stored tables.
    """
    paths = Feeds(spark, data_dir).paths(CURRENT_FEED)
    lake = Lake.scratch(
        spark, DatasetConfig("yellow", "yellow_taxi", BOTH_MARTS, feeds=paths)
    )
    load_results = runs.run_months(lake, only=["bronze"])
    promotion_results = runs.run_months(
        lake, load_results[0].months[:-1], only=["silver", "gold"]
    )
    runs.raise_failures(load_results + promotion_results)

    runs.raise_failures(runs.run_months(Lake(spark, lake.config), resume=True))
    hourly_df = lake.gold("yellow", "hourly_passengers").read_as(_HOURLY_SCHEMA)
    return join_monthly_metrics(
        aggregate_by_month(
            lake.bronze("yellow").read_as(MONTH_COLUMNS), bronze_rows="count(*)"
        ),
        aggregate_by_month(
            lake.silver("yellow").read_as(MONTH_COLUMNS), silver_rows="count(*)"
        ),
        aggregate_by_month(
            hourly_df, hourly_rows="count(*)", sum_passengers="sum(sum_passengers)"
        ),
        lake.gold("yellow", "monthly_revenue")
        .read_as(_REVENUE_SCHEMA)
        .drop("total_trips"),
    ).fillna(0)


def green_raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and join both green taxi marts, using the same jobs as for yellow taxis.

    The column names differ, but only a rule and a config entry are needed. Returns one row per
    file month and hour of day.
    """
    paths = Feeds(spark, data_dir).paths(GREEN_FEED)
    lake = _build_backfilled_lake(
        spark, DatasetConfig("green", marts=BOTH_MARTS, feeds=paths)
    )
    hourly_df = lake.gold("green", "hourly_passengers").read_as(_HOURLY_SCHEMA)
    monthly_df = lake.gold("green", "monthly_revenue").read_as(_REVENUE_SCHEMA)
    return hourly_df.join(
        monthly_df.toDF(*MONTH_KEYS, "month_trips", "month_amount"), list(MONTH_KEYS)
    )


def fhv_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load for-hire trips into silver. They have no fare data, so no marts are configured.

    Returns trips that have a base and a dropoff later than the pickup. The base is trimmed and
    uppercased.
    """
    paths = Feeds(spark, data_dir).paths(FOR_HIRE_FEED)
    lake = _build_backfilled_lake(spark, DatasetConfig("fhv", "for_hire", feeds=paths))
    return lake.silver("fhv").read_as({**rules.FOR_HIRE_RULE.columns, **MONTH_COLUMNS})


def _build_backfilled_lake(spark: SparkSession, dataset: DatasetConfig) -> Lake:
    """Create a scratch lake and backfill all of the dataset's months in bulk."""
    lake = Lake.scratch(spark, dataset)
    runs.raise_failures(runs.run_months(lake))
    return lake

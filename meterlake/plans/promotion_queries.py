"""Silver and gold promotion queries over a directory of published tables.

Each function takes ``(spark, data_dir)``, runs in its own scratch lake, and returns results read
back from the written tables.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.marts.registry import MARTS
from meterlake.plans import jobs, runs, screening
from meterlake.plans.config import DatasetConfig
from meterlake.plans.lake import Lake
from meterlake.plans.layers import load_feed
from meterlake.plans.reconcile import (
    join_monthly_metrics,
    aggregate_by_month,
    find_stale_months,
)
from meterlake.quality.rules import SILVER_COLUMNS, STANDARD_RULE
from meterlake.schemas import MONTH_KEYS, MONTH_COLUMNS
from meterlake.session import run_concurrently, create_small_dataframe
from meterlake.sources.feeds import (
    CURRENT_FEED,
    EARLY_FEED,
    RESENT_FEED,
    Feeds,
    by_month,
    list_deliveries,
    list_feed_months,
    filter_latest_deliveries,
    filter_by_deliveries,
)
from meterlake.sources.partitions import WHOLE_TABLE, months_to_partitions

YELLOW = "yellow"
REVENUE_DATASET = DatasetConfig(YELLOW, "yellow_taxi", {"monthly_revenue": None})

CLEAN_TRIPS_SQL = """
    SELECT vendorid, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
           ano, mes
    FROM {source}
    WHERE vendorid IS NOT NULL
      AND passenger_count > 0 AND NOT isnan(passenger_count)
      AND total_amount >= 0 AND NOT isnan(total_amount)
      AND tpep_dropoff_datetime > tpep_pickup_datetime
"""

VENDOR_REVENUE_SQL = """
    SELECT ano, mes, vendorid, count(*) AS total_trips, sum(total_amount) AS sum_total_amount,
           avg(total_amount) AS avg_total_amount
    FROM {source}
    GROUP BY ano, mes, vendorid
"""

_SILVER_SCHEMA = {**SILVER_COLUMNS, **MONTH_COLUMNS}
_TOTALS_SCHEMA = {"total_trips": "bigint", "sum_total_amount": "double"}


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote bronze to silver with the standard cleaning rule, running one job per month.

    Returns one row per valid trip, with the five columns the business queries need. Rows are not
    deduplicated.
    """
    return _build_silver(spark, data_dir, "yellow_taxi")


def silver_strict_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with the strict cleaning rule, which the same job resolves by name.

    In addition to the standard checks, it drops free rides, trips with more than six passengers,
    and pickups outside the reporting period.
    """
    return _build_silver(spark, data_dir, "yellow_taxi_strict")


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined during promotion to silver, with their rejection reasons.

    Every bronze row is written to either silver or quarantine, so none is silently dropped.
    """
    lake = Lake.scratch(spark, DatasetConfig(YELLOW, "yellow_taxi", quarantine=True))
    _load_and_promote(lake, Feeds(spark, data_dir).yellow())
    return lake.quarantine(YELLOW).read_as({**_SILVER_SCHEMA, "reason": "string"})


def silver_to_gold_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue mart from the silver table, running one job per month.

    Returns one row per file month: valid trip count, total revenue, and average amount rounded to
    the cent.
    """
    return _build_gold(spark, data_dir, "monthly_revenue")


def silver_to_gold_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly passengers mart from the silver table, running one job per month.

    Returns one row per file month and hour of day (``hora``): valid trip count, total passengers,
    and average passengers per trip.
    """
    return _build_gold(spark, data_dir, "hourly_passengers")


def sql_defined_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by month and vendor with a rule and a mart defined as SQL in the config.

    This lets an analyst add a step without writing a job.
    """
    lake = Lake.scratch(
        spark,
        DatasetConfig(YELLOW, "clean_trips", {"vendor_revenue": None}),
        sql_rules={"clean_trips": CLEAN_TRIPS_SQL},
        sql_marts={"vendor_revenue": VENDOR_REVENUE_SQL},
    )
    _load_and_promote(lake, Feeds(spark, data_dir).yellow())
    return lake.gold(YELLOW, "vendor_revenue").read_as(
        {
            **MONTH_COLUMNS,
            "vendorid": "bigint",
            **_TOTALS_SCHEMA,
            "avg_total_amount": "double",
        }
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue after a full refresh of every layer from a different feed.

    Jobs called without a partition overwrite the whole table, so no months from the first feed
    remain.
    """
    lake = Lake.scratch(spark)
    bronze = lake.bronze(YELLOW)
    silver = lake.silver(YELLOW)
    gold = lake.gold(YELLOW, "monthly_revenue")
    for feed_df in Feeds(spark, data_dir).read_each([EARLY_FEED, CURRENT_FEED]):
        load_feed(bronze, feed_df, WHOLE_TABLE)
        jobs.bronze_to_silver(
            spark, YELLOW, "yellow_taxi", bronze.path, silver.path, silver.name
        )
        jobs.silver_to_gold(spark, "monthly_revenue", silver.path, gold.path, gold.name)
    return gold.read_keys_first()


def replace_resent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each republished file through all layers and return monthly metrics per layer.

    Trips have no primary key, so each file overwrites its whole month partition. A file with no
    valid trips empties that month in silver and gold.
    """
    initial_df, resent_df = Feeds(spark, data_dir).read_each(
        [CURRENT_FEED, RESENT_FEED]
    )
    lake = Lake.scratch(spark, REVENUE_DATASET)
    _load_and_promote(lake, initial_df)
    for delivery in list_deliveries(resent_df):
        _load_and_promote(lake, filter_by_deliveries(resent_df, [delivery]))
    return join_monthly_metrics(
        aggregate_by_month(lake.bronze(YELLOW).read(), bronze_rows="count(*)"),
        aggregate_by_month(
            lake.silver(YELLOW).read_as(MONTH_COLUMNS), silver_rows="count(*)"
        ),
        _read_monthly_revenue(lake),
    ).fillna(0, ["silver_rows"])


def hold_suspect_deliveries(
    spark: SparkSession, data_dir: str, max_loss_percent: int = 20
) -> DataFrame:
    """Validate each republished file against its existing partition and load only those that pass.

    Returns each file's verdict and the row counts it is based on.
    """
    initial_df, resent_df = Feeds(spark, data_dir).read_each(
        [CURRENT_FEED, RESENT_FEED]
    )
    bronze = Lake.scratch(spark).bronze(YELLOW)
    load_feed(bronze, initial_df)
    results = []
    for delivery in list_deliveries(resent_df):
        incoming_df = filter_by_deliveries(resent_df, [delivery])
        existing_df = bronze.read([delivery.month.partition])
        result = screening.validate_deliveries(
            by_month(incoming_df), existing_df, STANDARD_RULE, max_loss_percent
        ).first()
        if result.verdict == screening.ACCEPTED:
            load_feed(bronze, incoming_df)
        results.append((delivery.landed_at, *result))
    return create_small_dataframe(
        spark,
        results,
        "landed_at timestamp_ntz, ano string, mes string, offered_rows bigint, "
        "offered_clean bigint, stored_rows bigint, stored_clean bigint, verdict string",
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months that are stale in silver and gold after reloading only bronze.

    Returns one row per month, comparing the metrics expected from current bronze data with the
    actual metrics in the downstream layers.
    """
    initial_df, resent_df = Feeds(spark, data_dir).read_each(
        [CURRENT_FEED, RESENT_FEED]
    )
    lake = Lake.scratch(spark, REVENUE_DATASET)
    _load_and_promote(lake, initial_df)
    load_feed(lake.bronze(YELLOW), filter_latest_deliveries(resent_df))
    silver_df = lake.silver(YELLOW).read_as(MONTH_COLUMNS)
    return find_stale_months(
        lake.bronze(YELLOW).read(),
        silver_df,
        _read_monthly_revenue(lake),
        STANDARD_RULE,
    )


def _build_silver(spark: SparkSession, data_dir: str, rule_name: str) -> DataFrame:
    lake = Lake.scratch(spark)
    bronze = lake.bronze(YELLOW)
    silver = lake.silver(YELLOW)
    run_concurrently(
        spark,
        lambda month: jobs.bronze_to_silver(
            spark,
            YELLOW,
            rule_name,
            bronze.path,
            silver.path,
            silver.name,
            *month.arguments
        ),
        load_feed(bronze, Feeds(spark, data_dir).yellow()),
    )
    return silver.read_as(_SILVER_SCHEMA)


def _build_gold(spark: SparkSession, data_dir: str, mart_name: str) -> DataFrame:
    lake = Lake.scratch(spark)
    silver = lake.silver(YELLOW)
    gold = lake.gold(YELLOW, mart_name)
    feed_df = Feeds(spark, data_dir).yellow()
    months = list_feed_months(feed_df)
    silver.replace(
        STANDARD_RULE(by_month(feed_df)), months_to_partitions(months), MONTH_KEYS
    )
    run_concurrently(
        spark,
        lambda month: jobs.silver_to_gold(
            spark, mart_name, silver.path, gold.path, gold.name, *month.arguments
        ),
        months,
    )
    return gold.read_as(dict(MARTS.get(mart_name)(silver.read()).dtypes))


def _load_and_promote(lake: Lake, feed_df: DataFrame) -> None:
    months = load_feed(lake.bronze(YELLOW), feed_df)
    runs.raise_failures(runs.run_months(lake, months, only=["silver", "gold"]))


def _read_monthly_revenue(lake: Lake) -> DataFrame:
    return lake.gold(YELLOW, "monthly_revenue").read_as(
        {**MONTH_COLUMNS, **_TOTALS_SCHEMA}
    )

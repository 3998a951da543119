"""Entry points that build the marts from a folder of published tables.

Each function takes ``(spark, data_dir)``, writes its gold table to a scratch lake, then reads the
table back and returns the result.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.marts import answers, daily_revenue, trip_facts, zones
from meterlake.marts.registry import MARTS
from meterlake.plans.lake import Lake
from meterlake.quality import rules
from meterlake.schemas import MONTH_KEYS
from meterlake.session import run_concurrently
from meterlake.sources.feeds import (
    CURRENT_FEED,
    FOR_HIRE_FEED,
    GREEN_FEED,
    RESENT_FEED,
    Feeds,
    by_month,
    list_feed_months,
    get_latest_deliveries,
    filter_by_deliveries,
)
from meterlake.sources.partitions import Month
from meterlake.sources.table import Table

MAY = Month(2023, 5)


def answer_monthly_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount received per trip in each month, ordered by month.

    Publishes the small monthly revenue mart, then queries it with SQL.
    """
    gold_table = _publish(Feeds(spark, data_dir), "monthly_revenue")
    return answers.mean_amount_by_month(spark, gold_table.name)


def answer_may_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean passengers per trip for each hour in the May file, ordered by hour.

    Publishes the hourly passengers mart for all months, then queries May with SQL.
    """
    gold_table = _publish(Feeds(spark, data_dir), "hourly_passengers", CURRENT_FEED)
    return answers.mean_passengers_by_hour(spark, gold_table.name, MAY)


def mart_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month, quarter, year and overall, per vendor and across all vendors.

    Period labels look like 2023-04, 2023-Q2, 2023 and all. Each mean is computed over trips, never
    as a mean of means.
    """
    return _publish(Feeds(spark, data_dir), "revenue_rollup").read()


def mart_daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue for the reporting period, with rolling and cumulative metrics.

    One row per pickup date, including days without trips, so a week is always seven rows.
    """
    return _publish(Feeds(spark, data_dir), "daily_revenue_trend").read()


def mart_payment_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mix of payment types and the tip rate for each.

    ``tip_rate`` is tips divided by fares, for trips where both are valid. Codes missing from the
    data dictionary count as ``invalid``.
    """
    return _publish(Feeds(spark, data_dir), "payment_tips").read_keys_first()


def mart_amount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's change in the mean amount into rate-mix and within-rate effects.

    Separates a tariff increase from, e.g., more airport trips. One row per file month and rate.
    """
    return _publish(Feeds(spark, data_dir), "amount_bridge").read()


def mart_weekday_hour_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean passengers per trip by month, hour and weekday.

    The result is pivoted to one column per weekday, ready for a heat map.
    """
    return _publish(Feeds(spark, data_dir), "weekday_hour_passengers").read_keys_first()


def mart_peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, i.e. the fleet size required that day.

    ``peak_at`` is the time the peak was first reached. Trips over 24 hours are excluded.
    """
    return _publish(Feeds(spark, data_dir), "peak_trips_in_progress").read()


def mart_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips and revenue per pickup zone, with zone name, rank and share.

    No clean trips are dropped: null and unmatched zone IDs get their own rows, without a name.
    """
    return _publish(
        Feeds(spark, data_dir), "zone_revenue", CURRENT_FEED
    ).read_keys_first()


def mart_borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly origin-destination matrix between boroughs.

    ``net_trips`` is a flow minus its reverse flow, an imbalance that cabs must cover by driving
    empty. Trips without a borough are grouped under ``Unknown``.
    """
    return _publish(
        Feeds(spark, data_dir), "borough_flows", CURRENT_FEED
    ).read_keys_first()


def mart_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations per pickup zone and month.

    Only trips between known zones count. ``share`` is relative to all such trips from the zone.
    """
    return _publish(
        Feeds(spark, data_dir), "top_routes", CURRENT_FEED
    ).read_keys_first()


def mart_route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile travel time per route and time-of-day bucket.

    Percentiles are exact and span all months. Each bucket covers pickups in the six hours starting
    at ``from_hour``.
    """
    return _publish(Feeds(spark, data_dir), "route_travel_times", CURRENT_FEED).read()


def mart_fleet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fleets' shares of monthly pickups in each borough.

    For-hire trips have no fares to validate, so all fleets use the same filter: the dropoff must
    be after the pickup.
    """
    feeds = Feeds(spark, data_dir)
    trips_by_fleet = {
        fleet: by_month(feed) for fleet, feed in _read_fleet_trips(feeds).items()
    }
    mart_df = zones.fleet_share(trips_by_fleet, feeds.zones())
    gold_table = Lake.scratch(spark).gold("fleets", "fleet_share")
    gold_table.replace(mart_df, None, MONTH_KEYS)
    return gold_table.read_keys_first()


def mart_next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait from a dropoff to the next pickup in its zone, showing where cabs find fares.

    One row per zone and hour of day, with the exact median and 90th percentile in minutes.
    """
    return _publish(Feeds(spark, data_dir), "next_pickup_wait").read()


def publish_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three fleets' clean trips to one fact table with a common schema and zone names.

    Each fleet's load overwrites only its own month partitions.
    """
    feeds = Feeds(spark, data_dir)
    gold_table = Lake.scratch(spark).gold("fleets", "trip_facts")
    trips_by_fleet = _read_fleet_trips(feeds)
    zone_lookup = feeds.zones()

    def load_fleet(fleet: str) -> None:
        trip_facts.load_fleet(
            gold_table,
            fleet,
            by_month(trips_by_fleet[fleet]),
            list_feed_months(trips_by_fleet[fleet]),
            zone_lookup,
        )

    run_concurrently(spark, load_fleet, trips_by_fleet)
    return gold_table.read_as(trip_facts.FACT_COLUMNS)


def mart_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trips, market share and location coverage for each for-hire base."""
    feeds = Feeds(spark, data_dir)
    return _publish_gold_mart(
        feeds, "base_activity", feeds.read(FOR_HIRE_FEED), rules.FOR_HIRE_RULE
    ).read_keys_first()


def merge_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each monthly file, then each republished file, and return revenue by pickup date.

    Late-arriving trips update previously published days without rereading earlier files.
    ``source_months`` is the number of files that contribute to a day.
    """
    gold_table = Lake.scratch(spark).gold("yellow", "daily_revenue")
    for feed in Feeds(spark, data_dir).read_each([CURRENT_FEED, RESENT_FEED]):
        for delivery in get_latest_deliveries(feed):
            trips = rules.STANDARD_RULE(
                by_month(filter_by_deliveries(feed, [delivery]))
            )
            daily_revenue.merge_file(gold_table, delivery.month, trips)
    return gold_table.read_as(daily_revenue.DAILY_COLUMNS)


def _read_fleet_trips(feeds: Feeds) -> dict[str, DataFrame]:
    green, for_hire = feeds.read_each([GREEN_FEED, FOR_HIRE_FEED])
    return {"yellow": feeds.yellow(), "green": green, "fhv": for_hire}


def _publish(feeds: Feeds, mart_name: str, *table_names: str) -> Table:
    """Build a registered mart from clean yellow taxi trips and write it to a gold table."""
    return _publish_gold_mart(
        feeds, mart_name, feeds.yellow(*table_names), rules.DETAILED_RULE
    )


def _publish_gold_mart(
    feeds: Feeds, mart_name: str, feed: DataFrame, rule: rules.CleaningRule
) -> Table:
    mart = MARTS.get(mart_name)
    mart_df = mart(rule(by_month(feed)), *feeds.read_each(mart.lookups))
    gold_table = Lake.scratch(feeds.spark).gold("trips", mart_name)
    if mart.by_month:
        gold_table.replace(mart_df, None, MONTH_KEYS)
    else:
        gold_table.overwrite(mart_df)
    return gold_table

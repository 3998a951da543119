"""Run the models on a directory of published tables. Each function takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.models import anomalies, demand, fares, network, repairs, rhythms
from meterlake.quality.rules import DETAILED_RULE, SILVER_COLUMNS
from meterlake.schemas import (
    JOURNEY_KEYS,
    MONTH_KEYS,
    PICKUP,
    REPORTING_PERIOD,
    ROUTE_KEYS,
)
from meterlake.sources.feeds import (
    CURRENT_FEED,
    Feeds,
    by_month,
    list_feed_months,
    split_at_latest_month,
)
from meterlake.sources.partitions import period_between


def learn_fare_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's tariff from standard-rate trips.

    Returns one row per file month with the base fare, price per mile, price per minute and RMSE of
    the fit.
    """
    return fares.tariffs(by_month(Feeds(spark, data_dir).yellow()))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find standard-rate fares above twice or below half their route's median.

    Returns one row per outlier trip, with its route's median. Routes with fewer than three trips
    are excluded.
    """
    return fares.fare_outliers(Feeds(spark, data_dir).yellow(CURRENT_FEED))


def predict_trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations for the latest file month with a model trained on earlier months.

    The prediction can be used to impute an invalid dropoff time. ``minutes`` is the observed
    duration, if plausible.
    """
    history, latest = split_at_latest_month(Feeds(spark, data_dir).yellow(CURRENT_FEED))
    predictions = repairs.predict_minutes(history, latest)
    return predictions.select(
        PICKUP, *ROUTE_KEYS, "trip_distance", "minutes", "predicted_minutes"
    )


def impute_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid passenger counts in the latest file month.

    The model is trained on earlier months. Imputation preserves trips that the silver layer would
    otherwise drop.
    """
    feeds = Feeds(spark, data_dir)
    history, latest = split_at_latest_month(feeds.yellow(CURRENT_FEED))
    trips = latest.select(PICKUP, "pulocationid", "passenger_count")
    return repairs.impute_passengers(history, trips, feeds.zones())


def recover_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the latest file month's rejected trips by imputing passenger count or dropoff time.

    Returns the silver columns plus ``estimated``, which lists the imputed columns.
    """
    feeds = Feeds(spark, data_dir)
    history, latest = split_at_latest_month(feeds.yellow(CURRENT_FEED))
    recovered = repairs.recover_rejects(history, by_month(latest), feeds.zones())
    return recovered.select(*SILVER_COLUMNS, *MONTH_KEYS, "estimated")


def forecast_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly passenger forecast per borough on the reporting period's last week.

    The forecast uses only earlier weeks, so the forecast and actual columns show its accuracy.
    """
    feeds = Feeds(spark, data_dir)
    hourly_totals = demand.zone_hours(DETAILED_RULE(by_month(feeds.yellow())))
    return demand.forecast_last_week(hourly_totals, feeds.zones())


def cluster_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their hourly pickup profile.

    Zones are compared by their share of pickups in each hour, so trip volume has no effect. Returns
    one row per zone.
    """
    trips = by_month(Feeds(spark, data_dir).yellow(CURRENT_FEED))
    return rhythms.cluster_zones(rhythms.hour_counts(trips))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank on the graph of valid trips.

    Returns one row per zone. Edges are weighted by trip count, and ``score`` sums to 1.
    """
    trips = DETAILED_RULE(by_month(Feeds(spark, data_dir).yellow(CURRENT_FEED)))
    return network.flow_rank(network.route_counts(trips))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all connected zones.

    Includes pairs with no direct trips. Each leg is weighted by the median duration of at least
    three trips.
    """
    trips = DETAILED_RULE(by_month(Feeds(spark, data_dir).yellow(CURRENT_FEED)))
    return network.fastest_paths(network.build_route_legs(trips))


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip. Anomalies the checks miss have both ``anomalous`` and ``passes_checks``.

    ``anomaly_score`` is the largest absolute robust z-score of a trip's fare, total, duration or
    distance against similar valid trips. Pickups are expected in the months that the files span.
    """
    feed = Feeds(spark, data_dir).yellow()
    trips = by_month(feed)
    months = list_feed_months(feed)
    period = period_between(months[0], months[-1]) if months else REPORTING_PERIOD
    scored = anomalies.score_trips(trips, period)
    score_columns = scored.columns[len(trips.columns) :]
    return scored.select(
        *MONTH_KEYS,
        *JOURNEY_KEYS,
        "trip_distance",
        "fare_amount",
        "total_amount",
        *score_columns
    )

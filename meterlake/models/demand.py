"""Passenger demand forecasting per borough."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, weekday

from meterlake.functions.clock import hour_start
from meterlake.functions.sql import named
from meterlake.schemas import MONTH_KEYS, PICKUP, REPORTING_PERIOD, Period


def zone_hours(trips: DataFrame) -> DataFrame:
    """Sum ``passengers`` per file month, pickup zone and clock ``hour``."""
    hour = hour_start(PICKUP).alias("hour")
    passengers = named(passengers="sum(passenger_count)")
    return trips.groupBy(*MONTH_KEYS, "pulocationid", hour).agg(*passengers)


def forecast_last_week(
    hours: DataFrame, zones: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return forecast and actual hourly passengers per borough for the period's last week.

    ``hours`` is the output of :func:`zone_hours`. Each forecast is the median for the same hour of
    the week over all earlier weeks, including hours with no trips. The median minimizes absolute
    error and is robust to outages.
    """
    is_training = Period(period.start, period.end - timedelta(days=7)).holds(
        "hour_start"
    )
    has_history = (
        f"bool_or({is_training} AND passengers > 0) OVER (PARTITION BY borough)"
    )
    median = f"median(passengers) FILTER (WHERE {is_training} AND passengers < DOUBLE('inf'))"
    return (
        _build_hourly_passenger_series(hours, zones, period)
        .withColumn("has_history", expr(has_history))
        .filter("has_history")
        .groupBy("borough", weekday("hour_start"), F.hour("hour_start"))
        .agg(
            *named(
                hour_start="max(hour_start)",
                actual_passengers="max_by(passengers, hour_start)",
                forecast_passengers=f"coalesce({median}, 0)",
            )
        )
        .select("borough", "hour_start", "actual_passengers", "forecast_passengers")
    )


def _build_hourly_passenger_series(
    hours: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Build a zero-filled hourly ``passengers`` series over ``period`` per borough with trips."""
    boroughs = zones.selectExpr("location_id AS pulocationid", "borough").dropna()
    hourly_totals = (
        hours.filter(period.holds("hour"))
        .join(boroughs, "pulocationid")
        .groupBy("borough", "hour")
        .agg(*named(passengers="sum(passengers)"))
    )
    # Each row fills the gap since the previous row; the last also fills to the end of the period.
    window = "OVER (PARTITION BY borough ORDER BY hour)"
    fill_bounds = named(
        since=f"coalesce(lag(hour) {window} + INTERVAL 1 HOUR, TIMESTAMP_NTZ '{period.start}')",
        until=f"nvl2(lead(hour) {window}, hour, TIMESTAMP_NTZ '{period.end}' - INTERVAL 1 HOUR)",
    )
    return (
        hourly_totals.select("*", *fill_bounds)
        .selectExpr(
            "*", "explode(sequence(since, until, INTERVAL 1 HOUR)) AS hour_start"
        )
        .selectExpr(
            "borough",
            "hour_start",
            "IF(hour = hour_start, passengers, 0) AS passengers",
        )
    )

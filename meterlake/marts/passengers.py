"""Marts for demand by time of day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, hour, weekday, when

from meterlake.functions.clock import SECONDS_PER_DAY, to_epoch_seconds
from meterlake.functions.sql import named
from meterlake.operators.prefilter import prefilter_matches
from meterlake.schemas import DROPOFF, MONTH_KEYS, PICKUP
from meterlake.session import materialize

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def passenger_aggregates() -> list[Column]:
    """Return aggregate expressions for trip count, total passengers and mean passengers."""
    return named(
        total_trips="count(*)",
        sum_passengers="sum(passenger_count)",
        avg_passenger_count="round(avg(passenger_count), 2)",
    )


def hourly_passengers(trips: DataFrame) -> DataFrame:
    """Aggregate trips and passengers by file month and hour of day."""
    return trips.groupBy(*MONTH_KEYS, hour(PICKUP).alias("hora")).agg(
        *passenger_aggregates()
    )


def weekday_hour_passengers(trips: DataFrame) -> DataFrame:
    """Compute mean passengers per trip by file month and hour, pivoted by weekday."""
    weekday_means = {
        day: f"avg(passenger_count) FILTER (WHERE weekday = {index})"
        for index, day in enumerate(WEEKDAYS)
    }
    return (
        trips.withColumns({"hora": hour(PICKUP), "weekday": weekday(PICKUP)})
        .groupBy(*MONTH_KEYS, "hora")
        .agg(*named(total_trips="count(*)", **weekday_means))
    )


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached.

    A trip is active over the half-open interval [pickup, dropoff); trips over 24 hours are
    excluded. Per-minute counts first prune the minutes that cannot contain the daily peak, which
    removes most of them. Exact running totals are then computed within each remaining minute.
    """
    events = _build_trip_events(trips)
    candidate_minutes = materialize(_find_peak_candidate_minutes(events))
    running_total = "sum(step) OVER (PARTITION BY minute ORDER BY instant)"
    return (
        prefilter_matches(events, candidate_minutes, ["minute"])
        .groupBy("minute", "instant")
        .agg(*named(step="sum(step)"))
        .join(candidate_minutes, "minute")
        .selectExpr("trip_date", "instant", f"at_start + {running_total} AS under_way")
        .groupBy("trip_date")
        .agg(
            *named(
                peak_trips="max(under_way)",
                peak_at="min_by(instant, struct(-under_way, instant))",
            )
        )
    )


def _build_trip_events(trips: DataFrame) -> DataFrame:
    """Explode trips into events: ``step`` is 1 at each pickup ``instant`` and -1 at each dropoff.

    A trip that spans midnight gets another start event there, so each day's count starts at zero.
    """
    # Most trips start and end on the same day, so short-circuit the slow date arithmetic for them.
    pickup_day, dropoff_day = (
        floor(to_epoch_seconds(col) / SECONDS_PER_DAY) for col in (PICKUP, DROPOFF)
    )
    is_within_24h = (pickup_day == dropoff_day) | expr(
        f"{DROPOFF} - {PICKUP} <= INTERVAL 24 HOURS"
    )
    midnight = when(
        pickup_day < dropoff_day, expr(f"CAST(DATE({DROPOFF}) AS TIMESTAMP_NTZ)")
    )
    restart_expr = f"IF({DROPOFF} > midnight, midnight, NULL)"
    end_expr = f"nullif({DROPOFF}, midnight)"
    return (
        trips.filter(is_within_24h)
        .withColumn("midnight", midnight)
        .selectExpr(
            f"posexplode(array({PICKUP}, {restart_expr}, {end_expr})) AS (position, instant)"
        )
        .filter("instant IS NOT NULL")
        .selectExpr("instant", "IF(position = 2, -1, 1) AS step")
        .withColumn("minute", floor(to_epoch_seconds("instant") / 60))
    )


def _find_peak_candidate_minutes(events: DataFrame) -> DataFrame:
    """Return the minutes that may contain the daily peak, with the active trip count ``at_start``.

    A minute's upper bound assumes that all its pickups precede its dropoffs. The minute is pruned
    if that bound is below the day's highest end-of-minute count.
    """
    return (
        events.groupBy("minute")
        .agg(
            *named(
                trip_date="DATE(min(instant))",
                step="sum(step)",
                starts="count_if(step > 0)",
            )
        )
        .selectExpr(
            "*", "sum(step) OVER (PARTITION BY trip_date ORDER BY minute) AS at_end"
        )
        .selectExpr("*", "max(at_end) OVER (PARTITION BY trip_date) AS reached")
        .filter("at_end - step + starts >= reached")
        .selectExpr("minute", "trip_date", "at_end - step AS at_start")
    )

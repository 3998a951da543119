"""Completeness checks that detect data loss: vendor reporting gaps and daily volume anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from meterlake.functions.clock import to_epoch_seconds
from meterlake.functions.sql import named, all_not_null
from meterlake.schemas import MONTH_KEYS, PICKUP, REPORTING_PERIOD, Period

# A day is anomalous if its deviation from the baseline exceeds both this fraction of the baseline
# and this many Poisson standard deviations. The latter avoids false positives for small vendors.
ANOMALY_SHARE_THRESHOLD = 0.2
ANOMALY_DEVIATION_THRESHOLD = 5


def vendor_hours(trips: DataFrame) -> DataFrame:
    """Return the trip count ``n`` and first and last pickup per file month, vendor and hour."""
    hour = floor(to_epoch_seconds(PICKUP) / 3600).alias("hour")
    return (
        trips.filter(all_not_null(["vendorid", PICKUP]))
        .groupBy(*MONTH_KEYS, "vendorid", hour)
        .agg(*named(n="count(*)", earliest=f"min({PICKUP})", latest=f"max({PICKUP})"))
    )


def reporting_gaps(
    hours: DataFrame, period: Period = REPORTING_PERIOD, longer_than_hours: int = 1
) -> DataFrame:
    """Find gaps over ``longer_than_hours`` between a vendor's consecutive pickups in ``period``.

    These gaps always cross an hour boundary, so :func:`vendor_hours` is enough to find them all.
    Each vendor's window partition therefore has one row per hour, regardless of trip volume.
    """
    return (
        hours.filter(period.holds("earliest"))
        .groupBy("vendorid", "hour")
        .agg(*named(earliest="min(earliest)", latest="max(latest)"))
        .selectExpr(
            "vendorid",
            "lag(latest) OVER (PARTITION BY vendorid ORDER BY hour) AS gap_start",
            "earliest AS gap_end",
        )
        .filter(f"gap_end - gap_start > INTERVAL {longer_than_hours} HOURS")
        .selectExpr(
            "*",
            "DOUBLE(CAST(gap_end - gap_start AS DECIMAL(18, 6))) / 60 AS gap_minutes",
        )
    )


def daily_volume(hours: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Count each vendor's trips for every day of ``period``, using :func:`vendor_hours` output.

    Days far from the vendor's median for that weekday are flagged as ``unusual``. This detects
    partial data loss or duplication that leaves no reporting gap.
    """
    daily_counts = (
        hours.filter(period.holds("earliest"))
        .groupBy("vendorid", *named(pickup_date="DATE(earliest)"))
        .agg(*named(trips="sum(n)"))
    )
    # A vendor's map has at most one entry per day of the period.
    trips_by_day = "map_from_entries(collect_list(struct(pickup_date, trips)))"
    baseline = "median(trips) OVER (PARTITION BY vendorid, weekday(pickup_date))"
    noise_threshold = f"{ANOMALY_DEVIATION_THRESHOLD} * sqrt(usual_trips + 1)"
    threshold = f"greatest({ANOMALY_SHARE_THRESHOLD}D * usual_trips, {noise_threshold})"
    return (
        daily_counts.groupBy("vendorid")
        .agg(*named(by_day=trips_by_day))
        .selectExpr("*", f"explode({period.days}) AS pickup_date")
        .selectExpr(
            "vendorid", "pickup_date", "coalesce(by_day[pickup_date], 0) AS trips"
        )
        .selectExpr("*", f"{baseline} AS usual_trips")
        .selectExpr("*", f"abs(trips - usual_trips) > {threshold} AS unusual")
    )

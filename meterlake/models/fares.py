"""Tariff estimation and fare outlier detection for standard-rate trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from meterlake.functions.numbers import is_finite
from meterlake.functions.sql import named
from meterlake.functions.trips import PLAUSIBLE_DISTANCE, are_known_zones, trip_minutes
from meterlake.operators.ordered import exact_quantiles, value_counts
from meterlake.schemas import MONTH_KEYS, PICKUP, ROUTE_KEYS, STANDARD_RATE_CODE

MAX_METERED_MINUTES = 180

# Treat miles and minutes as collinear when their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12


def tariffs(trips: DataFrame) -> DataFrame:
    """Fit each month's base fare and per-mile and per-minute prices by least squares, with RMSE.

    The normal equations need only covariances, so all months are fitted in one aggregation. The
    coefficients and RMSE are null for months with no unique solution.
    """
    metered_trips = (
        _filter_standard_rate_trips(trips)
        .filter(PLAUSIBLE_DISTANCE)
        .withColumns({"minutes": trip_minutes()})
        .filter(f"minutes > 0 AND minutes <= {MAX_METERED_MINUTES}")
        .withColumnsRenamed({"trip_distance": "miles", "fare_amount": "fare"})
    )
    moments = metered_trips.groupBy(*MONTH_KEYS).agg(
        *named(
            n="count(*)",
            varied="min(miles) < max(miles) AND min(minutes) < max(minutes)",
            mean_miles="avg(miles)",
            mean_minutes="avg(minutes)",
            mean_fare="avg(fare)",
            var_miles="var_pop(miles)",
            var_minutes="var_pop(minutes)",
            var_fare="var_pop(fare)",
            miles_minutes="covar_pop(miles, minutes)",
            miles_fare="covar_pop(miles, fare)",
            minutes_fare="covar_pop(minutes, fare)",
        )
    )
    coefficients = moments.select(
        "*",
        *named(
            determinant="var_miles * var_minutes - miles_minutes * miles_minutes",
            divisor=f"IF(varied AND determinant > {COLLINEARITY_TOLERANCE} * var_miles * var_minutes, "
            "determinant, NULL)",
            per_mile="(miles_fare * var_minutes - minutes_fare * miles_minutes) / divisor",
            per_minute="(minutes_fare * var_miles - miles_fare * miles_minutes) / divisor",
            base_fare="mean_fare - per_mile * mean_miles - per_minute * mean_minutes",
            unexplained="var_fare - per_mile * miles_fare - per_minute * minutes_fare",
            rmse=f"IF(unexplained <= {COLLINEARITY_TOLERANCE} * var_fare, 0, sqrt(unexplained))",
        ),
    )
    return coefficients.select(
        *MONTH_KEYS, "n", "base_fare", "per_mile", "per_minute", "rmse"
    )


def fare_outliers(trips: DataFrame, factor: float = 2, min_trips: int = 3) -> DataFrame:
    """Return standard-rate trips priced over ``factor`` times above or below the route median."""
    fares = (
        _filter_standard_rate_trips(trips)
        .filter(are_known_zones(*ROUTE_KEYS))
        .select(*ROUTE_KEYS, PICKUP, "fare_amount")
    )
    counts = value_counts(fares, ROUTE_KEYS, "fare_amount")
    medians = exact_quantiles(counts, ROUTE_KEYS, "fare_amount", {"median_fare": 50})
    # Broadcast the exact medians (at most one per zone pair) to avoid shuffling the trips.
    return (
        fares.join(broadcast(medians.filter(f"n >= {min_trips}")), list(ROUTE_KEYS))
        .filter(
            f"fare_amount > median_fare * {factor} OR fare_amount < median_fare / {factor}"
        )
        .selectExpr(
            *ROUTE_KEYS, PICKUP, "fare_amount", "median_fare", "n AS route_trips"
        )
    )


def _filter_standard_rate_trips(trips: DataFrame) -> DataFrame:
    charged_trips = trips.filter(
        f"ratecodeid = {STANDARD_RATE_CODE} AND fare_amount > 0"
    )
    return charged_trips.filter(is_finite("fare_amount"))

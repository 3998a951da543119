"""Impute invalid values with models trained on earlier months, to avoid dropping trips."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    exp,
    expr,
    greatest,
    hour,
    least,
    lit,
    ln,
    when,
)

from meterlake.functions.clock import is_weekend
from meterlake.functions.sql import concat_true_condition_names
from meterlake.functions.trips import PLAUSIBLE_DISTANCE, trip_minutes
from meterlake.operators.lookups import join_lookup
from meterlake.operators.regression import Factor, fit_linear
from meterlake.quality.rules import STANDARD_RULE, all_present
from meterlake.schemas import DROPOFF, MAX_PASSENGERS, PICKUP

MINUTES_PER_DAY = 1440
SERVICE_AREAS = ("core", "outer", "airport")

# Fallback predictions used when there is no training data.
DEFAULT_MINUTES = 12.0
DEFAULT_PASSENGERS = 1.0

# Knots, in miles, of the spline of duration over distance: long trips use faster roads.
DISTANCE_KNOTS = (0.5, 1, 2, 4, 8, 16)
# Distances are quantized in 3% steps, with a lower bound of MIN_MILES.
STEPS_PER_LOG_MILE = 32
MIN_MILES = 0.05


def predict_minutes(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Add observed ``minutes``, if plausible, and ``predicted_minutes`` fitted on ``history``.

    Trips without a pickup time or a plausible distance are dropped.
    """
    return _with_plausible_minutes(trips).withColumn(
        "predicted_minutes", _fit_duration_model(history)
    )


def impute_passengers(
    history: DataFrame, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add ``expected_passengers``, fitted on ``history``, and use it to impute invalid counts.

    Trips without a pickup time are dropped. The model has additive effects for the hour of day
    (split by weekday and weekend) and the pickup zone's service area.
    """
    areas = zones.select(
        col("location_id").alias("pulocationid"),
        array_position(lit(list(SERVICE_AREAS)), col("service_area")).alias("_area"),
    )

    def with_service_area(df: DataFrame) -> DataFrame:
        return join_lookup(df.filter(f"{PICKUP} IS NOT NULL"), areas, "pulocationid")

    is_valid = f"passenger_count BETWEEN 1 AND {MAX_PASSENGERS}"
    area_factor = Factor(expr("INT(coalesce(_area, 0))"), len(SERVICE_AREAS) + 1)
    prediction = fit_linear(
        with_service_area(history).filter(is_valid),
        col("passenger_count"),
        [_hour_day_type_factor(), area_factor],
        untrained=DEFAULT_PASSENGERS,
    )
    expected = _clamp(prediction, 1, MAX_PASSENGERS)
    return (
        with_service_area(trips)
        .select(*trips.columns, expected.alias("expected_passengers"))
        .selectExpr(
            "*",
            f"IF({is_valid}, passenger_count, expected_passengers) AS filled_passengers",
        )
    )


def recover_rejects(
    history: DataFrame, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return trips that fail the standard rule but pass it after imputation.

    Only passenger counts and dropoff times that violate the rule are replaced, and dropoff times
    only if the distance is plausible. ``estimated`` lists the imputed columns.
    """
    recoverable_trips = (
        trips.filter(f"({STANDARD_RULE.accepts}) IS NOT TRUE")
        .filter(all_present({"vendorid": "bigint", "total_amount": "double"}))
        .filter(f"total_amount >= 0 AND ({DROPOFF} > {PICKUP} OR {PLAUSIBLE_DISTANCE})")
    )
    invalid = {
        "passenger_count": "(passenger_count > 0 AND NOT isnan(passenger_count)) IS NOT TRUE",
        DROPOFF: f"({DROPOFF} > {PICKUP}) IS NOT TRUE",
    }
    estimates = {
        "passenger_count": "expected_passengers",
        DROPOFF: f"{PICKUP} + INTERVAL 1 SECOND * seconds",
    }
    imputed = {
        name: expr(f"IF({invalid[name]}, {estimates[name]}, {name})")
        for name in invalid
    }
    return (
        impute_passengers(history, recoverable_trips, zones)
        .withColumn("seconds", ceil(_fit_duration_model(history) * 60))
        .withColumns(
            {"estimated": expr(concat_true_condition_names(invalid)), **imputed}
        )
        .select(*trips.columns, "estimated")
    )


def _fit_duration_model(history: DataFrame) -> Column:
    """Fit duration as a distance spline times a traffic factor per weekday or weekend hour."""
    steps = f"rint(ln(greatest(trip_distance, {MIN_MILES})) * {STEPS_PER_LOG_MILE})"
    log_miles = f"{steps} / {STEPS_PER_LOG_MILE}"
    spline = [
        log_miles,
        *(f"greatest({log_miles} - ln({knot}), 0)" for knot in DISTANCE_KNOTS),
    ]
    log_minutes = fit_linear(
        _with_plausible_minutes(history).filter("minutes IS NOT NULL"),
        ln("minutes"),
        [_hour_day_type_factor()],
        [expr(term) for term in spline],
        untrained=math.log(DEFAULT_MINUTES),
    )
    return _clamp(exp(log_minutes), 1 / 60, MINUTES_PER_DAY)


def _with_plausible_minutes(trips: DataFrame) -> DataFrame:
    """Keep trips with a pickup time and plausible distance, adding ``minutes`` if plausible."""
    minutes = trip_minutes()
    plausible_minutes = when((minutes > 0) & (minutes <= MINUTES_PER_DAY), minutes)
    valid_trips = trips.filter(f"{PICKUP} IS NOT NULL AND {PLAUSIBLE_DISTANCE}")
    return valid_trips.withColumn("minutes", plausible_minutes)


def _hour_day_type_factor() -> Factor:
    return Factor(hour(PICKUP) + is_weekend(PICKUP).cast("int") * 24, 48)


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))

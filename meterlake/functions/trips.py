"""Metrics derived from a single trip record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hour

from meterlake.functions.clock import to_epoch_seconds
from meterlake.schemas import DROPOFF, FARE_COMPONENTS, MAX_KNOWN_ZONE_ID, PICKUP

PLAUSIBLE_DISTANCE = "trip_distance > 0 AND trip_distance <= 100"


def trip_seconds() -> Column:
    """Return seconds from pickup to dropoff, both truncated to seconds. May be zero or negative."""
    return to_epoch_seconds(DROPOFF) - to_epoch_seconds(PICKUP)


def trip_minutes() -> Column:
    """Return :func:`trip_seconds` converted to minutes."""
    return trip_seconds() / 60


def are_known_zones(*zone_cols: str) -> Column:
    """Return whether all the given columns contain known zone ids."""
    return expr(
        " AND ".join(f"{name} BETWEEN 1 AND {MAX_KNOWN_ZONE_ID}" for name in zone_cols)
    )


def with_trip_metrics(trips: DataFrame) -> DataFrame:
    """Add the pickup hour, the duration, the mean speed and the sum of the fare components.

    A metric is null if any of its inputs is null. Speed is also null when the duration is zero.
    """
    with_duration_df = trips.withColumns(
        {"hora": hour(PICKUP), "duracao_minutos": trip_minutes()}
    )
    return with_duration_df.withColumns(
        {
            "velocidade_mph": expr("try_divide(trip_distance, duracao_minutos / 60)"),
            "component_sum": expr(" + ".join(FARE_COMPONENTS)),
        }
    )

"""Activity mart for the bases that dispatch for-hire vehicles."""

from pyspark.sql import DataFrame

from meterlake.functions.clock import SECONDS_PER_DAY, to_epoch_seconds
from meterlake.functions.sql import named
from meterlake.functions.trips import are_known_zones
from meterlake.schemas import MONTH_KEYS, ROUTE_KEYS


def base_activity(trips: DataFrame) -> DataFrame:
    """Compute trip count, market share and location coverage per file month and dispatching base.

    ``located_share`` is the share of a base's trips with known pickup and dropoff zones.
    ``avg_minutes`` excludes trips over 24 hours, where the meter was left running.
    """
    derived_cols = {
        "seconds": to_epoch_seconds("dropoff_datetime")
        - to_epoch_seconds("pickup_datetime"),
        "located": are_known_zones(*ROUTE_KEYS),
    }
    return (
        trips.withColumns(derived_cols)
        .groupBy(*MONTH_KEYS, "dispatching_base_num")
        .agg(
            *named(
                trips="count(*)",
                located_share="count_if(located) / count(*)",
                avg_minutes=f"avg(seconds) FILTER (WHERE seconds <= {SECONDS_PER_DAY}) / 60",
            )
        )
        .selectExpr(
            "*", "trips / sum(trips) OVER (PARTITION BY ano, mes) AS trip_share"
        )
    )

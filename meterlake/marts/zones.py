"""Zone, borough and route marts.

Trips are aggregated by zone ID before joining the zone table, so a busy zone is a single row in
the join and window functions run over zones rather than individual trips.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meterlake.functions.clock import SECONDS_PER_DAY
from meterlake.functions.sql import named
from meterlake.functions.trips import are_known_zones, trip_seconds
from meterlake.operators.ordered import exact_quantiles, value_counts
from meterlake.operators.schema import lower_names, union_by_name
from meterlake.schemas import MONTH_KEYS, PICKUP, ROUTE_KEYS

UNKNOWN_BOROUGH = "Unknown"
HOURS_PER_DAY_PART = 6

# Prefix of the pickup_datetime and dropoff_datetime column names for each fleet.
TIME_PREFIXES = {"yellow": "tpep_", "green": "lpep_", "fhv": ""}


def with_borough(
    rows: DataFrame, zones: DataFrame, location: str, name: str
) -> DataFrame:
    """Add the borough of ``location`` as column ``name`` to rows already aggregated by zone."""
    boroughs = zones.selectExpr(f"location_id AS {location}", f"borough AS {name}")
    return rows.join(boroughs, location, "left").fillna(UNKNOWN_BOROUGH, [name])


def zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, revenue, revenue share and trip rank per file month and pickup zone."""
    totals = trips.groupBy(*MONTH_KEYS, "pulocationid").agg(
        *named(total_trips="count(*)", revenue="sum(total_amount)")
    )
    return totals.join(zones, expr("pulocationid = location_id"), "left").selectExpr(
        *MONTH_KEYS,
        "pulocationid",
        "borough",
        "zone_name",
        "total_trips",
        "revenue",
        "try_divide(revenue, sum(revenue) OVER (PARTITION BY ano, mes)) AS revenue_share",
        "rank() OVER (PARTITION BY ano, mes ORDER BY total_trips DESC) AS trip_rank",
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate monthly trips per borough pair, with the net flow against the reverse direction."""
    routes = trips.groupBy(*MONTH_KEYS, *ROUTE_KEYS).agg(
        *named(
            n="count(*)", passengers="sum(passenger_count)", amount="sum(total_amount)"
        )
    )
    flows = (
        routes.transform(with_borough, zones, "pulocationid", "from_borough")
        .transform(with_borough, zones, "dolocationid", "to_borough")
        .groupBy(*MONTH_KEYS, "from_borough", "to_borough")
        .agg(
            *named(
                total_trips="sum(n)",
                sum_passengers="sum(passengers)",
                avg_total_amount="sum(amount) / sum(n)",
            )
        )
    )
    two_way_total = """sum(total_trips) OVER (PARTITION BY ano, mes,
                       least(from_borough, to_borough), greatest(from_borough, to_borough))"""
    return flows.selectExpr(
        "*",
        f"IF(from_borough = to_borough, 0, 2 * total_trips - {two_way_total}) AS net_trips",
    )


def top_routes(trips: DataFrame, places: int = 3) -> DataFrame:
    """Return the top destinations by trip count per month and pickup zone; lower IDs win ties."""
    by_origin = "PARTITION BY ano, mes, pulocationid"
    return (
        trips.filter(are_known_zones(*ROUTE_KEYS))
        .groupBy(*MONTH_KEYS, *ROUTE_KEYS)
        .agg(*named(trips="count(*)"))
        .selectExpr(
            *MONTH_KEYS,
            "pulocationid",
            f"row_number() OVER ({by_origin} ORDER BY trips DESC, dolocationid) AS place",
            "dolocationid",
            "trips",
            f"trips / sum(trips) OVER ({by_origin}) AS share",
        )
        .filter(f"place <= {places}")
    )


def route_durations(trips: DataFrame) -> DataFrame:
    """Count trips ``n`` lasting up to a day per file month, route, day part and ``seconds``."""
    durations = trips.filter(are_known_zones(*ROUTE_KEYS)).select(
        *MONTH_KEYS,
        *ROUTE_KEYS,
        *named(
            from_hour=f"INT(hour({PICKUP}) DIV {HOURS_PER_DAY_PART}) * {HOURS_PER_DAY_PART}"
        ),
        trip_seconds().alias("seconds"),
    )
    valid_durations = durations.filter(f"seconds BETWEEN 1 AND {SECONDS_PER_DAY}")
    return value_counts(
        valid_durations, [*MONTH_KEYS, *ROUTE_KEYS, "from_hour"], "seconds"
    )


def route_travel_times(counts: DataFrame) -> DataFrame:
    """Compute exact median and p90 travel times in minutes from :func:`route_durations`."""
    keys = [*ROUTE_KEYS, "from_hour"]
    quantiles = exact_quantiles(
        counts, keys, "seconds", {"p50": 50, "p90": 90}, few_values=True
    )
    return quantiles.selectExpr(
        *keys, "n AS trips", "p50 / 60 AS median_minutes", "p90 / 60 AS p90_minutes"
    )


def fleet_share(trips_by_fleet: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Compute each fleet's pickup count and market share per file month and borough.

    ``trips_by_fleet`` maps fleet names to bronze rows. All trips with dropoff after pickup count.
    """

    def select_pickups(fleet: str, trips: DataFrame) -> DataFrame:
        prefix = TIME_PREFIXES[fleet]
        valid_trips = lower_names(trips).filter(
            f"{prefix}dropoff_datetime > {prefix}pickup_datetime"
        )
        return valid_trips.select(
            *MONTH_KEYS, "pulocationid", lit(fleet).alias("fleet")
        )

    return (
        union_by_name(
            (select_pickups(*item) for item in trips_by_fleet.items()),
            {"pulocationid": "bigint"},
        )
        .groupBy(*MONTH_KEYS, "pulocationid", "fleet")
        .agg(*named(n="count(*)"))
        .transform(with_borough, zones, "pulocationid", "borough")
        .groupBy(*MONTH_KEYS, "borough", "fleet")
        .agg(*named(trips="sum(n)"))
        .selectExpr(
            "*", "trips / sum(trips) OVER (PARTITION BY ano, mes, borough) AS share"
        )
    )

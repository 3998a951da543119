"""Sketches and aggregates whose size doesn't grow with the number of trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour

from meterlake.functions.sql import named, all_not_null
from meterlake.schemas import JOURNEY_KEYS, MONTH_KEYS, PICKUP, ROUTE_KEYS

# The relative rank error of percentile_approx is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# 2 ** 14 registers: 16 kB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14


def amount_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount per month and pickup hour.

    Each month also has a rollup row, with a null hour, that covers all hours.
    """
    percentiles_expr = (
        f"percentile_approx(total_amount, array(0.5, 0.9, 0.99), {RANK_ACCURACY})"
    )
    return (
        trips.withColumn("hora", hour(PICKUP))
        .groupingSets([[*MONTH_KEYS, "hora"], list(MONTH_KEYS)], *MONTH_KEYS, "hora")
        .agg(*named(n="count(*)", at=percentiles_expr))
        .selectExpr(
            *MONTH_KEYS, "hora", "n", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def monthly_sketches(trips: DataFrame) -> DataFrame:
    """Build monthly trip counts and HyperLogLog sketches of routes and journeys.

    Trips with a null in any journey key are excluded.
    """

    def build_sketch_sql(columns: tuple[str, ...]) -> str:
        return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {REGISTER_BITS})"

    return (
        trips.filter(all_not_null(JOURNEY_KEYS))
        .groupBy(*MONTH_KEYS)
        .agg(
            *named(
                trips="count(*)",
                routes=build_sketch_sql(ROUTE_KEYS),
                journeys=build_sketch_sql(JOURNEY_KEYS),
            )
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes and journeys per month and overall, using only the sketches."""
    agg_exprs = named(
        trips="coalesce(sum(trips), 0)",
        routes="hll_sketch_estimate(hll_union_agg(routes))",
        journeys="hll_sketch_estimate(hll_union_agg(journeys))",
    )
    monthly = sketches.groupBy(*named(period="ano || '-' || mes")).agg(*agg_exprs)
    return monthly.unionByName(sketches.agg(*named(period="'all'"), *agg_exprs))


def frequent_routes(trips: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of all trips.

    Counts are exact: partial aggregation produces one count per route per task, which shuffles
    no more data than a frequency sketch would.
    """
    routes = (
        trips.filter(all_not_null(ROUTE_KEYS))
        .groupBy(*ROUTE_KEYS)
        .agg(*named(est_trips="count(*)"))
    )
    return routes.filter(
        col("est_trips") * one_in >= routes.agg(F.sum("est_trips")).scalar()
    )

"""Graph algorithms on the zone network, with zones as nodes and trips between them as edges.

Spark handles the step that scales with data volume: aggregating trips to one edge per zone pair.
The resulting graph has at most 263 nodes, so tasks solve it as a dense matrix in milliseconds,
whereas iterative joins would require a cluster-wide shuffle on every iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.functions.clock import SECONDS_PER_DAY
from meterlake.functions.sql import named
from meterlake.functions.trips import are_known_zones, trip_seconds
from meterlake.operators.ordered import exact_quantiles, value_counts
from meterlake.schemas import MAX_KNOWN_ZONE_ID, MONTH_KEYS, ROUTE_KEYS

MIN_LEG_SECONDS = 60
ORIGINS_PER_TASK = 64


def route_counts(trips: DataFrame) -> DataFrame:
    """Count trips ``n`` per file month and pair of known zones."""
    return (
        trips.filter(are_known_zones(*ROUTE_KEYS))
        .groupBy(*MONTH_KEYS, *ROUTE_KEYS)
        .agg(*named(n="count(*)"))
    )


def flow_rank(counts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank weighted by :func:`route_counts`.

    Solves the random walk's balance equations directly, so the scores are fully converged.
    """

    def pagerank(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate([edges[key].to_numpy() for key in ROUTE_KEYS])
        zone_ids, node_indices = np.unique(endpoints, return_inverse=True)
        flows = np.zeros((len(zone_ids), len(zone_ids)), np.int64)
        flows[tuple(node_indices.reshape(2, -1))] = edges["n"].to_numpy()
        departures = flows.sum(axis=1)
        transitions = damping * flows / np.maximum(departures, 1)[:, None]
        # Teleportation is uniform, so it only affects the scale of the solution.
        scores = np.linalg.solve(
            np.eye(len(zone_ids)) - transitions.T, np.ones(len(zone_ids))
        )
        return pa.table(
            {
                "location_id": zone_ids,
                "score": scores / scores.sum(),
                "departures": departures,
                "arrivals": flows.sum(axis=0),
            }
        )

    return (
        counts.groupBy(*ROUTE_KEYS)
        .agg(*named(n="sum(n)"))
        .groupBy()
        .applyInArrow(
            pagerank,
            "location_id bigint, score double, departures bigint, arrivals bigint",
        )
    )


def build_route_legs(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the median ``seconds`` for each inter-zone route with at least ``min_trips``."""
    durations = (
        trips.filter(are_known_zones(*ROUTE_KEYS))
        .select(*ROUTE_KEYS, trip_seconds().alias("duration"))
        .filter("pulocationid <> dolocationid")
        .filter(f"duration BETWEEN {MIN_LEG_SECONDS} AND {SECONDS_PER_DAY}")
    )
    counts = value_counts(durations, ROUTE_KEYS, "duration")
    medians = exact_quantiles(
        counts, ROUTE_KEYS, "duration", {"seconds": 50}, few_values=True
    )
    return medians.filter(f"n >= {min_trips}").drop("n")


def fastest_paths(legs: DataFrame) -> DataFrame:
    """Compute shortest paths by travel time between all connected zones; fewer legs win ties.

    Origins are split into batches, and each batch's task relaxes the edges until convergence.
    """
    # Cost is seconds * size + legs. Shortest paths have < size legs, so leg count only breaks ties.
    size, unreachable = MAX_KNOWN_ZONE_ID + 1, 2**60

    def find_shortest_paths(edges: pa.Table) -> pa.Table:
        leg_cost = np.full((size, size), unreachable)
        sources, targets = (edges[key].to_numpy() for key in ROUTE_KEYS)
        leg_cost[sources, targets] = edges["seconds"].to_numpy() * size + 1
        first_origin = edges["first_origin"][0].as_py()
        initial_cost = leg_cost[first_origin : first_origin + ORIGINS_PER_TASK]
        cost, previous_cost = initial_cost.copy(), None
        while not np.array_equal(cost, previous_cost):
            previous_cost = cost.copy()
            for via in np.unique(sources):
                np.minimum(cost, cost[:, via, None] + leg_cost[via], out=cost)
        origin, destination = reachable = np.nonzero(cost < unreachable)
        direct_cost = initial_cost[reachable]
        return pa.table(
            {
                "from_location": origin + first_origin,
                "to_location": destination,
                "seconds": cost[reachable] // size,
                "legs": (cost[reachable] % size).astype(np.int32),
                "direct_seconds": pa.array(
                    direct_cost // size, mask=direct_cost == unreachable
                ),
            }
        )

    batches = (
        f"explode(sequence(1, {MAX_KNOWN_ZONE_ID}, {ORIGINS_PER_TASK})) AS first_origin"
    )
    return (
        legs.selectExpr("*", batches)
        .groupBy("first_origin")
        .applyInArrow(
            find_shortest_paths,
            "from_location bigint, to_location bigint, seconds bigint, legs int, "
            "direct_seconds bigint",
        )
        .filter("from_location <> to_location")
    )

"""Cluster pickup zones by their hourly demand profiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour

from meterlake.functions.sql import named
from meterlake.functions.trips import are_known_zones
from meterlake.schemas import MONTH_KEYS, PICKUP

_CLUSTERING_RUN_SCHEMA = "pulocationid bigint, trips bigint, peak_hour int, cluster int, cost double, seed int"


def hour_counts(trips: DataFrame) -> DataFrame:
    """Return the pickup count ``n`` per file month, pickup zone and ``hour`` of the day."""
    return (
        trips.filter(are_known_zones("pulocationid") & col(PICKUP).isNotNull())
        .groupBy(*MONTH_KEYS, "pulocationid", hour(PICKUP).alias("hour"))
        .agg(*named(n="count(*)"))
    )


def cluster_zones(hours: DataFrame, clusters: int = 4, starts: int = 10) -> DataFrame:
    """Cluster zones by their hourly pickup distribution, using k-means weighted by trip count.

    Spark aggregates :func:`hour_counts` to 24 counts per zone, so the input size is bounded by the
    number of zones. Each seeded initialization runs to convergence, and the lowest-cost run is
    selected. No cluster is empty, and clusters are numbered in order of their lowest zone id.
    """

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def kmeans(
        profiles: np.ndarray, weights: np.ndarray, seed: int
    ) -> tuple[float, np.ndarray]:
        n_profiles = len(profiles)
        k = min(clusters, len(profiles))
        initial_indices = np.random.default_rng(seed).choice(
            n_profiles, k, False, weights / weights.sum()
        )
        centroids = profiles[initial_indices]
        labels = None
        while True:
            distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            min_distances = distances.min(axis=1)
            if (
                labels is not None
                and (
                    distances[np.arange(n_profiles), labels] <= min_distances + 1e-15
                ).all()
            ):
                return float(min_distances @ weights), labels
            labels = distances.argmin(axis=1)
            for empty_cluster in np.setdiff1d(np.arange(k), labels):
                can_reassign = np.bincount(labels, minlength=k)[labels] > 1
                labels[np.where(can_reassign, min_distances, -1).argmax()] = (
                    empty_cluster
                )
            member_weights = (labels == np.arange(k)[:, None]) * weights
            centroids = (
                member_weights @ profiles / member_weights.sum(axis=1, keepdims=True)
            )

    def run_clustering(hourly_counts: pa.Table) -> pa.Table:
        seed = hourly_counts["seed"][0].as_py()
        zone_ids, zone_indices = np.unique(
            hourly_counts["pulocationid"].to_numpy(), return_inverse=True
        )
        counts = np.zeros((len(zone_ids), 24), np.int64)
        counts[zone_indices, hourly_counts["hour"].to_numpy()] = hourly_counts[
            "n"
        ].to_numpy()
        totals = counts.sum(axis=1)
        profiles, profile_indices = np.unique(
            counts / totals[:, None], axis=0, return_inverse=True
        )
        cost, labels = kmeans(
            profiles, np.bincount(profile_indices.ravel(), totals), seed
        )
        labels = labels[profile_indices.ravel()].tolist()
        label_order = list(dict.fromkeys(labels))
        return pa.table(
            {
                "pulocationid": zone_ids,
                "trips": totals,
                "peak_hour": counts.argmax(axis=1).astype(np.int32),
                "cluster": np.array(
                    [label_order.index(label) for label in labels], np.int32
                ),
                "cost": np.full(len(zone_ids), cost),
                "seed": np.full(len(zone_ids), seed, np.int32),
            }
        )

    return (
        hours.groupBy("pulocationid", "hour")
        .agg(*named(n="sum(n)"))
        .selectExpr("*", f"explode(sequence(1, {starts})) AS seed")
        .groupBy("seed")
        .applyInArrow(run_clustering, _CLUSTERING_RUN_SCHEMA)
        .groupBy("pulocationid", "trips", "peak_hour")
        .agg(*named(cluster="min_by(cluster, struct(cost, seed))"))
    )

"""Tests for the models, using brute-force reference implementations or held-out trips."""

import heapq
from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr, lit

from meterlake.marts.registry import MARTS
from meterlake.models import anomalies, fares, network, queries, repairs
from meterlake.quality.registry import AUDITS
from meterlake.quality.rules import DETAILED_RULE, STANDARD_RULE
from meterlake.schemas import DROPOFF, PICKUP, ROUTE_KEYS
from meterlake.session import create_small_dataframe
from meterlake.sources.feeds import CURRENT_FEED, Feeds, by_month, split_at_latest_month
from meterlake.sources.partitions import Month
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    select,
    with_shared_views,
)
from tests.rows import between, feed, values

LATEST_MONTH_ROWS = (
    "FROM current_rows WHERE file_month = (SELECT max(file_month) FROM current_rows)"
)


def test_tariffs_match_least_squares(spark, data_dir):
    trips = select(
        data_dir,
        """FROM yellow WHERE ratecodeid = 1 AND trip_distance > 0 AND trip_distance <= 100
           AND mins > 0 AND mins <= 180 AND fare_amount > 0 AND isfinite(fare_amount)""",
    )
    expected = []
    for month, group in trips.groupby(["ano", "mes"]):
        features = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.mins]
        )
        coefs, (rss,), *_ = np.linalg.lstsq(features, group.fare_amount)
        expected.append(
            (*month, len(group), *coefs.tolist(), float(rss / len(group)) ** 0.5)
        )
    assert_same_rows(queries.learn_fare_formula(spark, data_dir), expected)


@pytest.mark.parametrize(
    "rides, tariff",
    [
        ([(1.0, 5), (2.0, 5), (2.0, 9)], pytest.approx((3, 2, 0.5, 0), abs=1e-9)),
        ([(1.0, 5)], (None,) * 4),
        ([(0.1, 5), (0.1, 7), (0.1, 9)], (None,) * 4),
        ([(0.1, 3), (0.2, 6), (0.3, 9), (0.7, 21)], (None,) * 4),
    ],
)
def test_tariff_requires_unique_solution(spark, rides, tariff):
    trips = (
        {
            **between("2023-01-02 10:00", f"2023-01-02 10:{minutes:02}"),
            "trip_distance": miles,
            "fare_amount": 3 + 2 * miles + 0.5 * minutes,
        }
        for miles, minutes in rides
    )
    assert fares.tariffs(by_month(feed(spark, *trips))).first()[3:] == tariff


def test_flow_rank_matches_reference_pagerank(spark, data_dir):
    trips = select(data_dir, "FROM current_clean WHERE between_places")
    zones = sorted({*trips.pulocationid, *trips.dolocationid})
    flows = pd.crosstab(trips.pulocationid, trips.dolocationid)
    flows = flows.reindex(index=zones, columns=zones, fill_value=0).to_numpy()
    uniform = np.full(len(zones), 1 / len(zones))
    transitions = np.array(
        [
            0.85 * row / row.sum() + 0.15 * uniform if row.any() else uniform
            for row in flows
        ]
    )
    scores = uniform @ np.linalg.matrix_power(transitions, 500)
    expected = zip(zones, scores.tolist(), flows.sum(1).tolist(), flows.sum(0).tolist())
    assert_same_rows(queries.zone_flow_rank(spark, data_dir), expected)


def test_fastest_paths_match_dijkstra(spark, data_dir):
    routes = select(
        data_dir,
        """SELECT pulocationid, dolocationid, quantile_disc(secs, 0.5) FROM current_clean
           WHERE between_places AND pulocationid <> dolocationid AND secs BETWEEN 60 AND 86400
           GROUP BY ALL HAVING count(*) >= 3""",
    )
    graph, expected = defaultdict(dict), []
    for start, end, seconds in routes.itertuples(index=False):
        graph[start][end] = seconds
    for src in list(graph):
        best, queue = {}, [(0, 0, src)]
        while queue:
            seconds, hops, node = heapq.heappop(queue)
            if node not in best:
                best[node] = (seconds, hops)
                for neighbor, cost in graph[node].items():
                    heapq.heappush(queue, (seconds + cost, hops + 1, neighbor))
        expected += [
            (src, dst, *best[dst], graph[src].get(dst)) for dst in best if dst != src
        ]
    assert_same_rows(queries.zone_fastest_paths(spark, data_dir), expected)


def test_fastest_paths_break_ties_by_fewest_hops(spark):
    schema = "pulocationid bigint, dolocationid bigint, seconds bigint"
    edges_df = create_small_dataframe(
        spark, [(1, 2, 60), (2, 3, 60), (1, 3, 120), (3, 263, 70)], schema
    )
    paths_df = (
        network.fastest_paths(edges_df).where("from_location = 1").drop("from_location")
    )
    assert values(paths_df) == [(2, 60, 1, 60), (263, 190, 2, None), (3, 120, 1, 120)]


def test_zone_clusters_are_converged_and_deterministic(spark, data_dir):
    trips = select(
        data_dir,
        "FROM current_rows WHERE pickup IS NOT NULL AND pulocationid BETWEEN 1 AND 263",
    )
    counts = pd.crosstab(trips.pulocationid, trips.pickup.dt.hour)
    result_df = queries.cluster_zones_by_hour(spark, data_dir)
    zones = result_df.toPandas().set_index("pulocationid").sort_index()
    assert zones.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert zones.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    assert list(zones.cluster.unique()) == [0, 1, 2, 3]

    def normalize_rows(table):
        return table.div(table.sum(axis=1), axis=0).to_numpy()

    centroids = normalize_rows(counts.groupby(zones.cluster).sum())
    distances = ((normalize_rows(counts)[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(zones)), zones.cluster] <= distances.min(axis=1) + 1e-12
    ).all()
    shuffled_df = Feeds(spark, data_dir).yellow(CURRENT_FEED).repartition(5)
    assert values(MARTS.get("zone_clusters")(by_month(shuffled_df))) == values(
        result_df
    )


def test_two_distinct_hourly_profiles_form_two_clusters(spark):
    night_times = between("2023-01-02 23:00", "2023-01-02 23:30")
    day_trips = [{"pulocationid": zone} for zone in (9, 7, 7, 7)]
    trips_df = feed(spark, *day_trips, {"pulocationid": 5, **night_times})
    clusters_df = MARTS.get("zone_clusters")(by_month(trips_df))
    assert values(clusters_df) == [(5, 1, 23, 0), (7, 3, 10, 1), (9, 1, 10, 1)]


def test_predicted_minutes_cover_eligible_trips_in_latest_month(spark, data_dir):
    predicted_df = queries.predict_trip_minutes(spark, data_dir)
    sql = f"""SELECT {PICKUP}, pulocationid, dolocationid, trip_distance,
                        if(mins > 0 AND mins <= 1440, mins, NULL) AS minutes
                 {LATEST_MONTH_ROWS} AND pickup IS NOT NULL AND trip_distance > 0 AND trip_distance <= 100"""
    assert_matches_sql(
        predicted_df.drop("predicted_minutes"), data_dir, with_shared_views(sql)
    )
    assert (
        predicted_df.toPandas()
        .predicted_minutes.between(0, 1440, inclusive="right")
        .all()
    )


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir"])
def test_predicted_minutes_halve_median_baseline_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_minutes = select(
        data_dir, "FROM current_rows WHERE mes < '05' AND mins > 0 AND mins <= 1440"
    ).mins
    held_out = queries.predict_trip_minutes(spark, data_dir).toPandas()
    error = (held_out.minutes - held_out.predicted_minutes).abs().median()
    assert error <= 0.5 * (held_out.minutes - train_minutes.median()).abs().median()


def test_imputed_passengers_cover_trips_in_latest_month(spark, data_dir):
    imputed_df = queries.impute_passenger_count(spark, data_dir)
    sql = f"SELECT {PICKUP}, pulocationid, passenger_count {LATEST_MONTH_ROWS} AND pickup IS NOT NULL"
    assert_matches_sql(
        imputed_df.select(imputed_df.columns[:3]), data_dir, with_shared_views(sql)
    )
    trips = imputed_df.toPandas()
    assert trips.expected_passengers.between(1, 6).all()
    is_valid = trips.passenger_count.between(1, 6)
    expected_filled = trips.passenger_count.where(is_valid, trips.expected_passengers)
    assert (trips.filled_passengers == expected_filled).all()


def test_imputed_passengers_beat_mean_baseline(spark, sample_dir):
    train_counts = select(
        sample_dir, "FROM current_rows WHERE mes < '05'"
    ).passenger_count
    held_out = queries.impute_passenger_count(spark, sample_dir).toPandas()
    held_out = held_out[held_out.passenger_count.between(1, 6)]
    mse = ((held_out.passenger_count - held_out.expected_passengers) ** 2).mean()
    baseline_mse = (
        (held_out.passenger_count - train_counts[train_counts.between(1, 6)].mean())
        ** 2
    ).mean()
    assert mse <= 0.97 * baseline_mse


def test_imputation_has_no_target_leakage(spark, small_dir):
    feeds = Feeds(spark, small_dir)
    train_df, latest_df = split_at_latest_month(feeds.yellow(CURRENT_FEED))
    corrupted_df = latest_df.withColumns(
        {DROPOFF: col(PICKUP), "passenger_count": lit(6.0)}
    )

    def predict(trips_df):
        with_minutes_df = repairs.predict_minutes(train_df, trips_df)
        imputed_df = repairs.impute_passengers(train_df, with_minutes_df, feeds.zones())
        return imputed_df.select(PICKUP, "predicted_minutes", "expected_passengers")

    assert_same_rows(predict(corrupted_df), predict(latest_df).collect())


@pytest.mark.parametrize("history, expected", [([], (12.0, 1.0)), ([{}], (30.0, 1.0))])
def test_imputation_with_little_or_no_training_data(
    spark, small_dir, history, expected
):
    train_df = feed(spark, *history)
    zones_df = Feeds(spark, small_dir).zones()
    with_minutes_df = repairs.predict_minutes(
        train_df, feed(spark, {"passenger_count": None})
    )
    trip = repairs.impute_passengers(train_df, with_minutes_df, zones_df).first()
    assert (trip.predicted_minutes, trip.filled_passengers) == pytest.approx(expected)


def test_recovery_returns_repairable_rejects_and_preserves_valid_values(
    spark, data_dir
):
    recovered_df = queries.recover_rejected_trips(spark, data_dir)
    assert STANDARD_RULE.rejects(recovered_df).isEmpty()
    original_values_df = recovered_df.selectExpr(
        "vendorid",
        "total_amount",
        PICKUP,
        "IF(estimated LIKE 'passenger%', NULL, passenger_count) AS own_count",
        f"IF(estimated LIKE '%dropoff%', NULL, {DROPOFF}) AS own_dropoff",
    )
    repairable_sql = f"""
        SELECT vendorid, total_amount, {PICKUP},
               if(passenger_count > 0, nullif(passenger_count, 'nan'), NULL) AS own_count,
               if(dropoff > pickup, dropoff, NULL) AS own_dropoff
        {LATEST_MONTH_ROWS} AND NOT is_clean AND vendorid IS NOT NULL AND pickup IS NOT NULL
            AND total_amount >= 0 AND NOT isnan(total_amount)
            AND (dropoff > pickup OR trip_distance > 0 AND trip_distance <= 100)"""
    assert_matches_sql(original_values_df, data_dir, with_shared_views(repairable_sql))


def test_recovered_trip_is_imputed_from_training_data(spark, small_dir):
    train_df = feed(spark, {"passenger_count": 2.0})
    invalid_df = feed(
        spark, {"passenger_count": 0.0, **between("2023-03-12 01:45", "2001-01-01")}
    )
    trip = repairs.recover_rejects(
        train_df, invalid_df, Feeds(spark, small_dir).zones()
    ).first()
    assert (trip.passenger_count, trip.estimated) == (2, f"passenger_count,{DROPOFF}")
    assert (trip[DROPOFF] - trip[PICKUP]).total_seconds() == pytest.approx(1800, abs=1)


def pivot_hourly_passengers(data_dir: str) -> pd.DataFrame:
    """Return passenger totals with one row per hour of the period and one column per borough."""
    trips = select(data_dir, "FROM clean JOIN taxi_zones ON location_id = pulocationid")
    sums = (
        trips.groupby([trips.pickup.dt.floor("h"), "borough"])
        .passenger_count.sum()
        .unstack()
    )
    return sums.reindex(
        pd.date_range("2023-01-01", "2023-05-31 23:00", freq="h")
    ).fillna(0)


def test_forecast_matches_median_of_previous_weeks(spark, data_dir):
    hourly_passengers = pivot_hourly_passengers(data_dir)
    history = hourly_passengers[:-168]
    held_out = hourly_passengers[-168:]
    medians = history.groupby([history.index.weekday, history.index.hour]).median()
    expected = [
        (
            borough,
            hour.to_pydatetime(),
            actual,
            float(medians[borough][hour.weekday(), hour.hour]),
        )
        for borough in history.columns[history.any()]
        for hour, actual in held_out[borough].items()
    ]
    assert_same_rows(queries.forecast_hourly_passengers(spark, data_dir), expected)


def test_forecast_beats_borough_mean_baseline(spark, sample_dir):
    forecast = queries.forecast_hourly_passengers(spark, sample_dir).toPandas()
    borough_means = forecast.borough.map(
        pivot_hourly_passengers(sample_dir)[:-168].mean()
    )
    mae = (forecast.actual_passengers - forecast.forecast_passengers).abs().mean()
    assert mae <= 0.9 * (forecast.actual_passengers - borough_means).abs().mean()


def test_forecast_excludes_boroughs_without_history(spark):
    zones_df = create_small_dataframe(
        spark, [(1, "Old"), (2, "New")], "location_id bigint, borough string"
    )
    trips_df = feed(
        spark,
        {},
        {"pulocationid": 2, **between("2023-05-25 00:00", "2023-05-25 00:10")},
    )
    forecast = MARTS.get("forecast")(
        DETAILED_RULE(by_month(trips_df)), zones_df
    ).toPandas()
    assert set(forecast.borough) == {"Old"} and len(forecast) == 168
    assert forecast.hour_start.min() == datetime(2023, 5, 25)


def test_every_trip_has_finite_anomaly_score(spark, data_dir):
    scored_df = queries.score_trip_anomalies(spark, data_dir)
    input_columns = scored_df.columns[:-4]
    sql = with_shared_views(f"SELECT {', '.join(input_columns)} FROM yellow")
    assert_matches_sql(scored_df.select(input_columns), data_dir, sql)
    assert np.isfinite(scored_df.toPandas().anomaly_score).all()


def test_flags_injected_anomalies_that_pass_quality_checks(spark, sample_dir):
    trips_df = Feeds(spark, sample_dir).yellow().withColumn("planted", lit("nothing"))
    top_routes_df = (
        trips_df.groupBy(*ROUTE_KEYS).count().orderBy(desc("count")).limit(20)
    )
    candidates_df = trips_df.where("ratecodeid = 1 AND fare_amount > 5").join(
        top_routes_df, list(ROUTE_KEYS), "semi"
    )
    # Inject synthetic anomalies by inflating fares tenfold.
    overrides = {
        "fare_amount": expr("fare_amount * 10"),
        "total_amount": expr("total_amount + fare_amount * 9"),
        "planted": lit("fare"),
    }
    corrupted_df = candidates_df.orderBy(PICKUP).limit(40).withColumns(overrides)
    scored = (
        anomalies.score_trips(trips_df.unionByName(corrupted_df))
        .where("passes_checks")
        .toPandas()
    )
    anomaly_rates = scored.groupby("planted").anomalous.mean()
    assert anomaly_rates["fare"] == 1 and anomaly_rates["nothing"] < 0.01
    assert set(scored[scored.planted == "fare"].oddest_signal) == {"fare_for_distance"}


def test_anomaly_scores_use_given_period_and_are_null_without_model(spark):
    def compute_scores(year, period):
        normal_trip = between(f"{year}-01-02 10:00", f"{year}-01-02 10:30")
        expensive_trip = normal_trip | {"fare_amount": 99.0, "total_amount": 99.0}
        trips_df = feed(spark, *[normal_trip] * 20, expensive_trip)
        scored_df = AUDITS.get("anomaly_scores").for_period(period)(trips_df)
        return values(scored_df, "anomaly_score", "anomalous")

    period_2023 = Month(2023, 1).period
    period_2024 = Month(2024, 1).period
    assert (
        compute_scores(2024, period_2024)
        == compute_scores(2023, period_2023)
        == [(0.0, False)] * 20 + [(22.1, True)]
    )
    assert compute_scores(2024, period_2023) == [(None, None)] * 21

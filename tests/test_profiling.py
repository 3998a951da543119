"""Check sampling, sketch-based and iterative queries against brute-force results."""

from collections import Counter
from fractions import Fraction
from math import ceil, sqrt

import numpy as np
import pytest

from meterlake.profiling import queries
from meterlake.quality import checks
from meterlake.quality.checks import SAMPLE_COLUMNS
from meterlake.quality.queries import violation_samples
from tests.compare import assert_same_rows, select

VIOLATION_PREDICATES = {
    "out_of_year": "pickup < '2023-01-01' OR pickup > '2023-12-31'",
    "time_travel": "dropoff < pickup",
    "nonpositive_amount": "total_amount <= 0",
    "bad_passengers": "passenger_count <= 0 OR passenger_count > 6",
    "zero_distance_charged": "trip_distance <= 0 AND total_amount > 0",
    "over_24h": "mins > 1440",
    "over_100_miles": "trip_distance > 100",
    "over_100_mph": "mins > 0 AND mph > 100",
}


def to_multiset(pdf) -> Counter:
    """Return a pandas DataFrame's rows as a multiset where NaN equals NaN and -0.0 equals 0.0."""
    return Counter(
        tuple(
            str(value + 0.0 if isinstance(value, int | float) else value)
            for value in row
        )
        for row in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    )


def test_violation_samples_contain_only_violating_rows(spark, data_dir):
    samples = violation_samples(spark, data_dir).toPandas()
    assert (
        set(samples.check_name)
        <= set(VIOLATION_PREDICATES)
        == set(checks.MANUAL_REVIEW_CHECKS)
    )
    for name, predicate in VIOLATION_PREDICATES.items():
        violations = select(
            data_dir,
            f"SELECT *, mins AS duracao_minutos, mph AS velocidade_mph FROM yellow WHERE {predicate}",
        )
        sample = samples[samples.check_name == name]
        assert sorted(sample.sample_no) == list(range(1, min(5, len(violations)) + 1))
        assert to_multiset(sample[list(SAMPLE_COLUMNS)]) <= to_multiset(
            violations[list(SAMPLE_COLUMNS)]
        )


def test_stratified_sample_has_expected_size_rows_and_distribution(spark, data_dir):
    keys = ["ano", "mes", "vendorid"]
    columns = [
        "passenger_count",
        "total_amount",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
    ]
    samples = dict(
        list(queries.stratified_trip_sample(spark, data_dir).toPandas().groupby(keys))
    )
    strata = dict(list(select(data_dir, "FROM clean").groupby(keys)))
    assert samples.keys() == strata.keys()
    for key, stratum in strata.items():
        sample = samples[key]
        size = ceil(len(stratum) / 100)
        assert sorted(sample.sample_no) == list(range(1, size + 1))
        assert set(sample.weight) == {len(stratum) / size}
        assert to_multiset(sample[columns]) <= to_multiset(stratum[columns])
        for column in ("total_amount", "tpep_pickup_datetime"):
            sampled, population = np.sort(sample[column]), np.sort(stratum[column])
            ecdfs = [
                np.searchsorted(data, population, "right") / len(data)
                for data in (sampled, population)
            ]
            assert abs(ecdfs[0] - ecdfs[1]).max() <= 3 / sqrt(size)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT ano, mes, coalesce(hour(pickup), -1), list(total_amount ORDER BY total_amount)
           FROM clean GROUP BY ano, mes, ROLLUP (hour(pickup))""",
    )
    amounts = {
        tuple(key): sorted_amounts
        for *key, sorted_amounts in exact.itertuples(index=False)
    }
    estimates = (
        queries.approx_amount_percentiles(spark, data_dir)
        .fillna(-1, ["hora"])
        .collect()
    )
    assert sorted(row[:3] for row in estimates) == sorted(amounts)
    for row in estimates:
        sorted_amounts = amounts[row[:3]]
        assert row.n == len(sorted_amounts) and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(sorted_amounts == value) + 1
            assert abs(ranks - quantile * row.n).min() <= 0.001 * row.n + 2


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT coalesce(ano || '-' || mes, 'all'), count(*),
                  count(DISTINCT (pulocationid, dolocationid)),
                  count(DISTINCT (vendorid, pickup, dropoff, pulocationid, dolocationid))
           FROM yellow WHERE vendorid + pulocationid + dolocationid + secs IS NOT NULL
           GROUP BY ROLLUP (ano || '-' || mes) ORDER BY 1""",
    )
    estimates = sorted(queries.approx_distinct_routes(spark, data_dir).collect())
    for actual, expected in zip(estimates, exact.itertuples(index=False), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_clipped_averages_match_exact_arithmetic(spark, data_dir):
    def sigma_clip(amounts) -> tuple:
        inliers, rounds = [Fraction(amount) for amount in amounts], 0
        while rounds < 20:
            mean = sum(inliers) / len(inliers)
            threshold = 9 * (sum(x * x for x in inliers) / len(inliers) - mean * mean)
            next_inliers = [x for x in inliers if (x - mean) ** 2 <= threshold]
            if next_inliers == inliers:
                break
            inliers, rounds = next_inliers, rounds + 1
        return (
            len(amounts),
            len(inliers),
            rounds,
            float(sum(inliers) / len(inliers)),
            float(max(inliers)),
        )

    months = select(data_dir, "FROM clean WHERE isfinite(total_amount)").groupby(
        ["ano", "mes"]
    )
    expected = [(*month, *sigma_clip(trips.total_amount)) for month, trips in months]
    assert_same_rows(queries.clipped_monthly_average(spark, data_dir), expected)

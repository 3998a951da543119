"""The thirteen data quality checks and their violation reports.

A check is a SQL predicate that is true for an invalid trip. A predicate that evaluates to null
isn't a violation, and NaN compares greater than every number. Each report scans the trips once,
regardless of how many checks it covers.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.functions.sql import literal, named, concat_true_condition_names
from meterlake.functions.trips import with_trip_metrics
from meterlake.operators.combinations import count_combinations
from meterlake.schemas import (
    DROPOFF,
    MAX_RATE_CODE,
    MAX_ZONE_ID,
    MAX_PASSENGERS,
    PAYMENT_TYPES,
    PICKUP,
    REPORTING_PERIOD,
    Period,
)

Checks = Mapping[str, str]

# Maximum allowed difference, in dollars, between a total and the sum of its components.
AMOUNT_TOLERANCE = 2

# Columns needed to diagnose why a trip failed a manual review check.
SAMPLE_COLUMNS = (
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "total_amount",
    "duracao_minutos",
    "velocidade_mph",
)


def build_checks(period: Period) -> Checks:
    """Build the checks, keyed by name, for trips with pickups expected in ``period``.

    ``out_of_year`` allows the years that overlap the period. Its upper bound is 00:00 on
    31 December of the last year, so it also flags the rest of that day.
    """
    first_year = period.start.year
    last_year = (period.end - timedelta(days=1)).year
    return {
        "out_of_year": f"{PICKUP} NOT BETWEEN "
        f"TIMESTAMP_NTZ '{first_year}-01-01' AND TIMESTAMP_NTZ '{last_year}-12-31'",
        "out_of_scope": f"NOT {period.holds(PICKUP)}",
        "time_travel": f"{DROPOFF} < {PICKUP}",
        "nonpositive_amount": "total_amount <= 0",
        "bad_passengers": f"passenger_count <= 0 OR passenger_count > {MAX_PASSENGERS}",
        "zero_distance_charged": "trip_distance <= 0 AND total_amount > 0",
        "over_24h": "duracao_minutos > 1440",
        "over_100_miles": "trip_distance > 100",
        "over_100_mph": "duracao_minutos > 0 AND velocidade_mph > 100",
        "bad_location": f"pulocationid NOT BETWEEN 1 AND {MAX_ZONE_ID} "
        f"OR dolocationid NOT BETWEEN 1 AND {MAX_ZONE_ID}",
        "bad_ratecode": f"ratecodeid NOT BETWEEN 1 AND {MAX_RATE_CODE}",
        "bad_payment": f"payment_type NOT BETWEEN 1 AND {max(PAYMENT_TYPES)}",
        "amount_mismatch": f"abs(total_amount - component_sum) > {AMOUNT_TOLERANCE}",
    }


CHECKS = build_checks(REPORTING_PERIOD)


def _select_checks(*names: str) -> Checks:
    return {name: CHECKS[name] for name in names}


# Checks whose violations are best diagnosed by reviewing sample trips.
MANUAL_REVIEW_CHECKS = _select_checks(
    "out_of_year",
    "time_travel",
    "nonpositive_amount",
    "bad_passengers",
    "zero_distance_charged",
    "over_24h",
    "over_100_miles",
    "over_100_mph",
)

# Checks on columns that no cleaning rule validates.
GOVERNANCE_CHECKS = _select_checks(
    "bad_location",
    "bad_ratecode",
    "bad_payment",
    "over_100_miles",
    "over_100_mph",
    "amount_mismatch",
)


def flag_violations(
    trips: DataFrame, keep_cols: Sequence[str], checks: Checks = CHECKS
) -> DataFrame:
    """Select ``keep_cols``, followed by one non-null violation flag per check."""
    flags = (f"({predicate}) IS TRUE AS {name}" for name, predicate in checks.items())
    return with_trip_metrics(trips).selectExpr(*keep_cols, *flags)


def find_violations(
    trips: DataFrame, keep_cols: Sequence[str], checks: Checks = CHECKS
) -> DataFrame:
    """Return the rows from :func:`flag_violations` that fail at least one check."""
    return flag_violations(trips, keep_cols, checks).filter(" OR ".join(checks))


def with_faults(trips: DataFrame, checks: Checks = CHECKS) -> DataFrame:
    """Return trips that fail at least one check, with the check names in ``failed_checks``."""
    failed_names = concat_true_condition_names({name: name for name in sorted(checks)})
    # Drop valid trips with explode: Spark would push a filter down and evaluate every check twice.
    nonempty_failures = named(
        failed_checks=f"explode(array_remove(array({failed_names}), ''))"
    )
    return flag_violations(trips, trips.columns, checks).select(
        *trips.columns, *nonempty_failures
    )


def violation_counts(
    trips: DataFrame, by: Sequence[str] = (), checks: Checks = CHECKS
) -> DataFrame:
    """Return the violation count and rate per group and check."""
    counts = (
        flag_violations(trips, by, checks)
        .groupBy(*by)
        .agg(*named(trips="count(*)", **{name: f"count_if({name})" for name in checks}))
    )
    return counts.unpivot(
        [*by, "trips"], list(checks), "check_name", "n_violations"
    ).selectExpr(
        *by, "check_name", "n_violations", "try_divide(n_violations, trips) AS share"
    )


def check_overlap(
    trips: DataFrame, by: Sequence[str] = (), checks: Checks = CHECKS
) -> DataFrame:
    """Count trips per group by their exact combination of failed checks."""
    overlap = count_combinations(with_trip_metrics(trips), checks, by)
    return overlap.toDF(*by, "failed_checks", "n_failed", "trips")


def violation_samples(
    trips: DataFrame,
    show: Sequence[str] = SAMPLE_COLUMNS,
    per_check: int = 5,
    checks: Checks = MANUAL_REVIEW_CHECKS,
) -> DataFrame:
    """Sample up to ``per_check`` violations per check, ranked by hash for deterministic results.

    Spark keeps only ``per_check`` rows per check and task before the shuffle, so a check that
    most trips fail shuffles no more data than one that rarely fails.
    """
    failed_names = ", ".join(f"IF({name}, {literal(name)}, NULL)" for name in checks)
    columns = ", ".join(show)
    return (
        find_violations(trips, show, checks)
        .selectExpr(f"explode(array({failed_names})) AS check_name", *show)
        .filter("check_name IS NOT NULL")
        .selectExpr(
            "check_name",
            f"row_number() OVER (PARTITION BY check_name ORDER BY xxhash64({columns}), {columns})"
            " AS sample_no",
            *show,
        )
        .filter(col("sample_no") <= per_check)
    )

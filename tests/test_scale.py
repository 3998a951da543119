"""Scalability tests based on query plans and shuffle metrics."""

import re
from functools import partial

import pytest

from meterlake.functions.clock import month_partition_columns
from meterlake.marts import passengers, revenue
from meterlake.marts.registry import MARTS
from meterlake.models import fares
from meterlake.plans.layers import bronze_rows, load_feed
from meterlake.profiling import columns, sketches
from meterlake.profiling.queries import stratified_trip_sample
from meterlake.quality import checks, deliveries, refunds
from meterlake.quality.registry import AUDITS
from meterlake.quality.rules import STANDARD_RULE
from meterlake.schemas import YELLOW_COLUMNS
from meterlake.session import create_scratch_folder
from meterlake.sources.feeds import CURRENT_FEED, Feeds, by_month, filter_by_months
from meterlake.sources.partitions import (
    Month,
    build_partition_predicate,
    months_to_partitions,
)
from tests.rows import MARCH, feed
from tests.work import measured

FIFTEEN_YEARS = Month(2009, 1).through(Month(2023, 12))
HOT_KEY_COPIES = 100_000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    return Feeds(spark, small_dir).yellow(CURRENT_FEED)


@pytest.fixture(scope="module")
def hot_trips(spark, trips):
    """Return a skewed Parquet dataset in which nearly all trips are duplicates of one record."""
    duplicates_df = feed(spark, {}).selectExpr(
        "*", f"explode(sequence(1, {HOT_KEY_COPIES})) AS copy"
    )
    path = f"{create_scratch_folder(spark)}/hot"
    skewed_df = trips.unionByName(duplicates_df.drop("copy")).withColumns(
        month_partition_columns("file_month")
    )
    skewed_df.repartition(4).write.parquet(path)
    return spark.read.parquet(path)


def test_bronze_and_silver_do_not_shuffle(lake, trips, plan_of):
    bronze_df = bronze_rows(lake.bronze("yellow"), [by_month(trips)])
    assert "Exchange" not in plan_of(STANDARD_RULE(bronze_df))


def test_mart_scan_prunes_partitions_and_columns(lake, trips, plan_of):
    bronze = lake.bronze("yellow")
    load_feed(bronze, trips)
    plan = plan_of(
        revenue.monthly_revenue(STANDARD_RULE(bronze.read([MARCH.partition])))
    )
    assert re.search(r"PartitionFilters: .*mes#\d+ = 03", plan)
    assert re.search(r"PushedFilters: .*GreaterThan\(passenger_count,0.0\)", plan)
    assert re.search(r"ReadSchema: struct<(.*)>", plan).group(1).count(":") == 5


@pytest.mark.parametrize("report", [checks.violation_counts, checks.check_overlap])
def test_all_checks_share_one_scan(trips, plan_of, report):
    assert plan_of(report(trips)).count("ReadSchema") == 1


@pytest.mark.parametrize("job", [MARTS.get("amount_drift"), sketches.frequent_routes])
def test_shared_aggregation_reuses_exchange(trips, plan_of, job):
    result_df = job(by_month(trips))
    result_df.collect()
    assert "ReusedExchange" in plan_of(result_df)


def test_violation_samples_apply_partial_limit_before_shuffle(trips, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(checks.violation_samples(trips))
    )


@pytest.mark.parametrize(
    "report", [checks.violation_counts, checks.check_overlap, checks.with_faults]
)
def test_check_codegen_stays_below_jit_method_size_limit(spark, trips, plan_of, report):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(report(trips), "codegen")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert 0 < max(map(int, method_sizes)) < 8000


def test_long_backfill_uses_compact_predicates(trips, plan_of):
    assert (
        build_partition_predicate(months_to_partitions(FIFTEEN_YEARS)).count(" OR ")
        == 14
    )
    plan = plan_of(filter_by_months(trips, FIFTEEN_YEARS))
    assert (
        "GreaterThanOrEqual(file_month,2009-01-01), LessThan(file_month,2024-01-01)]"
        in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        partial(deliveries.repeated_records, record=list(YELLOW_COLUMNS)),
        refunds.restated_revenue,
        AUDITS.get("reporting_gaps"),
        checks.violation_samples,
        passengers.peak_trips_in_progress,
        MARTS.get("route_travel_times"),
        MARTS.get("next_pickup_wait"),
        fares.fare_outliers,
        columns.summary,
        MARTS.get("amount_drift"),
    ],
)
def test_hot_key_duplicates_are_not_shuffled(spark, hot_trips, plan_of, job):
    with measured(spark) as metrics:
        result_df = job(hot_trips)
        result_df.collect()
    plan = plan_of(result_df)
    assert 0 < metrics["shuffled"] < HOT_KEY_COPIES / 2
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_stratified_sample_shuffles_small_fraction_of_input(spark, sample_dir):
    with measured(spark) as metrics:
        stratified_trip_sample(spark, sample_dir).collect()
    assert 0 < metrics["shuffled"] < 0.05 * Feeds(spark, sample_dir).yellow().count()

"""Test marts, profiling and audits on small datasets with hand-calculated expected results."""

from datetime import date

import pytest

from meterlake.marts import revenue, trip_facts, waits, zones
from meterlake.profiling import drift
from meterlake.profiling.correlation import correlations
from meterlake.quality import (
    checks,
    checksums,
    completeness,
    deliveries,
    layouts,
    refunds,
)
from meterlake.schemas import MONTH_KEYS, YELLOW_COLUMNS, Period
from meterlake.session import create_small_dataframe
from meterlake.sources.feeds import by_month
from meterlake.sources.partitions import with_partition_columns
from tests.compare import assert_same_rows
from tests.rows import FEBRUARY, JANUARY, between, list_data_files, feed, values

IN_FEBRUARY = {"file_month": date(2023, 2, 1)}
FOR_HIRE_SQL = """SELECT ' b1 ' AS dispatching_base_num, TIMESTAMP_NTZ '2023-01-02' AS pickup_datetime,
                     TIMESTAMP_NTZ '2023-01-03' AS dropoff_datetime, 1L AS pulocationid,
                     9L AS dolocationid, '2023' AS ano, '01' AS mes"""


@pytest.fixture
def trips(spark):
    return lambda *overrides: by_month(feed(spark, *overrides))


@pytest.fixture
def places(spark):
    rows = [(1, "North", "Hill"), (2, "South", "Port"), (3, "North", "Park")]
    return create_small_dataframe(
        spark, rows, "location_id bigint, borough string, zone_name string"
    )


def make_route(pickup_zone_id, dropoff_zone_id, amount=10.0):
    return {
        "pulocationid": pickup_zone_id,
        "dolocationid": dropoff_zone_id,
        "total_amount": amount,
    }


def test_tied_zones_have_same_rank(trips, places):
    trips_df = trips(
        {}, make_route(1, 2, 20.0), make_route(2, 1, 50.0), make_route(9, 1, 20.0)
    )
    assert values(zones.zone_revenue(trips_df, places).drop(*MONTH_KEYS)) == [
        (1, "North", "Hill", 2, 30.0, 0.3, 1),
        (2, "South", "Port", 1, 50.0, 0.5, 2),
        (9, None, None, 1, 20.0, 0.2, 2),
    ]


def test_borough_flows_aggregate_zones_and_compute_net_trips(trips, places):
    trips_df = trips(
        make_route(1, 2),
        make_route(3, 2, 30.0),
        make_route(2, 1),
        make_route(1, 3),
        make_route(None, 2),
    )
    columns = (
        "from_borough",
        "to_borough",
        "total_trips",
        "avg_total_amount",
        "net_trips",
    )
    assert values(zones.borough_flows(trips_df, places), *columns) == [
        ("North", "North", 1, 10.0, 0),
        ("North", "South", 2, 20.0, 1),
        ("South", "North", 1, 10.0, -1),
        ("Unknown", "South", 1, 10.0, 1),
    ]


def test_top_routes_break_ties_by_id_and_compute_share_before_limit(trips):
    trips_df = trips(
        *(make_route(1, dropoff_zone_id) for dropoff_zone_id in (7, 7, 5, 4, 6, 264))
    )
    result = values(
        zones.top_routes(trips_df), "place", "dolocationid", "trips", "share"
    )
    assert result == [(1, 7, 2, 0.4), (2, 4, 1, 0.2), (3, 5, 1, 0.2)]


def test_fleet_share_is_computed_per_borough(spark, trips, places):
    trips_by_fleet = {
        "yellow": trips({}, {}, make_route(3, 1), make_route(2, 1)),
        "fhv": spark.sql(FOR_HIRE_SQL),
    }
    result = values(
        zones.fleet_share(trips_by_fleet, places), "borough", "fleet", "trips", "share"
    )
    assert result == [
        ("North", "fhv", 1, 0.25),
        ("North", "yellow", 3, 0.75),
        ("South", "yellow", 1, 1.0),
    ]


def test_tip_rate_excludes_invalid_fares(trips):
    zero_fare_trip = {"tip_amount": 9.0, "fare_amount": 0.0}
    trips_df = trips({"tip_amount": 3.0}, {}, zero_fare_trip, {"payment_type": 0})
    expected = [
        ("credit_card", 3, 0.75, 30.0, 1, 0.15),
        ("invalid", 1, 0.25, 10.0, 0, 0.0),
    ]
    assert_same_rows(revenue.payment_tips(trips_df).drop(*MONTH_KEYS), expected)


def test_wait_uses_next_pickup_in_zone_without_time_limit(trips):
    trips_df = trips(
        make_route(1, 2) | between("2023-01-02 09:00", "2023-01-02 10:10"),
        make_route(1, 2) | between("2023-01-02 09:00", "2023-01-02 10:20:00.6"),
        make_route(1, 2) | between("2023-01-02 09:00", "2023-01-02 10:50"),
        make_route(2, 1) | between("2023-01-02 10:20:00.6", "2023-01-02 11:00"),
        make_route(2, 264) | between("2023-01-04 10:50", "2023-01-04 11:00"),
    )
    expected = [(2, 10, 3, 3, 10.01, 2880.0), (1, 11, 1, 0, None, None)]
    assert_same_rows(
        waits.next_pickup_wait(waits.waits_within_hours(trips_df)), expected
    )


def test_load_fleet_replaces_only_target_partitions(spark, lake, trips, places):
    table = lake.gold("fleets", "facts")
    trip_facts.load_fleet(table, "fhv", spark.sql(FOR_HIRE_SQL), [JANUARY], places)
    fhv_files = list_data_files(table.path)
    trip_facts.load_fleet(
        table, "yellow", trips({}, IN_FEBRUARY), [JANUARY, FEBRUARY], places
    )
    trip_facts.load_fleet(table, "yellow", trips({"vendorid": None}), [JANUARY], places)
    result = values(
        table.read(), "fleet", "mes", "provider", "pickup_zone", "dropoff_borough"
    )
    assert result == [
        ("fhv", "01", "B1", "Hill", None),
        ("yellow", "02", "1", "Hill", "South"),
    ]
    assert fhv_files < list_data_files(table.path)


def test_correlations_use_rows_where_both_columns_are_finite(spark):
    rows = [(1.0, 1.0, 7.0), (2.0, 3.0, 7.0), (3.0, 2.0, 7.0), (4.0, float("nan"), 7.0)]
    result_df = correlations(
        create_small_dataframe(spark, rows, "a double, b double, c double"),
        ["a", "b", "c"],
    )
    assert_same_rows(
        result_df, [("a", "b", 3, 0.5), ("a", "c", 4, None), ("b", "c", 3, None)]
    )


def test_drift_is_ks_distance_between_monthly_distributions(trips):
    january_trips = ({"total_amount": amount} for amount in (1.0, 2.0, 3.0, 4.0))
    february_trips = ({"total_amount": amount, **IN_FEBRUARY} for amount in (3.5, 5.0))
    counts_df = drift.distributions(
        trips(*january_trips, *february_trips), ["total_amount"]
    )
    distances_df = drift.month_on_month_distance(counts_df)
    assert values(distances_df) == [("2023", "02", "total_amount", 2, 4, 0.75)]


def test_cast_losses_distinguish_truncated_values_from_failed_casts(spark):
    df = create_small_dataframe(
        spark, zip([1.0, 2.0, 3.0, 1.5, None, float("nan"), 1e30]), "n double"
    )
    columns = "null_values", "failing_values", "truncated_values", "exact_values"
    assert values(layouts.count_cast_losses(df, {"n": "bigint"}, by=[]), *columns) == [
        (1, 2, 1, 3)
    ]


def test_infers_double_for_column_with_few_fractional_values(spark):
    rows = [("0", "1", "2023-01-02 10:00:00", "1")] * 94 + [("0", " ", None, "x")] * 2
    rows += [("6.55", "many", "soon", "x")] * 4
    strings_df = create_small_dataframe(
        spark, rows, "toll string, seats string, time string, note string"
    )
    assert values(layouts.infer_column_types(strings_df)) == [
        ("note", "string", 100, 0),
        ("seats", "bigint", 98, 4),
        ("time", "timestamp", 98, 4),
        ("toll", "double", 100, 0),
    ]


def test_checksums_detect_precision_loss_from_cast_to_double(spark):
    literals = {
        "held": 2**53 + 2,
        "odd": 2**53 + 1,
        "largest": 2**63 - 1,
        "least": -(2**63),
    }
    literals |= {"cents": "1.25BD", "digits": "1.00000000000000000001BD"}
    source_df = spark.range(1).selectExpr(
        *(f"{value} AS {name}" for name, value in literals.items())
    )
    copy_df = source_df.selectExpr(*(f"DOUBLE({name}) AS {name}" for name in literals))
    source_df, copy_df = (
        with_partition_columns(df, JANUARY.partition) for df in (source_df, copy_df)
    )
    mismatches_df = checksums.compare_copy([source_df], copy_df).filter("NOT intact")
    assert values(mismatches_df, "column_name") == [("digits",), ("largest",), ("odd",)]


def test_out_of_year_check_supports_multi_year_period(trips):
    pickup_times = ["2022-12-31", "2023-12-31 12:00", "2024-05-01", "2024-12-31 12:00"]
    trips_df = trips(*(between(pickup, "2025-01-01") for pickup in pickup_times))
    two_year_checks = checks.build_checks(Period(date(2023, 1, 1), date(2025, 1, 1)))
    flags = [
        row.out_of_year
        for row in checks.flag_violations(trips_df, [], two_year_checks).collect()
    ]
    assert flags == [True, False, False, True]


def test_missing_day_is_flagged_against_weekday_baseline(trips):
    monday_trips = [
        between(f"2023-01-{day} 10:00", "2023-02-01") for day in ("02", "16")
    ] * 100
    daily_volume_df = completeness.daily_volume(
        completeness.vendor_hours(trips(*monday_trips)),
        Period(date(2023, 1, 2), date(2023, 1, 17)),
    )
    assert daily_volume_df.count() == 15
    assert values(daily_volume_df.filter("unusual")) == [
        (1, date(2023, 1, 9), 0, 100.0, True)
    ]


def test_corrections_match_records_by_trip_key(trips):
    before_df = trips(make_route(1, 1), make_route(2, 2), make_route(3, 3, 7.0))
    after_df = trips(make_route(1, 1), make_route(2, 2, 12.5), make_route(4, 4, 5.0))
    changes_df = deliveries.diff_records(
        before_df, after_df, [*MONTH_KEYS, *YELLOW_COLUMNS]
    )
    assert values(deliveries.summarize_corrections(changes_df).drop(*MONTH_KEYS)) == [
        ("added", None, 1, 5.0),
        ("corrected", "total_amount", 1, 2.5),
        ("dropped", None, 1, -7.0),
    ]


def test_settled_revenue_excludes_duplicates_and_refunded_trips(spark):
    refund = make_route(2, 2, -30.0) | IN_FEBRUARY
    trips_df = feed(
        spark, {}, IN_FEBRUARY, make_route(3, 3, 20.0), make_route(2, 2, 30.0), refund
    )
    assert values(refunds.compute_settled_revenue(trips_df)) == [
        ("2023", "01", 4, 1, 1, 2, 30.0, 15.0)
    ]

"""Tests for data quality audits on small fixtures, including the non-broadcast fallback paths."""

from datetime import date
from math import nan

import pytest

from meterlake.crosscheck import get_query_sql
from meterlake.marts.queries import mart_peak_trips_in_progress
from meterlake.operators import prefilter
from meterlake.quality import checks, completeness, queries, refunds
from meterlake.quality.checksums import compare_copy
from meterlake.sources.feeds import by_month
from tests.compare import assert_matches_sql
from tests.rows import between, feed, values

IN_FEBRUARY = {"file_month": date(2023, 2, 1)}


@pytest.mark.parametrize(
    "change, faults",
    [
        ({}, None),
        ({"passenger_count": 6.0, "pulocationid": 265, "total_amount": 12.0}, None),
        ({"payment_type": None, "airport_fee": None, "total_amount": 99.0}, None),
        (between("2023-01-02 10:00", "2023-01-02 10:00:00.9"), None),
        (between("2023-12-31 00:00", "2023-12-31 00:30"), "out_of_scope"),
        (between("2023-12-31 10:00", "2023-12-31 10:30"), "out_of_scope,out_of_year"),
        (between("2023-01-02 10:00", "2023-01-02 09:59"), "time_travel"),
        (between("2023-01-02 10:00", "2023-01-03 10:00:01"), "over_24h"),
        ({"trip_distance": nan}, "over_100_miles,over_100_mph"),
        ({"trip_distance": 0.0}, "zero_distance_charged"),
        ({"total_amount": 0.0}, "amount_mismatch,nonpositive_amount"),
        ({"passenger_count": 6.5, "ratecodeid": 99.0}, "bad_passengers,bad_ratecode"),
        (
            {"pulocationid": None, "dolocationid": 0, "payment_type": 0},
            "bad_location,bad_payment",
        ),
    ],
)
def test_checks_at_boundary_values(spark, change, faults):
    failed_checks = values(checks.with_faults(feed(spark, change)), "failed_checks")
    assert failed_checks == ([(faults,)] if faults else [])


def test_reversal_matches_one_charge_with_non_null_join_keys(spark):
    reversal = {"total_amount": -10.0, **IN_FEBRUARY}
    null_location = {"dolocationid": None}
    trips = feed(
        spark,
        {},
        {},
        reversal,
        {"total_amount": -5.0},
        null_location,
        null_location | reversal,
    )
    assert values(refunds.restated_revenue(trips)) == [
        (date(2023, 1, 1), 1, 3, 3, 1, 30, 10, 20)
    ]


def test_late_arriving_trip_fills_reporting_gap(spark):
    def get_gap_minutes(*trips):
        hours_df = completeness.vendor_hours(by_month(feed(spark, *trips)))
        return values(completeness.reporting_gaps(hours_df), "gap_minutes")

    noon_trip = between("2023-01-02 12:00", "2023-01-02 13:00")
    assert get_gap_minutes({}, noon_trip) == [(120,)]
    assert (
        get_gap_minutes(
            {}, noon_trip, between("2023-01-02 11:00", "2023-01-02 13:00") | IN_FEBRUARY
        )
        == []
    )


def test_checksums_ignore_order_and_type_width_but_detect_value_changes(spark):
    def get_mismatched_columns(copy_df):
        return values(
            compare_copy([source_df], copy_df).filter("NOT intact"), "column_name"
        )

    trips = [{"passenger_count": 1.5}, {"passenger_count": 1.5}, {"extra": nan}]
    source_df = by_month(feed(spark, *trips))
    downcast_df = source_df.selectExpr(
        "* EXCEPT (vendorid)", "INT(vendorid) AS vendorid"
    )
    assert get_mismatched_columns(downcast_df.repartition(3)) == []
    assert get_mismatched_columns(by_month(feed(spark, {}, {}, {"extra": None}))) == [
        ("extra",),
        ("passenger_count",),
    ]
    assert (
        len(get_mismatched_columns(source_df.limit(2)))
        == len(get_mismatched_columns(source_df.limit(0)))
        == 19
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.reversal_matching,
        queries.repeated_trip_rows,
        mart_peak_trips_in_progress,
    ],
)
def test_results_match_sql_when_prefilter_size_limit_is_exceeded(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(prefilter, "MAX_FILTER_CELLS", 1)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, get_query_sql(query))

from datetime import date
from math import nan

import pytest

from meterlake.marts import daily_revenue, passengers, revenue
from meterlake.marts.registry import MARTS
from meterlake.quality.rules import RULES, STANDARD_RULE, STRICT_RULE
from meterlake.registry import Registry
from meterlake.sources.feeds import by_month
from tests.rows import FEBRUARY, JANUARY, between, feed, values


@pytest.fixture
def bronze(spark):
    return lambda *overrides: by_month(feed(spark, *overrides))


def test_rule_normalizes_column_case_and_types(bronze):
    drifted_df = bronze({}).selectExpr(
        "INT(vendorid) AS VendorID",
        "INT(passenger_count) AS Passenger_COUNT",
        "* EXCEPT (vendorid, passenger_count)",
    )
    assert STANDARD_RULE(drifted_df).dtypes == [
        ("vendorid", "bigint"),
        ("passenger_count", "double"),
        ("total_amount", "double"),
        ("tpep_pickup_datetime", "timestamp_ntz"),
        ("tpep_dropoff_datetime", "timestamp_ntz"),
        ("ano", "string"),
        ("mes", "string"),
    ]
    assert STANDARD_RULE(drifted_df).count() == 1


def test_missing_bronze_column_becomes_typed_null(bronze):
    df = bronze({}).drop("passenger_count")
    assert values(STANDARD_RULE.rejects(df), "passenger_count", "reason") == [
        (None, "missing_value")
    ]
    assert dict(STANDARD_RULE(df).dtypes)["passenger_count"] == "double"


@pytest.mark.parametrize(
    "change, standard, strict",
    [
        ({}, None, None),
        ({"passenger_count": 0.5}, None, None),
        ({"total_amount": 0.0}, None, "free_ride"),
        ({"passenger_count": 7.0}, None, "too_many_passengers"),
        (between("2023-06-01 00:00", "2023-06-01 00:10"), None, "out_of_scope"),
        ({"vendorid": None}, "missing_value", "missing_value"),
        ({"passenger_count": nan}, "missing_value", "missing_value"),
        (
            {"passenger_count": 0.0, "total_amount": nan},
            "missing_value",
            "missing_value",
        ),
        (
            {"passenger_count": 0.0, "total_amount": -5.0},
            "no_passengers",
            "no_passengers",
        ),
        ({"total_amount": -5.0}, "negative_amount", "negative_amount"),
        (between("2023-01-01 10:30", "2023-01-01 10:30"), "bad_times", "bad_times"),
        (between("2023-01-01 11:00", "2023-01-01 10:30"), "bad_times", "bad_times"),
    ],
)
def test_trip_is_accepted_or_rejected_with_first_violation(
    bronze, change, standard, strict
):
    for rule, reason in ((STANDARD_RULE, standard), (STRICT_RULE, strict)):
        assert len(rule(bronze(change)).collect()) == (reason is None)
        assert values(rule.rejects(bronze(change)), "reason") == (
            [(reason,)] if reason else []
        )


def test_monthly_revenue(bronze):
    january = [{"total_amount": amount} for amount in (10.5, 20.0, 5.0)]
    trips = bronze(*january, {"total_amount": 50.0, "file_month": date(2023, 2, 1)})
    assert values(revenue.monthly_revenue(trips)) == [
        ("2023", "01", 3, 35.5, 11.83),
        ("2023", "02", 1, 50.0, 50.0),
    ]


def test_hourly_passengers(bronze):
    pickups = (("14:10", 2.0), ("14:45", 1.0), ("15:05", 4.0))
    trips = bronze(
        *(
            {
                **between(f"2023-01-01 {time}", "2023-01-01 16:00"),
                "passenger_count": count,
            }
            for time, count in pickups
        )
    )
    assert values(passengers.hourly_passengers(trips)) == [
        ("2023", "01", 14, 2, 3.0, 1.5),
        ("2023", "01", 15, 1, 4.0, 4.0),
    ]


def test_average_rounds_half_up(bronze):
    trips = bronze(*[{}] * 199, {"passenger_count": 2.0})
    assert passengers.hourly_passengers(trips).first().avg_passenger_count == 1.01


def test_amount_bridge_effects_sum_to_change_in_average(bronze):
    def make_trips(month, *rate_amounts):
        month_override = {"file_month": date(2023, month, 1)}
        return [
            {**month_override, "ratecodeid": rate, "total_amount": amount}
            for rate, amount in rate_amounts
        ]

    january = make_trips(1, (1.0, 10.0), (1.0, 10.0), (2.0, 70.0), (5.0, 30.0))
    february = make_trips(2, (1.0, 14.0), (2.0, 70.0), (2.0, 70.0), (99.0, 6.0))
    bridge_df = MARTS.get("amount_bridge")(
        bronze(*january, *february, *make_trips(4, (1.0, 10.0)))
    )
    effects = values(bridge_df, "mes", "rate", "mix_effect", "price_effect")
    assert effects == [
        ("02", "first_airport", 10, 0),
        ("02", "invalid", -6, 0),
        ("02", "negotiated", 0, 0),
        ("02", "standard", 5, 1),
    ]
    assert sum(mix + price for *_, mix, price in effects) == 40 - 30


def test_peak_trips_in_progress_at_day_boundaries(bronze):
    trips = bronze(
        between("2023-01-01 23:00", "2023-01-02 00:30"),
        between("2023-01-01 23:30", "2023-01-02 00:00"),
        between("2023-01-02 00:30", "2023-01-03 00:00"),
    )
    peaks = values(passengers.peak_trips_in_progress(trips))
    assert [(str(day), count, str(peak_time)) for day, count, peak_time in peaks] == [
        ("2023-01-01", 2, "2023-01-01 23:30:00"),
        ("2023-01-02", 1, "2023-01-02 00:00:00"),
    ]


def test_daily_revenue_updates_inserts_and_deletes_days(lake, bronze):
    def read_daily_rows():
        daily_df = table.read_as(daily_revenue.DAILY_COLUMNS)
        return [(str(day), *metrics) for day, *metrics in values(daily_df)]

    table = lake.gold("yellow", "daily_revenue")
    daily_revenue.merge_file(
        table, JANUARY, bronze({}, between("2001-01-01", "2001-01-02"))
    )
    for _ in range(2):
        daily_revenue.merge_file(table, FEBRUARY, bronze({}, {}))
        assert read_daily_rows() == [
            ("2001-01-01", 1, 10.0, 1),
            ("2023-01-02", 3, 30.0, 2),
        ]
    daily_revenue.merge_file(table, JANUARY, bronze())
    assert read_daily_rows() == [("2023-01-02", 2, 20.0, 1)]


@pytest.mark.parametrize("registry", [RULES, MARTS])
def test_unknown_name_error_lists_registered_names(registry):
    with pytest.raises(ValueError, match=f"Unknown .*{registry.names()[0]}"):
        registry.get(registry.names()[0].upper())


def test_registry_rejects_conflicting_registration():
    registry = Registry("rule", {})
    registry.register("mine", STANDARD_RULE)
    registry.register("mine", STANDARD_RULE)
    with pytest.raises(ValueError, match="already"):
        registry.register("mine", STRICT_RULE)
    assert registry.get("mine") is STANDARD_RULE

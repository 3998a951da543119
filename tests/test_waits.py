"""Test pickup wait times against a brute-force reference, plus shuffle volume and parallelism."""

import random
from bisect import bisect_left
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from meterlake.functions.clock import SECONDS_PER_DAY
from meterlake.marts import waits
from meterlake.marts.registry import MARTS
from meterlake.schemas import DROPOFF, MAX_KNOWN_ZONE_ID, PICKUP
from meterlake.session import default_settings, create_small_dataframe, stored
from tests.compare import assert_same_rows
from tests.work import measured

TRIPS_SCHEMA = f"pulocationid bigint, {PICKUP} timestamp_ntz, dolocationid bigint, {DROPOFF} timestamp_ntz"
# Daylight saving time starts on this day in the session time zone, skipping an hour.
START = datetime(2023, 3, 12)


def generate_random_trips(num_trips: int, zone_ids: list, hours: int) -> list[tuple]:
    """Generate trips with timestamps at minute precision (to cause ties) or microsecond precision."""
    rng, trips = random.Random(1), []
    for _ in range(num_trips):
        step = rng.choice([timedelta(minutes=1), timedelta(microseconds=1)])
        pickup = START + step * rng.randrange(timedelta(hours=hours) // step)
        dropoff = pickup + timedelta(minutes=rng.randint(1, 30))
        trips.append((rng.choice(zone_ids), pickup, rng.choice(zone_ids), dropoff))
    return trips


def waits_by_brute_force(trips: list[tuple]) -> list[tuple]:
    """Compute the expected mart rows by searching for each dropoff's next pickup in its zone."""
    pickups_by_zone = defaultdict(list)
    waits_by_zone_hour = defaultdict(list)
    for zone, pickup, _, _ in sorted(
        (trip for trip in trips if trip[1]), key=lambda trip: trip[1]
    ):
        pickups_by_zone[zone].append(pickup)
    for _, _, zone, dropoff in trips:
        if dropoff and zone in range(1, MAX_KNOWN_ZONE_ID + 1):
            idx = bisect_left(pickups_by_zone[zone], dropoff)
            matched_waits = [
                (time - dropoff).total_seconds() / 60
                for time in pickups_by_zone[zone][idx : idx + 1]
            ]
            waits_by_zone_hour[zone, dropoff.hour].append(matched_waits)
    rows = []
    for group_key, dropoff_waits in waits_by_zone_hour.items():
        sorted_waits = sorted(
            wait for matched_waits in dropoff_waits for wait in matched_waits
        )
        quantiles = (
            (
                sorted_waits[-(-len(sorted_waits) * pct // 100) - 1]
                if sorted_waits
                else None
            )
            for pct in (50, 90)
        )
        rows.append((*group_key, len(dropoff_waits), len(sorted_waits), *quantiles))
    return rows


@pytest.mark.parametrize("copies", [3, SECONDS_PER_DAY + 1], ids=["quiet", "crowded"])
def test_waits_match_brute_force_with_duplicates_nulls_and_invalid_zones(spark, copies):
    dropoff = START + timedelta(minutes=150)
    trips = generate_random_trips(
        3000,
        [1, 1, 1, 2, 2, 3, MAX_KNOWN_ZONE_ID, MAX_KNOWN_ZONE_ID + 1, 0, None],
        hours=60,
    )
    trips += trips[:200] + [(2, START, 3, dropoff)] * copies
    trips += [
        (1, START, 4, dropoff),
        (1, None, 2, dropoff),
        (1, START, 2, None),
        (None,) * 4,
    ]
    trips += [
        (5, datetime(2084, 1, 1), 1, datetime(2084, 1, 2)),
        (1, START, 5, dropoff),
    ]
    trips += [
        (1, datetime(1969, 12, 31, 22), 1, datetime(1969, 12, 31, 23, 59, 59, 500_000))
    ]
    result_df = MARTS.get("next_pickup_wait")(
        create_small_dataframe(spark, trips, TRIPS_SCHEMA)
    )
    assert_same_rows(result_df, waits_by_brute_force(trips))


def test_quantiles_are_exact_across_histogram_buckets(spark):
    wait_seconds_by_zone = {
        1: [0] * 10,
        2: [0] * 5 + [60] * 4 + [3000],
        3: [0] * 4 + [60] * 4 + [3000] * 2,
        4: [1000 + step / 1000 for step in range(10)],
        5: [2**exponent for exponent in range(-6, 12)],
        6: [7],
    }
    pickup = START + timedelta(minutes=59)
    trips = [
        (zone, pickup, zone, pickup - timedelta(seconds=wait))
        for zone, wait_seconds in wait_seconds_by_zone.items()
        for wait in wait_seconds
    ]
    unmatched_trips = [
        (None, START, zone, pickup + timedelta(seconds=1)) for zone in (2, 4, 7)
    ]
    trips += unmatched_trips * 20
    result_df = MARTS.get("next_pickup_wait")(
        create_small_dataframe(spark, trips, TRIPS_SCHEMA)
    )
    assert_same_rows(result_df, waits_by_brute_force(trips))


def test_empty_input_returns_no_waits(spark):
    assert MARTS.get("next_pickup_wait")(
        create_small_dataframe(spark, [], TRIPS_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize(
    "copies", [0, SECONDS_PER_DAY + 1], ids=["alone", "beside a hot record"]
)
def test_events_in_non_skewed_zones_are_shuffled_once(spark, copies):
    trips = generate_random_trips(5000, [1, 2, 3], hours=60)
    trips_df = create_small_dataframe(
        spark, trips + [(4, START, 5, START)] * copies, TRIPS_SCHEMA
    ).coalesce(4)
    with measured(spark) as metrics:
        waits.waits_within_hours(trips_df).collect()
    assert 0 < metrics["shuffled"] < 2.1 * len(trips)


def test_only_waits_near_quantiles_are_shuffled(spark):
    rng = random.Random(1)
    pickup = START + timedelta(minutes=59)
    wait_seconds = [2 ** rng.uniform(-4, 11) for _ in range(20_000)]
    trips = [(1, pickup, 1, pickup - timedelta(seconds=wait)) for wait in wait_seconds]
    hourly_waits_df = stored(
        waits.waits_within_hours(create_small_dataframe(spark, trips, TRIPS_SCHEMA))
    )
    with measured(spark) as metrics:
        assert_same_rows(
            waits.next_pickup_wait(hourly_waits_df), waits_by_brute_force(trips)
        )
    assert 0 < metrics["shuffled"] < len(trips) / 4


def test_partition_count_scales_with_trip_count(spark):
    def count_partitions(num_trips: int) -> int:
        trips_df = create_small_dataframe(
            spark, generate_random_trips(num_trips, [1, 2], hours=60), TRIPS_SCHEMA
        )
        return waits.waits_within_hours(trips_df).rdd.getNumPartitions()

    num_trips = 100 * spark.sparkContext.defaultParallelism
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    ):
        assert count_partitions(4 * num_trips) > 2 * count_partitions(num_trips)

"""Wait times between a dropoff and the next pickup in the same zone.

Pickup and dropoff events are partitioned by zone and clock hour to limit skew from busy zones.
Dropoffs unmatched within their own hour only need the first pickup of each later hour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, floor, isnotnull, to_date

from meterlake.functions.clock import SECONDS_PER_DAY, hour_start
from meterlake.functions.numbers import BUCKETS_PER_DOUBLING, log_bucket
from meterlake.functions.sql import named
from meterlake.operators.ordered import exact_quantiles, add_running_totals
from meterlake.schemas import DROPOFF, MAX_KNOWN_ZONE_ID, PICKUP
from meterlake.session import estimate_num_partitions, stored

_GROUP_KEYS = ["dolocationid", "dropoff_hour"]
_PERCENTILES = {"median_wait_minutes": 50, "p90_wait_minutes": 90}
# Each event has a zone, a timestamp and a count (8 bytes each), plus a 1-byte flag.
_BYTES_PER_EVENT = 25
# Four buckets per doubling keep the histogram small, with a small share of waits in each bucket.
_BUCKET_WIDTH = BUCKETS_PER_DOUBLING // 4


def waits_within_hours(trips: DataFrame) -> DataFrame:
    """Compute dropoff counts ``n`` by ``wait``, and ``first_pickup``, per zone and clock hour.

    Dropoffs with no subsequent pickup in the same hour have ``waiting_since`` set instead.
    """
    stack_sql = f"stack(2, pulocationid, {PICKUP}, true, 0L, dolocationid, {DROPOFF}, false, 1L)"
    events = trips.selectExpr(f"{stack_sql} AS (zone, instant, has_pickup, dropoffs)")
    lookahead_window = Window.partitionBy("zone", "hour").orderBy(desc("instant"))
    wait_columns = named(
        wait=_minutes_between_sql("instant", "next_pickup"),
        waiting_since="IF(next_pickup IS NULL, instant, NULL)",
    )
    return (
        _partition_by_zone_and_hour(
            events.filter(f"zone BETWEEN 1 AND {MAX_KNOWN_ZONE_ID}")
        )
        .withColumn("pickup", expr("IF(has_pickup, instant, NULL)"))
        .withColumn("next_pickup", F.min("pickup").over(lookahead_window))
        .groupBy("zone", "hour", *wait_columns)
        .agg(*named(n="sum(dropoffs)", first_pickup="min(pickup)"))
        .withColumn("trip_date", to_date("hour"))
    )


def next_pickup_wait(within_hours: DataFrame) -> DataFrame:
    """Compute total and matched dropoffs and exact wait percentiles per zone and hour of day."""
    waits = stored(within_hours)
    window = Window.partitionBy("zone").orderBy(desc("hour"))
    next_pickup = F.min(F.min("first_pickup")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_pickup_by_hour = waits.groupBy("zone", "hour").agg(
        next_pickup.alias("after_hour")
    )
    keys = named(dolocationid="zone", dropoff_hour="hour(hour)")
    cross_hour_waits = stored(
        waits.filter("wait IS NULL")
        .join(next_pickup_by_hour, ["zone", "hour"])
        .select(
            *keys, *named(wait=_minutes_between_sql("waiting_since", "after_hour")), "n"
        )
    )
    same_hour_waits = waits.filter("wait IS NOT NULL AND n > 0").select(
        *keys, "wait", "n"
    )
    counts = stored(
        _count_waits_near_quantiles(same_hour_waits.unionByName(cross_hour_waits))
    )
    quantiles = exact_quantiles(
        counts.filter("wait IS NOT NULL"), _GROUP_KEYS, "wait", _PERCENTILES
    )
    return (
        counts.groupBy(*_GROUP_KEYS)
        .agg(*named(dropoffs="sum(n)"))
        .join(quantiles, _GROUP_KEYS, "left")
        .selectExpr(
            *_GROUP_KEYS, "dropoffs", "coalesce(n, 0) AS followed", *_PERCENTILES
        )
    )


def _partition_by_zone_and_hour(events: DataFrame) -> DataFrame:
    """Add the clock ``hour`` to pickup and dropoff events and repartition by zone and hour.

    Pre-aggregating by timestamp costs an extra shuffle and removes few rows in most zones, so it
    is limited to hot zones, which average more than one event per second on some day. In either
    case, a heavily duplicated record cannot overload a single task.
    """
    daily_counts = events.groupBy("zone", to_date("instant")).agg(*named(n="count(*)"))
    stats = (
        daily_counts.groupBy("zone")
        .agg(*named(n="sum(n)", busiest_day="max(n)"))
        .collect()
    )
    is_hot_zone = col("zone").isin(
        [row.zone for row in stats if row.busiest_day > SECONDS_PER_DAY]
    )
    preaggregated = (
        events.filter(is_hot_zone)
        .groupBy("zone", "instant")
        .agg(*named(has_pickup="any(has_pickup)", dropoffs="sum(dropoffs)"))
    )
    # By default, Spark would size partitions by compressed bytes, giving tasks more rows to sort.
    num_partitions = estimate_num_partitions(
        events.sparkSession, _BYTES_PER_EVENT * sum(row.n for row in stats)
    )
    hour = hour_start("instant")
    return (
        events.filter(~is_hot_zone)
        .unionByName(preaggregated)
        .repartition(num_partitions, "zone", hour)
        .withColumn("hour", hour)
    )


def _count_waits_near_quantiles(waits: DataFrame) -> DataFrame:
    """Count dropoffs ``n`` per group and ``wait``, keeping exact waits only near the quantiles.

    A histogram identifies the bucket containing each quantile. Outside those buckets only counts
    matter, so each contiguous range of other buckets is collapsed to its minimum wait.
    """

    def num_quantiles_sql(rank: str) -> str:
        return " + ".join(
            f"INT(({rank}) * 100 >= n_total * {p})" for p in _PERCENTILES.values()
        )

    bucketed = waits.withColumn("band", floor(log_bucket("wait") / _BUCKET_WIDTH))
    histogram = (
        bucketed.groupBy(*_GROUP_KEYS, "band")
        .agg(*named(wait="min(wait)", n="sum(n)"))
        .withColumn("has_wait", isnotnull("wait"))
    )
    bounds = named(
        before=num_quantiles_sql("n_so_far - n"), after=num_quantiles_sql("n_so_far")
    )
    ranges = stored(
        add_running_totals(histogram, [*_GROUP_KEYS, "has_wait"], ["band"], ["n"], None)
        .groupBy(*_GROUP_KEYS, "has_wait", *bounds)
        .agg(*named(band="min(band)", wait="min(wait)", n="sum(n)"))
    )
    has_quantile = expr("has_wait AND before < after")
    # Safe to broadcast at any trip volume: at most one row per zone, hour of day and quantile.
    exact = bucketed.join(
        broadcast(ranges.filter(has_quantile)), [*_GROUP_KEYS, "band"], "semi"
    )
    collapsed = ranges.filter(~has_quantile).select(exact.columns)
    return (
        exact.unionByName(collapsed)
        .groupBy(*_GROUP_KEYS, "wait")
        .agg(*named(n="sum(n)"))
    )


def _minutes_between_sql(start: str, end: str) -> str:
    return f"DOUBLE(CAST({end} - {start} AS DECIMAL(18, 6))) / 60"

"""Streaming jobs. Each takes a trip stream and a target table, and returns an unstarted writer.

They reuse the batch jobs' rules and marts. None sets a watermark: trips arrive months late, and a
single trip misdated to 2084 would push a watermark past every valid trip. Aggregation state grows
only with the date range covered. For strictly bounded state, see ``closing``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr, window
from pyspark.sql.streaming import DataStreamWriter

from meterlake.functions.clock import hour_start, month_partition_columns, format_year
from meterlake.functions.sql import literal, named
from meterlake.marts.passengers import passenger_aggregates
from meterlake.marts.revenue import monthly_revenue
from meterlake.marts.zones import UNKNOWN_BOROUGH
from meterlake.operators.lookups import join_lookup
from meterlake.plans.layers import INGESTED_AT
from meterlake.quality.rules import DETAILED_RULE, STANDARD_RULE, Step, declared
from meterlake.schemas import MONTH_KEYS, PICKUP
from meterlake.sources.feeds import by_month
from meterlake.sources.table import Table
from meterlake.streaming.sinks import build_append_writer, build_upsert_writer

PICKUP_YEAR = "pickup_year"


def ingest(arrivals: DataFrame, bronze: Table) -> DataStreamWriter:
    """Append every incoming row to bronze with an ingestion timestamp."""
    bronze_df = by_month(arrivals).withColumn(INGESTED_AT, current_timestamp())
    return build_append_writer(bronze_df, bronze, MONTH_KEYS)


def clean(
    arrivals: DataFrame, silver: Table, rule: Step = STANDARD_RULE
) -> DataStreamWriter:
    """Append the incoming rows that pass ``rule`` to silver."""
    return build_append_writer(rule(by_month(arrivals)), silver, MONTH_KEYS)


def track_monthly_revenue(
    arrivals: DataFrame, gold: Table, rule: Step = STANDARD_RULE
) -> DataStreamWriter:
    """Incrementally update the monthly revenue mart."""
    return build_upsert_writer(
        monthly_revenue(rule(by_month(arrivals))), gold, MONTH_KEYS, MONTH_KEYS
    )


def track_hourly_passengers(
    arrivals: DataFrame, gold: Table, rule: Step = STANDARD_RULE
) -> DataStreamWriter:
    """Upsert trip and passenger metrics per pickup hour, updating past hours with late data."""
    hourly_df = (
        rule(by_month(arrivals))
        .groupBy(hour_start(PICKUP).alias("hour_start"))
        .agg(*passenger_aggregates())
        .withColumn(PICKUP_YEAR, format_year("hour_start"))
    )
    return build_upsert_writer(hourly_df, gold, ["hour_start"], [PICKUP_YEAR])


def track_borough_demand(
    arrivals: DataFrame, gold: Table, zones: DataFrame, rule: Step = DETAILED_RULE
) -> DataStreamWriter:
    """Upsert pickups per borough over a one-hour window that slides every 15 minutes."""
    boroughs = zones.selectExpr("location_id AS pulocationid", "borough")
    demand_df = (
        join_lookup(rule(by_month(arrivals)), boroughs, "pulocationid")
        .fillna(UNKNOWN_BOROUGH, ["borough"])
        .groupBy(window(PICKUP, "60 minutes", "15 minutes"), "borough")
        .agg(*named(trips="count(*)", sum_passengers="sum(passenger_count)"))
        .selectExpr(
            "window.start AS window_start", "borough", "trips", "sum_passengers"
        )
        .withColumn(PICKUP_YEAR, format_year("window_start"))
    )
    return build_upsert_writer(
        demand_df, gold, ["window_start", "borough"], [PICKUP_YEAR]
    )


def watch_rejections(
    arrivals: DataFrame,
    table: Table,
    rule: Step = STANDARD_RULE,
    alert_above_percent: int = 10,
) -> DataStreamWriter:
    """Count rejections by reason, month and vendor; flag rejection rates above the threshold."""
    rule = declared(rule)
    reason_counts = {
        reason: f"count_if(reason = {literal(reason)})" for reason in rule.requirements
    }
    keys = [*MONTH_KEYS, "vendorid"]
    counts = (
        rule.typed(by_month(arrivals))
        .withColumn("reason", expr(rule.reason))
        .groupBy(*keys)
        .agg(
            *named(
                received="count(*)", **reason_counts, kept="count_if(reason IS NULL)"
            )
        )
        .selectExpr(
            "*", f"(received - kept) * 100 > received * {alert_above_percent} AS alert"
        )
    )
    return build_upsert_writer(counts, table, keys, MONTH_KEYS)


def track_newest_delivery(arrivals: DataFrame, gold: Table) -> DataStreamWriter:
    """Upsert each month's totals from its latest republished file, regardless of arrival order.

    The state holds one row per file. A stored row is superseded by a later file, or by the same
    file once more of its rows have arrived.
    """
    valid_amount_sql = f"sum(total_amount) FILTER (WHERE {STANDARD_RULE.accepts})"
    file_totals = (
        arrivals.withColumns(month_partition_columns("file_month"))
        .groupBy(*MONTH_KEYS, "landed_at")
        .agg(
            *named(
                file_rows="count(*)",
                total_trips=f"count_if({STANDARD_RULE.accepts})",
                sum_total_amount=f"coalesce({valid_amount_sql}, 0)",
            )
        )
    )
    return build_upsert_writer(
        file_totals, gold, MONTH_KEYS, MONTH_KEYS, version=["landed_at", "file_rows"]
    )

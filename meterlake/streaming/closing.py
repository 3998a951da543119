"""Finalize each hourly pickup window exactly once, with bounded state.

The watermark (the ``clock`` column) advances to a high percentile of the pickup hours across the
open windows and the new batch, so a few future-dated trips can't move it, however small the batch.
A window stays open until the watermark passes its end by the allowed lateness; its totals are then
emitted and evicted from state. Trips that arrive afterwards are quarantined as ``late``. Trips
picked up after their file's month would stay in state for years, and are quarantined as ``ahead``.

Spark's built-in watermark is unsuitable: it silently drops late rows, and any outlier advances it.
Open windows are kept in a state table instead. Batches alternate between two state partitions and
write output partitioned by batch ID, so a replay reads the same input and overwrites its own output.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last_day, lit, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from meterlake.functions.clock import hour_start, partition_month_start
from meterlake.functions.sql import named
from meterlake.operators.ordered import add_running_totals
from meterlake.operators.schema import union_by_name
from meterlake.quality.rules import SILVER_COLUMNS, STANDARD_RULE, Step
from meterlake.schemas import PICKUP
from meterlake.session import materialize, run_concurrently
from meterlake.sources.feeds import by_month
from meterlake.sources.partitions import Partition, with_partition_columns
from meterlake.sources.table import Table

# The watermark advances to this percentile of pickup hour among the trips in open windows.
WATERMARK_PERCENTILE = 99

HOUR_COLUMNS = {
    "hour_start": "timestamp_ntz",
    "total_trips": "bigint",
    "sum_passengers": "double",
    "sum_total_amount": "double",
}
_STATE_COLUMNS = {**HOUR_COLUMNS, "clock": "timestamp_ntz", "as_of": "bigint"}
_HOURLY_AGGREGATES = {
    "total_trips": "count(*)",
    "sum_passengers": "sum(passenger_count)",
    "sum_total_amount": "sum(total_amount)",
}


@dataclass(frozen=True)
class HourlyWindowFinalizer:
    """Finalizes hourly windows using an output table, a state table and a quarantine table.

    The tables are tied to one checkpoint and must be empty when it is created. The watermark
    advances to an hour only if at least ``witnesses`` trips were picked up in or after it.
    """

    closed_hours: Table
    open_hours: Table
    set_aside: Table
    wait_hours: int = 72
    witnesses: int = 10

    def stream(
        self, arrivals: DataFrame, rule: Step = STANDARD_RULE
    ) -> DataStreamWriter:
        """Build a stream writer that aggregates the valid trips in ``arrivals``."""
        trips = rule(by_month(arrivals)).withColumn("hour_start", hour_start(PICKUP))
        return trips.writeStream.foreachBatch(self.take_batch)

    def take_batch(self, trips: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the open windows and emit those past the allowed lateness."""
        state = self.open_hours.read_as(
            _STATE_COLUMNS, [_state_partition(batch_id - 1)]
        )
        watermark = state.agg(F.max("clock")).first()[0]
        is_future = to_date(PICKUP) > last_day(partition_month_start())
        trips = trips.withColumn(
            "status", when(is_future, "ahead").when(self._is_due(watermark), "late")
        )

        on_time_trips = trips.filter("status IS NULL")
        batch_totals = on_time_trips.groupBy("hour_start").agg(
            *named(**_HOURLY_AGGREGATES)
        )
        sum_exprs = named(**{name: f"sum({name})" for name in _HOURLY_AGGREGATES})
        combined_df = state.select(*HOUR_COLUMNS).unionByName(batch_totals)
        hourly_totals = materialize(combined_df.groupBy("hour_start").agg(*sum_exprs))
        watermark = self._advanced(watermark, hourly_totals)
        next_state = hourly_totals.filter(~self._is_due(watermark)).withColumns(
            {
                "clock": _timestamp_ntz_literal(watermark),
                "as_of": lit(batch_id).cast("bigint"),
            }
        )

        batch_partition = {"batch": str(batch_id)}
        writes = [
            (
                self.closed_hours,
                hourly_totals.filter(self._is_due(watermark)),
                batch_partition,
            ),
            (self.set_aside, trips.filter("status IS NOT NULL"), batch_partition),
            (self.open_hours, next_state, _state_partition(batch_id)),
        ]
        run_concurrently(
            self.open_hours.spark, lambda write: _overwrite_partition(*write), writes
        )

    def account(self) -> DataFrame:
        """Return totals for all trips by hour and status (closed, open, late or ahead)."""
        state = self.open_hours.read_as(_STATE_COLUMNS)
        is_latest = col("as_of") == state.agg(F.max("as_of")).scalar()
        latest_state = state.filter(is_latest).select(*HOUR_COLUMNS)
        quarantined_df = self.set_aside.read_as(
            {**SILVER_COLUMNS, "hour_start": "timestamp_ntz", "status": "string"}
        )
        return union_by_name(
            [
                quarantined_df.groupBy("hour_start", "status").agg(
                    *named(**_HOURLY_AGGREGATES)
                ),
                self.closed_hours.read_as(HOUR_COLUMNS).withColumn(
                    "status", lit("closed")
                ),
                latest_state.withColumn("status", lit("open")),
            ]
        )

    def _advanced(
        self, watermark: datetime | None, hourly_totals: DataFrame
    ) -> datetime | None:
        """Compute the next watermark from the updated window totals. It never decreases."""
        counts = hourly_totals.selectExpr(
            "0 AS together", "hour_start", "total_trips AS n"
        )
        tail_count = "n_total - n_so_far + n"
        candidates = add_running_totals(
            counts, ["together"], ["hour_start"], ["n"], None
        ).filter(
            f"{tail_count} >= {self.witnesses} "
            f"AND 100 * ({tail_count}) > {100 - WATERMARK_PERCENTILE} * n_total"
        )
        return max(
            filter(None, [watermark, candidates.agg(F.max("hour_start")).first()[0]]),
            default=None,
        )

    def _is_due(self, watermark: datetime | None) -> Column:
        """Return a predicate for windows past their allowed lateness at ``watermark``."""
        if watermark is None:
            return lit(False)
        return expr(
            f"hour_start + INTERVAL {self.wait_hours} HOURS"
        ) < _timestamp_ntz_literal(watermark)


def close_hours(
    arrivals: DataFrame, *tables: Table, rule: Step = STANDARD_RULE
) -> DataStreamWriter:
    """Build an :class:`HourlyWindowFinalizer` stream writer with the default allowed lateness."""
    return HourlyWindowFinalizer(*tables).stream(arrivals, rule)


def _timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    return lit(timestamp and str(timestamp)).cast("timestamp_ntz")


def _state_partition(batch_id: int) -> Partition:
    return {"slot": str(batch_id % 2)}


def _overwrite_partition(table: Table, df: DataFrame, partition: Partition) -> None:
    table.replace(with_partition_columns(df, partition), [partition])

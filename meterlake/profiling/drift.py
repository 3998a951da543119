"""Distribution drift between consecutive monthly files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterlake.functions.clock import partition_month_start, month_partition_columns
from meterlake.functions.numbers import is_finite, log_bucket
from meterlake.functions.sql import literal, named
from meterlake.operators.ordered import add_running_totals, value_counts
from meterlake.schemas import MONTH_KEYS

DRIFT_COLUMNS = ("total_amount", "fare_amount", "tip_amount", "trip_distance")


def distributions(
    trips: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Return the trip count ``n`` of each finite ``value`` per file month and column."""
    # Grouping by date and position is much faster than by the three strings they encode.
    unpivoted = trips.withColumn("month", partition_month_start()).selectExpr(
        "month", f"posexplode(array({', '.join(columns)})) AS (position, value)"
    )
    column_name_expr = (
        f"array({', '.join(map(literal, columns))})[position] AS column_name"
    )
    return (
        value_counts(
            unpivoted.filter(is_finite("value")), ["month", "position"], "value"
        )
        .withColumns(month_partition_columns("month"))
        .selectExpr(*MONTH_KEYS, column_name_expr, "value", "n")
    )


def month_on_month_distance(counts: DataFrame) -> DataFrame:
    """Compute exact Kolmogorov-Smirnov distances between consecutive months' :func:`distributions`.

    Each value count is emitted twice, as ``now`` for its own month and as ``before`` for the next,
    so both cumulative distributions come from one running-total pass without a join.
    """
    stacked_counts = counts.withColumn("own_month", partition_month_start()).selectExpr(
        "column_name",
        "value",
        "stack(2, own_month, n, 0L, add_months(own_month, 1), 0L, n) AS (month, now, before)",
    )
    keys = ["month", "column_name"]
    return (
        add_running_totals(
            stacked_counts, keys, ["value"], ["now", "before"], log_bucket("value")
        )
        .filter("now_total > 0 AND before_total > 0")
        .groupBy(*keys)
        .agg(
            *named(
                n="sum(now)",
                n_before="sum(before)",
                distance="max(abs(now_so_far / now_total - before_so_far / before_total))",
            )
        )
        .withColumns(month_partition_columns("month"))
        .select(*MONTH_KEYS, "column_name", "n", "n_before", "distance")
    )

"""Running totals and exact quantiles within groups of any size.

An ordered window sends each group to a single task. To avoid that, groups are split into ordered
buckets that are summed independently, and only the bucket totals are combined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nvl, struct

from meterlake.functions.numbers import log_bucket
from meterlake.functions.sql import named


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    bucket: Column | None,
) -> DataFrame:
    """Add ``<weight>_so_far`` and ``<weight>_total`` for each weight, per group of ``keys``.

    ``_so_far`` is the cumulative sum ordered by ``order_cols``, including the current row and its
    ties. ``bucket`` must be non-null and non-decreasing in that order. Pass None only if every
    group is known to be small.
    """
    order_by = ", ".join(order_cols)
    if bucket is None:
        partition_clause = f"PARTITION BY {', '.join(keys)}"
        return df.selectExpr(
            "*",
            *(
                f"sum({w}) OVER ({partition_clause} ORDER BY {order_by}) AS {w}_so_far"
                for w in weight_cols
            ),
            *(f"sum({w}) OVER ({partition_clause}) AS {w}_total" for w in weight_cols),
        )

    # Wrapping the keys in a struct makes the join null-safe, matching groupBy semantics. Neither
    # join key is nullable, so Spark infers no null filter on one side that would prevent both from
    # reusing the shuffle that produced ``df``.
    bucketed_df = df.withColumns(
        {"_group": struct(*keys), "_bucket": nvl(bucket, lit(0))}
    )
    preceding_window = """PARTITION BY _group ORDER BY _bucket
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    offsets_df = (
        bucketed_df.groupBy("_group", "_bucket")
        .agg(*named(**{w: f"sum({w})" for w in weight_cols}))
        .selectExpr(
            "_group",
            "_bucket",
            *(
                f"coalesce(sum({w}) OVER ({preceding_window}), 0) AS _{w}_before"
                for w in weight_cols
            ),
            *(f"sum({w}) OVER (PARTITION BY _group) AS {w}_total" for w in weight_cols),
        )
    )
    bucket_window = f"PARTITION BY _group, _bucket ORDER BY {order_by}"
    return bucketed_df.join(offsets_df, ["_group", "_bucket"]).selectExpr(
        *df.columns,
        *(
            f"_{w}_before + sum({w}) OVER ({bucket_window}) AS {w}_so_far"
            for w in weight_cols
        ),
        *(f"{w}_total" for w in weight_cols),
    )


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the row count ``n`` per group and distinct value.

    Partial aggregation happens before the shuffle, so a dominant value causes no skew.
    """
    return df.groupBy(*keys, value_col).agg(*named(n="count(*)"))


def quantile_columns(value_col: str, percentiles: Mapping[str, int]) -> list[Column]:
    """Build quantile aggregates over value counts that include running totals of ``n``."""
    return [
        expr(
            f"min({value_col}) FILTER (WHERE n_so_far * 100 >= n_total * {percentile}) AS {name}"
        )
        for name, percentile in percentiles.items()
    ]


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    few_values: bool = False,
) -> DataFrame:
    """Return the row count ``n`` and exact percentiles for each group.

    Each percentile is the smallest value with at least that share of rows at or below it.
    ``counts_df`` holds :func:`value_counts` without null values; a value may have several rows.
    ``few_values`` saves two shuffles for low-cardinality values, such as the seconds of a day.
    """
    bucket = None if few_values else log_bucket(value_col)
    cumulative_df = add_running_totals(counts_df, keys, [value_col], ["n"], bucket)
    return cumulative_df.groupBy(*keys).agg(
        *named(n="sum(n)"), *quantile_columns(value_col, percentiles)
    )

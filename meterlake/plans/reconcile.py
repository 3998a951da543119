"""Read-only monthly reconciliation of the bronze, silver and gold layers."""

from pyspark.sql import DataFrame

from meterlake.functions.sql import named
from meterlake.operators.schema import union_by_name
from meterlake.quality.rules import CleaningRule
from meterlake.schemas import MONTH_KEYS

AMOUNT_TOLERANCE = 1e-9


def aggregate_by_month(df: DataFrame, **aggregates: str) -> DataFrame:
    """Group by month and compute the given SQL aggregates."""
    return df.groupBy(*MONTH_KEYS).agg(*named(**aggregates))


def join_monthly_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine metrics into one row per month, with nulls where an input lacks that month."""
    union_df = union_by_name(metric_dfs)
    return aggregate_by_month(
        union_df, **{c: f"sum({c})" for c in union_df.columns if c not in MONTH_KEYS}
    )


def find_stale_months(
    bronze_df: DataFrame, silver_df: DataFrame, gold_df: DataFrame, rule: CleaningRule
) -> DataFrame:
    """Compare monthly silver and gold metrics with those expected from applying ``rule`` to bronze.

    ``gold_df`` is the monthly revenue mart. A month is ``stale`` if the counts or amounts differ.
    """
    metrics_df = join_monthly_metrics(
        aggregate_by_month(
            rule.typed(bronze_df),
            bronze_rows="count(*)",
            expected_trips=f"count_if({rule.accepts})",
            expected_amount=f"sum(total_amount) FILTER (WHERE {rule.accepts})",
        ),
        aggregate_by_month(silver_df, silver_rows="count(*)"),
        gold_df.selectExpr(
            *MONTH_KEYS, "total_trips AS gold_trips", "sum_total_amount AS gold_amount"
        ),
    )
    match_condition = f"""expected_trips = silver_rows AND silver_rows = gold_trips
        AND (expected_amount = gold_amount OR abs(expected_amount - gold_amount)
             <= {AMOUNT_TOLERANCE} * least(abs(expected_amount), abs(gold_amount)))"""
    return metrics_df.fillna(0).selectExpr("*", f"NOT ({match_condition}) AS stale")

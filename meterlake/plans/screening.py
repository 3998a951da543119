"""Validate deliveries so that a corrupt file cannot overwrite a valid month partition.

A republished file overwrites its whole month. If it was truncated in transfer, or is missing a
column required by the cleaning rule, silver and gold lose most of that month without any job
failing. Validation compares the file with the existing data before anything is written.
"""

from pyspark.sql import DataFrame

from meterlake.plans.reconcile import join_monthly_metrics, aggregate_by_month
from meterlake.quality.rules import Step

ACCEPTED = "accepted"


class SuspectDeliveryError(ValueError):
    """Raised when a delivery is rejected for exceeding the row loss threshold for its month."""


def validate_deliveries(
    incoming_df: DataFrame, existing_df: DataFrame, rule: Step, max_loss_percent: int
) -> DataFrame:
    """Return total and valid row counts for both inputs, with a ``verdict`` for each month.

    ``existing_df`` holds the months that ``incoming_df`` would overwrite. The verdict is
    ``cut_short`` if the total row count would drop by more than ``max_loss_percent``, and
    ``spoilt`` if only the valid row count would.
    """
    metrics_df = join_monthly_metrics(
        aggregate_by_month(incoming_df, offered_rows="count(*)"),
        aggregate_by_month(rule(incoming_df), offered_clean="count(*)"),
        aggregate_by_month(existing_df, stored_rows="count(*)"),
        aggregate_by_month(rule(existing_df), stored_clean="count(*)"),
    )
    min_retained_percent = 100 - max_loss_percent
    return metrics_df.fillna(0).selectExpr(
        "*",
        f"""CASE WHEN offered_rows * 100 < stored_rows * {min_retained_percent} THEN 'cut_short'
                 WHEN offered_clean * 100 < stored_clean * {min_retained_percent} THEN 'spoilt'
                 ELSE '{ACCEPTED}' END AS verdict""",
    )


def raise_if_rejected(validation_df: DataFrame) -> None:
    """Raise :class:`SuspectDeliveryError` if :func:`validate_deliveries` rejected any month."""
    rejected_rows = sorted(validation_df.filter(f"verdict <> '{ACCEPTED}'").collect())
    if rejected_rows:
        details = (
            f"{row.ano}-{row.mes} is {row.verdict}, with {row.offered_clean} clean rows of "
            f"{row.offered_rows} in place of {row.stored_clean} of {row.stored_rows}"
            for row in rejected_rows
        )
        raise SuspectDeliveryError(f"The load was held back: {'; '.join(details)}")

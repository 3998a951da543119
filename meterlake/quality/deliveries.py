"""Audits of source deliveries: duplicates, corrections and late-arriving trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterlake.functions.numbers import is_finite
from meterlake.functions.sql import named, concat_true_condition_names
from meterlake.operators.prefilter import prefilter_duplicates
from meterlake.schemas import DROPOFF, JOURNEY_KEYS, MONTH_KEYS, PICKUP

# Rows that match on these columns are almost always duplicates.
_FINGERPRINT_COLUMNS = (PICKUP, DROPOFF, "total_amount")


def repeated_records(feed: DataFrame, record: Sequence[str]) -> DataFrame:
    """Return duplicate records with their occurrence count and first and last file month.

    Null equals null and NaN equals NaN. Counts are partially aggregated before the shuffle.
    """
    return (
        prefilter_duplicates(
            feed, [name for name in _FINGERPRINT_COLUMNS if name in record] or record
        )
        .groupBy(*record)
        .agg(
            *named(
                copies="count(*)",
                first_month="min(file_month)",
                last_month="max(file_month)",
            )
        )
        .filter("copies > 1")
    )


def diff_records(
    before: DataFrame, after: DataFrame, record: Sequence[str]
) -> DataFrame:
    """Return the records whose occurrence counts differ between two DataFrames.

    A single aggregation finds both additions and removals; two set differences would need two.
    """
    tagged = before.selectExpr(*record, "false AS is_after").unionByName(
        after.selectExpr(*record, "true AS is_after")
    )
    return (
        tagged.groupBy(*record)
        .agg(
            *named(
                copies_before="count_if(NOT is_after)",
                copies_after="count_if(is_after)",
            )
        )
        .filter("copies_before <> copies_after")
    )


def summarize_corrections(changes: DataFrame) -> DataFrame:
    """Summarize :func:`diff_records` output by month and journey change type.

    A journey with both removed and added records is ``corrected``, and ``changed_columns`` lists
    the columns that differ. Any other is ``dropped`` or ``added``. ``amount_change`` is the net
    change in the sum of the month's finite amounts, rounded to four decimal places.
    """
    excluded_cols = (*MONTH_KEYS, *JOURNEY_KEYS, "copies_before", "copies_after")
    change_predicates = {
        name: f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in sorted(set(changes.columns) - set(excluded_cols))
    }
    journeys = (
        changes.select("*", *named(gain="copies_after - copies_before"))
        .withColumn("finite", is_finite("total_amount"))
        .groupBy(*MONTH_KEYS, *JOURNEY_KEYS)
        .agg(
            *named(
                change="""CASE WHEN max(gain) < 0 THEN 'dropped'
                               WHEN min(gain) > 0 THEN 'added' ELSE 'corrected' END""",
                varying=concat_true_condition_names(change_predicates),
                amount_change="sum(IF(finite, gain * total_amount, 0))",
            )
        )
    )
    changed_columns = named(changed_columns="IF(change = 'corrected', varying, NULL)")
    return journeys.groupBy(*MONTH_KEYS, "change", *changed_columns).agg(
        *named(journeys="count(*)", amount_change="round(sum(amount_change), 4)")
    )


def lateness(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and amounts by file month and number of months since pickup."""
    months_late = f"(INT(ano) - year({PICKUP})) * 12 + INT(mes) - month({PICKUP})"
    return (
        trips.groupBy(*MONTH_KEYS, *named(months_late=months_late))
        .agg(*named(trips="count(*)", sum_total_amount="sum(total_amount)"))
        .selectExpr("*", "trips / sum(trips) OVER (PARTITION BY ano, mes) AS share")
    )

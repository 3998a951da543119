"""Match refunds to the charges they cancel. Silver drops a refund but keeps its charge.

A refund, or reversal, is a copy of a trip's row with the amount negated. Counting both signs under
one grouping key matches them without a join, so even a million duplicates aggregate to one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, to_date, trunc

from meterlake.functions.numbers import is_finite
from meterlake.functions.sql import named, all_not_null
from meterlake.operators.prefilter import prefilter_matches
from meterlake.quality.rules import STANDARD_RULE
from meterlake.schemas import JOURNEY_KEYS, MONTH_KEYS, PICKUP
from meterlake.sources.feeds import by_month

# A key containing a null can't identify a journey, so it never matches.
_JOURNEY_KEY_NOT_NULL = all_not_null(JOURNEY_KEYS)
_COUNT_AGGREGATES = {
    "charges": "count_if(total_amount > 0)",
    "reversals": "count_if(total_amount < 0)",
}
_RESTATEMENT_AGGREGATES = {
    "charges": "sum(charges)",
    "reversals": "sum(reversals)",
    "matched": "sum(pairs)",
    "charged_amount": "sum(charges * amount)",
    "refunded_amount": "sum(pairs * amount)",
    "net_amount": "sum((charges - pairs) * amount)",
}


def count_charges_and_reversals(trips: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Count charges and reversals per journey and absolute ``amount``, skipping non-finite amounts.

    ``extra_aggregates`` maps output column names to additional SQL aggregates over the same rows.
    """
    return (
        trips.filter(is_finite("total_amount"))
        .groupBy(*JOURNEY_KEYS, *named(amount="abs(total_amount)"))
        .agg(*named(**_COUNT_AGGREGATES, **extra_aggregates))
    )


def restated_revenue(trips: DataFrame) -> DataFrame:
    """Compute revenue per pickup month and vendor, before and after matched refunds."""
    return restated_months(restated_days(trips))


def restated_days(trips: DataFrame) -> DataFrame:
    """Aggregate charges, reversals and matched pairs by pickup date and vendor.

    A reversal cancels one charge from any file, and a pair never spans pickup dates. Within each
    group, all rows are counted by amount alone; only rows that may match a reversal are shuffled
    on the full journey key.
    """
    nonzero_df = trips.filter(
        f"{all_not_null(['vendorid', PICKUP])} AND total_amount <> 0"
    )
    valid_df = nonzero_df.filter(is_finite("total_amount"))
    matchable_df = valid_df.filter(_JOURNEY_KEY_NOT_NULL)
    trip_date = to_date(PICKUP).alias("trip_date")
    candidates_df = prefilter_matches(
        matchable_df, matchable_df.filter("total_amount < 0"), JOURNEY_KEYS
    )
    pairs_df = count_charges_and_reversals(candidates_df).select(
        trip_date, "vendorid", "amount", least("charges", "reversals").alias("pairs")
    )
    amounts_df = valid_df.select(
        trip_date, "vendorid", F.abs("total_amount").alias("amount"), "total_amount"
    )
    return (
        amounts_df.unionByName(pairs_df, allowMissingColumns=True)
        .groupBy("trip_date", "vendorid", "amount")
        .agg(*named(**_COUNT_AGGREGATES, pairs="coalesce(sum(pairs), 0)"))
        .groupBy("trip_date", "vendorid")
        .agg(*named(**_RESTATEMENT_AGGREGATES))
    )


def restated_months(days: DataFrame) -> DataFrame:
    """Roll up the output of :func:`restated_days` by pickup month and vendor."""
    month = trunc("trip_date", "month").alias("pickup_month")
    return days.groupBy(month, "vendorid").agg(
        *(F.sum(name).alias(name) for name in _RESTATEMENT_AGGREGATES)
    )


def compute_settled_revenue(feed_df: DataFrame) -> DataFrame:
    """Reconcile clean row counts to settled trips and revenue for each file month.

    Clean rows are deduplicated on journey key and amount, and each trip is assigned to the earliest
    file month that contains it. A trip is settled unless its reversal appears in any file.
    """
    trips = count_charges_and_reversals(
        feed_df,
        clean_rows=f"count_if({STANDARD_RULE.accepts})",
        file_month=f"min(file_month) FILTER (WHERE {STANDARD_RULE.accepts})",
    )
    return (
        by_month(trips.filter("clean_rows > 0"))
        .withColumn("refunded", expr(f"reversals > 0 AND {_JOURNEY_KEY_NOT_NULL}"))
        .groupBy(*MONTH_KEYS)
        .agg(
            *named(
                clean_rows="sum(clean_rows)",
                repeated_rows="sum(clean_rows - 1)",
                refunded_trips="count_if(refunded)",
                settled_trips="count_if(NOT refunded)",
                settled_amount="sum(IF(refunded, 0, amount))",
                avg_settled_amount="avg(amount) FILTER (WHERE NOT refunded)",
            )
        )
    )

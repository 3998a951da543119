"""Revenue marts.

Multi-month marts are built from per-file-month aggregates rather than individual trips, so the
aggregates can be persisted and historical months never need to be rescanned.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterlake.functions.clock import partition_month_start, month_partition_columns
from meterlake.functions.numbers import is_finite
from meterlake.functions.sql import decoded, named
from meterlake.schemas import (
    MONTH_KEYS,
    PAYMENT_TYPES,
    PICKUP,
    RATE_CODES,
    REPORTING_PERIOD,
    Period,
)


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue and average amount (rounded to cents) per file month."""
    return trips.groupBy(*MONTH_KEYS).agg(
        *named(
            total_trips="count(*)",
            sum_total_amount="sum(total_amount)",
            avg_total_amount="round(avg(total_amount), 2)",
        )
    )


def payment_tips(trips: DataFrame) -> DataFrame:
    """Compute trip share, revenue and tip-to-fare ratio per file month and payment type."""
    has_valid_tip = (
        is_finite("fare_amount")
        & is_finite("tip_amount")
        & expr("fare_amount > 0 AND tip_amount >= 0")
    )
    totals = (
        trips.withColumn("sound_tip", has_valid_tip)
        .groupBy(*MONTH_KEYS, *named(payment=decoded("payment_type", PAYMENT_TYPES)))
        .agg(
            *named(
                total_trips="count(*)",
                revenue="sum(total_amount)",
                tipped_trips="count_if(sound_tip AND tip_amount > 0)",
                tips="sum(tip_amount) FILTER (WHERE sound_tip)",
                fares="sum(fare_amount) FILTER (WHERE sound_tip)",
            )
        )
    )
    return totals.selectExpr(
        *MONTH_KEYS,
        "payment",
        "total_trips",
        "total_trips / sum(total_trips) OVER (PARTITION BY ano, mes) AS trip_share",
        "revenue",
        "tipped_trips",
        "tips / fares AS tip_rate",
    )


def vendor_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip count ``n`` and total ``amount`` per file month and vendor."""
    return _aggregate_monthly_totals(trips, vendorid="vendorid")


def revenue_rollup(totals: DataFrame) -> DataFrame:
    """Roll up :func:`vendor_totals` to monthly, quarterly, yearly and overall revenue.

    Each period has one row per vendor, plus a subtotal row with a null vendor.
    """
    periods = (
        "array(ano || '-' || mes, ano || '-Q' || ((INT(mes) + 2) DIV 3), ano, 'all')"
    )
    return (
        totals.selectExpr(f"explode({periods}) AS period", "vendorid", "n", "amount")
        .groupingSets([["period", "vendorid"], ["period"]], "period", "vendorid")
        .agg(
            *named(
                total_trips="sum(n)",
                sum_total_amount="sum(amount)",
                avg_total_amount="sum(amount) / sum(n)",
            )
        )
    )


def day_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip count ``n`` and total ``amount`` per file month and pickup date."""
    return _aggregate_monthly_totals(trips, pickup_date=f"DATE({PICKUP})")


def daily_revenue_trend(
    totals: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute revenue for every day of ``period`` from :func:`day_totals`.

    Includes the 7-day moving average, month-to-date total and week-over-week ratio.
    """
    date_spine = totals.sparkSession.sql(
        f"SELECT explode({period.days}) AS pickup_date, 0 AS n, 0D AS amount"
    )
    daily_revenue = (
        totals.filter(period.holds("pickup_date"))
        .select(*date_spine.columns)
        .unionByName(date_spine)
        .groupBy("pickup_date")
        .agg(*named(trips="sum(n)", revenue="sum(amount)"))
    )
    # The window input has exactly one row per day of the period.
    return daily_revenue.select(
        "*",
        *named(
            avg_7_days="avg(revenue) OVER (ORDER BY pickup_date ROWS 6 PRECEDING)",
            month_to_date="sum(revenue) OVER "
            "(PARTITION BY trunc(pickup_date, 'month') ORDER BY pickup_date)",
            week_ratio="try_divide(revenue, lag(revenue, 7) OVER (ORDER BY pickup_date))",
        ),
    )


def rate_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trips with finite amounts into ``n`` and ``amount`` per file month and rate."""
    return _aggregate_monthly_totals(
        trips.filter(is_finite("total_amount")), rate=decoded("ratecodeid", RATE_CODES)
    )


def amount_bridge(totals: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in average amount, using :func:`rate_totals`.

    ``mix_effect`` comes from a change in the trip share of a rate priced above or below the overall
    average, and ``price_effect`` from a change in the rate's own average. Summed over all rates,
    they equal the change in the overall average since the previous calendar month.
    """
    # Emit each month twice: as the current month and as the next month's baseline.
    stacked_totals = totals.withColumn("own_month", partition_month_start()).selectExpr(
        "rate",
        """stack(2, own_month, n, amount, 0L, 0D, add_months(own_month, 1), 0L, 0D, n, amount)
           AS (month, n, amount, n_before, amount_before)""",
    )
    sums = {
        name: f"sum({name})" for name in ("n", "amount", "n_before", "amount_before")
    }
    monthly_sums = {
        f"all_{name}": f"{sql} OVER (PARTITION BY month)" for name, sql in sums.items()
    }
    effects = named(
        trip_share="n / all_n",
        share_before="n_before / all_n_before",
        avg_amount="try_divide(amount, n)",
        avg_before="try_divide(amount_before, n_before)",
        mix_effect="(trip_share - share_before) "
        "* (coalesce(avg_before, avg_amount) - all_amount_before / all_n_before)",
        price_effect="coalesce(trip_share * (avg_amount - avg_before), 0)",
    )
    return (
        stacked_totals.groupBy("month", "rate")
        .agg(*named(**sums))
        .select("*", *named(**monthly_sums))
        .filter("all_n > 0 AND all_n_before > 0")
        .withColumns(month_partition_columns("month"))
        .select(*MONTH_KEYS, "rate", *effects)
    )


def _aggregate_monthly_totals(trips: DataFrame, **group_exprs: str) -> DataFrame:
    aggregations = named(n="count(*)", amount="sum(total_amount)")
    return trips.groupBy(*MONTH_KEYS, *named(**group_exprs)).agg(*aggregations)

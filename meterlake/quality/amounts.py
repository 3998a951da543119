"""Amount audits: reconcile totals with fare components and measure the impact of cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterlake.functions.numbers import cents
from meterlake.functions.sql import literal, named
from meterlake.quality.checks import AMOUNT_TOLERANCE
from meterlake.schemas import FARE_COMPONENTS, MONTH_KEYS


def gap_breakdown(trips: DataFrame, by: Sequence[str] = ("vendorid",)) -> DataFrame:
    """Count trips and sum discrepancies (total minus components, in cents) by group and likely cause.

    Null components are treated as zero, which covers trips the standard check can't evaluate.
    Trips with NaN amounts or amounts beyond a billion dollars are excluded as corrupt.
    """
    amount_cols = ("total_amount", *FARE_COMPONENTS)
    max_abs_amount = f"greatest({', '.join(f'abs({name})' for name in amount_cols)})"
    cents_df = trips.filter(
        f"total_amount IS NOT NULL AND {max_abs_amount} <= 1e9"
    ).select(
        *by,
        *(cents(name).alias(name) for name in amount_cols),
        *named(incomplete=" OR ".join(f"{name} IS NULL" for name in FARE_COMPONENTS)),
    )
    cause = f"""CASE WHEN gap = 0 THEN 'exact'
                     WHEN abs(gap) <= {AMOUNT_TOLERANCE * 100} THEN 'within_margin'
                     WHEN gap = -(congestion_surcharge + airport_fee) THEN 'surcharges_twice'
                     WHEN incomplete THEN 'null_component'
                     ELSE 'unexplained' END"""
    return (
        cents_df.fillna(0, list(FARE_COMPONENTS))
        .withColumn("gap", expr(" - ".join(amount_cols)))
        .groupBy(*by, *named(cause=cause))
        .agg(*named(trips="count(*)", gap_cents="sum(gap)"))
    )


def cleaning_impact(trips: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Compute monthly trip count, mean amount and mean passengers per cleaning rule in one pass.

    ``rules`` maps each rule name to a SQL predicate that selects the trips it accepts.
    """

    def build_metrics_sql(name: str, predicate: str) -> str:
        means = ", ".join(
            f"avg({column}) FILTER (WHERE ({predicate}) AND NOT isnan({column})) AS avg_{column}"
            for column in ("total_amount", "passenger_count")
        )
        return f"struct({literal(name)} AS cleaning, count_if({predicate}) AS trips, {means})"

    structs = ", ".join(build_metrics_sql(*rule) for rule in rules.items())
    monthly = trips.groupBy(*MONTH_KEYS).agg(*named(outcomes=f"array({structs})"))
    return monthly.selectExpr(*MONTH_KEYS, "inline(outcomes)")

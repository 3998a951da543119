"""Cleaning rules that determine which bronze rows are promoted to silver.

Any DataFrame-to-DataFrame function can be registered as a rule. The built-in rules are
declarative, so filtering, quarantine and monitoring all share one definition.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from meterlake.functions.sql import literal, all_not_null
from meterlake.functions.text import normalize_code
from meterlake.operators.schema import FLOATING_TYPES, conform_to_schema, lower_names
from meterlake.registry import Registry
from meterlake.schemas import (
    DROPOFF,
    MAX_PASSENGERS,
    MONTH_COLUMNS,
    PICKUP,
    REPORTING_PERIOD,
    YELLOW_COLUMNS,
    Columns,
    Period,
)

Step = Callable[[DataFrame], DataFrame]

OUT_OF_SCOPE = "out_of_scope"


@dataclass(frozen=True)
class CleaningRule:
    """A silver schema and the requirements that a valid row must satisfy.

    ``requirements`` maps each rejection reason to the SQL predicate that a row must pass.
    ``sources`` maps silver column names to their bronze names where they differ, and ``codes``
    lists string columns to trim and uppercase.
    """

    columns: Columns
    requirements: Mapping[str, str]
    sources: Mapping[str, str] | None = None
    codes: tuple[str, ...] = ()

    def __call__(self, df: DataFrame) -> DataFrame:
        """Return the rows that meet every requirement, without deduplicating."""
        return self.typed(df).filter(self.accepts)

    def rejects(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail a requirement, each with its rejection ``reason``."""
        rejected_df = self.typed(df).filter(f"({self.accepts}) IS NOT TRUE")
        return rejected_df.selectExpr("*", f"{self.reason} AS reason")

    def typed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the rule's schema plus the month columns. Missing columns are null."""
        if self.sources:
            df = lower_names(df).drop(*self.sources)
            df = df.withColumnsRenamed({old: new for new, old in self.sources.items()})
        df = conform_to_schema(df, {**self.columns, **MONTH_COLUMNS})
        return df.withColumns({name: normalize_code(name) for name in self.codes})

    @property
    def accepts(self) -> str:
        """SQL predicate that is true when a conformed row meets every requirement."""
        return " AND ".join(
            f"({predicate})" for predicate in self.requirements.values()
        )

    @property
    def reason(self) -> str:
        """SQL expression naming the first requirement a conformed row fails, or null if none."""
        cases = (
            f"WHEN ({predicate}) IS NOT TRUE THEN {literal(reason)}"
            for reason, predicate in self.requirements.items()
        )
        return f"CASE {' '.join(cases)} END"


def for_period(rule: Step, period: Period) -> Step:
    """Return ``rule`` with its pickup date filter set to ``period``, or unchanged if it has none."""
    if not isinstance(rule, CleaningRule) or OUT_OF_SCOPE not in rule.requirements:
        return rule
    return replace(
        rule, requirements={**rule.requirements, OUT_OF_SCOPE: period.holds(PICKUP)}
    )


def declared(rule: Step) -> CleaningRule:
    """Return ``rule``, raising if it isn't a ``CleaningRule``, for jobs that need rejection reasons."""
    if not isinstance(rule, CleaningRule):
        raise ValueError(
            "This job needs a Rule with named requirements, not a function or a query"
        )
    return rule


def all_present(columns: Columns) -> str:
    """Build a SQL predicate that is true when none of the columns is null or NaN."""
    nan_checks = (
        f"NOT isnan({name})"
        for name, dtype in columns.items()
        if dtype in FLOATING_TYPES
    )
    return " AND ".join([all_not_null(columns), *nan_checks])


SILVER_COLUMNS = {
    name: YELLOW_COLUMNS[name]
    for name in ("vendorid", "passenger_count", "total_amount", PICKUP, DROPOFF)
}

# Free rides, over-capacity trips and pickups outside the file month all count as valid.
STANDARD_RULE = CleaningRule(
    SILVER_COLUMNS,
    {
        "missing_value": all_present(SILVER_COLUMNS),
        "no_passengers": "passenger_count > 0",
        "negative_amount": "total_amount >= 0",
        "bad_times": f"{DROPOFF} > {PICKUP}",
    },
)

# The standard rule with all columns retained, for marts that need zones or payments.
DETAILED_RULE = replace(STANDARD_RULE, columns=YELLOW_COLUMNS)

# Rename green taxi timestamps to the yellow taxi names so both datasets feed the same marts.
GREEN_RULE = replace(
    STANDARD_RULE,
    sources={PICKUP: "lpep_pickup_datetime", DROPOFF: "lpep_dropoff_datetime"},
)

FOR_HIRE_RULE = CleaningRule(
    {
        "dispatching_base_num": "string",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
    },
    {
        "missing_base": "dispatching_base_num <> ''",
        "bad_times": "dropoff_datetime > pickup_datetime",
    },
    codes=("dispatching_base_num",),
)

# Extends the standard rule to reject out-of-period pickups, free rides and over-capacity trips.
STRICT_RULE = replace(
    STANDARD_RULE,
    requirements={
        **STANDARD_RULE.requirements,
        OUT_OF_SCOPE: REPORTING_PERIOD.holds(PICKUP),
        "free_ride": "total_amount > 0",
        "too_many_passengers": f"passenger_count <= {MAX_PASSENGERS}",
    },
)

RULES: Registry[Step] = Registry(
    "rule",
    {
        "yellow_taxi": STANDARD_RULE,
        "yellow_taxi_detailed": DETAILED_RULE,
        "yellow_taxi_strict": STRICT_RULE,
        "green": GREEN_RULE,
        "for_hire": FOR_HIRE_RULE,
    },
)

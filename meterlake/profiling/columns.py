"""Column-level profiling for any DataFrame. Column names and types come from its schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode
from pyspark.sql.types import NumericType

from meterlake.functions.numbers import log_bucket
from meterlake.functions.sql import literal, named, quoted
from meterlake.operators.combinations import count_combinations
from meterlake.operators.ordered import (
    exact_quantiles,
    quantile_columns,
    add_running_totals,
    value_counts,
)
from meterlake.operators.schema import (
    FLOATING_TYPES,
    to_data_dictionary_type,
    union_by_name,
)

QUARTILES = {"p25": 25, "p50": 50, "p75": 75}


def missing_values(rows: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    agg_exprs = [
        f"{literal(name)} AS column_name, count_if({predicate}) AS n_missing"
        for name, predicate in _missing_value_predicates(rows).items()
    ]
    return _aggregate_per_column(rows, (), agg_exprs)


def missing_patterns(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per group by their exact combination of null or NaN columns."""
    patterns = count_combinations(rows, _missing_value_predicates(rows), by)
    return patterns.toDF(*by, "missing_columns", "n_columns", "row_count")


def filled_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the data type, total row count and non-null count per group and column."""
    agg_exprs = [
        f"{literal(name)} AS column_name, {literal(to_data_dictionary_type(data_type))} AS data_type, "
        f"count(*) AS all_rows, count({quoted(name)}) AS filled_rows"
        for name, data_type in rows.dtypes
        if name not in by
    ]
    return _aggregate_per_column(rows, by, agg_exprs)


def summary(rows: DataFrame) -> DataFrame:
    """Compute summary statistics for numeric and string columns.

    Both get a count, min and max. Numeric columns also get a mean, standard deviation and
    quartiles, with NaN sorting above all numbers. Numeric statistics are derived from value counts,
    which is cheaper than a quantile sketch per column and makes the quartiles exact.
    """
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    counts = _value_counts_by_column(rows, numeric_cols).withColumn(
        "mass", F.expr("value * n")
    )
    cumulative = add_running_totals(
        counts, ["position"], ["value"], ["n", "mass"], log_bucket("value")
    )
    numeric_stats = cumulative.groupBy("position").agg(
        *named(
            n="sum(n)",
            mean="sum(mass) / sum(n)",
            stddev="sqrt(try_divide(sum(n * pow(value - mass_total / n_total, 2)), sum(n) - 1))",
            min_value="min(value)",
        ),
        *quantile_columns("value", QUARTILES),
        *named(
            max_value="max(value)", min_text="STRING(NULL)", max_text="STRING(NULL)"
        ),
    )
    summaries = [_with_column_names(numeric_stats, numeric_cols)]
    string_agg_exprs = [
        f"{literal(name)} AS column_name, count({quoted(name)}) AS n, "
        f"min({quoted(name)}) AS min_text, max({quoted(name)}) AS max_text"
        for name, data_type in rows.dtypes
        if data_type == "string"
    ]
    if string_agg_exprs:
        summaries.append(_aggregate_per_column(rows, (), string_agg_exprs))
    return union_by_name(summaries)


def percentiles(
    rows: DataFrame, columns: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles per column without interpolation, ignoring nulls and NaN."""
    counts = _value_counts_by_column(rows, columns).filter("NOT isnan(value)")
    return _with_column_names(
        exact_quantiles(counts, ["position"], "value", percents), columns
    )


def code_frequencies(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, share and first file month of each categorical value, including null.

    Values are grouped in their original types; only the distinct values are cast to strings.
    """

    def build_grouping_case(exprs: Sequence[str]) -> str:
        cases = (
            f"WHEN grouping({quoted(c)}) = 0 THEN {expr}"
            for c, expr in zip(columns, exprs)
        )
        return f"CASE {' '.join(cases)} END"

    counts = feed.groupingSets(
        [[quoted(name)] for name in columns], *map(quoted, columns)
    ).agg(
        *named(
            column_name=build_grouping_case([literal(name) for name in columns]),
            code_value=build_grouping_case(
                [f"STRING({quoted(name)})" for name in columns]
            ),
            trips="count(*)",
            first_month="min(file_month)",
        )
    )
    share = col("trips") / feed.agg(count("*")).scalar()
    return counts.select(
        "column_name", "code_value", "trips", share.alias("share"), "first_month"
    )


def _missing_value_predicates(rows: DataFrame) -> dict[str, str]:
    """Map each column to a SQL predicate that is true when its value is null or NaN."""
    predicates = {name: f"{quoted(name)} IS NULL" for name in rows.columns}
    for name, data_type in rows.dtypes:
        if data_type in FLOATING_TYPES:
            predicates[name] += f" OR isnan({quoted(name)})"
    return predicates


def _aggregate_per_column(
    rows: DataFrame, by: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    """Evaluate the select lists in ``agg_exprs`` in one pass, with one row per group and list."""
    structs = ", ".join(f"struct({expr})" for expr in agg_exprs)
    aggregated = rows.groupBy(*by).agg(*named(_tallies=f"array({structs})"))
    return aggregated.selectExpr(*by, "inline(_tallies)")


def _value_counts_by_column(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null value counts for numeric columns, identifying each column by ``position``."""
    values = ", ".join(f"DOUBLE({quoted(name)})" for name in columns) or "DOUBLE(NULL)"
    unpivoted = rows.selectExpr(f"posexplode(array({values})) AS (position, value)")
    return value_counts(unpivoted.filter("value IS NOT NULL"), ["position"], "value")


def _with_column_names(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace positions with column names. A column with no values gets a row with ``n`` = 0."""
    names = stats.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(list(columns)).cast("array<string>")).alias(
            "position", "column_name"
        )
    )
    return names.join(stats, "position", "left").drop("position").fillna(0, ["n"])

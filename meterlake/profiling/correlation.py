"""Pearson correlations with pairwise deletion of missing values."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from meterlake.functions.numbers import is_finite
from meterlake.functions.sql import literal, named
from meterlake.session import create_small_dataframe

_PAIR_COLUMNS = ["column_a", "column_b"]


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are finite.

    Rows are grouped by null pattern, so within a group every pair covers the same rows and can
    reuse the per-column moments. Each pair then pools the few groups where both are present.
    The coefficient is null if either column is constant, whereas Spark's ``corr`` raises.
    """
    pairs = list(combinations(columns, 2))
    finite_df = df.select(
        *(when(is_finite(name), col(name)).alias(name) for name in columns)
    )
    null_mask = " + ".join(
        f"IF({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(columns)
    )

    def build_stats_sql(name: str, suffix: str) -> str:
        return (
            f"{literal(name)} AS column_{suffix}, sum({name}) / count(*) AS mean_{suffix}, "
            f"var_pop({name}) AS var_{suffix}, min({name}) AS min_{suffix}, "
            f"max({name}) AS max_{suffix}"
        )

    moments = ", ".join(
        f"struct({build_stats_sql(a, 'a')}, {build_stats_sql(b, 'b')}, covar_pop({a}, {b}) AS cov)"
        for a, b in pairs
    )
    window = "OVER (PARTITION BY column_a, column_b)"
    mean_offsets = [
        f"mean_{x} - sum(size * mean_{x}) {window} / sum(size) {window}" for x in "ab"
    ]
    pooled = (
        finite_df.groupBy(expr(null_mask))
        .agg(*named(size="count(*)", moments=f"array({moments})"))
        .selectExpr("size", "inline(moments)")
        .filter("cov IS NOT NULL")
        .select("*", *named(off_a=mean_offsets[0], off_b=mean_offsets[1]))
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            *named(
                n="sum(size)",
                correlation="""IF(min(min_a) < max(max_a) AND min(min_b) < max(max_b), try_divide(
                    sum(size * (cov + off_a * off_b)),
                    sqrt(sum(size * (var_a + off_a * off_a)))
                        * sqrt(sum(size * (var_b + off_b * off_b)))), NULL)""",
            )
        )
    )
    all_pairs = create_small_dataframe(
        df.sparkSession, pairs, "column_a string, column_b string"
    )
    return all_pairs.join(pooled, _PAIR_COLUMNS, "left").fillna(0, ["n"])

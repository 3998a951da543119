"""Outlier-robust mean using iterative sigma clipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from meterlake.functions.sql import named
from meterlake.operators.ordered import value_counts
from meterlake.session import scratch_tables, stored

# Tolerance that retains values exactly on a clipping bound despite floating-point error.
_EPSILON = 1e-12
# A sum of squares centred this many standard deviations from the mean loses too much precision.
_RECENTRE_THRESHOLD = 30

# Clipping only removes the tails, so a group's retained values are the interval [low, high].
# Deviations are shifted by ``centre`` and scaled by ``unit``, both from the previous pass. If those
# are far off, such as after clipping an extreme outlier, the pass only recentres and rescales.
_INITIAL_STATE = {
    "low": "DOUBLE('-inf')",
    "high": "DOUBLE('inf')",
    "centre": "0D",
    "unit": "1D",
    "rounds": "0",
    "remeasuring": "false",
}


def sigma_clipped_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigma: float = 3,
    max_rounds: int = 20,
) -> DataFrame:
    """Iteratively drop values more than ``sigma`` standard deviations from their group's mean.

    Returns ``n``, ``n_kept``, the number of ``rounds`` that dropped values, and the ``mean`` and
    ``greatest`` of the retained values. Values must be finite. The input is scanned once and
    aggregated to value counts. Each pass joins those to the bounds of the unfinished groups, so
    there is no limit on the number or size of groups.
    """
    with scratch_tables(df.sparkSession) as store:
        value_counts_df = value_counts(df, keys, value_col)
        counts_df = store(
            value_counts_df.select(
                struct(*keys).alias("key"), col(value_col).alias("x"), "n"
            )
        )
        group_sizes_df = counts_df.groupBy("key").agg(*named(n_all="sum(n)"))
        state_df = store(
            group_sizes_df.select("*", *named(**_INITIAL_STATE, done="false"))
        )
        while True:
            updated_df = _run_clipping_pass(
                counts_df, state_df.filter("NOT done"), sigma, max_rounds
            )
            state_df = store(
                updated_df.unionByName(
                    state_df.filter("done"), allowMissingColumns=True
                )
            )
            if state_df.filter("NOT done").isEmpty():
                output_exprs = ["n_all AS n", "n_kept", "rounds", "mean", "greatest"]
                return stored(state_df.selectExpr("key.*", *output_exprs))


def _run_clipping_pass(
    counts_df: DataFrame, state_df: DataFrame, sigma: float, max_rounds: int
) -> DataFrame:
    """Return each group's updated state, with statistics computed within its previous bounds."""
    moments = named(
        n_kept="sum(n)",
        least="min(x)",
        greatest="max(x)",
        mean="sum(n * x) / sum(n)",
        offset="sum(n * (x - centre) / unit) / sum(n)",
        square="sum(n * pow((x - centre) / unit, 2)) / sum(n)",
    )
    clipping_cols = named(
        spread="sqrt(greatest(square - offset * offset, 0))",
        reach=f"{sigma}D * spread * unit * {1 + _EPSILON}D",
        goes_on=f"least < greatest AND rounds < {max_rounds}",
        accurate=f"abs(offset) < {_RECENTRE_THRESHOLD} * spread AND spread < DOUBLE('inf')",
        again="goes_on AND NOT (accurate OR remeasuring)",
        new_low="greatest(low, nanvl(mean - reach, low))",
        new_high="least(high, mean + reach)",
        drops="goes_on AND NOT again AND (least < new_low OR greatest > new_high)",
    )
    next_state_cols = named(
        low="IF(drops, new_low, low)",
        high="IF(drops, new_high, high)",
        centre="mean",
        unit="greatest - least",
        rounds="rounds + INT(drops)",
        remeasuring="again",
        done="NOT (drops OR again)",
    )
    return (
        counts_df.join(state_df, "key")
        .filter("x BETWEEN low AND high")
        .groupBy("key", "n_all", *_INITIAL_STATE)
        .agg(*moments)
        .select("*", *clipping_cols)
        .select("key", "n_all", "n_kept", "mean", "greatest", *next_state_cols)
    )

"""Deterministic, exact-size stratified sampling that shuffles little more than the sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftrightunsigned, struct, xxhash64

from meterlake.functions.sql import named, quoted
from meterlake.operators.lookups import join_lookup
from meterlake.operators.ordered import add_running_totals
from meterlake.session import materialize

# Approximate number of rows per ranking bucket.
BATCH = 50_000


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    row_key: str,
    one_in: int = 100,
    seed: int = 0,
    margin: float = 6.0,
) -> DataFrame:
    """Sample one in ``one_in`` rows, rounded up, from every stratum, without replacement.

    Adds ``sample_no``, the 1-based rank within the stratum, and ``weight``, the number of input
    rows each sampled row represents. Rows are ranked by a hash of their values (``_ticket``), and
    the lowest are selected. The ``row_key`` column must distinguish duplicate rows, for example by
    position in the source file, and is dropped from the output. The sample is therefore unaffected
    by input partitioning or task retries.

    Only rows below a hash cutoff, ``margin`` standard deviations above the expected threshold, are
    shuffled. If that undersamples a stratum, all rows are ranked instead, so the cutoff never
    changes the result.
    """
    row_hash = xxhash64(lit(seed), *map(quoted, df.columns))
    keyed_df = df.withColumns(
        {
            "_stratum": struct(*strata),
            "_ticket": shiftrightunsigned(row_hash, 11) / 2.0**53,
        }
    )
    sizes_df = materialize(
        keyed_df.groupBy("_stratum").agg(
            *named(_size="count(*)", _wanted=f"(count(*) + {one_in - 1}) DIV {one_in}")
        )
    )
    candidates_df = join_lookup(keyed_df, sizes_df, "_stratum")
    cutoff = f"(_wanted + {margin} * (sqrt(_wanted) + 3)) / _size"
    sample_df = _sample_candidates(candidates_df.filter(f"_ticket < {cutoff}"), row_key)
    if sample_df.count() < (sizes_df.agg(F.sum("_wanted")).first()[0] or 0):
        sample_df = _sample_candidates(candidates_df, row_key)
    other_cols = [quoted(name) for name in df.columns if name not in (*strata, row_key)]
    return sample_df.selectExpr(
        *strata, "sample_no", "_size / _wanted AS weight", *other_cols
    )


def _sample_candidates(candidates_df: DataFrame, row_key: str) -> DataFrame:
    ranked_df = add_running_totals(
        materialize(candidates_df.selectExpr("*", "1L AS _entrants")),
        ["_stratum"],
        ["_ticket", row_key],
        ["_entrants"],
        expr(f"floor(_ticket * _size / {BATCH})"),
    ).withColumnRenamed("_entrants_so_far", "sample_no")
    return materialize(ranked_df.filter("sample_no <= _wanted"))

"""Bloom prefilters that avoid shuffling a large DataFrame when few of its rows can match.

A Bloom filter is sized by the number of target keys, broadcast, and applied in the scan stage.
There are no false negatives; the caller removes false positives with an exact comparison.

The keys may exceed the capacity of one filter. If the input has a ``SOURCE_FILE`` column, a shuffle
of hashes then finds the files that contain them, and each group of files is read with its own
filter. Without that column, a single filter is used, with a higher false positive rate.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from meterlake.functions.sql import quoted
from meterlake.schemas import SOURCE_FILE
from meterlake.session import Store, run_concurrently, stored

# Maximum number of 64-bit cells per filter, which limits the broadcast to tens of megabytes.
MAX_FILTER_CELLS = 1 << 20
# This many hashes per cell gives a false positive rate of about 1%.
HASHES_PER_CELL = 5

_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, INT(shiftright(_hash, {shift}) & 63))" for shift in range(40, 64, 6)
)


def prefilter_matches(
    df: DataFrame, keys_df: DataFrame, columns: Sequence[str], store: Store = stored
) -> DataFrame:
    """Return a superset of the rows that match ``keys_df`` on ``columns`` (null-safe)."""
    return _filter_by_hashes(
        df, store(keys_df.select(_hash(columns)).distinct()), columns, store
    )


def prefilter_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a superset of the rows that are duplicated on ``columns``, shuffling only hashes."""
    duplicate_hashes_df = df.groupBy(_hash(columns)).count().filter("count > 1")
    return _filter_by_hashes(
        df, stored(duplicate_hashes_df.drop("count")), columns, stored
    )


def _filter_by_hashes(
    df: DataFrame, hashes_df: DataFrame, columns: Sequence[str], store: Store
) -> DataFrame:
    required_cells = hashes_df.count() // HASHES_PER_CELL + 1
    cell_index = pmod("_hash", lit(min(2 * required_cells, MAX_FILTER_CELLS))).alias(
        "_cell"
    )

    def apply_bloom_filter(df: DataFrame, hashes_df: DataFrame) -> DataFrame:
        bloom_df = hashes_df.groupBy(cell_index).agg(
            expr(f"bit_or({_BLOOM_MASK_SQL}) AS _set")
        )
        hashed_df = df.select("*", _hash(columns)).select("*", cell_index)
        candidates_df = hashed_df.join(broadcast(bloom_df), "_cell").filter(
            f"({_BLOOM_MASK_SQL}) & ~_set = 0"
        )
        return candidates_df.select(*map(quoted, df.columns))

    if required_cells <= MAX_FILTER_CELLS or SOURCE_FILE not in df.columns:
        return apply_bloom_filter(df, hashes_df)
    file_hashes_df = df.select(_hash(columns), SOURCE_FILE).distinct()
    matched_hashes_df = store(file_hashes_df.join(hashes_df, "_hash", "semi"))

    def filter_file_group(paths: list[str]) -> DataFrame:
        in_file_group = col(SOURCE_FILE).isin(paths)
        return store(
            apply_bloom_filter(
                df.filter(in_file_group), matched_hashes_df.filter(in_file_group)
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            df.sparkSession, filter_file_group, _group_files(matched_hashes_df)
        ),
    )


def _group_files(located: DataFrame) -> list[list[str]]:
    """Group file paths so that each group's hashes roughly fill one Bloom filter."""
    groups, cumulative_count = defaultdict(list), 0
    for path, count in sorted(located.groupBy(SOURCE_FILE).count().collect()):
        groups[cumulative_count // (MAX_FILTER_CELLS * HASHES_PER_CELL)].append(path)
        cumulative_count += count
    return list(groups.values())


def _hash(columns: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, columns)).alias("_hash")

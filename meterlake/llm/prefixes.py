"""Generate candidate pairs for a set-similarity join using adaptive prefix filtering.

With every set sorted by ascending shingle frequency, two sets that share ``overlap`` shingles
have ``m`` of them within their first ``size - overlap + m``. The standard prefix filter uses
``m = 1``. A larger ``m`` produces more postings but fewer false positives, so each set picks the
``m`` with the lowest estimated cost, and a pair must reach the smaller ``m`` of the two.

Each set has two prefixes: a probe prefix, long enough for the smallest set it could match, and a
shorter index prefix, through which sets of at least its own size find it.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, min_by, struct

from meterlake.llm.arrays import lengths_to_offsets, get_parent_indices, ranges
from meterlake.llm.batches import map_slices
from meterlake.session import Store

MAX_MATCHES = 8

# Cost of verifying a pair, measured in joined postings: a fixed cost plus a cost per shingle.
_PAIR_COST, _SHINGLE_COST = 4, 0.05
_POSTINGS_SCHEMA = (
    "shingle long, id long, size long, position long, matches long, index_matches long, "
    "rarity double"
)
_REQUIRED_MATCHES_SQL = "least(matches, other_matches)"


def build_prefix_postings(sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Return one posting per shingle in a set's probe prefix that also occurs in another set."""
    exploded = sets.select("id", "size", explode("shingles").alias("shingle"))
    shared_shingles = store(
        exploded.groupBy("shingle")
        .agg(count("*").alias("frequency"), F.min("id").alias("witness"))
        .filter("frequency > 1")
    )
    sorted_sets = (
        exploded.join(shared_shingles, "shingle")
        .repartition("id")
        .groupBy("id", "size")
        .agg(
            expr("sort_array(collect_list(struct(frequency, shingle, witness)))").alias(
                "known"
            )
        )
        .filter(f"100L * size(known) >= {percent} * size")
        .selectExpr(
            "id",
            "size",
            "size - size(known) AS unshared",
            f"slice(known, 1, int(size(known) - size * {percent} div 100 + {MAX_MATCHES})) AS head",
        )
    )
    return map_slices(sorted_sets, partial(_build_postings, percent), _POSTINGS_SCHEMA)


def choose_match_count(
    frequencies: np.ndarray,
    witnesses: np.ndarray,
    slack: int,
    most: int,
    pair_cost: float,
) -> int:
    """Return the match count ``m``, up to ``most``, whose prefix of ``slack + m`` is cheapest.

    Each shingle costs the number of other sets in its posting list, and each candidate costs
    ``pair_cost``. Posting lists with the same witness (minimum set id) are assumed to hold the
    same cluster of sets, and other lists different ones, so a cluster remains a candidate as long
    as at least ``m`` of its lists are in the prefix.
    """
    if slack < 0:
        return 0
    other_counts = frequencies - 1
    _, first_indices, cluster_ids = np.unique(
        witnesses[: slack + most], return_index=True, return_inverse=True
    )

    def estimate_cost(matches: int) -> float:
        list_counts = np.bincount(
            cluster_ids[: slack + matches], minlength=len(first_indices)
        )
        return (
            other_counts[: slack + matches].sum()
            + pair_cost * other_counts[first_indices[list_counts >= matches]].sum()
        )

    return min(range(1, most + 1), key=estimate_cost)


def find_leader_candidates(
    postings: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return candidate pairs (``id``, ``other_id``) of a set and a leader of its posting lists.

    A posting list's leader is the set with the most common prefix, which in a near-duplicate group
    is the closest to all members. Each posting joins to one leader, regardless of group size.
    """
    leader = min_by(struct("id", "size", "position", "matches"), struct("rarity", "id"))
    leaders = (
        postings.groupBy("shingle")
        .agg(leader.alias("leader"))
        .select("shingle", "leader.*")
    )
    joined = postings.join(_with_other_prefix(store(leaders)), "shingle").filter(
        "id <> other_id"
    )
    return _filter_by_match_count(joined, percent)


def find_cross_component_candidates(
    postings: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return all candidate pairs (``id``, ``other_id``) not yet in the same ``component``.

    Probes are first joined to blocks, which group the indexed sets by component, size and match
    count. A probe is joined to a block's members only if the block as a whole passes the filter.
    """
    block_keys = ["component", "size", "matches"]
    other_block_keys = [f"other_{name}" for name in block_keys]
    same_size_overlap = _min_overlap_sql("size", "size", percent)
    indexed = postings.filter(
        f"position < size - {same_size_overlap} + index_matches"
    ).selectExpr(
        "shingle", "id", "component", "size", "position", "index_matches AS matches"
    )
    blocks = store(
        indexed.groupBy("shingle", *block_keys).agg(F.min("position").alias("position"))
    )
    block_candidates = (
        postings.join(_with_other_prefix(blocks), "shingle")
        .filter("component <> other_component AND other_size <= size")
        .filter(_passes_prefix_filter(percent))
        .withColumn(
            "found", count("*").over(Window.partitionBy("id", *other_block_keys))
        )
        .filter(f"found >= {_REQUIRED_MATCHES_SQL}")
        .drop("other_position")
    )
    joined = block_candidates.join(
        _with_other_prefix(indexed), ["shingle", *other_block_keys]
    )
    return _filter_by_match_count(
        joined.filter("other_size < size OR other_id < id"), percent
    )


def _build_postings(
    percent: int,
    ids: pa.Array,
    sizes: pa.Array,
    unshared: pa.Array,
    heads: pa.ListArray,
) -> tuple:
    """Choose each set's prefixes. Its ``unshared`` shingles sort first and need no postings."""
    ids, sizes, unshared = ids.to_numpy(), sizes.to_numpy(), unshared.to_numpy()
    frequencies, shingles, witnesses = (
        field.to_numpy() for field in heads.flatten().flatten()
    )
    offsets = lengths_to_offsets(heads.value_lengths().to_numpy())
    spans = [slice(*span) for span in pairwise(offsets)]
    pair_costs = _PAIR_COST + _SHINGLE_COST * sizes

    def choose_prefixes(overlaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slacks = sizes - unshared - overlaps
        set_args = zip(spans, slacks, np.minimum(overlaps, MAX_MATCHES), pair_costs)
        match_counts = [
            choose_match_count(frequencies[span], witnesses[span], *args)
            for span, *args in set_args
        ]
        return np.array(match_counts), slacks

    matches, slacks = choose_prefixes(-(-percent * sizes // 100))
    index_matches, index_slacks = choose_prefixes(
        -(-2 * percent * sizes // (100 + percent))
    )
    rarity = (unshared + np.add.reduceat(1 / frequencies, offsets[:-1])) / sizes
    lengths = slacks + matches
    # The index prefix is taken from the probe prefix, so cap its match count to fit within it.
    index_matches = np.minimum(index_matches, lengths - index_slacks)
    rows = get_parent_indices(lengths)
    prefix_shingles = shingles[ranges(offsets[:-1], lengths)]
    set_columns = matches[rows], index_matches[rows], rarity[rows]
    return (
        prefix_shingles,
        ids[rows],
        sizes[rows],
        ranges(unshared, lengths),
        *set_columns,
    )


def _with_other_prefix(postings: DataFrame) -> DataFrame:
    names = (
        name if name == "shingle" else f"other_{name}" for name in postings.columns
    )
    return postings.toDF(*names)


def _min_overlap_sql(size: str, other_size: str, percent: int) -> str:
    """Return SQL for the minimum overlap at which sets of these sizes meet the threshold."""
    return (
        f"(({percent} * ({size} + {other_size}) + {99 + percent}) div {100 + percent})"
    )


def _passes_prefix_filter(percent: int) -> Column:
    """Check that a pair passes the length filter and the shingle is in both sets' prefixes."""
    overlap = _min_overlap_sql("size", "other_size", percent)
    return expr(
        f"{overlap} <= least(size, other_size) AND "
        f"{overlap} - {_REQUIRED_MATCHES_SQL} < least(size - position, other_size - other_position)"
    )


def _filter_by_match_count(joined: DataFrame, percent: int) -> DataFrame:
    return (
        joined.filter(_passes_prefix_filter(percent))
        .groupBy("id", "other_id", expr(_REQUIRED_MATCHES_SQL).alias("needed"))
        .agg(count("*").alias("found"))
        .filter("found >= needed")
        .select("id", "other_id")
    )

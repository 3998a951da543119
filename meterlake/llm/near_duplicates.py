"""Find and group near-duplicate documents with an exact Jaccard self-join on word shingles.

Each document is represented by its set of distinct shingles of ``shingle_words`` words. A shorter
document forms a single shingle. Text is tokenized on ASCII whitespace, and A-Z is lowercased. Null
or blank text yields an empty set and never matches. If rows share a ``doc_id``, the
lexicographically greatest text is used. Rows with a null id are ignored.

Documents with identical sets are deduplicated before the join and represented by their smallest
id. Candidate pairs come from adaptive prefix filtering (:mod:`meterlake.llm.prefixes`) and are
verified against their full sets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, first, row_number, struct

from meterlake.llm.components import connected_components
from meterlake.llm.prefixes import (
    find_cross_component_candidates,
    find_leader_candidates,
    build_prefix_postings,
)
from meterlake.llm.shingles import build_shingle_sets
from meterlake.session import Store, scratch_tables, stored

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its group's smallest id.

    Two documents match if their Jaccard similarity is at least ``percent`` percent, and groups are
    the connected components of those matches. The first pass compares each set with the leaders of
    its posting lists, which connects a group of near duplicates in a linear number of comparisons.
    The second pass verifies all candidates that are still in different components, so a pair is
    only skipped if it cannot affect the result.
    """
    with scratch_tables(docs.sparkSession) as store:
        doc_sets, sets, postings = _prepare(docs, shingle_words, percent, store)
        leader_edges = _verified(
            store(find_leader_candidates(postings, percent, store)), sets, percent
        )
        components = connected_components(leader_edges.select("id", "other_id"), store)

        component_postings = store(_with_component(postings, components))
        remaining_candidates = store(
            find_cross_component_candidates(component_postings, percent, store)
        )
        if not remaining_candidates.isEmpty():
            new_edges = _verified(remaining_candidates, sets, percent).select(
                "id", "other_id"
            )
            components = connected_components(new_edges.union(components), store)
        doc_components = _with_component(_with_set_id(doc_sets, sets), components)
        return stored(
            doc_components.selectExpr(
                "doc_id", "size AS n_shingles", "component AS component_id"
            )
        )


def find_near_duplicate_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets and the document-to-set mapping.

    The pairs have ``set_id``, a larger ``other_set_id`` and ``similarity``; the mapping has
    ``doc_id`` and ``set_id``. The number of pairs grows quadratically with group size, so prefer
    :func:`near_duplicate_groups` if only the groups are needed.
    """
    with scratch_tables(docs.sparkSession) as store:
        doc_sets, sets, postings = _prepare(docs, shingle_words, percent, store)
        component_postings = postings.withColumn("component", col("id"))
        pairs = _verified(
            find_cross_component_candidates(component_postings, percent, store),
            sets,
            percent,
        ).selectExpr(
            "least(id, other_id) AS set_id",
            "greatest(id, other_id) AS other_set_id",
            "similarity",
        )
        membership = _with_set_id(doc_sets, sets).selectExpr("doc_id", "id AS set_id")
        return stored(pairs), stored(membership)


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
) -> DataFrame:
    """Deduplicate each near-duplicate group to the row with the smallest id. Null ids are kept."""
    groups = near_duplicate_groups(docs, shingle_words, percent)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    dedup_window = Window.partitionBy("doc_id").orderBy(desc("row.text"))
    deduplicated = (
        docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
        .join(canonical_ids, "doc_id", "left_semi")
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _prepare(
    docs: DataFrame, shingle_words: int, percent: int, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-document sets, the distinct sets that could match, and their prefix postings."""
    if shingle_words < 1 or percent not in range(1, 101):
        raise ValueError(
            "Expected at least one word per shingle and a whole percentage above 0"
        )
    doc_sets = store(build_shingle_sets(docs, shingle_words, percent))
    sets = store(
        doc_sets.filter("digest IS NOT NULL")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("id"), first("shingles").alias("shingles"))
    )
    return doc_sets, sets, store(build_prefix_postings(sets, percent, store))


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return (
        candidates.join(sets.select("id", "shingles"), "id")
        .join(sets.selectExpr("id AS other_id", "shingles AS others"), "other_id")
        # explode() blocks predicate pushdown, which would recompute the intersection.
        .selectExpr(
            "*", "explode(array(size(array_intersect(shingles, others)))) AS common"
        )
        .selectExpr(
            "id",
            "other_id",
            "common",
            "size(shingles) - common + size(others) AS either",
        )
        .filter(f"100L * common >= {percent}L * either")
        .selectExpr("id", "other_id", "common / either AS similarity")
    )


def _with_set_id(doc_sets: DataFrame, sets: DataFrame) -> DataFrame:
    singletons = doc_sets.filter("digest IS NULL").selectExpr(
        "doc_id", "size", "doc_id AS id"
    )
    joined = doc_sets.join(sets.select("digest", "id"), "digest")
    return singletons.union(joined.select("doc_id", "size", "id"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))

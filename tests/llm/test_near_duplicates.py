"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from meterlake.llm import near_duplicates, prefixes, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def similar_pairs_by_brute_force(shingle_sets, threshold_pct):
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            yield left_id, right_id, intersection_size / union_size


def clusters_by_brute_force(rows, width=5, threshold_pct=80):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in similar_pairs_by_brute_force(
        shingle_sets, threshold_pct
    ):
        if clusters[left_id] is not clusters[right_id]:
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    ]


def apply_random_edits(rng, original, n_edits, vocab_size=5_000):
    edited = list(original)
    for _ in range(n_edits):
        offset = rng.randrange(len(edited) + 1)
        edited[offset : offset + rng.randrange(2)] = words(
            rng.random(), rng.randrange(2), vocab_size
        )
    return edited


def generate_near_duplicates(vocab_size):
    """Generate documents by lightly editing earlier ones, so near-duplicate pairs form chains."""
    rng = random.Random(vocab_size)
    texts = [
        words(seed, rng.choice([3, 9, 30, 70, 200]), vocab_size) for seed in range(25)
    ]
    for _ in range(350):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.randrange(4), vocab_size)
        )
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2]
    return list(zip(rng.sample(range(-5_000, 5_000), len(texts)), texts))


@pytest.mark.parametrize("vocabulary, width, percent", [(5_000, 5, 80), (40, 1, 65)])
def test_clusters_match_brute_force(spark, vocabulary, width, percent):
    rows = generate_near_duplicates(vocabulary)
    result = near_duplicates.near_duplicate_groups(
        documents(spark, rows), width, percent
    )
    assert_same_rows(result, clusters_by_brute_force(rows, width, percent))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_near_duplicates(12)
    pairs, members = near_duplicates.find_near_duplicate_pairs(
        documents(spark, rows), 2, 70
    )
    shingle_sets = {doc_id: shingles(text, 2) for doc_id, text in rows}
    set_ids = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == doc_shingles
            )
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingle_sets.items()
    }
    assert_same_rows(members, set_ids.items())
    assert_same_rows(
        pairs,
        similar_pairs_by_brute_force(
            {set_id: shingle_sets[set_id] for set_id in set_ids.values()}, 70
        ),
    )


def test_short_near_duplicates_match_regardless_of_prefix_length(spark):
    texts = [
        " ".join(f"w{i}-{end}" for i in range(first, last + 1))
        for end in range(18, 26)
        for first, last in [(1, 18), (1, 22), (3, 26), (2, 22), (3, end)]
    ]
    rows = list(enumerate(texts, 1))
    result = near_duplicates.near_duplicate_groups(documents(spark, rows))
    assert_same_rows(result, clusters_by_brute_force(rows))
    pairs, _ = near_duplicates.find_near_duplicate_pairs(documents(spark, rows))
    assert_same_rows(
        pairs,
        similar_pairs_by_brute_force(
            {doc_id: shingles(text, 5) for doc_id, text in rows}, 80
        ),
    )


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(2)
    original = words("hot", 150)
    candidate_counts = []
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, rng.randint(1, 8))))
        for doc_id in range(700)
    ]
    verify = near_duplicates._verified

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    result = near_duplicates.near_duplicate_groups(documents(spark, rows))
    assert_same_rows(result, clusters_by_brute_force(rows))
    assert sum(candidate_counts) < 5 * len(rows)


@pytest.mark.parametrize(
    "frequencies, witnesses, matches",
    [
        ([3, 3, 4, 4, 5, 5], [1, 2, 3, 4, 5, 6], 2),
        ([3, 3, 4, 4, 5, 5], [1, 1, 3, 4, 5, 6], 3),
        ([3, 3, 3, 3, 3, 3], [1, 1, 1, 1, 1, 1], 1),
        ([3, 3, 4, 900, 900, 900], [1, 2, 3, 4, 4, 4], 1),
    ],
    ids=["chance matches", "a shared phrase", "true copies", "dear lists"],
)
def test_extends_prefix_only_when_it_reduces_cost(frequencies, witnesses, matches):
    posting_stats = np.array(frequencies), np.array(witnesses)
    assert (
        prefixes.choose_match_count(*posting_stats, slack=2, most=4, pair_cost=20)
        == matches
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_text("long", 100_000)
    # Texts of 8 and 9 words have 4 and 5 shingles, giving a Jaccard similarity of exactly 0.8.
    rows = [
        (1, generate_text(1, 8)),
        (2, generate_text(1, 9).replace("w", "W")),
        (3, generate_text(1, 7)),
        (4, long_text),
    ]
    rows += [
        (5, f"{long_text} end"),
        (6, None),
        (7, None),
        (8, "a"),
        (8, "b"),
        (8, "b"),
        (None, "b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "place", "id", "component_id"
    )
    deduplicated = near_duplicates.without_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [rows[i] for i in (0, 2, 3, 5, 6, 8, 10)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.without_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_dir), clusters_by_brute_force(rows)
    )

"""Tests for passage deduplication against a brute-force index of all word windows."""

from meterlake.llm import queries
from meterlake.llm.crosscheck import get_query_sql
from meterlake.llm.passages import remove_repeated_passages
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def deduplicate_by_brute_force(rows, width):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(words) - width + 1):
            first_doc_by_window.setdefault(tuple(words[i : i + width]), doc_id)
    for doc_id, words in tokenized:
        duplicate_positions = set()
        for i in range(len(words) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[tuple(words[i : i + width])] < doc_id
            ):
                duplicate_positions.update(range(i, i + width))
        remaining_words = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        yield doc_id, len(words), len(duplicate_positions), remaining_words


def test_merges_overlapping_and_adjacent_windows_and_preserves_whitespace(spark):
    rows = [(1, "a b c d - e f g"), (2, " x\na b c d e f g y\n\nz b c d")]
    result = remove_repeated_passages(documents(spark, rows), window_words=3)
    assert sorted(result.collect()) == [
        (1, 8, 0, [], "a b c d - e f g"),
        (2, 13, 10, [(1, 8), (10, 13)], " x\ny\n\nz "),
    ]


def test_edge_cases_and_high_frequency_passage_match_brute_force(spark):
    texts = [
        *(generate_text(seed, seed, vocabulary=6) for seed in range(90)),
        *(
            f"{generate_text(seed, 9)} {generate_text('hot', 12)} {generate_text(-seed, 3)}"
            for seed in range(60)
        ),
        *EDGE_CASE_TEXTS * 2,
        *[generate_text("long", 150_000)] * 2,
    ]
    rows = [((i * 7919) % 1009 - 2**62, text) for i, text in enumerate(texts)]
    rows += [
        rows[95],
        (rows[96][0], generate_text(5, 30)),
        (None, generate_text("hot", 12)),
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, rows), "hashes", "n_words", "shard"
    )
    result = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in remove_repeated_passages(docs, window_words=5).collect()
    ]
    assert sorted(result, key=repr) == sorted(
        deduplicate_by_brute_force(rows, 5), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    query = queries.repeated_passages
    corpus.assert_matches_corpus_sql(
        query(spark, small_dir), small_dir, get_query_sql(query)
    )

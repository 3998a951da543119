"""Tests for benchmark decontamination against a brute-force comparison of all window pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from meterlake.llm import queries
from meterlake.llm.decontamination import (
    MatchTolerance,
    benchmark_overlaps,
    without_benchmark_overlaps,
)
from meterlake.session import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def benchmark(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def substitute_words(passage, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(passage)
    )


def overlaps_by_brute_force(docs, items):
    def hash_words(text):
        return np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
        )

    for doc_id, doc in ((doc_id, hash_words(text)) for doc_id, text in docs):
        for item_id, item in ((item_id, hash_words(text)) for item_id, text in items):
            width = min(13, len(item))
            if not 1 <= width <= len(doc):
                continue
            doc_windows = sliding_window_view(doc, width)
            item_windows = sliding_window_view(item, width)
            mismatches = (doc_windows[:, None] != item_windows).sum(axis=2)
            doc_offsets, item_offsets = np.nonzero(
                mismatches <= (width * 2 // 13 if width >= 8 else 0)
            )
            if len(doc_offsets):
                span = int(doc_offsets.min()), int(doc_offsets.max()) + width
                yield doc_id, item_id, *span, len(set(item_offsets)) / len(
                    item_windows
                ), int(mismatches.min())


def test_window_matches_with_at_most_two_substitutions(spark):
    passage = words("item", 13)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = documents(
        spark,
        [
            (i, substitute_words(passage, positions))
            for i, positions in enumerate(edits)
        ],
    )
    result = benchmark_overlaps(docs, benchmark(spark, [(7, " ".join(passage))]))
    expected = [
        (i, 7, 0, 13, 1.0, len(edit)) for i, edit in enumerate(edits) if len(edit) < 3
    ]
    assert_same_rows(result, expected)


def test_edited_excerpts_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    passages = [
        words(f"item {length}", length, 40) for length in (3, 7, 8, 10, 12, 13, 20, 45)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 100_000)} {' '.join(passages[-1])}",
    ]
    for seed in range(250):
        excerpt = rng.choice(passages)[rng.choice([0, 0, 4]) :]
        edited = substitute_words(excerpt, rng.sample(range(25), rng.randrange(6)))
        texts.append(
            f"{generate_text(seed, seed % 9, 40)} {edited} {generate_text(-seed, seed % 4, 40)}"
        )
    docs = list(enumerate(texts))
    items = list(enumerate([*map(" ".join, passages), None, ""]))
    result = benchmark_overlaps(
        documents(spark, docs + docs[:40]), benchmark(spark, items * 2)
    )
    assert_same_rows(result, overlaps_by_brute_force(docs, items))


def test_short_items_require_exact_word_match_at_any_offset(spark):
    passages = {length: words(f"short {length}", length) for length in range(1, 8)}
    rows, expected = [], []
    for length, passage in passages.items():
        text = " ".join(passage)
        rows += [(length, f"{text.upper()}!"), (10 + length, f"two words {text} more")]
        rows += [(20 + length, substitute_words(passage, [length - 1]))]
        expected += [(length, length, 0, length, 1.0, 0)]
        expected += [(10 + length, length, 2, 2 + length, 1.0, 0)]
    docs = documents(spark, rows)
    items = benchmark(
        spark, [(length, " ".join(passage)) for length, passage in passages.items()]
    )
    assert_same_rows(benchmark_overlaps(docs, items), expected)
    assert_same_rows(without_benchmark_overlaps(docs, items), rows[2::3])


def test_filter_ignores_case_and_punctuation_and_preserves_other_rows(spark):
    item = "Große Wörter, said the owl, don't make an answer any better"
    reformatted = "“GROSSE WÖRTER” — SAID THE OWL…\nDON’T MAKE AN ANSWER ANY BETTER!"
    rows = [
        (1, reformatted),
        (2, "the owl said"),
        (2, "the owl said"),
        (3, None),
        (None, item),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "seed", "item_id")
    docs = docs.select(*reversed(docs.columns))
    decontaminated = without_benchmark_overlaps(docs, benchmark(spark, [(None, item)]))
    assert decontaminated.columns == docs.columns
    assert_same_rows(decontaminated.select("doc_id", "text"), rows[1:])


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, generate_text(1, 20))]), ([(1, generate_text(1, 20))], [])],
)
def test_empty_input_returns_no_overlaps(spark, docs, items):
    assert (
        benchmark_overlaps(documents(spark, docs), benchmark(spark, items)).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="masks miss"):
        MatchTolerance(masks=("111111",))


def test_query_finds_all_verbatim_overlaps(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    items = spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    verbatim = {
        (doc[0], item[0]) for doc in docs for item in items if item.text in doc.text
    }
    detected = {
        row[:2] for row in queries.benchmark_overlaps(spark, sample_dir).collect()
    }
    assert verbatim and verbatim <= detected and len(detected) < 1.5 * len(verbatim)

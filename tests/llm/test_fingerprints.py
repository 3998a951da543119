"""Tests for prefix hashes against direct string comparison."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm.fingerprints import (
    BASES,
    PRIMES,
    PrefixHashes,
    longest_common_extensions,
    fingerprint,
)
from meterlake.session import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXTS = st.text("aa\0é\U0010ffff", max_size=25)


@given(st.lists(st.tuples(TEXTS, TEXTS, TEXTS), min_size=1, max_size=4))
def test_span_hash_matches_polynomial_hash_at_any_offset(rows):
    hashes = PrefixHashes(pa.array(map("".join, rows)))
    offsets, lengths, _ = np.array([list(map(len, row)) for row in rows]).T
    assert hashes.span(offsets, lengths).tolist() == [
        [
            sum((ord(c) + 1) * base**k for k, c in enumerate(span)) % prime
            for _, span, _ in rows
        ]
        for base, prime in zip(BASES, PRIMES)
    ]


@given(st.lists(st.tuples(TEXTS, TEXTS, TEXTS, TEXTS), min_size=1, max_size=4))
def test_extensions_stop_at_first_mismatch(rows):
    left = PrefixHashes(pa.array([a + b for a, b, _, _ in rows]))
    right = PrefixHashes(pa.array([c + d for _, _, c, d in rows]))
    left_offsets, _, right_offsets, _ = np.array(
        [list(map(len, row)) for row in rows]
    ).T
    forward, backward = (
        left.extension(right, left_offsets, right_offsets, reverse).tolist()
        for reverse in (False, True)
    )
    assert forward == [len(commonprefix([b, d])) for _, b, _, d in rows]
    assert backward == [len(commonprefix([a[::-1], c[::-1]])) for a, _, c, _ in rows]


def similarity_by_brute_force(text, other):
    prefix_len = len(commonprefix([text, other]))
    suffix_len = len(commonprefix([text[prefix_len:][::-1], other[prefix_len:][::-1]]))
    left, right = (
        text[prefix_len : len(text) - suffix_len],
        other[prefix_len : len(other) - suffix_len],
    )
    n_matched = prefix_len + suffix_len
    while anchors := [
        (i + j, i, j)
        for i in range(len(left) - 15)
        if (j := right.find(left[i : i + 16])) >= 0
    ]:
        _, i, j = min(anchors)
        match_len = len(commonprefix([left[i:], right[j:]]))
        n_matched, left, right = (
            n_matched + match_len,
            left[i + match_len :],
            right[j + match_len :],
        )
    return n_matched / max(len(text), len(other)) if text or other else 1.0


def test_similarity_includes_text_between_edits():
    text = generate_text("middle", 400)[:1_000]
    variants = [
        f"#{text[1:-1]}#",
        f"{'#' * 9_000}{text[:500]}{text[501:]}#",
        "#" * 1_000,
    ]
    similarity = PrefixHashes(pa.array([text] * 3)).likeness(
        PrefixHashes(pa.array(variants))
    )
    assert similarity.tolist() == [0.998, 0.0999, 0.0]


def test_similarity_realigns_after_each_mismatch():
    rng = random.Random(0)
    pairs = [(a or "", b or "") for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS]
    for seed in range(300):
        text = edited = generate_text(
            seed, rng.randrange(150), vocab_size := rng.choice([2, 5, 5_000])
        )
        for _ in range(rng.randrange(12)):
            offset = rng.randint(0, len(edited))
            insertion = generate_text(rng.random(), seed % 9, vocab_size)
            edited = (
                edited[:offset] + insertion + edited[offset + rng.choice([0, 1, 60]) :]
            )
        pairs.append((text, edited))
    for batch in (pairs, *([pair] for pair in pairs[::7])):
        left, right = (PrefixHashes(pa.array(texts)) for texts in zip(*batch))
        assert left.likeness(right).tolist() == [
            similarity_by_brute_force(*pair) for pair in batch
        ]


def test_fingerprints_match_iff_texts_are_equal(spark):
    docs = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "\0", "\0\0"] * 2]
    )
    docs = with_conflicting_columns(docs, "fingerprint", "a.b")
    result = fingerprint(docs, keep=docs.columns)
    assert result.columns == ["doc_id", "text", "a.b", "n_chars", "fingerprint"]
    pairs = {(row.text or "", row.fingerprint) for row in result.collect()}
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs}) == 11
    assert fingerprint(docs.limit(0)).collect() == []


def test_similarity_and_extensions_handle_edge_cases_and_long_texts(spark):
    long_text = generate_text("long", 300_000)[:1_500_000]
    cases = [
        ("abcdefgh", 2, "abc-efgh", 2, 7 / 8, 2, 1),
        ("aaaa", -3, "aa", None, 0.5, 0, 2),
        ("x🙂y", 99, "🙂y", 2, 2 / 3, 2, 0),
        (None, 0, "", 0, 1.0, 0, 0),
        ("a", 0, None, 0, 0.0, 0, 0),
        (long_text, 7, long_text[:1_200_000] + "#", 7, 0.8, 7, 1_199_993),
    ]
    schema = "doc_id long, text string, at long, other_text string, other_at long"
    pairs = create_small_dataframe(
        spark, [(i, *case[:4]) for i, case in enumerate(cases)], schema
    )
    similarities = fingerprint(pairs, {"other": "other_text"}).select(
        "doc_id", "near_other"
    )
    expected = [(i, *case[4:]) for i, case in enumerate(cases)]
    assert_same_rows(
        similarities.join(longest_common_extensions(pairs), "doc_id"), expected
    )

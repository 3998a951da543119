"""Tests for token encoding, decoding and counting against the tokenizers library."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import bpe, queries
from meterlake.llm.token_counts import count_tokens
from meterlake.session import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"'stremvld  \n\t\x1c\x85\xa0 1²!éa漢🙂",
    "'ll",
    "<|endoftext|>",
    "<|",
    "aaaa",
    " the",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.load()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE))
    )


def get_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_random_text(seed, n_fragments):
    return "".join(np.random.default_rng(seed).choice(FRAGMENTS, n_fragments))


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_reference_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts)).ids()
    assert ids.to_pylist() == [get_token_ids(library, text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference(tokenizer, library, ids):
    decoded = tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_encode_and_decode_handle_edge_cases(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 50_000),
        generate_random_text(0, 30_000),
        " " * 9_999 + "=" * 9_999,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids")
    encoded = bpe.encode(docs, tokenizer, keep=["doc_id", "token_ids"])
    assert_same_rows(
        encoded, [(doc_id, get_token_ids(library, text)) for doc_id, text in rows]
    )
    assert_same_rows(
        bpe.decode(encoded, tokenizer), [(doc_id, text or "") for doc_id, text in rows]
    )
    invalid_rows = [(1, None), (2, [-1, None, 64])]
    invalid_df = create_small_dataframe(
        spark, invalid_rows, "doc_id long, token_ids array<int>"
    )
    assert_same_rows(bpe.decode(invalid_df, tokenizer), [(1, ""), (2, "a")])


@pytest.mark.parametrize("chunk_bytes, overlap_bytes", [(61, 27), (700, 5)])
def test_token_counts_are_exact_across_chunk_boundaries(
    spark, tokenizer, library, chunk_bytes, overlap_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(seed, 10 * seed) for seed in range(60)),
        generate_text("long", 9_000),
    ]
    rows = [
        *enumerate(texts),
        (8, texts[8]),
        (8, texts[9]),
        (None, "漢" * 900),
        (None, " " * 999),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_bytes", "seam", "digest")
    expected = [
        (doc_id, len((text or "").encode()), len(get_token_ids(library, text)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(docs, tokenizer, chunk_bytes, overlap_bytes), expected
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    for transform in (bpe.encode, bpe.round_trip, count_tokens):
        assert transform(documents(spark, []), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_queries_match_reference(spark, small_dir, library):
    digests, counts = [], []
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        ids, content = (
            np.array(get_token_ids(library, row.text), "<u4"),
            row.text.encode(),
        )
        hashes = [hashlib.sha256(part).hexdigest() for part in (ids, content)]
        digests.append((row.doc_id, len(ids), *hashes))
        counts.append((row.doc_id, len(content), len(ids), len(ids) > 1024))
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), digests)
    assert_same_rows(queries.token_counts(spark, small_dir), counts)

"""Tests for tokenizers loaded from BPE rank files, using tiktoken as the reference."""

import base64
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from meterlake.llm.bpe import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS

# Pre-tokenization regex for byte-level BPE.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(small_dir, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    sample = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    texts = [
        text or ""
        for text in (*sample, *EDGE_CASE_TEXTS, "<|endoftext|> Привет, мир! こんにちは")
    ]

    tokenizer = Tokenizer.load(path)
    ids = tokenizer.encode(pa.array(texts)).ids()
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert tokenizer.decode(ids).to_pylist() == texts


def test_rejects_token_unreachable_by_merges(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        b"%b %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "own.tiktoken").write_bytes(b"".join(lines))
    with pytest.raises(ValueError, match="abc"):
        Tokenizer.load(tmp_path / "own.tiktoken")

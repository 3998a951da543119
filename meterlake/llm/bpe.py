"""Byte-level BPE using an inverted index of symbol pair positions.

Each task processes its partition in batches and stores a batch's distinct pieces (pre-tokens) in
one linked list of symbols. The index maps each mergeable pair to all of its positions. Merges are
applied in ascending rank order, at all positions at once, and newly formed pairs are added to the
index. Each rank therefore costs one vectorized step per batch, however many words it affects.

Token ids match the ``tokenizers`` library without added special tokens, truncation or padding.
Special token strings in the input are encoded as their ids. Rows are processed independently.
"""

import base64
import heapq
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    lookup_sorted,
    get_run_offsets,
)
from meterlake.llm.batches import map_rows, text_or_empty
from meterlake.llm.pieces import find_piece_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SEPARATOR_ID = -1
_PAIR_BATCH_SIZE = 1 << 17


class EncodedBatch(NamedTuple):
    """Tokenized texts: piece byte ``offsets``, per-text ``bounds`` and each piece's token ids."""

    offsets: np.ndarray
    bounds: np.ndarray
    distinct: np.ndarray
    ids_of_distinct: pa.ListArray

    def tokens_before(self) -> np.ndarray:
        """Return the cumulative token count at each piece offset."""
        return lengths_to_offsets(
            self.ids_of_distinct.value_lengths().to_numpy()[self.distinct]
        )

    def ids(self) -> pa.ListArray:
        """Return the token ids of each text."""
        piece_ids = self.ids_of_distinct.take(self.distinct)
        return to_list_array(
            piece_ids.values, piece_ids.offsets.to_numpy()[self.bounds]
        )


@dataclass(frozen=True)
class Tokenizer:
    """A BPE model: token bytes by id, ids by byte, and (left, right, merged) ids by merge rank."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Tokenizer":
        """Load a ``tokenizers`` byte-level BPE file, by default from ``TOKENIZER_DIR``.

        ``.tiktoken`` rank files are also supported. They define no special tokens or split
        pattern, so they must be built for the pattern in :mod:`meterlake.llm.pieces`.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        return (
            cls._from_ranks(path)
            if path.suffix == ".tiktoken"
            else cls._from_merges(path)
        )

    @classmethod
    def _from_ranks(cls, path: Path) -> "Tokenizer":
        entries = map(bytes.split, path.read_bytes().strip().splitlines())
        vocab = {base64.b64decode(token): int(rank) for token, rank in entries}
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        merges = [
            (*_find_last_merge(token, vocab), vocab[token])
            for token in tokens
            if len(token) > 1
        ]
        byte_ids = [vocab[bytes([byte])] for byte in range(256)]
        return cls(
            pa.array(tokens),
            np.array(byte_ids, np.int32),
            np.array(merges, np.int32),
            {},
        )

    @classmethod
    def _from_merges(cls, path: Path) -> "Tokenizer":
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}

        vocab = config["model"]["vocab"]
        specials = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        tokens |= {token_id: content for content, token_id in specials.items()}
        pairs = config["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in pairs]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
            ),
            np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            np.array(merges, np.int32),
            specials,
        )

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or -1 if it has no merge rule."""
        return lookup_sorted(
            *self._ranks_by_pair, _pack_pair_keys(left_ids, right_ids), -1
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, text_offsets = get_bytes_and_offsets(texts)
        offsets = find_piece_offsets(data, text_offsets, self.specials)
        pieces = to_binary_array(data, offsets).dictionary_encode()
        ids = PairIndex(self, pieces.dictionary).merged()
        return EncodedBatch(
            offsets, offsets.searchsorted(text_offsets), pieces.indices.to_numpy(), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode token ids, skipping null or unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.tokens)
        padded_vocab = pa.concat_arrays([self.tokens, pa.array([b""])])
        tokens = padded_vocab.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array((text.decode(errors="replace") for text in texts), pa.string())

    @cached_property
    def _ranks_by_pair(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            _pack_pair_keys(self.merges[:, 0], self.merges[:, 1]), return_index=True
        )


class PairIndex:
    """A linked list of symbols, with a separator after each piece, and pair positions by rank.

    Pairs invalidated by a merge are deleted lazily, when their rank is processed.
    """

    def __init__(self, tokenizer: Tokenizer, pieces: pa.BinaryArray) -> None:
        data, offsets = get_bytes_and_offsets(pieces)
        symbols = tokenizer.byte_ids[np.frombuffer(data, np.uint8)]
        for content, token_id in tokenizer.specials.items():
            if (piece_index := pieces.index(content).as_py()) >= 0:
                symbols[offsets[piece_index] : offsets[piece_index + 1]] = _SEPARATOR_ID
                symbols[offsets[piece_index]] = token_id
        self._tokenizer = tokenizer
        self._symbols = np.insert(symbols, offsets[1:], _SEPARATOR_ID)
        self._bounds = offsets + np.arange(len(offsets))
        self._next = np.arange(1, len(self._symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(self._symbols), _PAIR_BATCH_SIZE):
            self._enter(
                start
                + np.flatnonzero(
                    self._symbols[start:][:_PAIR_BATCH_SIZE] != _SEPARATOR_ID
                )
            )

    def merged(self) -> pa.ListArray:
        """Apply all merges in ascending rank order and return each piece's token ids."""
        while self._active:
            rank = heapq.heappop(self._active)
            positions = np.concatenate(self._positions.pop(rank), dtype=np.intp)
            self._merge(positions, *self._tokenizer.merges[rank].tolist())
        token_positions = np.flatnonzero(self._symbols != _SEPARATOR_ID)
        return to_list_array(
            self._symbols[token_positions], token_positions.searchsorted(self._bounds)
        )

    def _merge(
        self, positions: np.ndarray, left: int, right: int, merged_id: int
    ) -> None:
        symbols = self._symbols
        positions = positions[
            (symbols[positions] == left)
            & (symbols.take(self._next[positions]) == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._every_other(np.unique(positions))
        right_positions = self._next[positions]
        successors = self._next.take(right_positions)
        symbols[positions], symbols[right_positions] = merged_id, _SEPARATOR_ID
        self._next[positions], self._previous[successors] = successors, positions
        predecessors = self._previous[positions]
        self._enter(np.concatenate([predecessors[predecessors >= 0], positions]))

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, left to right, in each run of a repeated symbol."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at ``positions`` by rank."""
        ranks = self._tokenizer.ranks(
            self._symbols[positions], self._symbols.take(self._next[positions])
        )
        entries = _pack_pair_keys(ranks, positions)[ranks >= 0]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = get_run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[offsets[:-1]].tolist(), offsets, offsets[1:]):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])


def encode(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize ``text``, returning the ``keep`` columns and ``token_ids`` (empty for null text)."""

    def encode_batch(texts: pa.Array) -> list:
        return [tokenizer.encode(texts).ids()]

    return map_rows(docs, keep, [text_or_empty()], encode_batch, "token_ids array<int>")


def decode(
    df: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids``, including special tokens, returning the ``keep`` columns and ``text``.

    A null list decodes to an empty string; see also :meth:`Tokenizer.decode`.
    """
    ids_col = col("token_ids").cast("array<long>")
    return map_rows(
        df, keep, [ids_col], lambda ids: [tokenizer.decode(ids)], "text string"
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode ``text`` in one pass.

    Returns the ``keep`` columns, ``n_tokens``, ``token_bytes`` and ``decoded``. ``token_bytes``
    packs the ids as little-endian uint32, the format that training data loaders memory-map.
    Null text is treated as empty.
    """

    def round_trip_batch(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts).ids()
        packed = to_binary_array(
            ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
        )
        return [ids.value_lengths(), packed, tokenizer.decode(ids)]

    output_schema = "n_tokens long, token_bytes binary, decoded string"
    return map_rows(docs, keep, [text_or_empty()], round_trip_batch, output_schema)


def _pack_pair_keys(high_bits: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    return high_bits.astype(np.int64) << 32 | low_bits


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return the two ids that remain after applying all lower-ranked merges to a token's bytes."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        if min(pair_ranks) >= token_rank:
            raise ValueError(f"No merge of earlier tokens makes {token!r}")
        i = pair_ranks.index(min(pair_ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, model_options))
        and not any(
            added[option]
            for added in config["added_tokens"]
            for option in match_options
        )
    )

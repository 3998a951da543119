"""Tokenize a text column into words, and hash words and n-grams."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    get_parent_indices,
    ranges,
)

# Lookup tables indicating whether each byte value is part of a word.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word byte offsets into ``data``, with per-text word offsets in ``bounds``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes = NOT_WHITE_SPACE) -> "Words":
        # Padding separates the texts and makes an 8-byte read safe from any offset in a word.
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        data, text_offsets = get_bytes_and_offsets(padded)
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, starts, ends, starts.searchsorted(text_offsets), text_offsets[:-1]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes."""
        chunks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_word_idx = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_tail_chunks)
        offsets = 8 * ranges(1, num_tail_chunks)
        tail_chunks = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tail_hashes = mix64(mix64(tail_chunks) + offsets.view(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(num_tail_chunks)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64))

    def windows(self, widths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and first-word indices of each ``widths``-word window within a text."""
        window_counts = np.maximum(self.counts - widths + 1, 0)
        return get_parent_indices(window_counts), ranges(
            self.bounds[:-1], window_counts
        )

    def rabin_karp(
        self, window_starts: np.ndarray, widths: np.ndarray | int, base: int = HASH_BASE
    ) -> np.ndarray:
        """Compute polynomial rolling hashes in ``base`` modulo 2**64 for word windows of any width.

        Sliding a window adds one term and removes another, so its hash is the difference of two
        prefix sums, divided by the power of the base at the window's start.
        """
        num_words = len(self.starts)
        powers = np.cumprod(np.full(num_words, base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(num_words, pow(base, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return (
            prefix_sums[window_starts + widths] - prefix_sums[window_starts]
        ) * inverse_powers[window_starts]

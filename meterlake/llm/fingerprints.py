"""Rolling-hash fingerprints for comparing any two text spans in constant time.

A text's fingerprint is the array of its polynomial prefix hashes. A span's hash is the difference
of two prefix hashes, so the longest common extension (the length over which two texts match from
given positions) can be found by binary search. Positions are zero-based code point offsets, and
null text is treated as empty. Rows are processed independently.

Hashes are computed modulo three 32-bit primes, which makes accidental collisions negligible. The
bases are fixed, so the hashes are not collision-resistant against adversarial input.
"""

from collections.abc import Mapping, Sequence
from copy import copy
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from meterlake.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    get_parent_indices,
    ranges,
)
from meterlake.llm.batches import map_rows, text_or_empty

# The three largest primes below 2**32, and a base for each.
PRIMES = (4_294_967_291, 4_294_967_279, 4_294_967_231)
BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

# Matching code points required to realign two texts. Shorter matches often occur by chance.
ANCHOR_LENGTH = 16

_NO_POSITION = 1 << 62
_MODULI = np.array(PRIMES, np.uint64)[:, None]
_SLICE_BYTES = 1 << 20


class PrefixHashes:
    """Fingerprints for a text column, stored as one prefix array over the concatenated texts."""

    def __init__(self, texts: pa.Array) -> None:
        code_points = np.frombuffer(
            get_bytes_and_offsets(texts)[0].decode().encode("utf-32-le"), "<u4"
        )
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        powers = _compute_base_powers(len(code_points).bit_length())[
            :, : len(code_points) + 1
        ]
        # Add 1 so NUL affects the hash. Sums of 32-bit terms fit in uint64, so their modulo is deferred.
        self._sums = np.zeros((len(PRIMES), len(code_points) + 1), np.uint64)
        np.multiply(
            powers[:, :-1], code_points + 1, out=self._sums[:, 1:], dtype=np.uint64
        )
        self._sums %= _MODULI
        np.cumsum(self._sums, axis=1, out=self._sums)
        # base**-k = base**(n - k) / base**n, so one modular inverse per base is enough.
        self._falling_powers = powers[:, ::-1]
        inverses = [
            [pow(base, -len(code_points), prime)] for base, prime in zip(BASES, PRIMES)
        ]
        self._last_inverse = np.array(inverses, np.uint64)

    def span(self, at: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Return the three position-independent hashes of one span in each text."""
        starts = self._starts + at
        shifted = (self._sums[:, starts + lengths] - self._sums[:, starts]) % _MODULI
        return (
            shifted
            * self._falling_powers[:, starts]
            % _MODULI
            * self._last_inverse
            % _MODULI
        )

    def digests(self) -> list[str]:
        """Return a hex digest of each text's length and full-text hashes."""
        parts = np.vstack([self.lengths.view(np.uint64), self.span(0, self.lengths)])
        return [row.tobytes().hex() for row in parts.T.astype(">u4")]

    def extension(
        self,
        other: "PrefixHashes",
        at: np.ndarray,
        other_at: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return each text pair's longest common extension in code points, forwards or backwards."""
        max_lengths = (
            (at, other_at)
            if backwards
            else (self.lengths - at, other.lengths - other_at)
        )
        low = np.zeros_like(self.lengths)
        high = np.minimum(*max_lengths)
        while (low < high).any():
            mid = (low + high + 1) // 2
            offset = mid * backwards
            is_match = (
                self.span(at - offset, mid) == other.span(other_at - offset, mid)
            ).all(axis=0)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def likeness(self, other: "PrefixHashes") -> np.ndarray:
        """Return similarity as the fraction of the longer text matched in order; 1 if both are empty.

        Matches are the common prefix, the common suffix and the matching spans in between. After a
        mismatch, matching resumes at the nearest ``ANCHOR_LENGTH`` equal code points, at any distance.
        """
        zeros = np.zeros_like(self.lengths)
        prefix_len = self.extension(other, zeros, zeros)
        suffix_len = self.extension(other, self.lengths, other.lengths, backwards=True)
        min_len, max_len = np.sort([self.lengths, other.lengths], axis=0)
        suffix_len = np.minimum(suffix_len, min_len - prefix_len)
        total_matched = (
            prefix_len
            + suffix_len
            + self._shared_between(other, prefix_len, suffix_len)
        )
        return np.where(max_len > 0, total_matched / np.maximum(max_len, 1), 1.0)

    def _shared_between(
        self, other: "PrefixHashes", prefix_len: np.ndarray, suffix_len: np.ndarray
    ) -> np.ndarray:
        """Count the matching code points between each pair's common prefix and suffix."""
        text_starts = np.stack([self._starts, other._starts])
        at = text_starts + prefix_len
        stops = text_starts + [self.lengths, other.lengths] - suffix_len
        anchors = _AnchorIndex(self._anchor_hashes, other._anchor_hashes, at, stops)
        total_matched = np.zeros_like(prefix_len)
        rows = np.arange(len(prefix_len))
        while len(rows):
            at = anchors.nearest(at, stops)
            has_anchor = at[1] < _NO_POSITION
            rows = rows[has_anchor]
            at = at[:, has_anchor]
            stops = stops[:, has_anchor]
            match_len = self._cut(at[0], stops[0]).extension(
                other._cut(at[1], stops[1]), 0, 0
            )
            # Anchor lookup uses truncated hashes, so verify each match with the extension.
            is_verified = match_len >= ANCHOR_LENGTH
            total_matched[rows] += match_len * is_verified
            at += np.where(is_verified, match_len, [[1], [0]])
        return total_matched

    def _cut(self, starts: np.ndarray, stops: np.ndarray) -> "PrefixHashes":
        """Return a view that treats the given spans of the prefix array as separate texts."""
        spans = copy(self)
        spans._starts, spans.lengths = starts, stops - starts
        return spans

    @cached_property
    def _anchor_hashes(self) -> np.ndarray:
        """Two hashes of each sliding window of ``ANCHOR_LENGTH`` code points, packed as a uint64."""
        hashes = self._sums[:2, ANCHOR_LENGTH:] - self._sums[:2, :-ANCHOR_LENGTH]
        hashes %= _MODULI[:2]
        for factor in (
            self._falling_powers[:2, : hashes.shape[1]],
            self._last_inverse[:2],
        ):
            hashes *= factor
            hashes %= _MODULI[:2]
        return hashes[0] << 32 | hashes[1]


class _AnchorIndex:
    """An index of the positions at which text pairs can be realigned.

    ``at`` and ``stops`` bound the pairs in the two prefix arrays, with one row per array. Each key
    is an anchor's hash with its position in the low bits, so a single binary search finds its next
    occurrence.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        other_hashes: np.ndarray,
        at: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        self._low = np.uint64((1 << int(stops.max(initial=0)).bit_length()) - 1)
        counts = np.maximum(stops - at - ANCHOR_LENGTH + 1, 0)
        keys, other_keys = (
            np.sort(side_hashes[positions] & ~self._low | positions.view(np.uint64))
            for side_hashes, positions in zip(
                (hashes, other_hashes), map(ranges, at, counts)
            )
        )
        self._others = np.append(other_keys, ~np.uint64(0))
        positions = (keys & self._low).view(np.int64)
        rows = get_parent_indices(np.diff(stops[0], prepend=0))[positions]
        self._places = np.sort(
            positions[self._next(keys, at[1, rows], stops[1, rows]) < _NO_POSITION]
        )
        self._hashes = hashes[self._places]

    def nearest(self, at: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Find each pair's common anchor skipping the fewest total code points, or ``_NO_POSITION``."""
        best = np.stack([stops[0], np.full_like(stops[1], _NO_POSITION)])
        cursors, ends = self._places.searchsorted([at[0], stops[0]])
        rows = np.flatnonzero(cursors < ends)
        batch_size = ANCHOR_LENGTH
        while len(rows):
            counts = np.minimum(ends[rows] - cursors[rows], batch_size)
            candidates = ranges(cursors[rows], counts)
            pairs = np.repeat(rows, counts)
            other_positions = self._next(
                self._hashes[candidates], at[1, pairs], stops[1, pairs]
            )
            matches = np.stack([self._places[candidates], other_positions])
            matches = matches[
                :,
                np.lexsort((matches.sum(axis=0), pairs))[
                    lengths_to_offsets(counts)[:-1]
                ],
            ]
            is_closer = matches.sum(axis=0) < best[:, rows].sum(axis=0)
            best[:, rows[is_closer]] = matches[:, is_closer]
            cursors[rows] += counts
            rows = rows[cursors[rows] < ends[rows]]
            batch_size = 2 * batch_size
            rows = rows[
                self._places[cursors[rows]] + at[1, rows] < best[:, rows].sum(axis=0)
            ]
        return best

    def _next(
        self, hashes: np.ndarray, at: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return each hash's first in-bounds position in the other array, or ``_NO_POSITION``."""
        keys = self._others[
            self._others.searchsorted(hashes & ~self._low | at.view(np.uint64))
        ]
        positions = (keys & self._low).view(np.int64)
        is_match = (keys ^ hashes) <= self._low
        return np.where(
            is_match & (positions + ANCHOR_LENGTH <= stops), positions, _NO_POSITION
        )


def fingerprint(
    docs: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_chars`` and a ``fingerprint`` shared by identical texts.

    ``compare_with`` maps names to text columns. Each entry adds ``<name>_fingerprint`` and
    ``near_<name>``, that column's similarity to ``text`` (see :meth:`PrefixHashes.likeness`).
    """
    compare_with = compare_with or {}

    def fingerprint_batch(texts: pa.Array, *other_texts: pa.Array) -> list:
        hashes = PrefixHashes(texts)
        columns = [hashes.lengths, hashes.digests()]
        for other_hashes in map(PrefixHashes, other_texts):
            columns += other_hashes.digests(), hashes.likeness(other_hashes)
        return columns

    comparison_fields = (
        f", {name}_fingerprint string, near_{name} double" for name in compare_with
    )
    output_schema = "n_chars long, fingerprint string" + "".join(comparison_fields)
    input_cols = [text_or_empty(name) for name in ("text", *compare_with.values())]
    return map_rows(
        docs, keep, input_cols, fingerprint_batch, output_schema, _SLICE_BYTES
    )


def longest_common_extensions(
    pairs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the match lengths around ``at`` in ``text`` and ``other_at`` in ``other_text``.

    Returns the ``keep`` columns and the number of matching code points ``before`` and ``after``
    the positions. Spans starting there are equal if their length is at most ``after``. Null
    positions default to 0, and out-of-range positions are clamped to the text bounds.
    """

    def compute_extensions(
        texts: pa.Array, other_texts: pa.Array, at: pa.Array, other_at: pa.Array
    ) -> list:
        hashes = PrefixHashes(texts)
        other_hashes = PrefixHashes(other_texts)
        positions = at.to_numpy().clip(0, hashes.lengths), other_at.to_numpy().clip(
            0, other_hashes.lengths
        )
        return [
            hashes.extension(other_hashes, *positions, backwards)
            for backwards in (True, False)
        ]

    position_cols = [
        coalesce(col(name).cast("long"), lit(0)) for name in ("at", "other_at")
    ]
    input_cols = [text_or_empty(), text_or_empty("other_text"), *position_cols]
    return map_rows(
        pairs,
        keep,
        input_cols,
        compute_extensions,
        "before long, after long",
        _SLICE_BYTES,
    )


@lru_cache(maxsize=3)
def _compute_base_powers(doublings: int) -> np.ndarray:
    """Return the first ``2 ** doublings`` powers of each base, modulo its prime."""
    powers = np.ones_like(_MODULI)
    multiplier = np.array(BASES, np.uint64)[:, None]
    for _ in range(doublings):
        powers = np.hstack([powers, powers * multiplier % _MODULI])
        multiplier = multiplier * multiplier % _MODULI
    return powers.astype(np.uint32)

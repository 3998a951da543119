"""Detect benchmark contamination in training text, allowing for word substitutions.

A spaced seed hashes the words at the 1s of a mask and ignores those at its 0s. The masks guarantee
that at least one seed avoids all allowed substitutions, wherever they fall in a window. Document
seeds are joined to benchmark seeds, and each candidate match is verified against the surrounding
words. A Bloom filter of the benchmark seeds prunes nearly all non-matching seeds before the join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, shiftright

from meterlake.llm.arrays import to_list_array, mix64
from meterlake.llm.batches import select_docs_with_id, map_slices, text_or_empty
from meterlake.llm.words import HASH_BASE, LETTERS_AND_DIGITS, Words
from meterlake.session import stored

# The Bloom filter is broadcast, so it is capped at 32 MB. Past the cap, false positives increase.
MAX_FILTER_BITS = 1 << 28

_FILTER_BITS_PER_SEED = 64
_FILTER_SHIFTS = (0, 18, 36)
_SLICE_BYTES = 1 << 20
_SEED_SCHEMA_TEMPLATE = (
    "seed long, {0}_id long, {0}_at long, {0}_words long, {0}_context array<int>"
)


@dataclass(frozen=True)
class MatchTolerance:
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    Shorter benchmark items must match in full, with proportionally fewer substitutions. Items
    under ``min_words`` words are too short for the masks and must match exactly.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("111111", "11010111", "11101011")

    def __post_init__(self) -> None:
        if not 0 < self.min_words <= self.window <= 32:
            raise ValueError("Expected 0 < min_words <= window <= 32")
        for length in range(self.min_words, self.window + 1):
            seeds = [
                {start + i for i, bit in enumerate(mask) if bit == "1"}
                for mask in self.masks
                for start in range(length - len(mask) + 1)
            ]
            for mismatches in combinations(
                range(length), length * self.substitutions // self.window
            ):
                if not any(seed.isdisjoint(mismatches) for seed in seeds):
                    raise ValueError(
                        f"The masks miss {length} words that differ at {mismatches}"
                    )

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window containing it."""
        return self.window - min(map(len, self.masks))


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``first_word`` and ``end_word`` (the document span
    covering the overlaps), ``item_share`` (the fraction of the item's windows that matched) and
    ``substitutions`` (the minimum over those windows). Words are runs of letters and digits, and
    matching is case-insensitive.

    Null and empty texts never match, and duplicate input rows add no output rows. Documents with
    a null id are skipped; items with a null id are grouped under a null ``item_id``.
    """
    items = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    item_seeds = stored(
        map_slices(
            items,
            partial(_extract_item_seeds, tolerance),
            _SEED_SCHEMA_TEMPLATE.format("item"),
            _SLICE_BYTES,
        )
    )
    short_items = item_seeds.select("item_words").filter(
        f"item_words < {tolerance.min_words}"
    )
    lengths = [length for [length] in short_items.distinct().collect()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    extract_candidates = partial(
        _extract_seeds,
        tolerance,
        lengths,
        lambda seeds, _: _probe_bloom_filter(bloom_filter.value, seeds),
    )
    doc_seeds = map_slices(
        select_docs_with_id(docs),
        extract_candidates,
        _SEED_SCHEMA_TEMPLATE.format("doc"),
        _SLICE_BYTES,
    )
    return (
        _verify_windows(doc_seeds.join(item_seeds, "seed"), tolerance)
        .groupBy("doc_id", "item_id")
        .agg(
            F.min("doc_start").alias("first_word"),
            expr("max(doc_start + width)").alias("end_word"),
            expr("size(collect_set(item_start)) / max(item_windows)").alias(
                "item_share"
            ),
            F.min("substitutions").alias("substitutions"),
        )
    )


def without_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows whose ``doc_id`` overlaps the benchmark. Rows with a null id are kept."""
    contaminated_ids = benchmark_overlaps(docs, benchmark, tolerance).select("doc_id")
    return docs.join(stored(contaminated_ids), "doc_id", "left_anti").select(docs["*"])


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Case-fold (ß becomes ss, as it uppercases to SS) and map non-ASCII punctuation to spaces."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return pc.replace_substring_regex(casefolded, r"[^\x00-\x7F\pL\pM\pN]", " ")


def _extract_item_seeds(
    tolerance: MatchTolerance, ids: pa.Array, texts: pa.Array
) -> tuple:
    """Extract all spaced seeds from long items and one full-length seed from each short item."""
    word_counts = Words.of(_normalize_texts(texts), LETTERS_AND_DIGITS).counts
    exact_lengths = np.repeat(
        np.where(word_counts < tolerance.min_words, word_counts, 0), word_counts
    )

    def select_seeds(seeds: np.ndarray, length: int) -> np.ndarray:
        return np.flatnonzero(exact_lengths[: len(seeds)] == length)

    return _extract_seeds(
        tolerance, range(1, tolerance.min_words), select_seeds, ids, texts
    )


def _extract_seeds(
    tolerance: MatchTolerance,
    lengths: Sequence[int],
    choose: Callable[[np.ndarray, int], np.ndarray],
    ids: pa.Array,
    texts: pa.Array,
) -> tuple:
    """Extract the seeds selected by ``choose``, each with the hashes of its surrounding words.

    In addition to spaced seeds, contiguous seeds of the given ``lengths`` cover short items.
    ``choose`` receives each mask's seeds and length (0 if spaced) and returns the indices to keep.
    """
    words = Words.of(_normalize_texts(texts), LETTERS_AND_DIGITS)
    masks = [(mask_id, mask, 0) for mask_id, mask in enumerate(tolerance.masks)]
    masks += [
        (len(tolerance.masks) + length, "1" * length, length) for length in lengths
    ]
    selected = []
    for mask_id, mask, length in masks:
        seeds = np.full(max(len(words.hashes) - len(mask) + 1, 0), mask_id, np.uint64)
        for offset in (i for i, bit in enumerate(mask) if bit == "1"):
            seeds *= HASH_BASE
            seeds += words.hashes[offset : offset + len(seeds)]
        seeds = mix64(seeds).view(np.int64)
        positions = choose(seeds, length)
        rows = words.bounds.searchsorted(positions, "right") - 1
        within_text = positions + len(mask) <= words.bounds[rows + 1]
        selected.append(np.stack([seeds[positions], rows, positions])[:, within_text])
    seeds, rows, positions = np.concatenate(selected, axis=1)
    context_offsets = np.arange(-tolerance.reach, tolerance.window)
    context = words.hashes.astype(np.int32).take(
        positions[:, None] + context_offsets, mode="clip"
    )
    contexts = to_list_array(
        context.ravel(), len(context_offsets) * np.arange(len(positions) + 1)
    )
    return (
        seeds,
        ids.take(rows),
        positions - words.bounds[rows],
        words.counts[rows],
        contexts,
    )


def _select_all_seeds(seeds: np.ndarray) -> np.ndarray:
    return np.arange(len(seeds))


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds as an array of 64-bit cells."""
    target_bits = _FILTER_BITS_PER_SEED * max(item_seeds.count(), 1)
    num_bits = min(1 << target_bits.bit_length(), MAX_FILTER_BITS)
    bit_indices = [
        shiftright("seed", shift).bitwiseAND(num_bits - 1) for shift in _FILTER_SHIFTS
    ]
    nonzero_cells = (
        item_seeds.select(explode(array(*bit_indices)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(bitset: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that the Bloom filter might contain."""
    positions = _select_all_seeds(seeds)
    for shift in _FILTER_SHIFTS:
        bit_indices = seeds >> shift & (64 * len(bitset) - 1)
        hits = np.flatnonzero(
            (bitset[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
        )
        positions, seeds = positions[hits], seeds[hits]
    return positions


def _verify_windows(candidates: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return the candidate windows that fit in both texts and meet the substitution limit."""
    window = tolerance.window
    lookback = tolerance.reach
    mismatch_mask_sql = " + ".join(
        f"if(doc_context[{i}] = item_context[{i}], 0L, {1 << i}L)"
        for i in range(lookback + window)
    )
    window_mask_sql = (
        f"shiftright(differences, {lookback} - back) & (shiftleft(1L, width) - 1)"
    )
    return (
        candidates.selectExpr(
            "*",
            f"{mismatch_mask_sql} AS differences",
            f"int(least({window}, item_words)) AS width",
        )
        .selectExpr("*", f"explode(sequence(0, {lookback})) AS back")
        .selectExpr(
            "*",
            "doc_at - back AS doc_start",
            "item_at - back AS item_start",
            "item_words - width + 1 AS item_windows",
            f"bit_count({window_mask_sql}) AS substitutions",
        )
        .filter(f"width >= {tolerance.min_words} OR substitutions = 0")
        .filter("doc_start BETWEEN 0 AND doc_words - width")
        .filter("item_start BETWEEN 0 AND item_words - width")
        .filter(f"substitutions * {window} <= width * {tolerance.substitutions}")
    )

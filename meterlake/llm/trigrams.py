"""Token ID assignment for an open vocabulary, and shard keys for trigram counts.

The most frequent words get IDs by frequency rank, which keeps most IDs small. All other words are
rare and use 40 bits of their hash as the ID, so the vocabulary is unbounded and never stored in
full. Whether a word is common affects only how its counts are sharded, not their values.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from meterlake.llm.arrays import Groups, lengths_to_offsets, get_parent_indices, ranges
from meterlake.llm.batches import map_slices
from meterlake.llm.words import HASH_BASE, Words
from meterlake.session import Store

COMMON_WORDS = 1 << 15

UNSEEN, START, END, _FIRST_WORD = range(4)
COMMON_IDS = 1 << 16
# Sentinel ID that is never assigned to a word; marks n-gram records with fewer than three words.
NO_WORD = COMMON_IDS - 1

_HOT_IDS = 1 << 8
_RARE_ID_BITS = 40
_SIGNED_BASE = HASH_BASE - (1 << 64)


@dataclass(frozen=True)
class Numbering:
    """Maps words to token IDs. ``common`` holds the common words' hashes, by frequency rank."""

    common: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, vocab_size: int, store: Store) -> "Numbering":
        """Select up to ``vocab_size`` common words; words tied across the cutoff count as rare."""
        if not 0 < vocab_size <= NO_WORD - _FIRST_WORD:
            raise ValueError("The ids of common words must fit in 16 bits")

        def count_words(texts: pa.Array) -> tuple:
            return np.unique(Words.of(texts).hashes.view(np.int64), return_counts=True)

        partial_counts = map_slices(texts, count_words, "word long, n long")
        word_counts = store(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
        )
        histogram = (
            word_counts.groupBy("n")
            .count()
            .orderBy(desc("n"))
            .limit(vocab_size + 1)
            .toArrow()
        )
        cutoff = (
            histogram["n"]
            .to_numpy()[np.cumsum(histogram["count"].to_numpy()) > vocab_size]
            .max(initial=0)
        )
        common = word_counts.filter(col("n") > int(cutoff)).toArrow()
        return cls(
            common.sort_by([("n", "descending"), ("word", "ascending")])[
                "word"
            ].to_numpy()
        )

    def trigrams(
        self, texts: pa.Array, hide_stutters: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return the row index and three token IDs of each trigram.

        One trigram ends at every token, including each text's ``START`` and ``END`` markers.
        With ``hide_stutters``, a word equal to the previous two is masked as ``UNSEEN``.
        """
        words = Words.of(texts)
        ranks = pc.index_in(
            words.hashes.view(np.int64), pa.array(self.common)
        ).fill_null(-1)
        ranks = ranks.to_numpy()
        offsets = lengths_to_offsets(words.counts + 2)
        rare_ids = np.maximum(words.hashes >> 64 - _RARE_ID_BITS, COMMON_IDS).view(
            np.int64
        )
        w = np.full(offsets[-1], END, np.int64)
        w[offsets[:-1]] = START
        w[ranges(offsets[:-1] + 1, words.counts)] = np.where(
            ranks < 0, rare_ids, _FIRST_WORD + ranks
        )
        if hide_stutters:
            w[2:][(w[2:] == w[1:-1]) & (w[2:] == w[:-2])] = UNSEEN
        v = np.roll(w, 1)
        v[offsets[:-1]] = START
        u = np.roll(v, 1)
        u[offsets[:-1]] = START
        return get_parent_indices(words.counts + 2), u, v, w


def is_rare(word_ids: np.ndarray) -> np.ndarray:
    return word_ids >= COMMON_IDS


def is_hot_bigram(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Flag potential hot keys: a very frequent bigram must consist of two top-ranked words."""
    return (first | second) < _HOT_IDS


def hot_bigram_index(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the index of each hot bigram in :func:`hot_pairs`."""
    return first * _HOT_IDS + second


def hot_pairs() -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second word IDs of all hot bigrams."""
    return np.divmod(np.arange(_HOT_IDS**2), _HOT_IDS)


def key(*word_ids: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    return reduce(lambda acc, ids: acc * _SIGNED_BASE + ids, word_ids)


def bigram_shard_key(
    first: np.ndarray, second: np.ndarray, neighbour: np.ndarray | int
) -> np.ndarray:
    """Return the shard key for a bigram and its preceding or following word.

    Bigrams ending in the same rare word are co-located, as are all neighbours of a bigram. Hot
    bigrams are instead salted by neighbour to avoid skew, since almost any word can adjoin them.
    """
    bigram_hash = key(first, second)
    shard_key = np.where(
        is_hot_bigram(first, second), key(bigram_hash, neighbour), bigram_hash
    )
    return np.where(is_rare(second), second, shard_key)


def sum_ngram_counts(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum counts per distinct n-gram. Takes and returns word ID columns followed by counts."""
    *word_ids, counts = columns
    groups = Groups.of(key(*word_ids))
    first_indices = groups.heads
    return *(ids[first_indices] for ids in word_ids), groups.reduce(np.add, counts)

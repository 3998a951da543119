"""Train a trigram language model with interpolated, modified Kneser-Ney smoothing.

The probability of a word ``w`` given the preceding words ``u`` and ``v`` is

    p(w | u v) = backoff(u v) * (boost(u v w) + p(w | v))
    p(w | v)   = backoff(v)   * (boost(v w)   + p(w))

A context's discount mass is the total that discounting subtracts from its count. Its backoff weight
is that mass divided by its count, and an n-gram's boost is its discounted count divided by that
mass. Lower orders use continuation counts: the number of distinct words that precede an n-gram.

The model includes every unigram, bigram and trigram in the training corpus. Trigrams are sharded
so that counts for rare words and most bigrams can be derived within a shard. Common words and hot
bigrams have too many trigrams for one shard, so their aggregates are stored in fixed-size tables
that are sent to every task.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.llm.arrays import Groups
from meterlake.llm.batches import map_slices, text_or_empty
from meterlake.llm.shards import PACK_SCHEMA, Shards, estimate_shard_count
from meterlake.llm.trigrams import (
    COMMON_IDS,
    COMMON_WORDS,
    NO_WORD,
    START,
    Numbering,
    bigram_shard_key,
    hot_bigram_index,
    is_hot_bigram,
    is_rare,
    key,
    sum_ngram_counts,
)
from meterlake.session import Store, scratch_tables, stored

# The unigram discount mass is spread uniformly over the vocabulary plus this many unseen words.
UNKNOWN_WORDS = 10_000_000
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

NgramStats = dict[str, np.ndarray]


class Sums(NamedTuple):
    """Continuation count, discount mass and backoff weight per common word or hot bigram."""

    counts: np.ndarray
    freed: np.ndarray
    backoff: np.ndarray

    @classmethod
    def of(cls, stats: NgramStats, prefix: str, order_discounts: np.ndarray) -> "Sums":
        totals = stats[f"{prefix}_followed"]
        discount_mass = sum(
            order_discounts[k] * stats[f"{prefix}_followed_{k}"] for k in (1, 2, 3)
        )
        discount_mass[totals == 0] = 1
        return cls(
            stats[f"{prefix}_preceded"],
            discount_mass,
            discount_mass / np.maximum(totals, 1),
        )


@dataclass(frozen=True)
class Smoothing:
    """Global smoothing parameters across all shards. ``discounts`` is indexed by order and count."""

    discounts: dict[int, np.ndarray]
    common_words: Sums
    hot_pairs: Sums
    n_pairs: int
    even_share: float

    @classmethod
    def of(cls, stats: NgramStats) -> "Smoothing":
        common_counts = np.minimum(stats["word_preceded"], 5)
        unigram_hist = stats["rare_words_by_count"][:6] + np.bincount(
            common_counts[common_counts > 0], minlength=6
        )
        histograms = {
            1: unigram_hist,
            2: stats["pairs_by_count"],
            3: stats["trigrams_by_count"],
        }
        discounts_by_order = {
            order: discounts(hist) for order, hist in histograms.items()
        }
        discount_mass = (
            unigram_hist @ discounts_by_order[1].take(np.arange(6), mode="clip") or 1
        )
        return cls(
            discounts_by_order,
            Sums.of(stats, "word", discounts_by_order[2]),
            Sums.of(stats, "pair", discounts_by_order[3]),
            n_pairs=histograms[2].sum() or 1,
            even_share=discount_mass / (unigram_hist.sum() + UNKNOWN_WORDS),
        )

    def taken(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count."""
        return self.discounts[order].take(counts, mode="clip")

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts - self.taken(order, counts)

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return (self.kept(1, counts) + self.even_share) / self.n_pairs


@dataclass(frozen=True)
class LanguageModel:
    """A trained trigram model. Each packed record in ``entries`` has three ids and two values:

    - ``u v w``: the boost and 0. If ``v`` is rare, the boost is divided by ``v``'s backoff weight
      and the second value is ``v``'s discount mass;
    - ``NO_WORD v w``: the backoff weight of a non-hot bigram that occurs more than once;
    - ``NO_WORD NO_WORD w``: the backoff weight of a rare word.
    """

    numbering: Numbering
    smoothing: Smoothing
    shards: Shards
    entries: DataFrame


def train(
    corpus: DataFrame, common_words: int = COMMON_WORDS, keep: Store = stored
) -> LanguageModel:
    """Train a model on the ``text`` column, ignoring null and blank values.

    Text is tokenized on ASCII whitespace, preserving case and punctuation. ``common_words`` only
    affects how the work is partitioned, not the probabilities.
    """
    spark = corpus.sparkSession
    with scratch_tables(spark) as store:
        with scratch_tables(spark) as staging_store:
            texts = staging_store(
                corpus.select(text_or_empty()).filter(col("text").rlike(r"\S"))
            )
            numbering = Numbering.of(texts, common_words, staging_store)
            # These records are twice the usual width, so double the shard count.
            count_shards = Shards(
                estimate_shard_count(texts, weight=2), (np.int64,) * 4
            )
            partial_counts = map_slices(
                texts, partial(_shard_trigrams, count_shards, numbering), PACK_SCHEMA
            )
            trigrams = store(
                count_shards.reduce(
                    partial_counts,
                    partial(_aggregate_by_context, count_shards),
                    PACK_SCHEMA,
                )
            )
        smoothing = Smoothing.of(_compute_ngram_stats(count_shards, trigrams))
        entry_shards = Shards(count_shards.count, (np.int64,) * 3 + (np.float32,) * 2)
        entries = keep(
            count_shards.reduce(
                trigrams,
                partial(_compute_model_entries, entry_shards, smoothing),
                PACK_SCHEMA,
            )
        )
    return LanguageModel(numbering, smoothing, entry_shards, entries)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from a histogram of n-gram counts."""
    n = counts_of_counts[1:5]
    if n.all():
        k = np.arange(1, 4)
        estimated = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimated > 0).all():
            return np.append(0, estimated)
    return np.array(FALLBACK_DISCOUNTS)


def _shard_trigrams(shards: Shards, numbering: Numbering, texts: pa.Array) -> tuple:
    _, u, v, w = numbering.trigrams(texts)
    u, v, w = (ids[w != START] for ids in (u, v, w))
    *word_ids, counts = sum_ngram_counts(u, v, w, np.ones_like(w))
    return shards.deal(key(*word_ids), *word_ids, counts)


def _aggregate_by_context(shards: Shards, *trigrams: np.ndarray) -> tuple:
    u, v, w, counts = _sort_by_middle_word(*sum_ngram_counts(*trigrams))
    return shards.deal(bigram_shard_key(u, v, w), u, v, w, counts)


def _sort_by_middle_word(*columns: np.ndarray) -> list[np.ndarray]:
    """Sort trigram records by their middle word to improve compression."""
    order = np.argsort(columns[1])
    return [column[order] for column in columns]


def _compute_ngram_stats(shards: Shards, trigrams: DataFrame) -> NgramStats:
    """Aggregate global n-gram statistics into arrays indexed by count, common word or hot bigram."""
    bigram_shards = Shards(shards.count, (np.int64,) * 3)

    def shard_suffixes(
        _u: np.ndarray, v: np.ndarray, w: np.ndarray, _counts: np.ndarray
    ) -> tuple:
        v, w, counts = sum_ngram_counts(v, w, np.ones_like(w))
        return bigram_shards.deal(bigram_shard_key(v, w, NO_WORD), v, w, counts)

    def build_stat_rows(stats_fn, *records: np.ndarray) -> list:
        rows = [
            (
                np.full(np.count_nonzero(sums), stat_names.index(name)),
                *sums.nonzero(),
                sums[sums != 0],
            )
            for name, sums in stats_fn(*records).items()
        ]
        return [np.concatenate(column).astype(np.int64) for column in zip(*rows)]

    schema = "tally long, at long, n long"
    empty_columns = np.zeros((4, 0), np.int64)
    stat_names = [
        *_compute_trigram_stats(*empty_columns),
        *_compute_bigram_stats(*empty_columns[1:]),
    ]
    suffixes = shards.scan(trigrams, shard_suffixes, PACK_SCHEMA)
    totals = (
        shards.scan(trigrams, partial(build_stat_rows, _compute_trigram_stats), schema)
        .union(
            bigram_shards.reduce(
                suffixes, partial(build_stat_rows, _compute_bigram_stats), schema
            )
        )
        .groupBy("tally", "at")
        .sum("n")
    )
    stat_ids, indices, sums = (column.to_numpy() for column in totals.toArrow().columns)
    table = np.zeros((len(stat_names), COMMON_IDS), np.int64)
    table[stat_ids, indices] = sums
    return dict(zip(stat_names, table))


def _compute_trigram_stats(
    u: np.ndarray, v: np.ndarray, w: np.ndarray, counts: np.ndarray
) -> NgramStats:
    has_hot_prefix = is_hot_bigram(u, v)
    has_hot_suffix = is_hot_bigram(v, w)
    return {
        "trigrams_by_count": np.bincount(np.minimum(counts, 5)),
        "pair_preceded": np.bincount(hot_bigram_index(v, w)[has_hot_suffix]),
        **_compute_context_stats(
            "pair", hot_bigram_index(u, v)[has_hot_prefix], counts[has_hot_prefix]
        ),
    }


def _compute_bigram_stats(*endings: np.ndarray) -> NgramStats:
    v, w, counts = sum_ngram_counts(*endings)
    has_common_prefix = ~is_rare(v)
    has_rare_suffix = is_rare(w)
    _, rare_counts = np.unique(w[has_rare_suffix], return_counts=True)
    return {
        "pairs_by_count": np.bincount(np.minimum(counts, 5)),
        "rare_words_by_count": np.bincount(np.minimum(rare_counts, 5)),
        "word_preceded": np.bincount(w[~has_rare_suffix]),
        **_compute_context_stats(
            "word", v[has_common_prefix], counts[has_common_prefix]
        ),
    }


def _compute_context_stats(
    prefix: str, contexts: np.ndarray, counts: np.ndarray
) -> NgramStats:
    """Return each context's total count and its number of next words with counts 1, 2 and 3+."""
    capped = np.minimum(counts, 3)
    by_count = {
        f"{prefix}_followed_{k}": np.bincount(contexts[capped == k]) for k in (1, 2, 3)
    }
    return {f"{prefix}_followed": np.bincount(contexts, counts), **by_count}


def _compute_model_entries(
    entries: Shards, smoothing: Smoothing, *trigrams: np.ndarray
) -> tuple:
    """Compute the model entries for the trigrams whose contexts are assigned to one shard."""
    u, v, w, counts = _sort_by_middle_word(*trigrams)
    context_groups = Groups.of(key(u, v))
    is_hot = is_hot_bigram(u, v)
    context_discount_mass = context_groups.reduce(np.add, smoothing.taken(3, counts))
    context_counts = context_groups.reduce(np.add, counts)
    discount_mass = context_groups.spread(context_discount_mass)
    discount_mass[is_hot] = smoothing.hot_pairs.freed[hot_bigram_index(u, v)[is_hot]]
    boosts = smoothing.kept(3, counts) / discount_mass
    middle_discount_mass = np.zeros(len(v))

    rare_rows = np.flatnonzero(is_rare(v))
    suffix_groups = Groups.of(key(v[rare_rows], w[rare_rows]))
    middle_words = v[rare_rows[suffix_groups.heads]]
    word_groups = Groups.of(middle_words)
    word_discount_mass = word_groups.reduce(
        np.add, smoothing.taken(2, suffix_groups.sizes)
    )
    word_backoffs = word_discount_mass / word_groups.reduce(np.add, suffix_groups.sizes)
    boosts[rare_rows] /= suffix_groups.spread(word_groups.spread(word_backoffs))
    middle_discount_mass[rare_rows] = suffix_groups.spread(
        word_groups.spread(word_discount_mass)
    )

    needs_entry = (context_counts > 1) & ~is_hot[context_groups.heads]
    entry_rows = context_groups.heads[needs_entry]
    entries_by_order = (
        (u, v, w, boosts, middle_discount_mass),
        np.broadcast_arrays(
            NO_WORD,
            u[entry_rows],
            v[entry_rows],
            (context_discount_mass / context_counts)[needs_entry],
            0,
        ),
        np.broadcast_arrays(
            NO_WORD, NO_WORD, middle_words[word_groups.heads], word_backoffs, 0
        ),
    )
    return entries.hold(*map(np.concatenate, zip(*entries_by_order)))

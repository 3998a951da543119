"""Score documents with a Kneser-Ney model by joining their trigrams to the model's shards.

A trigram ``u v w`` is routed to the shard that owns the bigram ``v w``. That shard doesn't have the
backoff weights of the trigram's own contexts, but it has those that apply to the next word. Each
trigram therefore contributes the factor

    (boost(u v w) / backoff(v) + boost(v w) + p(w)) * backoff(v w) * backoff(w)

and the product of these factors over a whole text is the text's probability.
"""

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from meterlake.llm.arrays import Groups, lookup_sorted, mix64, totals
from meterlake.llm.batches import make_batch_builder, select_docs_with_id, map_slices
from meterlake.llm.kneser_ney import LanguageModel, Smoothing
from meterlake.llm.shards import PACK_SCHEMA, Salting, Shards, estimate_shard_count
from meterlake.llm.trigrams import (
    END,
    NO_WORD,
    START,
    bigram_shard_key,
    hot_pairs,
    is_hot_bigram,
    is_rare,
    key,
)
from meterlake.session import stored

PASSES = 3

# Costs (negative log-probabilities) are summed as integers so results don't depend on partitioning.
_UNITS_PER_NAT = 1 << 16


def perplexities(
    docs: DataFrame, model: LanguageModel, passes: int = PASSES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``perplexity`` (including the end token) per document.

    A word that repeats the previous two is scored as unseen; otherwise any common word repeated
    many times would have the perplexity of prose. Rows with the same id are scored together.
    Rows with a null id or no words are dropped.

    The shards are processed in ``passes`` separate joins. More passes scan the texts more often
    but lower peak disk usage; the result is the same.
    """
    if passes < 1:
        raise ValueError("Scoring needs at least one pass")
    texts = select_docs_with_id(docs).filter(col("text").rlike(r"\S"))
    numbering = model.numbering
    smoothing = model.smoothing
    num_shards = max(estimate_shard_count(texts), model.shards.count)
    cost_shards = Shards(num_shards, (np.int64, np.int64, np.int32, np.int32))
    build_batch = make_batch_builder(StructType.fromDDL(PACK_SCHEMA))

    def get_shard_ids(u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        return cost_shards.shard_of(bigram_shard_key(v, w, u))

    def count_trigrams_per_shard(texts: pa.Array) -> tuple:
        _, *words = numbering.trigrams(texts, hide_stutters=True)
        return np.unique(get_shard_ids(*words), return_counts=True)

    # A hot trigram skews its shard. Salt that shard by document and replicate its model entries.
    loads = map_slices(
        texts.select("text"), count_trigrams_per_shard, "shard long, load long"
    ).groupBy("shard")
    salting = Salting.for_loads(
        stored(loads.agg(F.sum("load").alias("load"))), num_shards
    )
    query_shards = Shards(salting.total, (np.int64,) * 4)
    entry_shards = Shards(salting.total, model.shards.types)

    def score_shard(queries, entries):
        doc_ids, *sums = _compute_document_costs(
            query_shards.unpack_slices(queries), entry_shards.unpack(entries), smoothing
        )
        return pa.Table.from_batches(
            [build_batch(cost_shards.deal(doc_ids, doc_ids, *sums))]
        )

    def compute_pass_costs(pass_index: int) -> DataFrame:
        def select_for_pass(*words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            shard_ids = get_shard_ids(*words)
            indices = np.flatnonzero(shard_ids * passes // num_shards == pass_index)
            return indices, shard_ids[indices]

        def route_queries(doc_ids: pa.Array, texts: pa.Array) -> tuple:
            rows, *words = numbering.trigrams(texts, hide_stutters=True)
            indices, shard_ids = select_for_pass(*words)
            ids = doc_ids.to_numpy()[rows[indices]]
            salted_ids = salting.one_part(shard_ids, mix64(ids).view(np.int64))
            return query_shards.send(
                salted_ids, *(word[indices] for word in words), ids
            )

        def route_entries(*fields: np.ndarray) -> tuple:
            indices, shard_ids = select_for_pass(*fields[:3])
            replicas, salted_ids = salting.all_parts(shard_ids)
            return entry_shards.send(
                salted_ids, *(field[indices[replicas]] for field in fields)
            )

        grouped_queries = query_shards.delivered(
            map_slices(texts, route_queries, PACK_SCHEMA)
        ).groupBy("shard")
        entry_packs = entry_shards.delivered(
            entry_shards.scan(model.entries, route_entries, PACK_SCHEMA)
        )
        costs = grouped_queries.cogroup(entry_packs.groupBy("shard")).applyInArrow(
            score_shard, PACK_SCHEMA
        )
        return cost_shards.reduce(
            costs, totals, "doc_id long, cost long, words long, ends long"
        )

    costs = reduce(
        DataFrame.union, (stored(compute_pass_costs(i)) for i in range(passes))
    )
    return costs.groupBy("doc_id").agg(
        F.sum("words").alias("n_words"),
        expr(f"exp(sum(cost) / {_UNITS_PER_NAT} / sum(words + ends))").alias(
            "perplexity"
        ),
    )


class _NgramTerms:
    """Lookup table of the additive term and backoff weight for each n-gram of one order."""

    def __init__(self, *parts: tuple, unseen: float = 0) -> None:
        keys, terms, backoffs = map(np.concatenate, zip(*parts))
        order = np.argsort(keys)
        # Append a sentinel entry that holds the defaults for unseen n-grams.
        self._keys = np.append(keys[order], 0)
        self._terms = np.append(terms[order], unseen)
        self._backoffs = np.append(backoffs[order], 1)

    def of(self, *words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lookup_keys = key(*words)
        order = np.argsort(lookup_keys)
        indices = np.empty_like(lookup_keys)
        indices[order] = self._keys[:-1].searchsorted(lookup_keys[order])
        indices = np.where(self._keys[indices] == lookup_keys, indices, -1)
        return self._terms[indices], self._backoffs[indices]


def _build_terms_by_order(
    entries: list[np.ndarray], smoothing: Smoothing
) -> tuple[_NgramTerms, ...]:
    """Build the unigram, bigram and trigram lookup tables for one shard."""
    common = smoothing.common_words
    hot = smoothing.hot_pairs
    is_trigram = entries[0] != NO_WORD
    _, v, w, backoffs, _ = (field[~is_trigram] for field in entries)
    backoff_table = totals(key(v, w), backoffs)

    u, v, w, boosts, discount_mass = (field[is_trigram] for field in entries)
    indices = np.flatnonzero(~is_rare(v))
    boosts[indices] /= common.backoff[v[indices]]
    discount_mass[indices] = common.freed[v[indices]]
    trigrams = _NgramTerms((key(u, v, w), boosts, np.ones_like(boosts)))

    suffix_groups = Groups.of(key(v, w))
    is_complete = ~is_hot_bigram(v, w)[suffix_groups.heads]
    indices = suffix_groups.heads[is_complete]
    counts = suffix_groups.sizes[is_complete]
    v = v[indices]
    w = w[indices]
    boosts = smoothing.kept(2, counts) / discount_mass[indices]
    # A bigram missing from the table was seen once, so its backoff is the discount for count 1.
    backoffs = np.where(
        w == END, 1, lookup_sorted(*backoff_table, key(v, w), smoothing.taken(3, 1))
    )
    hot_v, hot_w = hot_pairs()
    bigrams = _NgramTerms(
        (key(v, w), boosts, backoffs),
        (
            key(hot_v, hot_w),
            smoothing.kept(2, hot.counts) / common.freed[hot_v],
            hot.backoff,
        ),
    )

    rare_words, counts = np.unique(w[is_rare(w)], return_counts=True)
    backoffs = lookup_sorted(
        *backoff_table, key(np.full_like(rare_words, NO_WORD), rare_words), 1
    )
    unigrams = _NgramTerms(
        (rare_words, smoothing.word_probability(counts), backoffs),
        (
            np.arange(len(common.counts)),
            smoothing.word_probability(common.counts),
            common.backoff,
        ),
        unseen=smoothing.word_probability(0),
    )
    return unigrams, bigrams, trigrams


def _compute_document_costs(
    queries: Iterable[list[np.ndarray]], entries: list[np.ndarray], smoothing: Smoothing
) -> tuple:
    """Sum the cost, word count and end-token count per document over one shard's trigrams."""
    unigrams, bigrams, trigrams = _build_terms_by_order(entries, smoothing)
    partial_sums = [np.zeros((4, 0), np.int64)]
    for u, v, w, doc_ids in queries:
        (probability, unigram_backoff), (boost, bigram_backoff) = unigrams.of(
            w
        ), bigrams.of(v, w)
        seen = np.flatnonzero(boost)
        boost[seen] += trigrams.of(u[seen], v[seen], w[seen])[0]
        factor = (
            np.where(w == START, 1, boost + probability)
            * bigram_backoff
            * unigram_backoff
        )
        cost = np.rint(np.log(factor) * -_UNITS_PER_NAT).astype(np.int64)
        is_end = w == END
        partial_sums.append(totals(doc_ids, cost, (w != START) & ~is_end, is_end))
    return totals(*map(np.concatenate, zip(*partial_sums)))

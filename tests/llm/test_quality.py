"""Tests for the language model against a reference, and the quality filter on held-out labels."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterlake.llm import kneser_ney, quality, trigrams
from meterlake.llm.perplexity import perplexities
from meterlake.llm.shards import Shards
from meterlake.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

START, END, UNKNOWN = object(), object(), object()
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def generate_zipf_text(seed, n_words):
    """Generate text with Zipf-distributed words, so that one bigram becomes a hot key."""
    weights = [rank**-1.3 for rank in range(1, 601)]
    ranks = random.Random(seed).choices(range(600), weights, k=n_words)
    return " ".join(f"w{rank}" for rank in ranks)


class ReferenceKneserNey:
    """Recursive, dictionary-based implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts):
        counts = Counter(
            ngram for text in texts for ngram in self.trigrams(text.encode().split())
        )
        self.known = {ngram[-1] for ngram in counts}
        self.after, self.discounts = defaultdict(dict), {}
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[order] = kneser_ney.FALLBACK_DISCOUNTS
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[order] = [0, *estimates]
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, words):
        padded = [START, START, *words, END]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + kneser_ney.UNKNOWN_WORDS)
        successor_counts = self.after[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not successor_counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = successor_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in successor_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(successor_counts.values())

    def perplexity(self, text):
        words = text.encode().split()
        repeat_mask = [
            words[max(i - 2, 0) : i] == [word] * 2 for i, word in enumerate(words)
        ]
        ngram_counts = Counter(
            self.trigrams(
                UNKNOWN if is_repeat else w for w, is_repeat in zip(words, repeat_mask)
            )
        )
        neg_log_likelihood = -sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(neg_log_likelihood / ngram_counts.total())


@pytest.mark.parametrize(
    "n_trusted, common_words, passes", [(80, 5, 1), (160, 400, 3), (0, 150, 1)]
)
def test_perplexities_match_reference_model(spark, n_trusted, common_words, passes):
    train_texts = [generate_zipf_text(seed, 1 + 3 * seed) for seed in range(n_trusted)]
    reference = ReferenceKneserNey(train_texts)
    outcomes = {**dict.fromkeys(reference.known, 1), UNKNOWN: kneser_ney.UNKNOWN_WORDS}
    total_prob = sum(
        n * reference.probability((b"w0", b"w1", w)) for w, n in outcomes.items()
    )
    assert total_prob == pytest.approx(1)

    texts = [
        *(generate_zipf_text(-seed, 5 * seed) for seed in range(70, 100)),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(
        enumerate([*texts, generate_zipf_text("long", 100_000), "w0 w1 " * 100_000])
    )
    model = kneser_ney.train(
        documents(spark, enumerate([*train_texts, None, " "])), common_words
    )
    result = perplexities(
        documents(spark, [*rows, rows[0], (None, "w1")]), model, passes
    )
    expected = {
        doc_id: reference.perplexity(text)
        for doc_id, text in rows
        if (text or "").strip()
    }
    assert {row[0]: row.perplexity for row in result.collect()} == pytest.approx(
        expected, rel=1e-4
    )


def test_large_vocabulary_retains_singleton_words(spark):
    train_texts = [
        " ".join(f"w{doc_id}x{i}" for i in range(1_000)) for doc_id in range(100)
    ]
    texts = [
        train_texts[0],
        " ".join(reversed(train_texts[0].split())),
        train_texts[0].replace("w", "new"),
    ]
    model = kneser_ney.train(documents(spark, enumerate(train_texts)))
    result = perplexities(documents(spark, enumerate(texts)), model, passes=1).orderBy(
        "doc_id"
    )
    verbatim, reordered, unseen = (row.perplexity for row in result.collect())
    assert verbatim < 2 and verbatim < reordered < unseen / 10


def test_hot_bigram_does_not_skew_shards():
    neighbours = np.arange(80_000)
    shards = Shards(8, ())
    shard_keys = trigrams.bigram_shard_key(
        np.full_like(neighbours, 7), np.full_like(neighbours, 9), neighbours
    )
    assert np.bincount(shards.shard_of(shard_keys)).max() < 11_000


def test_filter_separates_low_and_high_quality_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores = quality.score_quality(docs, labels.filter("doc_id % 3 > 0"))
    held_out = scores.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    retention_rates = dict(
        held_out.selectExpr("quality", "int(keep) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert scores.count() == docs.count()
    assert retention_rates[1] >= 0.95 and retention_rates[0] <= 0.25


def test_filter_uses_per_language_quantiles_and_handles_edge_cases(spark):
    rows = [(i, generate_zipf_text(i, 200), "en") for i in range(40)]
    rows += [(i, generate_text(i, 50 + i), None) for i in range(40, 50)]
    rows += [(50, None, "en"), (51, " ", None), rows[40], (None, "w1", "en")]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    ).coalesce(2)
    docs = with_conflicting_columns(docs, "keep", "quality", "perplexity")
    labels = create_small_dataframe(
        spark, [*((i, 1, None) for i in range(20)), (21, None, 0)], LABELS_SCHEMA
    )
    filtered = quality.without_low_quality(docs, labels, quantiles=(0, 0.5))
    assert filtered.columns == docs.columns
    assert Counter(row.lang for row in filtered.distinct().collect()) == {
        "en": 20 + 1,
        None: 5,
    }


def test_empty_input_returns_no_rows(spark):
    docs = create_small_dataframe(spark, [], "doc_id long, text string, lang string")
    assert (
        quality.score_quality(
            docs, create_small_dataframe(spark, [], LABELS_SCHEMA)
        ).collect()
        == []
    )

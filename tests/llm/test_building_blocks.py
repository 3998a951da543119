"""Tests for batch slicing, n-gram hashing, sharding and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm.batches import map_slices, slice_batches
from meterlake.llm.components import connected_components
from meterlake.llm.shards import PACK_SCHEMA, Salting, Shards
from meterlake.llm.words import Words
from meterlake.session import scratch_tables, create_small_dataframe


def test_slice_batches_merges_small_and_splits_large_batches():
    batches = [
        pa.record_batch({"weight": weights})
        for weights in ([1], [1, 1, 9, 2, 2, 1], [1])
    ]
    result = slice_batches(batches, 3, lambda batch: batch["weight"].to_numpy())
    assert [batch["weight"].to_pylist() for batch in result] == [
        [1, 1, 1],
        [9],
        [2, 2],
        [1, 1],
    ]


@given(
    st.lists(st.text("aaab\0é \n\v\x1c", max_size=60), max_size=6), st.integers(1, 3)
)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, width):
    words = Words.of(pa.array(texts, pa.string()))
    tokenized = [text.encode().split() for text in texts]
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]
    hashes = words.rabin_karp(words.windows(width)[1], width).tolist()
    assert words.counts.tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@pytest.mark.parametrize("fan_out", [4096, 4])
def test_routes_records_to_shards_by_key_for_any_fan_out(spark, fan_out):
    shards = Shards(50, (np.int64, np.uint16), fan_out)

    def partition_by_key(values):
        keys = values.to_numpy() % 700 - 300
        return shards.deal(keys, keys, values.to_numpy())

    def sum_by_key(keys, values):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(inverse, values)

    packed_df = map_slices(spark.range(0, 7_000, 1, 2), partition_by_key, PACK_SCHEMA)
    assert packed_df.count() <= 2 * min(fan_out, 50)
    totals = shards.reduce(packed_df, sum_by_key, "key long, total double").collect()
    assert sorted(totals) == [
        (key - 300, sum(range(key, 7_000, 700))) for key in range(700)
    ]


def test_salting_splits_skewed_shards_and_replicates_lookup_rows(spark):
    loads = create_small_dataframe(
        spark, enumerate([1, 40, 1, 21, 1, 1, 1, 1]), "shard long, load long"
    )
    salting = Salting.for_loads(loads, 8)
    shards, partitions = salting.all_parts(np.arange(8))
    assert sorted(partitions) == list(range(salting.total))
    assert np.bincount(shards).tolist() == [1, 4, 1, 2, 1, 1, 1, 1]
    assert set(salting.one_part(np.full(9, 1), np.arange(-4, 5))) == set(
        partitions[shards == 1]
    )


def test_connected_components_handles_long_chains_in_any_order(spark):
    shuffled = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(range(-5, 30), range(-4, 31)),
        *zip(shuffled, shuffled[1:]),
        (77, 77),
        (0, 1),
    ]
    with scratch_tables(spark) as store:
        actual = connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), store
        ).collect()
    expected = [
        *((node, -5) for node in range(-4, 31)),
        *((node, 100) for node in range(101, 140)),
    ]
    assert sorted(actual) == expected

"""Build word shingle sets and find the documents that share enough to be near-duplicates."""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import (
    Groups,
    to_list_array,
    lengths_to_offsets,
    mix64,
    get_run_offsets,
    totals,
)
from meterlake.llm.batches import select_docs_with_id, map_slices
from meterlake.llm.shards import PACK_SCHEMA, Shards, estimate_shard_count
from meterlake.llm.words import Words

_SHINGLE_SET_SCHEMA = "doc_id long, size long, digest binary, shingles array<long>"


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the set ``size`` per ``doc_id``, plus ``digest`` and ``shingles`` for candidates.

    A document is a candidate only if at least ``percent`` of its shingles occur in other documents,
    a necessary condition for that similarity. This prefilter eliminates most of a corpus and costs
    five bytes per shingle.
    """
    texts = select_docs_with_id(docs)
    shards = Shards(estimate_shard_count(texts), (np.uint32, np.int64, np.bool_))
    by_document = Shards(shards.count, (np.int64, np.int32))
    shingle_packs = map_slices(
        texts, partial(_shard_shingles, shards, width), PACK_SCHEMA
    )
    count_packs = shards.reduce(
        shingle_packs, partial(_count_shared, by_document), PACK_SCHEMA
    )
    shared_counts = by_document.reduce(count_packs, totals, "doc_id long, shared long")
    deduplicated = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    with_counts = deduplicated.join(shared_counts, "doc_id", "left").fillna(
        {"shared": 0}
    )
    return map_slices(
        with_counts, partial(_build_candidate_sets, width, percent), _SHINGLE_SET_SCHEMA
    )


def _hash_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each text's distinct shingles, sorted by both."""
    words = Words.of(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    rows, window_starts = words.windows(widths)
    hashes = mix64(words.rabin_karp(window_starts, widths[rows])).view(np.int64)
    offsets = get_run_offsets(rows)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = hashes[1:] != hashes[:-1]
    is_distinct[offsets[:-1]] = True
    return rows[is_distinct], hashes[is_distinct]


def _shard_shingles(
    shards: Shards, width: int, doc_ids: pa.Array, texts: pa.Array
) -> tuple:
    """Partition shingles by the high 32 bits of their hash, sending only the low 32 bits.

    A collision can only make a shingle appear shared, so it causes no false negatives. A shingle
    repeated within the slice is already known to be shared: one occurrence goes to its shard, and
    the rest are partitioned by document id.
    """
    rows, hashes = _hash_distinct_shingles(texts, width)
    ids = doc_ids.to_numpy()[rows]
    hash_groups = Groups.of(hashes)
    shard_keys = ids.copy()
    shard_keys[hash_groups.heads] = hashes[hash_groups.heads] >> 32
    return shards.deal(
        shard_keys, hashes, ids, hash_groups.spread(hash_groups.sizes > 1)
    )


def _count_shared(
    by_document: Shards, hashes: np.ndarray, ids: np.ndarray, known: np.ndarray
) -> tuple:
    hash_groups = Groups.of(hashes)
    ids, counts = np.unique(
        ids[known | hash_groups.spread(hash_groups.sizes > 1)], return_counts=True
    )
    return by_document.deal(ids, ids, counts)


def _build_candidate_sets(
    width: int, percent: int, doc_ids: pa.Array, texts: pa.Array, shared: pa.Array
) -> tuple:
    rows, hashes = _hash_distinct_shingles(texts, width)
    sizes = np.bincount(rows, minlength=len(texts))
    is_candidate = 100 * shared.to_numpy() >= percent * sizes
    hashes, offsets = hashes[is_candidate[rows]], lengths_to_offsets(
        sizes * is_candidate
    )
    digests = [
        (
            hashlib.blake2b(hashes[start:end], digest_size=16).digest()
            if end > start
            else None
        )
        for start, end in pairwise(offsets)
    ]
    return doc_ids, sizes, digests, to_list_array(hashes, offsets)

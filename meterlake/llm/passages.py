"""Deduplicate passages across documents, keeping each passage in its earliest document.

A Rabin-Karp hash is computed for every sliding window of words. Spark shuffles the hashes into
shards and finds the smallest ``doc_id`` for each. Duplicate hashes are joined back to the other
documents, where the matching windows are merged into maximal intervals and removed.

Two windows are treated as equal if their 64-bit hashes match and a second hash routes them to the
same shard. As the corpus grows, the shard count increases while shard size stays constant, so the
collision probability per window stays near 1e-13.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.llm.arrays import Groups, to_list_array, ranges
from meterlake.llm.batches import select_docs_with_id, map_slices, text_or_empty
from meterlake.llm.shards import PACK_SCHEMA, Shards, estimate_shard_count
from meterlake.llm.words import Words
from meterlake.session import stored

WINDOW_WORDS = 50

_ROUTING_BASE = 0xC2B2AE3D27D4EB4D
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>, "
    "text string"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word
    intervals (zero-based, end-exclusive) and the remaining ``text`` with its whitespace preserved.
    Text is tokenized on ASCII whitespace, and windows are compared before anything is removed.

    Null text is treated as empty. Duplicates within a document, or between rows that share an id,
    are kept. Rows with a null id have no ordering, so they neither lose text nor cause removals.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    texts = select_docs_with_id(docs)
    window_shards = Shards(estimate_shard_count(texts), (np.int64, np.int64, np.bool_))
    doc_shards = Shards(window_shards.count, (np.int64, np.int64))
    windows = map_slices(
        texts, partial(_shard_windows, window_shards, window_words), PACK_SCHEMA
    )
    duplicate_windows = window_shards.reduce(
        windows, partial(_find_duplicate_windows, doc_shards), PACK_SCHEMA
    )
    duplicate_hashes = doc_shards.reduce(
        duplicate_windows, _group_hashes_by_document, "doc_id long, hashes array<long>"
    )
    all_docs = docs.select(col("doc_id").cast("long"), text_or_empty())
    docs_with_hashes = all_docs.join(stored(duplicate_hashes), "doc_id", "left")
    return map_slices(docs_with_hashes, partial(_cut, window_words), _RESULT_SCHEMA)


def _shard_windows(
    shards: Shards, width: int, doc_ids: pa.Array, texts: pa.Array
) -> tuple:
    """Route each window's earliest occurrence in this slice to a shard by its routing hash.

    Occurrences in later documents are already known duplicates. They are partitioned by document
    id instead, which avoids skew even if a passage appears in a third of all documents.
    """
    words = Words.of(texts)
    rows, window_starts = words.windows(width)
    ids = doc_ids.to_numpy()[rows]
    hashes = words.rabin_karp(window_starts, width).view(np.int64)
    hash_groups = Groups.of(hashes)
    min_ids = hash_groups.reduce(np.minimum, ids)
    is_duplicate = ids > hash_groups.spread(min_ids)
    # Any one occurrence in the earliest document is enough to represent the window.
    emit_mask = is_duplicate.copy()
    emit_mask[
        hash_groups.reduce(np.maximum, np.where(is_duplicate, -1, np.arange(len(ids))))
    ] = True
    shard_keys = np.where(
        is_duplicate,
        ids,
        words.rabin_karp(window_starts, width, _ROUTING_BASE).view(np.int64),
    )
    return shards.deal(
        shard_keys[emit_mask],
        hashes[emit_mask],
        ids[emit_mask],
        is_duplicate[emit_mask],
    )


def _find_duplicate_windows(
    by_document: Shards, hashes: np.ndarray, ids: np.ndarray, known: np.ndarray
) -> tuple:
    hash_groups = Groups.of(hashes)
    is_duplicate = known | (
        ids > hash_groups.spread(hash_groups.reduce(np.minimum, ids))
    )
    return by_document.deal(ids[is_duplicate], hashes[is_duplicate], ids[is_duplicate])


def _group_hashes_by_document(hashes: np.ndarray, ids: np.ndarray) -> tuple:
    doc_groups = Groups.of(ids)
    return ids[doc_groups.heads], to_list_array(
        hashes[doc_groups.order], doc_groups.bounds
    )


def _cut(
    width: int, doc_ids: pa.Array, texts: pa.Array, repeats: pa.ListArray
) -> tuple:
    words = Words.of(texts)
    affected_rows = np.flatnonzero(
        np.asarray(repeats.is_valid()) & (words.counts >= width)
    )
    n_windows = words.counts[affected_rows] - width + 1
    hashes = words.rabin_karp(
        ranges(words.bounds[affected_rows], n_windows), width
    ).view(np.int64)

    output_texts = texts.cast(pa.binary()).to_pylist()
    removed = [[]] * len(texts)
    for row, row_hashes in zip(affected_rows, np.split(hashes, np.cumsum(n_windows))):
        duplicate_starts = np.flatnonzero(
            np.isin(row_hashes, repeats[row].values.to_numpy())
        )
        intervals = _merge_windows(duplicate_starts, width)
        word_offsets = (
            words.starts[words.bounds[row] : words.bounds[row + 1]]
            - words.text_starts[row]
        )
        text = output_texts[row]
        bounds = [0, *np.append(word_offsets, len(text))[intervals.ravel()], len(text)]
        output_texts[row] = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        removed[row] = list(map(tuple, intervals.tolist()))
    n_removed = [sum(end - start for start, end in intervals) for intervals in removed]
    return doc_ids, words.counts, n_removed, removed, output_texts


def _merge_windows(window_starts: np.ndarray, width: int) -> np.ndarray:
    """Merge overlapping or adjacent windows into intervals. ``window_starts`` must be ascending."""
    gaps = np.flatnonzero(np.diff(window_starts) > width)
    first_starts = np.append(window_starts[:1], window_starts[gaps + 1])
    last_starts = np.append(window_starts[gaps], window_starts[-1:])
    return np.column_stack([first_starts, last_starts + width])

"""Extract a page's main content by sequence labelling of its HTML blocks.

Each leaf block's features are its tag path, its hashed words and a few measures of its position in
the DOM. A bidirectional LSTM processes all of a page's leaves, so each label depends on the
surrounding blocks: a short line inside the article is kept, and a long comment below it is dropped.
"""

import zlib
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from meterlake.llm import lstm
from meterlake.llm.arrays import lengths_to_offsets, get_parent_indices
from meterlake.llm.batches import map_rows, text_or_empty
from meterlake.llm.html_blocks import Leaf, parse_leaves
from meterlake.llm.page_labels import generate_page, labels_from_markup
from meterlake.llm.words import Words

SAMPLE_PAGES = 400
MAX_SAMPLE_PAGE_BYTES = 256 << 10
GENERATED_PAGES = 2_000
TRAINING_STEPS = 800

NAME_BUCKETS = 8_191
WORD_BUCKETS = 32
_SLICE_BYTES = 1 << 20
_MIN_WRAPPED_LEAVES = 6
_FALLBACK_WORDS = "Some words stand in for text where the pages have none.".split()


def train_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    generated_pages: int = GENERATED_PAGES,
    steps: int = TRAINING_STEPS,
) -> lstm.Weights:
    """Train the labeller on up to ``sample_pages`` pages plus synthetic pages using their words.

    Pages of up to ``MAX_SAMPLE_PAGE_BYTES`` are sampled by a hash of ``html``, so training is
    deterministic for a given input. If the input is empty, only synthetic pages are used.
    """
    sample_rate = 2 * sample_pages / max(pages.count(), 1)
    sample_df = (
        pages.select(
            text_or_empty("html"), pmod(xxhash64("html"), 1 << 62).alias("ticket")
        )
        .filter(
            f"ticket / {1 << 62} < {sample_rate} AND octet_length(html) <= {MAX_SAMPLE_PAGE_BYTES}"
        )
        .distinct()
        .orderBy("ticket")
        .limit(sample_pages)
    )
    sample = [parse_leaves(row.html) for row in sample_df.collect()]
    words = [
        word for leaf in chain(*sample) for word in leaf.text.split()
    ] or _FALLBACK_WORDS
    labelled = [(leaves, labels_from_markup(leaves)) for leaves in sample]
    labelled += (generate_page(words, seed) for seed in range(generated_pages))
    examples = [
        (extract_features([leaves]), np.array(labels))
        for leaves, labels in labelled
        if labels
    ]
    return lstm.fit(examples, NAME_BUCKETS, steps)


def extract_main_text(
    pages: DataFrame, labeller: lstm.Weights, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns, the main ``text`` (one line per block) and ``n_blocks``.

    The full ``html`` is parsed, even if malformed, and rows are processed independently. Null
    pages and pages without main content yield empty text. ``n_blocks`` includes dropped blocks.
    """

    def extract_batch(html: pa.Array) -> list:
        parsed = [parse_leaves(page) for page in html.to_pylist()]
        return [predict_main_texts(parsed, labeller), list(map(len, parsed))]

    output_schema = "text string, n_blocks long"
    return map_rows(
        pages, keep, [text_or_empty("html")], extract_batch, output_schema, _SLICE_BYTES
    )


def predict_main_texts(
    pages: Sequence[Sequence[Leaf]], labeller: lstm.Weights
) -> list[str]:
    """Return the text of the leaves classified as main content for each page."""
    features = extract_features(pages)
    is_main = lstm.ForwardPass(labeller, features).logits > 0
    return [
        "\n".join(leaf.text for leaf in compress(leaves, is_main[start:end]))
        for leaves, (start, end) in zip(
            pages, pairwise(lengths_to_offsets(features.lengths))
        )
    ]


def extract_features(pages: Sequence[Sequence[Leaf]]) -> lstm.Sequences:
    """Build the model input: each leaf's hashed tag path and its word and layout feature vector."""
    leaves = list(chain(*pages))
    words = Words.of(pa.array([leaf.text for leaf in leaves], pa.string()))
    bucket_indices = get_parent_indices(words.counts) * WORD_BUCKETS + (
        words.hashes % WORD_BUCKETS
    ).astype(np.int64)
    counts = np.bincount(bucket_indices, minlength=len(leaves) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    layout_features = np.array([*chain(*map(_places, pages))]).reshape(-1, 8)
    vectors = np.column_stack(
        [counts / words.counts[:, None], np.log(words.counts) - 2, layout_features]
    )
    paths = [*chain(*map(_encode_tag_paths, pages))]
    return lstm.Sequences(
        np.fromiter(map(len, pages), np.int64),
        vectors.astype(np.float32),
        np.fromiter(map(len, paths), np.int64),
        np.fromiter(chain(*paths), np.int64),
    )


def _encode_tag_paths(leaves: Sequence[Leaf]) -> list[list[int]]:
    """Hash each leaf's tag path, ignoring page-wide wrappers (such as a form) on long pages."""
    paths = (
        {leaf.element.path for leaf in leaves}
        if len(leaves) >= _MIN_WRAPPED_LEAVES
        else [()]
    )
    common_names = frozenset.intersection(*map(frozenset, paths))
    return [
        _hash_names_to_buckets(leaf.element.path, common_names, leaf.element.block.tag)
        for leaf in leaves
    ]


@lru_cache(maxsize=4096)
def _hash_names_to_buckets(
    path: tuple[str, ...], ignored: frozenset[str], own_tag: str
) -> list[int]:
    names = [*(name for name in path if name not in ignored), f">{own_tag}"]
    return [zlib.crc32(name.encode()) % NAME_BUCKETS for name in names]


def _places(leaves: Sequence[Leaf]) -> list[tuple[float, ...]]:
    """Compute layout features for each leaf.

    These include link density, its containers' share of the non-link text, and its depth below
    the common ancestor with each neighbouring leaf.
    """
    parent_chars = Counter()
    grandparent_chars = Counter()
    for leaf in leaves:
        non_link_chars = len(leaf.text) * (1 - leaf.link_share)
        container = leaf.element.container
        parent_chars[container] += non_link_chars
        grandparent_chars[container.container] += non_link_chars
    total_chars = parent_chars.total() + 1
    shared_depths = [leaf.shared_depth for leaf in leaves] + [0]
    return [
        (
            1,
            2 * leaf.link_share,
            leaf.text[-1] in ".!?",
            2 * parent_chars[leaf.element.container] / total_chars,
            2 * grandparent_chars[leaf.element.container.container] / total_chars,
            min(leaf.element.depth - prev_shared_depth, 4) - 1,
            min(leaf.element.depth - next_shared_depth, 4) - 1,
            min(leaf.element.depth, 12) / 6,
        )
        for leaf, (prev_shared_depth, next_shared_depth) in zip(
            leaves, pairwise(shared_depths)
        )
    ]

"""Compute exact token counts, splitting large documents into chunks encoded in parallel.

Splitting changes the tokens near a split point (seam), so chunks overlap. Around each seam, both
chunks look for the first piece start that is too far from their truncated edges to be affected.
That is guaranteed to be a piece start in the full text too, and no BPE merge crosses it, so the
chunks' counts can be combined there. If the chunks find no common start, such as inside one very
long word, the document is retried with a larger overlap.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    expr,
    inline_outer,
    lag,
    octet_length,
    sha2,
    struct,
)

from meterlake.llm import pieces
from meterlake.llm.batches import map_rows, text_or_empty
from meterlake.llm.bpe import Tokenizer
from meterlake.session import stored

CHUNK_BYTES = 1 << 15
OVERLAP_BYTES = 256
WIDENING_FACTOR = 8

_DOCUMENT_KEY_COLUMNS = ["digest", "doc_id", "n_bytes"]
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, treating null text as empty.

    Each chunk extends ``overlap_bytes`` past its seams. Chunk and overlap sizes don't affect the
    counts. Every row gets its own count, even if its id is null or duplicated.
    """
    if min(chunk_bytes, overlap_bytes) < 1:
        raise ValueError("Chunks and overlaps need at least one byte")

    def count_unchunked(texts: pa.Array) -> list:
        encoded = tokenizer.encode(texts)
        return [np.diff(encoded.tokens_before()[encoded.bounds])]

    texts = docs.select("doc_id", text_or_empty())
    with_size = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    short_docs = with_size.filter(col("n_bytes") <= chunk_bytes)
    counts = map_rows(
        short_docs,
        ["doc_id", "n_bytes"],
        [col("text")],
        count_unchunked,
        "n_tokens long",
    )
    pending = with_size.filter(col("n_bytes") > chunk_bytes).withColumn(
        "digest", sha2("text", 256)
    )
    join_key = struct(*_DOCUMENT_KEY_COLUMNS).alias("document")
    while True:
        # Grow chunks with the overlap so the regions around adjacent seams never intersect.
        chunk_bytes = max(chunk_bytes, 2 * overlap_bytes)
        chunked_counts = stored(
            _count_tokens_chunked(pending, tokenizer, chunk_bytes, overlap_bytes)
        )
        counts = counts.union(
            chunked_counts.filter("aligned").selectExpr(
                "doc_id", "n_bytes", "explode(array_repeat(n_tokens, int(copies)))"
            )
        )
        misaligned = chunked_counts.filter("NOT aligned").select(join_key)
        if misaligned.isEmpty():
            return counts
        pending = (
            pending.select("*", join_key)
            .join(misaligned, "document", "semi")
            .drop("document")
        )
        overlap_bytes *= WIDENING_FACTOR


def _count_tokens_chunked(
    docs: DataFrame, tokenizer: Tokenizer, size: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per distinct row, valid only if it is ``aligned`` at every seam."""
    chunks_sql = f"""transform(sequence(0, n_bytes - 1, {size}), seam -> struct(
        seam, substring(bytes, greatest(seam - {overlap}, 0) + 1,
                        least(seam, {overlap}) + {size + overlap}) AS chunk))"""
    chunks = (
        docs.select(
            *_DOCUMENT_KEY_COLUMNS,
            explode(array(col("text").cast("binary"))).alias("bytes"),
        )
        .select(*_DOCUMENT_KEY_COLUMNS, inline_outer(expr(chunks_sql)))
        .hint("rebalance", *_DOCUMENT_KEY_COLUMNS, "seam")
    )
    chunk_counts = map_rows(
        chunks,
        [*_DOCUMENT_KEY_COLUMNS, "seam"],
        [col("chunk"), col("seam"), col("n_bytes")],
        partial(_count_between_boundaries, tokenizer, size, overlap),
        "first long, last long, n_tokens long",
    )
    previous_end = lag("last", 1, 0).over(
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("seam")
    )
    return (
        chunk_counts.groupBy(*chunk_counts.columns)
        .agg(count("*").alias("copies"))
        .withColumn("meets", (col("first") == previous_end) & (col("first") >= 0))
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "copies")
        .agg(F.sum("n_tokens").alias("n_tokens"), bool_and("meets").alias("aligned"))
    )


def _count_between_boundaries(
    tokenizer: Tokenizer,
    size: int,
    overlap: int,
    chunks: pa.Array,
    seams: pa.Array,
    n_bytes: pa.Array,
) -> tuple:
    """Return each chunk's two boundary offsets (-1 if missing) and the token count between them."""
    chunks, seams, n_bytes = chunks.to_pylist(), seams.to_numpy(), n_bytes.to_numpy()
    # A split can fall inside a multi-byte character, whose partial bytes are dropped.
    skipped_bytes = [
        len(chunk) - len(chunk.lstrip(_CONTINUATION_BYTES)) for chunk in chunks
    ]
    encoded = tokenizer.encode(
        pa.array([chunk.decode(errors="ignore") for chunk in chunks])
    )
    chunk_starts = encoded.bounds[:-1]
    chunk_ends = encoded.bounds[1:]
    doc_offset_shift = (
        np.maximum(seams - overlap, 0) + skipped_bytes - encoded.offsets[chunk_starts]
    )
    stable_radius = overlap - pieces.reach(tokenizer.specials)

    def find_boundary(
        seams: np.ndarray, is_doc_edge: np.ndarray, edge_piece: np.ndarray
    ) -> tuple:
        piece = encoded.offsets.searchsorted(seams - stable_radius - doc_offset_shift)
        piece = np.where(is_doc_edge, edge_piece, piece.clip(chunk_starts, chunk_ends))
        offset = encoded.offsets[piece] + doc_offset_shift
        return piece, np.where(
            is_doc_edge | (abs(offset - seams) <= stable_radius), offset, -1
        )

    start_piece, start_offset = find_boundary(seams, seams == 0, chunk_starts)
    end_piece, end_offset = find_boundary(
        seams + size, seams + size >= n_bytes, chunk_ends
    )
    tokens_before = encoded.tokens_before()
    return (
        start_offset,
        end_offset,
        tokens_before[end_piece] - tokens_before[start_piece],
    )

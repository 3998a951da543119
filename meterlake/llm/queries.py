"""Predefined queries that each apply one operator to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, regexp_replace, sha2, trim

from meterlake.llm import (
    boilerplate,
    bpe,
    decontamination,
    extraction,
    near_duplicates,
    passages,
    quality,
    warc,
)
from meterlake.llm.token_counts import count_tokens
from meterlake.session import create_scratch_folder
from meterlake.sources.feeds import Feeds

CONTEXT_TOKENS = 1024


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents containing a benchmark passage, with the matching item and position."""
    tables = Feeds(spark, sf_dir)
    return decontamination.benchmark_overlaps(
        tables.read("documents"), tables.read("benchmark")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.8 on 5-word shingles)."""
    return near_duplicates.near_duplicate_groups(Feeds(spark, sf_dir).read("documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    deduplicated = passages.remove_repeated_passages(
        Feeds(spark, sf_dir).read("documents")
    )
    single_spaced = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    cleaned = boilerplate.remove_boilerplate_lines(
        Feeds(spark, sf_dir).read("documents")
    )
    return cleaned.select(
        "page.doc_id", "page.source", "n_lines", "n_removed", "page.text"
    )


def perplexity_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity, per-language quantile and ``keep`` flag."""
    tables = Feeds(spark, sf_dir)
    return quality.score_quality(tables.read("documents"), tables.read("labels"))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, deduplicating identical ones, and list the archived pages."""
    folder = create_scratch_folder(spark)
    warc.write_pages(Feeds(spark, sf_dir).read("pages"), folder)
    return warc.archived_pages(warc.read_records(spark, folder))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        Feeds(spark, sf_dir).read("documents"), bpe.Tokenizer.load()
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(Feeds(spark, sf_dir).read("documents"), bpe.Tokenizer.load())
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, excluding menus, notices, ads and comments."""
    pages = Feeds(spark, sf_dir).read("pages")
    articles = extraction.extract_main_text(pages, extraction.train_labeller(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )

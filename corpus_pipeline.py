"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last preserve the document schema. The first stage drops null and blank texts, and the third
drops rows with duplicate ids. Rows with a null id can't be evaluated and are passed through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from meterlake.llm import boilerplate, bpe, decontamination, near_duplicates, quality
from meterlake.llm.batches import text_or_empty
from meterlake.session import build_session, stored
from meterlake.sources.feeds import Feeds


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose perplexity is in line with trusted text in the same language."""
    return quality.without_low_quality(docs, Feeds(spark, sf_dir).read("labels"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain nothing else."""
    return boilerplate.without_boilerplate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.without_benchmark_overlaps(
        docs, Feeds(spark, sf_dir).read("benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids and flag whether the round trip is lossless."""
    hashed_df = docs.select(
        "doc_id", "lang", "source", "text", md5(text_or_empty()).alias("digest")
    )
    encoded_df = bpe.round_trip(
        hashed_df, bpe.Tokenizer.load(), ["doc_id", "lang", "source", "digest"]
    )
    lossless = (md5("decoded") == col("digest")).alias("lossless")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_bytes", lossless
    )


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = Feeds(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.corpus).write.parquet(options.output)

"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterlake.session import create_small_dataframe
from tests.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "one two",
    "ONE\vTWO",
    "nul\0byte and hard space em",
    "Ünï çödé 漢字 🙂 é \U0010ffff",
    "z" * 5_000,
    "again " * 300,
]


def words(seed, count: int, vocabulary: int = 5_000) -> list[str]:
    """Generate random words of varying length, deterministically for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=count)
    return [f"w{word_id}{'é' * (word_id % 7)}" for word_id in word_ids]


def generate_text(seed, count: int, vocabulary: int = 5_000) -> str:
    return " ".join(words(seed, count, vocabulary))


def documents(
    spark: SparkSession, rows: Iterable, num_partitions: int = 3
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in names})


def assert_matches_corpus_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create("documents")
    expected = connection.sql(sql)
    assert result.columns == list(expected.columns)
    assert_same_rows(result, expected.fetchall())

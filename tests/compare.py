"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from meterlake.crosscheck import with_shared_views
from meterlake.sources.feeds import TRIP_TABLES, ZONES_TABLE

TABLES = (*TRIP_TABLES, ZONES_TABLE, "dataset_config", "declared_columns")

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create(table)
    return connection


def select(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query that may reference the shared views."""
    return database(data_dir).sql(with_shared_views(sql)).df()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    cursor = database(data_dir).cursor()
    expected = cursor.sql(sql)
    types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result, expected.fetchall())


def assert_same_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, tolerating float error from summation order."""
    columns = (column.to_pylist() for column in result.toArrow().columns)
    actual_rows = sorted(zip(*columns), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    )

"""Column checksums for verifying that a copy matches its source without a row-level join.

A checksum is the sum of the hashes of a column's values, so it is independent of row order and
file layout. Each side is scanned once, and only its partial sums are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DecimalType, LongType, NumericType, StructField

from meterlake.functions.sql import named, quoted
from meterlake.operators.schema import conform_to_schema, lower_names, union_by_name
from meterlake.schemas import MONTH_KEYS


def column_checksums(rows: DataFrame) -> DataFrame:
    """Compute the row count and checksum per month and column.

    Numbers are hashed as doubles, so type widening preserves the checksum. Any residual that a
    double can't represent is also hashed, so a lossy cast changes the checksum.
    """
    hash_sums = {
        field.name: f"sum({_hash(field)})"
        for field in rows.schema
        if field.name not in MONTH_KEYS
    }
    # One task's sum of 32-bit hashes fits in a bigint. Monthly totals need the much slower decimal.
    partial_sums = rows.groupBy(*MONTH_KEYS, spark_partition_id()).agg(
        *named(_rows="count(*)", **hash_sums)
    )
    return (
        partial_sums.unpivot(
            [*MONTH_KEYS, "_rows"], list(map(quoted, hash_sums)), "column_name", "part"
        )
        .groupBy(*MONTH_KEYS, "column_name")
        .agg(
            *named(row_count="sum(_rows)", checksum="sum(CAST(part AS DECIMAL(20, 0)))")
        )
    )


def compare_copy(sources: Sequence[DataFrame], target: DataFrame) -> DataFrame:
    """Compare row counts and checksums per source month and column; ``intact`` means both match.

    ``sources`` has one DataFrame per schema version, covering disjoint months. Columns missing from
    ``target`` are treated as all null, and strings stored as another type count as a mismatch.
    """
    sources = [lower_names(df) for df in sources]
    target_types = dict(target.dtypes)
    schema = {
        name: target_types.get(name, data_type)
        for df in sources
        for name, data_type in df.dtypes
    }
    join_keys = [*MONTH_KEYS, "column_name"]
    expected = union_by_name(map(column_checksums, sources)).toDF(
        *join_keys, "source_rows", "expected"
    )
    actual = column_checksums(conform_to_schema(target, schema)).toDF(
        *join_keys, "stored_rows", "found"
    )
    return (
        expected.join(actual, join_keys, "left")
        .fillna(0, ["stored_rows"])
        .select("*", *named(intact="source_rows = stored_rows AND expected <=> found"))
        .drop("expected", "found")
    )


def _hash(field: StructField) -> str:
    value = quoted(field.name)
    data_type = field.dataType
    as_double = f"DOUBLE({value})"
    if isinstance(data_type, LongType):
        # Subtract in two halves, since the largest bigints round to a double that overflows bigint.
        half = f"BIGINT({as_double} / 2)"
        residual = f"IF(abs({as_double}) < pow(2, 53), 0, {value} - {half} - {half})"
    elif isinstance(data_type, DecimalType):
        residual = f"{value} - coalesce(try_cast({as_double} AS {data_type.simpleString()}), 0)"
    else:
        return f"hash({as_double if isinstance(data_type, NumericType) else value})"
    return (
        f"BIGINT(hash({as_double})) + IF({residual} <> 0, hash(DOUBLE({residual})), 0)"
    )

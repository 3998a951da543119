"""Keep an external table's catalog entry in sync with its storage location."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from meterlake.functions.sql import literal, quoted
from meterlake.sources import files
from meterlake.sources.layout import Layout
from meterlake.sources.partitions import Partition


def check_name(spark: SparkSession, name: str, path: str) -> None:
    """Raise if ``name`` is already registered for anything other than the table at ``path``."""
    if not spark.catalog.tableExists(_quote_table_name(name)):
        return
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_table_name(name)}").collect()
    location = {row.col_name: row.data_type for row in details}.get("Location", "")
    if files.qualify_path(spark, path) not in (location, unquote(location)):
        raise ValueError(
            f"The name {name} stands for {location or 'a view'}, not for {path}"
        )


def create_or_extend(spark: SparkSession, name: str, path: str, layout: Layout) -> bool:
    """Create the catalog table or add missing columns from ``layout``. Return True if created."""
    table = _quote_table_name(name)
    if not spark.catalog.tableExists(table):
        database = name.rpartition(".")[0]
        if database and not spark.catalog.databaseExists(_quote_table_name(database)):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_table_name(database)}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, layout.keys))})"
            if layout.keys
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({layout.schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {literal(files.qualify_path(spark, path))}"
        )
        return True
    existing_columns = {column.lower() for column in spark.table(table).columns}
    new_fields = [
        field for field in layout.fields if field.name.lower() not in existing_columns
    ]
    if new_fields:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})")
    return False


def register_partitions(
    spark: SparkSession, name: str, partitions: Sequence[Partition]
) -> None:
    """Add the partitions to the catalog and refresh the table so queries see its current files."""
    table = _quote_table_name(name)
    specs = [
        ", ".join(
            f"{quoted(key)} = {literal(value)}" for key, value in partition.items()
        )
        for partition in partitions
        if partition
    ]
    if specs:
        clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")
    spark.catalog.refreshTable(table)


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table. Raise for a managed table, since dropping it would delete its files."""
    table = _quote_table_name(name)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        spark.sql(f"DROP TABLE {table}")


def _quote_table_name(name: str) -> str:
    return ".".join(quoted(part.strip("`")) for part in name.split("."))

"""A table's columns and partition keys, kept beside its data.

They are stored in Parquet's standard summary file, ``_common_metadata``. Spark prefers that file
to any data file, so even a plain ``spark.read.parquet`` sees a column that only one month has,
and no reader needs to open every footer to learn the schema.
"""

import json
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from meterlake.schemas import Columns
from meterlake.sources import files
from meterlake.sources.parquet import read_if_present

_SUMMARY_FILE = "_common_metadata"
_TRANSACTION_LOG = "_delta_log"
_SCHEMA_METADATA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_PARTITION_METADATA_KEY = b"meterlake.partition_keys"


@dataclass(frozen=True)
class Layout:
    """A table's data columns and its string-typed partition keys."""

    fields: tuple[StructField, ...] = ()
    keys: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [*self.fields, *(StructField(key, StringType()) for key in self.keys)]
        )

    @property
    def columns(self) -> Columns:
        return {
            field.name.lower(): field.dataType.simpleString() for field in self.schema
        }

    def extended(self, schema: StructType) -> "Layout":
        """Return a copy of this layout with any new columns from ``schema`` appended."""
        existing_columns = self.columns
        new_fields = (
            StructField(field.name, field.dataType)
            for field in schema.toNullable()
            if field.name.lower() not in existing_columns
        )
        return Layout((*self.fields, *new_fields), self.keys)


def read_layout(spark: SparkSession, path: str) -> Layout | None:
    """Read the stored layout of the table at ``path``; return None if missing or incomplete."""
    content = files.read_bytes(spark, f"{path}/{_SUMMARY_FILE}")
    try:
        metadata = pq.read_metadata(pa.BufferReader(content or b"")).metadata
    except pa.ArrowInvalid:
        return None
    if not metadata or _PARTITION_METADATA_KEY not in metadata:
        return None
    schema = StructType.fromJson(json.loads(metadata[_SCHEMA_METADATA_KEY]))
    return Layout(tuple(schema), tuple(json.loads(metadata[_PARTITION_METADATA_KEY])))


def write_layout(spark: SparkSession, path: str, layout: Layout) -> None:
    """Write the layout to the summary file of the table at ``path``."""
    schema = StructType(list(layout.fields))
    metadata = {
        _SCHEMA_METADATA_KEY: schema.json(),
        _PARTITION_METADATA_KEY: json.dumps(layout.keys),
    }
    buffer = pa.BufferOutputStream()
    with pq.ParquetWriter(
        buffer, to_arrow_schema(schema), store_schema=False
    ) as writer:
        writer.add_key_value_metadata(metadata)
    files.write_bytes(spark, f"{path}/{_SUMMARY_FILE}", buffer.getvalue().to_pybytes())


def infer_layout(spark: SparkSession, path: str) -> Layout | None:
    """Infer the layout of a directory written by another tool; return None if it has no data.

    Anything other than plain, partitioned Parquet is rejected to prevent accidental overwrites.
    """
    if files.exists(spark, f"{path}/{_TRANSACTION_LOG}"):
        raise ValueError(
            f"{path} has a transaction log, without which its files would be misread"
        )
    if not all("=" in name for name in files.subfolder_names(spark, path)):
        raise ValueError(f"{path} holds something other than a table")
    df = read_if_present(spark, path, mergeSchema=True, pathGlobFilter="[^_]*")
    if df is None:
        return None
    # A concurrent writer may be committing its first month, so discover partition keys only after
    # finding data. Search all directories, since some may still be empty.
    keys = []
    while partition_dirs := files.glob_paths(spark, path + "/*=*" * (len(keys) + 1)):
        keys.append(unquote(partition_dirs[0].rpartition("/")[2].partition("=")[0]))
    return Layout(keys=tuple(keys)).extended(df.schema)

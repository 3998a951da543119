"""Read a landing directory of Parquet files as a stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.operators.schema import cast_columns
from meterlake.schemas import YELLOW_COLUMNS, Columns
from meterlake.sources import files
from meterlake.sources.parquet import write_settings

# Default soft limit on the bytes read per micro-batch.
BATCH_BYTES = 100 * 2**30


def create_stream_session(
    spark: SparkSession, stores: int | None = None
) -> SparkSession:
    """Clone the session for streaming, with the lake's write settings and ``stores`` state stores.

    Spark keeps one state store per shuffle partition and commits each in every batch, which would
    mean thousands of files for small, date-keyed state. ``stores`` defaults to roughly the square
    root of the core count. Batch jobs in the original session are unaffected.
    """
    session = spark.newSession()
    parent_conf = spark.conf.getAll
    stores = stores or math.isqrt(spark.sparkContext.defaultParallelism) + 1
    settings = (
        write_settings(spark)
        | parent_conf
        | {"spark.sql.shuffle.partitions": str(stores)}
    )
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    columns: Columns = YELLOW_COLUMNS,
    **options,
) -> DataFrame:
    """Stream the files in ``path``, lowercasing column names and casting to the ``columns`` types.

    ``schema`` is the files' physical schema, so a feed with a different schema needs its own path.
    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size. The
    stream uses the configuration of ``spark``, ideally created by :func:`create_stream_session`.
    """
    if files.is_file(spark, path):
        # The file source accepts a single file only as a glob pattern.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return cast_columns(
        spark.readStream.schema(schema).options(**options).parquet(path), columns
    )

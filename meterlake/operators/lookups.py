"""Lookup joins that tolerate heavily skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

MAX_BROADCAST_ROWS = 100_000
NUM_SALT_BUCKETS = 64


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join ``lookup_df`` on ``key``. ``df`` may be a stream, which Spark can't re-plan.

    The lookup is counted and broadcast if small enough. Otherwise it is replicated once per salt
    bucket, so that the rows of a hot key are spread over that many tasks.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, "left")
    salted_df = df.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")

"""Replay source tables through a streaming job in arrival order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterlake.operators.schema import union_by_name
from meterlake.sources.feeds import Feeds, get_latest_month_start
from meterlake.streaming.sinks import run_available_now
from meterlake.streaming.sources import (
    BATCH_BYTES,
    read_file_stream,
    create_stream_session,
)

# File name patterns for pathGlobFilter.
_ALL_FILES_GLOB = "*"
_NO_FILES_GLOB = "{}"


def replay(
    feeds: Feeds,
    tables: Sequence[str],
    job: Callable[[DataFrame], DataStreamWriter],
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Stream the tables' files through ``job``, simulating a monthly schedule.

    The job backfills the earlier months and stops. A new instance then resumes from the checkpoint
    and processes the latest month. No data is copied: the latest month has a separate source whose
    glob matches no files until the restart. ``batch_bytes`` is a soft limit on the bytes read from
    each source per micro-batch.
    """
    dfs = feeds.read_each(tables)
    session = create_stream_session(feeds.spark)
    latest_month = get_latest_month_start(
        union_by_name(df.select("file_month") for df in dfs)
    )

    def read_sources(file_glob: str) -> DataFrame:
        options = {"pathGlobFilter": file_glob, "maxBytesPerTrigger": batch_bytes}
        return union_by_name(
            read_file_stream(session, feeds.path(table), df.schema, **options)
            for table, df in zip(tables, dfs)
        )

    backfill_df = read_sources(_ALL_FILES_GLOB).filter(
        f"file_month < DATE '{latest_month}'"
    )
    for latest_glob in (_NO_FILES_GLOB, _ALL_FILES_GLOB):
        latest_df = read_sources(latest_glob).filter(
            f"file_month >= DATE '{latest_month}'"
        )
        run_available_now(job(backfill_df.unionByName(latest_df)), checkpoint)

"""Compact partitions that have accumulated many small files from appends and small writes."""

from math import ceil
from typing import NamedTuple

from meterlake.session import run_concurrently
from meterlake.sources import files, merge
from meterlake.sources.partitions import Partition, partition_to_path
from meterlake.sources.table import Table

TARGET_FILE_BYTES = 128 * 2**20


class CompactionResult(NamedTuple):
    """A partition's file counts before and after compaction."""

    partition: Partition
    files_before: int
    files_after: int


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Compact partitions with over twice their target file count; return results for all partitions.

    Round-robin repartitioning keeps the new files evenly sized regardless of data skew. Each
    partition is backed up during its rewrite, and if that is interrupted, the next compaction
    restores it. Nothing else may write to the table until then, because rows added to a partition
    during its rewrite would be lost.
    """
    backup = merge.get_backup_table(table)
    layout = table.layout() or backup.layout()
    existing_partitions = table.partitions()
    interrupted = [
        partition
        for partition in backup.partitions()
        if backup.finished_at(partition)
        and not table.finished_at(partition)
        and not backup.read([partition]).isEmpty()
    ]

    def compact_partition(partition: Partition) -> CompactionResult:
        sizes_before = _file_sizes(table, partition)
        source_sizes = (
            _file_sizes(backup, partition) if partition in interrupted else sizes_before
        )
        target_file_count = ceil(sum(source_sizes) / target_bytes)
        if partition in interrupted or len(source_sizes) > 2 * target_file_count:
            df = merge.read_for_rewrite(table, layout.columns, [partition])
            table.replace(df.repartition(target_file_count), [partition])
            backup.replace(df.limit(0), [partition])
        return CompactionResult(
            partition, len(sizes_before), len(_file_sizes(table, partition))
        )

    missing_partitions = [
        partition for partition in interrupted if partition not in existing_partitions
    ]
    return run_concurrently(
        table.spark, compact_partition, existing_partitions + missing_partitions
    )


def _file_sizes(table: Table, partition: Partition) -> list[int]:
    return files.data_file_sizes(
        table.spark, partition_to_path(table.path, tuple(partition), partition)
    )

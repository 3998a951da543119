"""Shuffle and group small per-word records without creating one Spark row per word.

As a Spark row, a record of a few bytes takes several times its size in a shuffle. Each task
therefore batches a slice's records for the same shard into one compressed row, called a pack. Spark
groups the packs by shard, and each shard is small enough to process as in-memory arrays.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, octet_length
from pyspark.sql.types import StructType

from meterlake.llm.arrays import (
    lengths_to_offsets,
    lookup_sorted,
    mix64,
    get_parent_indices,
    ranges,
    get_run_offsets,
)
from meterlake.llm.batches import make_batch_builder, map_slices, slice_batches

PACK_SCHEMA = "shard long, records long, pack binary, onward binary"
TEXT_BYTES_PER_SHARD = 8 << 20
RECORDS_PER_SLICE = 1 << 18
# The list of salted shards is sent to every task, so only the most skewed shards are salted.
MAX_SALTED_SHARDS = 100_000

_BYTES_PER_EMPTY_TEXT = 16


def estimate_shard_count(docs: DataFrame, weight: int = 1) -> int:
    """Estimate the shard count for about a million records per shard, at ``weight`` per word."""
    total_bytes = (
        docs.agg(F.sum(octet_length("text") + _BYTES_PER_EMPTY_TEXT)).first()[0] or 0
    )
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(weight * total_bytes / TEXT_BYTES_PER_SHARD), shuffle_partitions
    )


@dataclass(frozen=True)
class Shards:
    """Partitions records whose fields have the NumPy ``types`` into ``count`` shards.

    With far more shards than ``fan_out``, a slice would have only a record or two per shard. The
    shuffle then runs in stages: first to a range of shards, then to successively narrower ranges.
    """

    count: int
    types: tuple[type, ...]
    fan_out: int = 4096

    def shard_of(self, shard_keys: np.ndarray) -> np.ndarray:
        return (mix64(shard_keys) % self.count).view(np.int64)

    def deal(self, shard_keys: np.ndarray, *fields: np.ndarray) -> tuple:
        """Hash-partition records by ``shard_keys`` and return the ``PACK_SCHEMA`` columns."""
        return self.send(self.shard_of(shard_keys), *fields)

    def send(self, shard_ids: np.ndarray, *fields: np.ndarray) -> tuple:
        """Like :meth:`deal`, but with an explicit shard id for each record.

        The id must depend only on the record, so that a retried task routes it to the same shard.
        """
        return self._split(self._strides[0], shard_ids, fields)

    def hold(self, *fields: np.ndarray) -> tuple:
        """Like :meth:`deal`, but build one pack, for records that are only stored and scanned."""
        return self._split(1, np.zeros(len(fields[0]), np.int64), fields)

    def delivered(self, packs: DataFrame) -> DataFrame:
        """Run all shuffle stages but the last, so that each pack targets a single shard."""
        for stride in self._strides[1:]:
            shuffled = packs.hint("rebalance", "shard").sortWithinPartitions("shard")
            repack = partial(self._relay, stride)
            packs = map_slices(
                shuffled, repack, PACK_SCHEMA, RECORDS_PER_SLICE, _record_counts
            )
        return packs

    def reduce(
        self, packs: DataFrame, func: Callable[..., Sequence], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's fields; it must return the columns of ``schema``."""
        build_batch = make_batch_builder(StructType.fromDDL(schema))

        def reduce_shard(shard):
            return pa.Table.from_batches([build_batch(func(*self.unpack(shard)))])

        return self.delivered(packs).groupBy("shard").applyInArrow(reduce_shard, schema)

    def scan(
        self, packs: DataFrame, func: Callable[..., Sequence], schema: str
    ) -> DataFrame:
        """Like :meth:`reduce`, but over slices of each partition, without a shuffle."""

        def process_slice(_shard_ids, counts, payloads, _destinations):
            return func(*_unpack(counts, payloads, self.types))

        return map_slices(
            packs, process_slice, schema, RECORDS_PER_SLICE, _record_counts
        )

    def unpack(self, packs: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Decompress packs into one array per field."""
        return _unpack(packs["records"], packs["pack"], self.types)

    def unpack_slices(self, packs: pa.Table) -> Iterator[list[np.ndarray]]:
        """Like :meth:`unpack`, but yield a bounded number of records at a time."""
        return map(
            self.unpack,
            slice_batches(packs.to_batches(), RECORDS_PER_SLICE, _record_counts),
        )

    @property
    def _strides(self) -> list[int]:
        """The number of consecutive shards that share a pack at each shuffle stage."""
        num_stages = max(math.ceil(math.log(self.count, self.fan_out)), 1)
        stage_fan_out = math.ceil(self.count ** (1 / num_stages))
        return [stage_fan_out**remaining for remaining in reversed(range(num_stages))]

    def _relay(self, stride: int, _range_ids, counts, payloads, destinations) -> tuple:
        (shard_ids,) = _unpack(counts, destinations, [np.int64])
        return self._split(stride, shard_ids, _unpack(counts, payloads, self.types))

    def _split(
        self, stride: int, shard_ids: np.ndarray, fields: Sequence[np.ndarray]
    ) -> tuple:
        targets = (shard_ids // stride).astype(np.min_scalar_type(self.count // stride))
        order = np.argsort(targets, kind="stable")
        targets = targets[order]
        fields = [
            field[order].astype(dtype, copy=False)
            for field, dtype in zip(fields, self.types)
        ]
        offsets = get_run_offsets(targets)
        compressor = zstandard.ZstdCompressor(level=1)
        runs = [slice(*run) for run in pairwise(offsets)]
        payloads = [_pack(compressor, [field[run] for field in fields]) for run in runs]
        destinations = [
            _pack(compressor, [shard_ids[order[run]]]) if stride > 1 else None
            for run in runs
        ]
        return (
            targets[offsets[:-1]].astype(np.int64),
            np.diff(offsets),
            payloads,
            destinations,
        )


@dataclass(frozen=True)
class Salting:
    """Spreads each skewed shard over ``extras`` additional shards, numbered from ``count``."""

    count: int
    overloaded: np.ndarray
    extras: np.ndarray

    @classmethod
    def for_loads(cls, loads: DataFrame, num_shards: int) -> "Salting":
        """Salt each ``shard`` whose ``load`` is at least twice the mean over ``num_shards``."""
        mean_load = (loads.agg(F.sum("load")).first()[0] or 0) // num_shards + 1
        skewed = loads.selectExpr(
            "shard", f"load div {mean_load} - 1 AS extras"
        ).filter("extras > 0")
        table = (
            skewed.orderBy(desc("extras"))
            .limit(MAX_SALTED_SHARDS)
            .toArrow()
            .sort_by("shard")
        )
        return cls(num_shards, table["shard"].to_numpy(), table["extras"].to_numpy())

    @property
    def total(self) -> int:
        return self.count + int(self.extras.sum())

    def one_part(self, shard_ids: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Map each shard id and salt to a salted id: the original shard or one of its extras."""
        part = salts % self._parts(shard_ids)
        first_extra = lookup_sorted(
            self.overloaded, self.count + lengths_to_offsets(self.extras), shard_ids, 0
        )
        return np.where(part == 0, shard_ids, first_extra + part - 1)

    def all_parts(self, shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode ``shard_ids`` over all their salts, returning input positions and salted ids."""
        part_counts = self._parts(shard_ids)
        positions = get_parent_indices(part_counts)
        return positions, self.one_part(shard_ids[positions], ranges(0, part_counts))

    def _parts(self, shard_ids: np.ndarray) -> np.ndarray:
        return 1 + lookup_sorted(self.overloaded, self.extras, shard_ids, 0)


def _record_counts(packs: pa.RecordBatch) -> np.ndarray:
    return packs["records"].to_numpy()


def _pack(compressor: zstandard.ZstdCompressor, fields: Sequence[np.ndarray]) -> bytes:
    """Compress each field's byte planes separately, as high bytes of ids and counts rarely vary."""
    stream = compressor.compressobj(sum(field.nbytes for field in fields))
    parts = []
    for field in fields:
        for plane in field.view(np.uint8).reshape(len(field), -1).T.copy():
            parts += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join(parts) + stream.flush()


def _unpack(
    counts: pa.Array, payloads: pa.Array, dtypes: Sequence[type]
) -> list[np.ndarray]:
    offsets = lengths_to_offsets(counts.to_numpy())
    decompressor = zstandard.ZstdDecompressor()
    widths = [np.dtype(dtype).itemsize for dtype in dtypes]
    fields = [np.empty((offsets[-1], width), np.uint8) for width in widths]
    plane_slices = [slice(*span) for span in pairwise(lengths_to_offsets(widths))]
    for payload, (start, end) in zip(payloads, pairwise(offsets)):
        planes = np.frombuffer(decompressor.decompress(payload.as_buffer()), np.uint8)
        for field, plane_slice in zip(fields, plane_slices):
            field[start:end] = planes.reshape(-1, end - start)[plane_slice].T
    return [field.view(dtype).ravel() for field, dtype in zip(fields, dtypes)]

"""Write web pages as WARC archives, and read archives of any size in parallel.

Tasks open files with PyArrow, so the folder must be accessible from every executor: a shared
mount, HDFS, S3 or GCS.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.llm.batches import (
    SLICE_BYTES,
    prepare_workers,
    slice_batches,
    text_or_empty,
)
from meterlake.llm.warc_format import ArchiveReader, gzip_record, payload_digest
from meterlake.session import scratch_tables, stored
from meterlake.sources import files

SPLIT_BYTES = 4 << 20
PAGE_ID_FIELD = "Page-ID"
# The WARC standard's profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BYTES_PER_TASK = 128 << 20
_BYTES_PER_HEADER = 1 << 10
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_pages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, level: int = 6
) -> int:
    """Write one WARC record per row to an empty folder and return the record count.

    The payload is ``html`` encoded as UTF-8, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets a response record, and other
    IDs get revisit records that reference it and omit the payload. Null IDs sort last. Duplicate
    rows each get a record, and a null ``url`` is written as ``about:blank``.

    Each task writes to a hidden temporary file and renames it to its partition's file name, so
    task retries do not duplicate records.
    """
    spark = pages.sparkSession
    if files.data_file_sizes(spark, folder):
        raise FileExistsError(f"{folder} already holds files")
    prepare_workers(spark)
    id_cols = col("page_id").cast("long"), col("url").cast("string")
    hashed = pages.select(*id_cols, text_or_empty("html")).withColumn(
        "content", sha2("html", 256)
    )
    with scratch_tables(spark) as store:
        originals = store(
            hashed.where(octet_length("html") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
            .where("copies > 1")
        )
        is_revisit = expr("original IS NOT NULL AND NOT original <=> page_id")
        records = hashed.join(originals, "content", "left").select(
            "page_id",
            "url",
            col("html").cast("binary"),
            _record_id("page_id").alias("record_id"),
            when(is_revisit, _record_id("original")).alias("refers_to"),
        )
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        write_partition = partial(
            _write_partition, files.qualify_path(spark, folder), date, level
        )
        return (
            records.mapInArrow(write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_records(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    skip_damaged: bool = False,
    decode_http: bool = False,
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at ``path``, which may be a folder or a glob.

    Rows contain ``path``, the gzip member's ``offset``, header ``fields`` keyed by lowercase name,
    ``payload`` and ``payload_digest``. Files are divided into splits of ``split_bytes``. A task
    scans its split for the gzip magic bytes, validates a candidate by decoding its records, and
    reads in full every member that starts within the split.

    Missing or empty files produce no rows. Corrupt data raises unless ``skip_damaged`` is set,
    which skips the corrupt member and, at worst, the members in the preceding 64 KB.

    With ``decode_http``, chunked, gzip and deflate payloads are decoded, or set to null if decoding
    fails. The digest is always computed on the raw payload.
    """
    if not files.glob_paths(spark, path):
        return spark.createDataFrame(_RECORD_SCHEMA.empty_table())
    prepare_workers(spark)
    listing = spark.read.format("binaryFile").load(path, pathGlobFilter="*.warc.gz")
    archives = listing.select("path", "length").where("length > 0")
    total_bytes = archives.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    splits = (
        archives.selectExpr(
            "*", f"explode(sequence(0, length - 1, {split_bytes})) AS start"
        )
        .selectExpr("path", "start", f"least(start + {split_bytes}, length) AS end")
        .repartition(num_partitions)
    )
    read_split = partial(_read_split, skip_damaged, decode_http)
    return splits.mapInArrow(
        partial(_read_splits, read_split), from_arrow_schema(_RECORD_SCHEMA)
    )


def archived_pages(records: DataFrame) -> DataFrame:
    """Return response and revisit records, resolving revisits to their response's size and digest.

    Rows contain ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``
    (the referenced response's ``page_id``) and ``url``. If a revisit's response is missing from
    ``records``, the columns taken from that response are null.
    """
    fields = col("fields")
    record_index = stored(
        records.select(
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            fields["warc-type"].alias("record_type"),
            lit(None).cast("long").alias("refers_to"),
            fields["warc-target-uri"].alias("url"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "holder"
            ),
        )
    )
    responses = record_index.where("record_type = 'response'")
    response_lookup = responses.selectExpr(
        "holder", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = (
        record_index.where("record_type = 'revisit'")
        .select("page_id", "record_type", "url", "holder")
        .join(stored(response_lookup.dropDuplicates(["holder"])), "holder", "left")
    )
    return responses.unionByName(revisits).drop("holder")


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from the page ID and payload hash, so a revisit can reference its response."""
    hex_digest = md5(concat_ws(":", "content", page_id_col))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _write_partition(
    folder: str, date: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches, SLICE_BYTES)
    first_slice, record_count = next(slices, None), 0
    if first_slice is None:
        return
    (filesystem, folder), task_context = _resolve_filesystem(folder), TaskContext.get()
    filename = f"part-{task_context.partitionId():05d}.warc.gz"
    temp_path = f"{folder}/.{filename}.{task_context.taskAttemptId()}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for batch in chain([first_slice], slices):
            for row in batch.to_pylist():
                file.write(_build_page_record(date, level, **row))
            record_count += len(batch)
    filesystem.move(temp_path, f"{folder}/{filename}")
    yield pa.record_batch({"records": [record_count]})


def _build_page_record(
    date: str,
    level: int,
    page_id: int | None,
    url: str | None,
    html: bytes,
    record_id: str,
    refers_to: str | None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{payload_digest(html)}",
        "WARC-Refers-To": refers_to,
        "WARC-Profile": REVISIT_PROFILE if refers_to else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return gzip_record(
        fields, _HTTP_HEADER % len(html) + (b"" if refers_to else html), level
    )


def _read_splits(
    read_split: Callable[..., Iterator[dict]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in read_split(**split):
            rows.append(row)
            buffered_bytes += _BYTES_PER_HEADER + len(row["payload"] or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_split(
    skip_damaged: bool, decode_http: bool, path: str, start: int, end: int
) -> Iterator[dict]:
    filesystem, resolved_path = _resolve_filesystem(path)
    with filesystem.open_input_file(resolved_path) as file:
        try:
            for offset, record in ArchiveReader(file).records(start, end, skip_damaged):
                raw_payload = record.payload
                payload = record.decoded_payload if decode_http else raw_payload
                values = (
                    path,
                    offset,
                    record.fields,
                    payload,
                    payload_digest(raw_payload),
                )
                yield dict(zip(_RECORD_SCHEMA.names, values))
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error

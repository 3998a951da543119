"""Tests for writing WARC archives and reading them back in byte-range splits."""

import gzip
import random

import pyarrow as pa
import pytest
from pyspark import TaskContext

from meterlake.llm import queries, warc
from meterlake.llm.warc_format import (
    GZIP_MAGIC,
    ArchiveReader,
    gzip_record,
    payload_digest,
)
from meterlake.session import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def member(block, level=6):
    return gzip_record({"WARC-Type": "resource"}, block, level)


def read_blocks_by_splits(content, split_bytes, skip_damaged=False):
    reader = ArchiveReader(pa.BufferReader(content))
    splits = [
        (start, min(start + split_bytes, len(content)))
        for start in range(0, len(content), split_bytes)
    ]
    return [
        record.block
        for split in splits
        for _, record in reader.records(*split, skip_damaged)
    ]


@pytest.mark.parametrize("size", [1, 2, 97, 5_000, 10**9])
def test_reads_each_record_once_when_payloads_resemble_gzip_members(size):
    # Synthetic payloads that look like nested gzip members when stored uncompressed.
    gzip_like_payloads = [
        GZIP_MAGIC * 5,
        gzip.compress(b"WARC/1.1 is no header"),
        member(b"inner") * 3,
    ]
    blocks = [b"", *gzip_like_payloads, b"last"]
    assert (
        read_blocks_by_splits(b"".join(member(block, 0) for block in blocks), size)
        == blocks
    )


def test_reads_large_records_and_nested_archives_across_splits():
    random_bytes = random.Random(0).randbytes
    nested_archive = b"".join(member(random_bytes(900)) for _ in range(300))
    blocks = [
        b"first",
        random_bytes(3_000_000),
        nested_archive,
        *(random_bytes(500) for _ in range(400)),
    ]
    assert (
        read_blocks_by_splits(b"".join(member(block, 0) for block in blocks), 70_001)
        == blocks
    )


@pytest.mark.parametrize("size", [1_000, 10**9])
@pytest.mark.parametrize("place", [0, 150, 299])
def test_detects_corrupt_record_at_any_position(size, place):
    blocks = [random.Random(seed).randbytes(400) for seed in range(300)]
    members = list(map(member, blocks))
    # Deliberately truncate one gzip member to simulate corruption.
    members[place] = members[place][:-20]
    with pytest.raises(ValueError, match="damaged"):
        read_blocks_by_splits(b"".join(members), size)
    intact_blocks = blocks[:place] + blocks[place + 1 :]
    assert (
        read_blocks_by_splits(b"".join(members), 10**9, skip_damaged=True)
        == intact_blocks
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = generate_text("long", 200_000)
    warc_like_text = "é\0\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (5, "http://a.example/\r\nWARC-Type: x", warc_like_text),
        (-2, None, warc_like_text),
        (3, "u", None),
    ]
    rows += [
        (4, "u", ""),
        (6, "u", long_text),
        (6, "u", long_text),
        (7, "u", long_text),
        (None, "u", long_text),
    ]
    output_dir = str(tmp_path / "with space")
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGES_SCHEMA), "content", "original"
    )
    assert warc.write_pages(pages, output_dir) == len(rows)

    records = warc.read_records(spark, output_dir, split_bytes=20_000)
    stored_payloads = [
        row.payload
        for row in records.filter("fields['warc-type'] = 'response'").collect()
    ]
    assert sorted(stored_payloads) == sorted(
        text.encode() for text in (warc_like_text, "", long_text, long_text)
    )
    original_ids = {5: -2, 4: 3, 7: 6, None: 6}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        expected += [
            (
                page_id,
                len(payload),
                payload_digest(payload),
                record_type,
                original_ids.get(page_id),
            )
        ]
    assert_same_rows(warc.archived_pages(records).drop("url"), expected)
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    with pytest.raises(FileExistsError):
        warc.write_pages(pages, output_dir)


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The machine is lost")

    large_pages = spark.range(0, 40, 1, 2).selectExpr(
        "id page_id", "'u' url", "repeat(id, 999999) html"
    )
    assert (
        warc.write_pages(
            large_pages.mapInArrow(fail_first_attempt, PAGES_SCHEMA), str(tmp_path)
        )
        == 40
    )
    assert warc.read_records(spark, str(tmp_path)).count() == 40


def test_small_payloads_skip_deduplication_and_empty_input_writes_no_records(
    spark, tmp_path
):
    pages = create_small_dataframe(
        spark, [(1, "u", "same"), (2, "v", "same")], PAGES_SCHEMA
    ).coalesce(1)
    assert warc.write_pages(pages.limit(0), str(tmp_path)) == 0
    for path in (tmp_path, tmp_path / "absent"):
        assert warc.archived_pages(warc.read_records(spark, str(path))).collect() == []
    warc.write_pages(pages, str(tmp_path), min_revisit_bytes=5)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert (
        content.count(b"WARC-Type: response\r\n")
        == content.count(b"\r\n\r\nsame\r\n\r\n")
        == 2
    )


def test_query_returns_all_pages(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    expected = [(page.page_id, payload_digest(page.html.encode())) for page in pages]
    result = queries.warc_round_trip(spark, small_dir)
    assert_same_rows(result.select("page_id", "payload_digest"), expected)

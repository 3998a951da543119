"""Tests for decoding HTTP transfer and content encodings. All messages are synthetic."""

import gzip
import zlib

import pytest

from meterlake.llm import warc
from meterlake.llm.http_bodies import decoded
from meterlake.llm.warc_format import gzip_record, payload_digest
from tests.compare import assert_same_rows

PAGE = "<p>Größe\r\n0\r\n\r\n</p>".encode() * 50
CHUNKED = b"Transfer-Encoding: chunked"
GZIPPED = b"Content-Encoding: gzip"


def encode_chunked(body, chunk_size=26):
    chunks = [*(body[i : i + chunk_size] for i in range(0, len(body), chunk_size)), b""]
    return b"".join(b"%X;note=1\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)


ENCODINGS = {
    b"X-Original-Content-Encoding: gzip": PAGE,
    b"Content-Encoding: identity": PAGE,
    CHUNKED: encode_chunked(PAGE),
    CHUNKED + b"\r\n" + GZIPPED: encode_chunked(gzip.compress(PAGE)),
    b"transfer-encoding: GZIP, chunked": encode_chunked(gzip.compress(PAGE)),
    b"Content-Encoding: deflate": zlib.compress(PAGE),
    b"Content-Encoding:deflate": zlib.compress(PAGE)[2:-4],
}


@pytest.mark.parametrize("fields", ENCODINGS)
def test_decodes_encodings_in_reverse_order(fields):
    headers = b"HTTP/1.1 200 OK\r\n" + fields
    assert decoded(headers, ENCODINGS[fields]) == PAGE
    assert decoded(headers, b"") == b""


def test_returns_none_for_corrupt_unsupported_or_oversized_body():
    # Deliberately corrupted for the test.
    assert decoded(CHUNKED, encode_chunked(PAGE)[:-30]) is None
    assert decoded(CHUNKED, b"F" * 40 + b"\r\nshort") is None
    assert decoded(GZIPPED, gzip.compress(PAGE)[:-9]) is None
    assert decoded(b"Content-Encoding: br", PAGE) is None
    assert decoded(GZIPPED, gzip.compress(PAGE), max_bytes=len(PAGE) - 1) is None
    assert decoded(GZIPPED, gzip.compress(PAGE), max_bytes=len(PAGE)) == PAGE


def test_reader_decodes_payload_and_computes_digest_from_raw_body(spark, tmp_path):
    compressed = gzip.compress(PAGE)
    warc_headers = {"Content-Type": "application/http; msgtype=response"}
    http_headers = b"HTTP/1.1 200 OK\r\n%b\r\n\r\n" % GZIPPED
    records = [
        (warc_headers, http_headers + compressed),
        (warc_headers, http_headers + PAGE),
        ({"Content-Type": "text/html"}, PAGE),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip_record(*record, 6) for record in records)
    )
    result = warc.read_records(spark, str(tmp_path), decode_http=True)
    expected = [(PAGE.decode(), compressed), (None, PAGE), (PAGE.decode(), PAGE)]
    assert_same_rows(
        result.selectExpr("string(payload)", "payload_digest"),
        [(text, payload_digest(body)) for text, body in expected],
    )

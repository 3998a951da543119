"""Decode chunked and compressed HTTP message bodies."""

import re
import zlib
from functools import partial

# Guard against decompression bombs: a few kilobytes can expand beyond a task's memory.
MAX_BODY_BYTES = 128 << 20

_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


def decoded(
    headers: bytes, body: bytes, max_bytes: int = MAX_BODY_BYTES
) -> bytes | None:
    """Decode the body using the transfer and content encodings listed in the headers.

    An empty body is returned unchanged. Returns None if an encoding is unsupported, or if the
    body is corrupt or decompresses to more than ``max_bytes``.
    """
    decompress = partial(_decompress_body, max_bytes)
    decoders = {
        b"identity": bytes,
        b"chunked": _decode_chunked,
        b"gzip": decompress,
        b"x-gzip": decompress,
        b"deflate": decompress,
    }
    for encoding in reversed(
        _parse_header_values(headers, b"content-encoding")
        + _parse_header_values(headers, b"transfer-encoding")
    ):
        if not body:
            break
        body = decoders[encoding](body) if encoding in decoders else None
    return body


def _parse_header_values(headers: bytes, header_name: bytes) -> list[bytes]:
    values = re.findall(rb"^%b:(.*)" % header_name, headers.lower(), re.MULTILINE)
    return re.findall(rb"[^\s,]+", b",".join(values))


def _decode_chunked(body: bytes) -> bytes | None:
    chunks, offset = [], 0
    while offset < len(body) and (
        size_match := _CHUNK_SIZE_PATTERN.match(body, offset)
    ):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + chunk_size
        chunks.append(body[size_match.end() : offset])
    return None


def _decompress_body(max_bytes: int, body: bytes) -> bytes | None:
    """Decompress gzip, zlib or raw deflate data, since servers may send any of the three."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if decompressor.eof and len(content) <= max_bytes:
            return content
    return None

"""Serialize WARC records as one gzip member each, and locate and parse them in a byte range."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

from meterlake.llm import http_bodies

GZIP_MAGIC = b"\x1f\x8b\x08"
# Maximum size of a deflate stored (uncompressed) block. A nested archive can appear as valid
# members inside another member, but never for more than this many consecutive bytes.
MAX_STORED_BLOCK_BYTES = 65_535

_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_VERSION_PREFIX = b"WARC/"
_HEADER_PATTERN = re.compile(rb"WARC/\d+\.\d+\r?\n(.*?)\r?\n\r?\n", re.DOTALL)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_LINE_ENDINGS_PATTERN = re.compile(rb"[\r\n]*")


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw HTTP message body, or the entire block for non-HTTP content."""
        return self.block[self._head_bytes() :]

    @property
    def decoded_payload(self) -> bytes | None:
        """The payload after HTTP dechunking and decompression, or None if decoding fails."""
        return http_bodies.decoded(self.block[: self._head_bytes()], self.payload)

    def _head_bytes(self) -> int:
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return 0
        separator = _BLANK_LINE_PATTERN.search(self.block)
        return separator.end() if separator else len(self.block)


class GzipMember(NamedTuple):
    """A gzip member's records and its end offset in the file."""

    records: list[Record]
    end: int


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a single gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header.encode() + block + b"\r\n\r\n") + compressor.flush()
    )


class ArchiveReader:
    """Reads a gzipped WARC archive starting from any byte offset."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_at = b"", 0

    def records(
        self, start: int, end: int, skip_damaged: bool
    ) -> Iterator[tuple[int, Record]]:
        """Yield (offset, record) for members that start in the range, even if they end past it."""
        offset = self._first_member(start, end) if start else 0
        while offset < end:
            if member := self._member(offset):
                yield from ((offset, record) for record in member.records)
                offset = member.end
                # Look ahead, as the next split would silently skip members just before corruption.
                if offset < end or self._starts_chain(offset):
                    continue
            if not skip_damaged:
                raise ValueError(
                    f"The archive is damaged at or soon after byte {offset}"
                )
            offset = self._first_member(offset + 1, end)

    def _first_member(self, start: int, end: int) -> int:
        """Return the offset of the first valid top-level member in the range, or else ``end``."""
        while start < end:
            window = self._read(start, _INFLATE_BYTES)
            magic_index = window.find(GZIP_MAGIC)
            if magic_index < 0:
                start += max(len(window) - len(GZIP_MAGIC), 0) + 1
            elif start + magic_index < end and self._starts_chain(start + magic_index):
                return start + magic_index
            else:
                start += magic_index + 1
        return end

    def _starts_chain(self, offset: int) -> bool:
        """Check that valid members run from ``offset`` to EOF, or too far to be nested members."""
        target_offset = min(offset + MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < target_offset and (member := self._member(offset)):
            offset = member.end
        return offset >= target_offset

    def _member(self, offset: int) -> GzipMember | None:
        """Return the member at ``offset`` if it has complete records and a valid checksum."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            compressed = self._read(offset, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            offset += len(compressed) - len(decompressor.unused_data)
        records = _parse_records(bytes(content))
        return GzipMember(records, offset) if records else None

    def _read(self, offset: int, num_bytes: int) -> bytes:
        end = min(offset + num_bytes, self._size)
        if offset < self._buffer_at or end > self._buffer_at + len(self._buffer):
            self._buffer, self._buffer_at = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_at : end - self._buffer_at]


def _parse_records(content: bytes) -> list[Record] | None:
    records, offset = [], 0
    while offset < len(content):
        header = _HEADER_PATTERN.match(content, offset)
        if not header:
            return None
        lines = _LINE_FOLD_PATTERN.sub(" ", header[1].decode(errors="replace")).split(
            "\n"
        )
        pairs = (line.partition(":") for line in lines)
        fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
        length = fields.get("content-length", "")
        if not length.isdecimal() or (end := header.end() + int(length)) > len(content):
            return None
        records.append(Record(fields, content[header.end() : end]))
        offset = _LINE_ENDINGS_PATTERN.match(content, end).end()
    return records

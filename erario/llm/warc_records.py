"""Encode WARC records as gzip members (ISO 28500), and locate records from any offset in an archive."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/\d\.\d")
_VERSION_BYTES = len("WARC/1.1")
_READ_BYTES = 32 << 10
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65535


class WarcRecord(NamedTuple):
    """A record at byte range ``[start, stop)``. Header names are lowercase; a damaged record has no headers."""

    start: int
    stop: int
    headers: dict[str, str]
    block: bytes


def format_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialise WARC or HTTP headers, including the closing blank line. Headers set to ``None`` are omitted."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def parse_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or an HTTP message into its parsed headers and its body."""
    head, _, body = content.partition(BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Compress one record into a standalone gzip member."""
    head = format_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
    return zlib.compress(head + block + BLANK_LINE, wbits=_GZIP_WBITS)


class ArchiveReader:
    """Random-access reader for a file with one gzip member per record."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window_start, self._window = 0, b""

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in a byte range. Each is read exactly once, however the file is split.

        A run of unparseable bytes is yielded as one damaged record. That record, and any just before it that
        can't be validated as boundaries after a seek, belong to the split that reaches them sequentially.
        """
        offset = start and next(
            filter(self._is_boundary, self._candidates(start, stop)), self._size
        )
        while offset < self._size and (offset < stop or not self._is_boundary(offset)):
            record = self._record_at(offset)
            if record is None:
                resync_offset = next(
                    filter(self._record_at, self._candidates(offset + 1, self._size)),
                    self._size,
                )
                record = WarcRecord(offset, resync_offset, {}, b"")
            yield record
            offset = record.stop

    def _read(self, offset: int) -> bytes:
        """Read a chunk at ``offset`` through a larger read-ahead buffer, since each fetch may be a remote call."""
        buffer_pos = offset - self._window_start
        if buffer_pos < 0 or min(
            offset + _READ_BYTES, self._size
        ) > self._window_start + len(self._window):
            self._window_start, buffer_pos = offset, 0
            self._window = self._file.read_at(
                min(32 * _READ_BYTES, self._size - offset), offset
            )
        return self._window[buffer_pos : buffer_pos + _READ_BYTES]

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        """Yield the offsets of the gzip magic number. Reads overlap to catch matches that span two chunks."""
        for chunk_start in range(
            start, min(stop, self._size), _READ_BYTES - len(_GZIP_MAGIC) + 1
        ):
            offsets = (
                chunk_start + match.start()
                for match in re.finditer(_GZIP_MAGIC, self._read(chunk_start))
            )
            yield from (offset for offset in offsets if offset < stop)

    def _is_boundary(self, offset: int) -> bool:
        """Return whether a top-level record starts at ``offset``, as opposed to one nested in a payload.

        A nested archive appears verbatim only within a stored deflate block, so a contiguous run of
        records must be top-level if it is longer than such a block or reaches the end of the file.
        """
        lookahead_end = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (record := self._record_at(offset)):
            offset = record.stop
        return offset >= lookahead_end

    def _record_at(self, start: int) -> WarcRecord | None:
        """Decode the record at ``start``; return ``None`` if its version line, checksum or declared length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            chunk = self._read(offset)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if (
                not chunk
                or len(content) >= _VERSION_BYTES
                and not _VERSION_LINE.match(content)
            ):
                return None
            offset += len(chunk) - len(decompressor.unused_data)
        headers, body = parse_headers(bytes(content))
        length = headers.get("content-length", "")
        if (
            not length.isdecimal()
            or len(body) < int(length)
            or body[int(length) :].strip(b"\r\n")
        ):
            return None
        return WarcRecord(start, offset, headers, body[: int(length)])

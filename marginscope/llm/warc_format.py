"""Encode and parse WARC 1.1 records, either uncompressed or in gzip members."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_INITIAL_READ_BYTES = 4096
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD_LINES = re.compile(rb"(?:[!-9;-~]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)*")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")


def encode_record(
    fields: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialize a record, omitting ``None`` fields and percent-encoding control characters in field values."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": str(len(block))}.items():
        if value is not None:
            lines.append(
                f"{name}: {_CONTROL_CHARACTER.sub(lambda match: quote(match[0]), value)}"
            )
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, 3, _GZIP_WBITS) if compress else record


@dataclass(frozen=True)
class Record:
    """A parsed record: ``fields`` keyed by lowercase name, content ``block`` and next record offset (``successor``).

    ``block`` is ``None`` if it was skipped. ``successor`` is ``None`` if the gzip member continues after this record.
    """

    fields: dict[str, str]
    block: bytes | None
    successor: int | None

    @property
    def payload(self) -> bytes | None:
        """The content block, with the headers stripped if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return (
            self.block.partition(_BLANK_LINE)[2]
            if is_http and self.block
            else self.block
        )


class ArchiveRange:
    """A byte range of an archive, buffered in memory. A record that starts in the range may extend beyond it."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        self._held = file.read_at(
            min(stop + _INITIAL_READ_BYTES, self._size) - start, start
        )

    def magic_offsets(self) -> list[int]:
        """Return the candidate record offsets in the range, found by magic bytes. May include false positives."""
        magic = re.escape(GZIP_MAGIC if self._compressed else PLAIN_MAGIC)
        offsets = (
            self._start + match.start() for match in re.finditer(magic, self._held)
        )
        return [offset for offset in offsets if offset < self._stop]

    def records_at(self, offset: int, max_block_bytes: int) -> Iterator[Record]:
        """Yield the well-formed record at ``offset``, or the records in the gzip member that starts there.

        Content blocks larger than ``max_block_bytes`` are skipped and returned as ``None``.
        """
        reader = (_GzipMemberReader if self._compressed else _PlainReader)(
            self._read, offset
        )
        while header := _read_header(reader.peek):
            block = (
                reader.peek(header.size + header.block_size)[header.size :]
                if header.block_size <= max_block_bytes
                else None
            )
            reader.skip(header.size + header.block_size)
            if reader.peek(len(_BLANK_LINE)) != _BLANK_LINE:
                return
            reader.skip(len(_BLANK_LINE))
            if (next_offset := reader.end()) or reader.peek(1):
                yield Record(header.fields, block, next_offset)
            if next_offset:
                return

    def _read(self, offset: int, size: int) -> bytes:
        if (size := min(size, self._size - offset)) <= 0:
            return b""
        if offset + size <= self._start + len(self._held):
            return self._held[offset - self._start : offset + size - self._start]
        return self._file.read_at(size, offset)


class _PlainReader:
    """Reads an uncompressed file starting at an offset."""

    def __init__(self, read: Callable[[int, int], bytes], offset: int):
        self._read, self._offset = read, offset

    def peek(self, size: int) -> bytes:
        return self._read(self._offset, size)

    def skip(self, size: int) -> None:
        self._offset += size

    def end(self) -> int:
        return self._offset


class _GzipMemberReader:
    """Lazily decompresses the gzip member at an offset. Corrupt or truncated data ends the stream."""

    def __init__(self, read: Callable[[int, int], bytes], offset: int):
        self._read = read
        self._offset = offset
        self._read_bytes = _INITIAL_READ_BYTES
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._inflated = bytearray()
        self._is_broken = False

    def peek(self, size: int) -> bytes:
        while len(self._inflated) < size and self._inflate():
            pass
        return bytes(self._inflated[:size])

    def skip(self, size: int) -> None:
        while size > len(self._inflated):
            size -= len(self._inflated)
            self._inflated.clear()
            if not self._inflate():
                return
        del self._inflated[:size]

    def end(self) -> int | None:
        """Return the offset after the member if it is fully consumed and its checksum is valid, otherwise ``None``."""
        return (
            None
            if self.peek(1) or not self._inflater.eof
            else self._offset - len(self._inflater.unused_data)
        )

    def _inflate(self) -> bool:
        if self._inflater.eof or self._is_broken:
            return False
        if not (compressed := self._inflater.unconsumed_tail):
            compressed = self._read(self._offset, self._read_bytes)
            self._offset, self._read_bytes = self._offset + len(compressed), min(
                2 * self._read_bytes, _CHUNK_BYTES
            )
        try:
            chunk = self._inflater.decompress(compressed, _CHUNK_BYTES)
        except zlib.error:
            compressed = chunk = b""
        self._inflated += chunk
        self._is_broken = not (compressed or chunk)
        return not self._is_broken


@dataclass(frozen=True)
class _Header:
    fields: dict[str, str]
    size: int
    block_size: int


def _read_header(peek: Callable[[int], bytes]) -> _Header | None:
    size = _INITIAL_READ_BYTES
    while len(prefix := peek(size)) == size < _MAX_HEADER_BYTES and _is_header_prefix(
        prefix
    ):
        size *= 4
    return _parse_header(prefix)


def _is_header_prefix(data: bytes) -> bool:
    """Return whether every complete line in ``data`` is part of a record header."""
    return (
        data.startswith(_VERSION_LINES) and data.find(b"\n", _find_fields_end(data)) < 0
    )


def _find_fields_end(data: bytes) -> int:
    return _FIELD_LINES.match(data, len(_VERSION_LINES[0])).end()


def _parse_header(data: bytes) -> _Header | None:
    if not data.startswith(_VERSION_LINES) or not data.startswith(
        b"\r\n", end := _find_fields_end(data)
    ):
        return None
    lines = _FOLDED_LINE.sub(" ", data[:end].decode(errors="replace")).split("\r\n")[
        1:-1
    ]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    return (
        _Header(fields, end + 2, int(length))
        if re.fullmatch("[0-9]{1,18}", length)
        else None
    )

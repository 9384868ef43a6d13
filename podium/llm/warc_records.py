"""Serialize and parse WARC (ISO 28500) records, with recovery from corrupt files."""

import base64
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_START_MARKER = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = 11

# A header can be any length. It ends at a blank line or, if truncated, at the next record.
_HEADER_END = re.compile(_BLANK_LINE + b"|\r\nWARC/")

# Header fields that must appear exactly once in every record.
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_BUFFER_BYTES = 1 << 20
_STEP_BYTES = 1 << 13


@dataclass(frozen=True)
class Entry:
    """A valid record, or a corrupt byte range whose `problem` is the error at its first byte."""

    offset: int
    length: int
    problem: str | None = None
    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


class _CorruptRecordError(Exception):
    """Raised when no valid gzip member or record starts at the current offset."""


def serialize_record(fields: dict[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record with its length and block digest, optionally as its own gzip member."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 3, _GZIP_WBITS) if compress else record


def scan_entries(
    file: BinaryIO,
    max_record_bytes: int,
    start: int = 0,
    end: int = sys.maxsize,
    inflate: bool = True,
) -> Iterator[Entry]:
    """Yield a file's valid records and the corrupt byte ranges between them, in order.

    After a validation failure, scanning resumes from the next byte and resynchronizes at the next
    valid gzip member or record. A corrupt record's declared length is never trusted. Only records
    that begin in [`start`, `end`) are read, but each is read in full.
    """
    archive = _Window(file)
    offset = start
    end = min(end, archive.size)
    corrupt_range = None
    while offset < end:
        try:
            if inflate and archive.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                entries = _read_gzip_member(archive, offset, max_record_bytes)
            else:
                entries = [_read_record(archive, offset, max_record_bytes)]
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or Entry(offset, 0, str(error))
            offset = archive.search(_START_MARKER, offset + 1, end)
            continue
        if corrupt_range:
            yield replace(corrupt_range, length=offset - corrupt_range.offset)
        yield from entries
        offset = offset + entries[0].length
        corrupt_range = None
    if corrupt_range:
        yield replace(corrupt_range, length=end - corrupt_range.offset)


def find_split_range(
    file: BinaryIO, max_record_bytes: int, split_index: int, split_bytes: int
) -> tuple[int, int] | None:
    """Return the byte range from a split's first record until the scan reaches another split's.

    The file is logically divided into splits of `split_bytes`. A split's apparent first record
    may be embedded in an earlier record's payload. A scan from byte 0 never lands on such a false
    boundary, so the ranges that are contiguous from byte 0 contain exactly the entries of the
    whole file. Return None if no record begins in the split.
    """

    def iter_record_offsets(start: int, end: int = sys.maxsize) -> Iterator[int]:
        entries = scan_entries(file, max_record_bytes, start, end)
        return (entry.offset for entry in entries if not entry.problem)

    @cache
    def find_first_offset(index: int) -> int | None:
        start = index * split_bytes
        return (
            next(iter_record_offsets(start, start + split_bytes), None) if index else 0
        )

    if (first := find_first_offset(split_index)) is None:
        return None
    boundaries = (
        pos
        for pos in iter_record_offsets(first)
        if pos > first and pos == find_first_offset(pos // split_bytes)
    )
    return first, next(boundaries, file.seek(0, io.SEEK_END))


def _read_gzip_member(
    archive: "_Window", start: int, max_record_bytes: int
) -> list[Entry]:
    """Read the entries in a gzip member, assigning each the member's offset and length."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = io.BytesIO()
    offset = start
    while not decompressor.eof:
        if not (compressed := archive.read(offset, _STEP_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            content.write(decompressor.decompress(compressed))
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        if content.tell() > max_record_bytes:
            raise _CorruptRecordError("larger than max_record_bytes")
        offset += len(compressed)
    length = offset - len(decompressor.unused_data) - start
    entries = list(scan_entries(content, max_record_bytes, inflate=False))
    if all(entry.problem for entry in entries):
        raise _CorruptRecordError(
            entries[0].problem if entries else "empty gzip member"
        )
    return [
        Entry(start, length, entry.problem, entry.fields, entry.block)
        for entry in entries
    ]


def _read_record(archive: "_Window", start: int, max_record_bytes: int) -> Entry:
    if not _VERSION_LINE.match(archive.read(start, _MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no version line")
    header_end = archive.search(_HEADER_END, start, archive.size)
    if archive.read(header_end, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("unfinished header")
    if header_end - start > max_record_bytes:
        raise _CorruptRecordError("larger than max_record_bytes")
    fields = _fields(archive.read(start, header_end - start).decode(errors="replace"))
    block_start = header_end + len(_BLANK_LINE)
    size = int(fields["content-length"])
    if archive.read(block_start + size, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block does not end at its stated length")
    if size > max_record_bytes:
        raise _CorruptRecordError("larger than max_record_bytes")
    block = archive.read(block_start, size)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    return Entry(
        start, block_start + size + len(_BLANK_LINE) - start, None, fields, block
    )


def _fields(header: str) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("malformed header")
        fields[name] = value.strip(" \t")
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("mandatory field missing")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed header")
    return fields


def _matches_digest(block: bytes, digest_header: str) -> bool:
    """Check a block against a hex or base32 digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


class _Window:
    """Random-access file reader backed by a single buffer."""

    def __init__(self, file: BinaryIO):
        self.size = file.seek(0, io.SEEK_END)
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, start: int, length: int) -> bytes:
        end = min(start + length, self.size)
        if start >= end:
            return b""
        if start < self._start or end > self._start + len(self._buffer):
            self._start = self._file.seek(start)
            self._buffer = self._file.read(max(end - start, _BUFFER_BYTES))
        return self._buffer[start - self._start : end - self._start]

    def search(self, pattern: re.Pattern, start: int, end: int) -> int:
        """Return the offset of a short pattern's first match from `start`, or `end` if none."""
        for offset in range(start, end, _STEP_BYTES):
            if match := pattern.search(
                self.read(offset, _STEP_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return min(offset + match.start(), end)
        return end

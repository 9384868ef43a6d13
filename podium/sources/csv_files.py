"""Reader for UTF-8 CSV files with a header row and multiline quoted fields.

A quoted speech may contain line breaks, so a task cannot start at an arbitrary line of a large
file. A first pass therefore computes each split's ending quote state for both possible starting
states (outside and inside quotes). Propagating these results gives every split its actual
starting state, and all splits are then read in parallel (Ge et al., "Speculative Distributed CSV
Data Parsing for Big Data Analytics", SIGMOD 2019, describe this two-pass scheme).

Compressed files are not splittable. A single task decompresses each one as a stream, a batch of
records at a time, and the records are accepted only if the trailing checksum is valid.
"""

import bz2
import csv
import gzip
import io
import lzma
import re
import sys
import zipfile
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice, zip_longest
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from podium.schema import FILE_COLUMNS
from podium.sources.files import FileFormat, RejectedFileError, require_columns
from podium.sources.folders import TaskFolder

# Markers that spreadsheets, R and pandas write for a missing value.
MISSING_VALUE_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "None",
    "null",
    "NULL",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_COMPRESSED_SUFFIX_PATTERN = "(?i)[.](gz|bz2|xz|zip)$"
_CORRUPTION_ERRORS = (
    EOFError,
    gzip.BadGzipFile,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
)

_RECORDS_PER_BATCH = 10_000
_CHARS_PER_BATCH = 16 << 20
_FIELD_SIZE_LIMIT = 2**31 - 1

# Matches text that ends outside quotes. Only a quote at the start of a field opens a quoted field.
_BALANCED_QUOTES_PATTERN = re.compile(rb'(?:[^"]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+')

# Only LF and CRLF are line terminators, but Python's reader also stops at a lone CR. During
# parsing, a lone CR is masked with a surrogate, which cannot occur in valid UTF-8.
_LONE_CR, _HIDDEN_CR = re.compile("\r(?!\n)"), "\ud800"


@dataclass(frozen=True)
class CsvFormat(FileFormat):
    """CSV format that splits uncompressed files over `piece_bytes` and nulls `missing_markers`.

    With `decompress`, files ending in .gz, .bz2, .xz or .zip are decompressed on read.
    """

    missing_markers: tuple[str, ...] = MISSING_VALUE_MARKERS
    piece_bytes: int = 32 << 20
    decompress: bool = True

    def is_compressed(self) -> str:
        return (
            f"file_name RLIKE '{_COMPRESSED_SUFFIX_PATTERN}'"
            if self.decompress
            else "false"
        )

    def cell(self, column: str) -> str:
        markers = ", ".join(map(repr, self.missing_markers))
        return f"IF({column} IN ({markers}), NULL, {column})" if markers else column

    def prepare_split(self, splits_df: DataFrame, folder: TaskFolder) -> DataFrame:
        """Add an `in_quotes` column indicating whether each split starts inside a quoted field."""

        def scan_quote_states(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                end_states = []
                for split in batch.to_pylist():
                    with folder.open(split["file_name"]) as stream:
                        end_states.append(self.end_states(stream, split))
                yield batch.append_column(
                    "ends", pa.array(end_states, pa.list_(pa.int32()))
                )

        return _propagate_quote_states(
            splits_df.mapInArrow(
                scan_quote_states, f"{splits_df.schema.toDDL()}, ends array<int>"
            )
        )

    def decode(self, stream: BinaryIO, split: dict) -> Iterator[Sequence[pa.Array]]:
        try:
            records = self.records(stream, split)
            if (header := next(records, None)) is None:
                raise RejectedFileError("empty")
            while batch := _next_batch(records):
                columns = list(zip_longest(header, *batch))
                if len(columns) > len(header):
                    raise csv.Error("a record has more cells than the header")
                if set(FILE_COLUMNS) <= set(header):
                    yield [
                        pa.array(columns[header.index(name)])[1:]
                        for name in FILE_COLUMNS
                    ]
        except (csv.Error, UnicodeDecodeError) as error:
            raise RejectedFileError("unreadable", str(error)) from error
        require_columns(header)

    def records(self, stream: BinaryIO, split: dict) -> Iterator[list[str]]:
        """Yield the file's header, followed by the records that start in the split."""
        csv.field_size_limit(_FIELD_SIZE_LIMIT)
        if compression := self._compression(split):
            yield from _read_compressed_records(stream, compression)
            return
        yield from islice(_read_records(stream, 0, split["size"], in_quotes=False), 1)
        (start, stop), header_end = self._byte_range(split), stream.tell()
        yield from _read_records(
            stream,
            max(start, header_end),
            stop,
            start > header_end and split["in_quotes"],
        )

    def end_states(self, stream: BinaryIO, split: dict) -> list[int]:
        """Return the split's end states (1 = in quotes) when starting outside and inside quotes."""
        start, stop = self._byte_range(split)
        lines = b""
        if stop < split["size"] and not self._compression(split):
            end = _seek_line(stream, stop)
            lines = stream.read(end - _seek_line(stream, start))
        return [
            int(not _BALANCED_QUOTES_PATTERN.fullmatch(prefix + lines))
            for prefix in (b"", b'"')
        ]

    def _byte_range(self, split: dict) -> tuple[int, int]:
        start = split["index"] * self.piece_bytes
        return start, min(start + self.piece_bytes, split["size"])

    def _compression(self, split: dict) -> str | None:
        suffix_match = self.decompress and re.search(
            _COMPRESSED_SUFFIX_PATTERN, split.get("file_name", "")
        )
        return suffix_match[1].lower() if suffix_match else None


# For files whose extension does not indicate compression, such as those in an archive table.
PLAIN_CSV = CsvFormat(decompress=False)


def _next_batch(records: Iterator[list[str]]) -> list[list[str]]:
    batch, char_count = [], 0
    for record in islice(records, _RECORDS_PER_BATCH):
        batch.append(record)
        if (char_count := char_count + sum(map(len, record))) > _CHARS_PER_BATCH:
            break
    return batch


def _read_compressed_records(stream: BinaryIO, compression: str) -> Iterator[list[str]]:
    """Yield decompressed records. Corruption rejects the file; I/O errors cause a task retry."""
    opener = {
        "gz": gzip.open,
        "bz2": bz2.open,
        "xz": lzma.open,
        "zip": _open_single_zip_member,
    }[compression]
    try:
        decompressed = io.BufferedReader(opener(stream), 1 << 16)
        yield from _read_records(decompressed, 0, sys.maxsize, in_quotes=False)
    except _CORRUPTION_ERRORS as error:
        raise RejectedFileError("unreadable", str(error)) from error
    except OSError as error:
        # bz2 reports corruption as a plain OSError, so match on the message.
        if str(error) != "Invalid data stream":
            raise
        raise RejectedFileError("unreadable", str(error)) from error


def _open_single_zip_member(stream: BinaryIO) -> BinaryIO:
    archive = zipfile.ZipFile(stream)
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise RejectedFileError(
            "unreadable", f"the archive holds {len(members)} files instead of one"
        )
    try:
        return archive.open(members[0])
    except RuntimeError as encrypted_or_unsupported:
        raise RejectedFileError("unreadable", str(encrypted_or_unsupported)) from None


def _propagate_quote_states(end_states_df: DataFrame) -> DataFrame:
    """Derive each split's starting quote state from the end states of the preceding splits.

    A split preserves the state, flips it, or resets it to a fixed value. The starting state is
    therefore the value of the most recent reset, inverted once for each flip since then.
    """
    preceding_window = (
        "OVER (PARTITION BY file_name ORDER BY index "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    flip_counts_df = end_states_df.selectExpr(
        "*", f"count_if(ends[0] > ends[1]) {preceding_window} AS flips"
    )
    last_reset_expr = (
        f"last(IF(ends[0] = ends[1], ends[0] - flips, NULL), true) {preceding_window}"
    )
    in_quotes = f"(coalesce({last_reset_expr}, 0) + flips) % 2 = 1 AS in_quotes"
    return flip_counts_df.selectExpr("*", in_quotes).drop("ends", "flips")


def _seek_line(stream: BinaryIO, offset: int) -> int:
    """Seek to the first line that starts at or after `offset`, skipping any byte order mark."""
    stream.seek(max(offset - 1, 0))
    if offset:
        stream.readline()
    elif stream.read(len(BOM_UTF8)) != BOM_UTF8:
        stream.seek(0)
    return stream.tell()


def _read_records(
    stream: BinaryIO, start: int, stop: int, in_quotes: bool
) -> Iterator[list[str]]:
    """Yield the records that start in a byte range. The last record may extend past `stop`."""
    position = _seek_line(stream, start)
    if position >= stop:
        return

    masked_cr_count, record_start = 0, position

    def read_lines() -> Iterator[str]:
        nonlocal position, masked_cr_count
        for line in stream:
            text, count = _LONE_CR.subn(_HIDDEN_CR, line.decode())
            position, masked_cr_count = position + len(line), masked_cr_count + count
            yield text
        if position > record_start:
            raise csv.Error("the file ends inside a quoted cell")

    reader = csv.reader(chain(['"'] if in_quotes else [], read_lines()))
    if in_quotes:
        next(reader)
    while position < stop:
        record_start = position
        if (record := next(reader, None)) is None:
            return
        if record:
            yield (
                [value.replace(_HIDDEN_CR, "\r") for value in record]
                if masked_cr_count
                else record
            )
            masked_cr_count = 0

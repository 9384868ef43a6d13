"""Write pages to WARC archives and read archives back, tolerating corrupt data."""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from podium.llm.frames import named, materialize
from podium.llm.warc_records import (
    Entry,
    serialize_record,
    scan_entries,
    find_split_range,
)
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate
from podium.sources.folders import Folder, TaskFolder

_ENTRY_SCHEMA = """file string, offset long, length long, problem string, record_type string,
    record_id string, refers_to_record string, date string, url string, page_id long,
    payload binary"""
_BYTE_RANGE_SCHEMA = "path string, start long, end long"

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_ESCAPES = {code: quote(chr(code)) for code in range(ord(" ") + 1)}

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 256

# Spark's row size limit, which also bounds the size of any record `write_warc` can write.
_MAX_ROW_BYTES = 2**31


class CorruptArchiveError(RuntimeError):
    """Raised when archives contain corrupt byte ranges or an unexpected number of records."""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    date: datetime | None = None,
    columns: tuple[str, str, str] = ("page_id", "url", "html"),
) -> int:
    """Write one WARC record per page to a new or empty directory and return the record count.

    `columns` names the integer id, URL and text columns. The payload is the UTF-8 encoded text.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest
    id becomes a response record and the rest become revisit records. Each task writes one archive
    and renames it into place once complete, so a retried task only overwrites its own file.

    Texts and URLs are never truncated.
    Null text becomes an empty payload. A null URL is written as `about:blank`; spaces and control
    characters in URLs are percent-encoded. A page with a null id is never the target of a revisit.
    Duplicate rows produce duplicate records. Other columns are ignored. Empty input produces an
    empty directory.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.count():
        raise FileExistsError(f"{output_dir} is not empty")
    target.create()
    page_id, url, html = map(named, columns)
    payload = F.coalesce(html.cast("string"), F.lit("")).cast("binary")
    rows = pages.select(page_id.cast("long"), url.cast("string"), payload)
    rows = rows.toDF("page_id", "url", "payload")
    # Payloads too small to deduplicate use the page id as their join key to avoid skew.
    join_key = f"IF(length(payload) >= {min_revisit_bytes}, sha2(payload, 256), string(page_id))"
    rows = rows.withColumn("key", F.expr(join_key))
    eligible = rows.where(f"length(payload) >= {min_revisit_bytes}")
    first_ids = aggregate(
        eligible, ["key"], "min(page_id) AS first_id", "count(*) AS copies"
    )
    rows = lookup_join(
        rows, materialize(first_ids.where("copies > 1").drop("copies")), ["key"], "left"
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, target.address, timestamp, compress)
    return (
        rows.drop("key")
        .mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = _MAX_ROW_BYTES,
    split_bytes: int = 2 << 30,
) -> DataFrame:
    """Read the archives under `path`, returning one row per valid record or corrupt byte range.

    Archives are streamed and may be uncompressed or made of gzip members. A valid record has a
    version line, the required fields, its declared length and a matching block digest; a valid
    gzip member has a matching checksum. Bytes from a validation failure to the next valid member
    or version line are quarantined: their row has only `file`, `offset`, `length` and `problem`,
    which is null for valid records. A record or member that decompresses to more than
    `max_record_bytes` is also reported as corrupt. The default rejects only records too large for
    a Spark row; lower it to guard against malicious archives.

    Archives larger than `split_bytes` are split across tasks, with the same result. Splitting
    requires a second pass, which the default avoids for archives of the typical 1 GB size.

    `payload` is the content block without any HTTP header. Missing fields are null. Empty files
    and directories produce no rows.
    """
    if split_bytes < 1:
        raise ValueError("A split holds at least one byte")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_large = F.col("length") > split_bytes
    byte_ranges = files.where(~is_large).selectExpr(
        "path", "0L AS start", "length AS end"
    )
    split_indices = F.expr(
        f"explode(sequence(0, (length - 1) DIV {split_bytes})) AS split"
    )
    splits = files.where(is_large).select("path", split_indices)
    if num_splits := splits.count():
        find_ranges = partial(_find_byte_ranges, max_record_bytes, split_bytes)
        candidates = splits.repartition(num_splits).mapInArrow(
            find_ranges, _BYTE_RANGE_SCHEMA
        )
        contiguous = candidates.groupBy("path").applyInArrow(
            _select_contiguous_ranges, _BYTE_RANGE_SCHEMA
        )
        byte_ranges = byte_ranges.union(materialize(contiguous).repartition(num_splits))
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    read_partition = partial(_read_archives, to_arrow_schema(schema), max_record_bytes)
    return byte_ranges.mapInArrow(read_partition, schema)


def build_payload_index(entries: DataFrame, expected: int | None = None) -> DataFrame:
    """Return the full payload's size and SHA-256 for each response and revisit from `read_warc`.

    A revisit takes both values from the response it references, and that response's page id as
    `refers_to`. All three are null if the response is missing. If `expected` is given, a record
    count mismatch or any corrupt byte range raises `CorruptArchiveError` instead.
    """
    records = entries.where(
        "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
    )
    records = records.selectExpr(
        "problem",
        "page_id",
        "url",
        "record_type",
        "IF(record_type = 'revisit', refers_to_record, record_id) AS holder",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    records = materialize(records)
    payload_cols = ["payload_bytes", "payload_digest"]
    if expected is not None:
        record_count, corrupt_count = records.selectExpr(
            "count(record_type)", "count(problem)"
        ).first()
        if corrupt_count or record_count != expected:
            raise CorruptArchiveError(
                f"Read {record_count} of {expected} records, with {corrupt_count} gaps"
            )
    responses = records.where("record_type = 'response'")
    payload_expr = (
        f"min(struct(page_id AS refers_to, {', '.join(payload_cols)})) AS held"
    )
    payload_lookup = aggregate(responses, ["holder"], payload_expr).select(
        "holder", "held.*"
    )
    revisits = records.where("record_type = 'revisit'").drop(*payload_cols)
    resolved = lookup_join(revisits, payload_lookup, ["holder"], "left").unionByName(
        responses, True
    )
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def _write_archive(
    address: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for batch in batches for chunk in pa.table(batch).to_batches(_BATCH_ROWS)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if (first_page := next(pages, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' * compress}"
    record_count = 0
    with TaskFolder(address).writing(filename) as archive:
        for page in chain([first_page], pages):
            archive.write(serialize_record(*_build_page_record(date, **page), compress))
            record_count += 1
    yield pa.record_batch({"records": [record_count]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    first_id: int | None,
) -> tuple[dict[str, str], bytes]:
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = first_id is not None and first_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            "about:blank" if url is None else url.translate(_URL_ESCAPES)
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(first_id, digest),
        }
    return fields, _HTTP_HEADER_TEMPLATE % len(payload) + (
        b"" if is_revisit else payload
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _open(path: str) -> BinaryIO:
    folder, _, filename = path.rpartition("/")
    return TaskFolder(folder).open(filename)


def _find_byte_ranges(
    max_record_bytes: int, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open(row["path"]) as file:
            byte_range = find_split_range(
                file, max_record_bytes, row["split"], split_bytes
            )
        if byte_range:
            start, end = byte_range
            yield pa.record_batch(
                {"path": [row["path"]], "start": [start], "end": [end]}
            )


def _select_contiguous_ranges(stretches: pa.Table) -> pa.Table:
    """Select an archive's byte ranges (at most one per split) that are contiguous from byte 0."""
    index_by_start = {
        start: index for index, start in enumerate(stretches["start"].to_pylist())
    }
    ends = stretches["end"].to_pylist()
    selected = [index_by_start[0]]
    while (end := ends[selected[-1]]) in index_by_start:
        selected.append(index_by_start[end])
    return stretches.take(selected)


def _read_archives(
    schema: pa.Schema, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open(byte_range["path"]) as file:
            for entry in scan_entries(
                file, max_record_bytes, byte_range["start"], byte_range["end"]
            ):
                rows.append(_entry_to_row(byte_range["path"], entry))
                buffered_bytes += len(entry.block)
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _entry_to_row(path: str, entry: Entry) -> dict:
    row = {
        "file": path,
        "offset": entry.offset,
        "length": entry.length,
        "problem": entry.problem,
    }
    if entry.problem:
        return row
    fields, payload = entry.fields, entry.block
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    return row | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("page-id", "")),
        "payload": payload,
    }


def _parse_page_id(value: str) -> int | None:
    is_number = len(value) <= 20 and value.removeprefix("-").isdecimal()
    return int(value) if is_number and -(2**63) <= int(value) < 2**63 else None

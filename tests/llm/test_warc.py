import base64
import gzip
import hashlib
import io
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.llm.html_extraction import with_main_text
from podium.llm.warc import (
    CorruptArchiveError,
    build_payload_index,
    read_warc,
    write_warc,
)
from podium.llm.warc_records import serialize_record, scan_entries, find_split_range
from podium.sources.tables import literal_table
from tests.llm.corpora import sort_rows, with_extra_columns

# All pages and archives here are synthetic, and the corruption is intentional.
PAGES_SCHEMA = "page_id long, url string, html string"
SIZE_LIMIT_BYTES = 1 << 20


def build_warc_record(record_id, compress=False, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<r:{record_id}>",
        "WARC-Date": "2020",
    }
    return serialize_record(fields, block or b"block %d " % record_id * 20, compress)


def salvage_records(data, max_record_bytes=SIZE_LIMIT_BYTES):
    return list(scan_entries(io.BytesIO(data), max_record_bytes))


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.integers(0, 2000), st.integers(0, 300), st.binary(max_size=20))
def test_scan_recovers_intact_records_and_covers_all_bytes(
    compress, offset, deleted_bytes, junk
):
    records = [build_warc_record(record_id, compress) for record_id in range(6)]
    archive = b"".join(records)
    offset %= len(archive)
    corrupted = archive[:offset] + junk + archive[offset + deleted_bytes :]
    entries = salvage_records(corrupted)
    end_offsets = accumulate(entry.length for entry in entries)
    assert [*(entry.offset for entry in entries), len(corrupted)] == [0, *end_offsets]
    recovered_blocks = {entry.block for entry in entries if not entry.problem}
    original_blocks = [b"block %d " % record_id * 20 for record_id in range(6)]
    intact_blocks = {
        block for block, record in zip(original_blocks, records) if record in corrupted
    }
    assert intact_blocks <= recovered_blocks <= set(original_blocks)


@pytest.mark.parametrize(
    "broken, problem",
    [
        (b"x" * 20_000 + b"WARC/1.0\r\n\x1f\x8b\x08", "no version line"),
        (build_warc_record(1).replace(b"block 1", b"block 7", 1), "wrong block digest"),
        (
            build_warc_record(1).replace(b": 160", b": 99999999999"),
            "block does not end at its stated length",
        ),
        (
            build_warc_record(1).replace(b"WARC-Date", b"Date"),
            "mandatory field missing",
        ),
        (build_warc_record(1)[:28], "malformed header"),
        (build_warc_record(1, True)[:-8] + bytes(8), "corrupt gzip member"),
        (
            build_warc_record(1, True, bytes(2 * SIZE_LIMIT_BYTES)),
            "larger than max_record_bytes",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_offset_length_and_first_error(broken, problem):
    first, gap, last = salvage_records(
        build_warc_record(0) + broken + build_warc_record(2)
    )
    assert (gap.offset, gap.length, gap.problem) == (first.length, len(broken), problem)
    assert last.fields["warc-record-id"] == "<r:2>"


def test_accepts_third_party_formatting_and_ignores_nested_archives():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    external_record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <r:9>\r\nWARC-Date: 1\r\n"
    external_record += (
        b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" % digest
    )
    entries = salvage_records(
        gzip.compress(
            external_record + build_warc_record(1, block=build_warc_record(2))
        )
    )
    assert [entry.fields["warc-record-id"] for entry in entries] == ["<r:9>", "<r:1>"]


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_resolves_revisit_records(spark, target, compress):
    duplicate_html = "é" * 50
    small_html = "x" * 99
    large_html = "<p>\r\n\r\nWARC/1.1\r\n" * 200_000
    rows = [
        (5, "http://a", duplicate_html, "revisit", 2),
        (2, "http://b/ \r\nWARC-Type: x", duplicate_html, "response", None),
        (None, None, duplicate_html, "revisit", 2),
        (3, "http://c", small_html, "response", None),
        (4, "http://c", small_html, "response", None),
        (6, "", None, "response", None),
        (7, "http://é", large_html, "response", None),
        (7, "http://é", large_html, "response", None),
        (8, "http://d", large_html, "revisit", 7),
    ]
    pages = literal_table(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    assert write_warc(
        with_extra_columns(pages, "payload", "key"), target, compress=compress
    ) == len(rows)
    index = build_payload_index(read_warc(spark, target)).collect()
    payloads = [(row[2] or "").encode() for row in rows]
    assert sort_rows(row[:5] for row in index) == sort_rows(
        (row[0], len(payload), hashlib.sha256(payload).hexdigest(), *row[3:])
        for row, payload in zip(rows, payloads)
    )
    assert {"about:blank", "http://b/%20%0D%0AWARC-Type:%20x", "http://é"} < {
        r.url for r in index
    }
    with pytest.raises(FileExistsError):
        write_warc(pages, target)


def test_long_url_round_trips_and_missing_records_raise(spark, target):
    url = "http://example.invalid/" + "x" * (3 << 20)
    html = "<p>the same page</p>" * 9
    written_count = write_warc(
        literal_table(spark, [(1, url, html), (2, "u", html)], PAGES_SCHEMA), target
    )
    index = build_payload_index(read_warc(spark, target), written_count).drop(
        "payload_digest"
    )
    expected = [
        (1, len(html), "response", None, url),
        (2, len(html), "revisit", 1, "u"),
    ]
    assert sort_rows(index.collect()) == expected
    with pytest.raises(CorruptArchiveError, match="1 of 2 records, with 1 gaps"):
        build_payload_index(
            read_warc(spark, target, max_record_bytes=SIZE_LIMIT_BYTES), written_count
        )
    with pytest.raises(CorruptArchiveError, match="2 of 3 records"):
        build_payload_index(read_warc(spark, target), written_count + 1)


def test_reading_directory_returns_gaps_as_rows(spark, tmp_path):
    valid_record = build_warc_record(0, True)
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "a.warc.gz").write_bytes(
        valid_record + b"junk" + valid_record + valid_record[:-5]
    )
    (tmp_path / "empty.warc").touch()
    rows = read_warc(spark, str(tmp_path)).collect()
    assert {Path(row.file).name for row in rows} == {"a.warc.gz"}
    assert [(row.length, row.problem) for row in rows] == [
        (len(valid_record), None),
        (4, "no version line"),
        (len(valid_record), None),
        (len(valid_record) - 5, "truncated gzip member"),
    ]


def build_adversarial_fragments():
    """Return valid records, corrupt data, and records with full or partial archives as payloads."""
    fields = b"WARC-Type: resource\r\nWARC-Record-ID: <r:9>\r\nWARC-Date: 1\r\n"
    dangling_header = b"WARC/1.0\r\n%sContent-Length: %d\r\n\r\n" % (
        fields,
        len(build_warc_record(0)),
    )
    return [
        build_warc_record(0),
        build_warc_record(1, True),
        build_warc_record(2)[:150],
        build_warc_record(3, True)[:-3],
        b"junk" * 100,
        build_warc_record(
            4,
            block=build_warc_record(5)
            + build_warc_record(6, True)
            + build_warc_record(7),
        ),
        gzip.compress(b"junk" + build_warc_record(0) + build_warc_record(1)),
        build_warc_record(8, block=dangling_header),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(build_adversarial_fragments()), min_size=1, max_size=12),
    st.integers(20, 1500),
)
def test_chained_split_scans_match_full_scan(fragments, split_bytes):
    data = b"".join(fragments)
    file = io.BytesIO(data)
    splits = range(len(data) // split_bytes + 1)
    end_by_start = dict(
        filter(
            None,
            (
                find_split_range(file, SIZE_LIMIT_BYTES, split, split_bytes)
                for split in splits
            ),
        )
    )
    offset, entries = 0, []
    while offset in end_by_start:
        entries += scan_entries(file, SIZE_LIMIT_BYTES, offset, end_by_start[offset])
        offset = end_by_start[offset]
    assert entries == salvage_records(data)


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "large.warc").write_bytes(
        b"junk" + b"".join(build_adversarial_fragments()) * 3 + b"junk"
    )
    (tmp_path / "small.warc").write_bytes(build_warc_record(0))
    split_df = read_warc(spark, str(tmp_path), split_bytes=700)
    rows = split_df.selectExpr("*", "spark_partition_id() AS task").collect()
    unsplit_rows = read_warc(spark, str(tmp_path)).collect()
    assert sort_rows(row[:-1] for row in rows) == sort_rows(unsplit_rows)
    assert len({row.task for row in rows if row.file.endswith("large.warc")}) > 3


def test_extracts_main_text_from_non_utf8_payload(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        build_warc_record(0, block=b"<nav>Home</nav><p>Caf\xe9 closed")
    )
    pages = with_main_text(read_warc(spark, str(tmp_path)), "payload")
    assert pages.first().text == "Caf\ufffd closed"


def test_handles_empty_input(spark, target):
    assert write_warc(literal_table(spark, [], PAGES_SCHEMA), target) == 0
    assert build_payload_index(read_warc(spark, target)).isEmpty()

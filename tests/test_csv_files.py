"""Tests for CSV ingestion. The files built here, including the corrupt ones, are synthetic."""

import csv
import io
import math
import re
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.plans.file_load import (
    REJECTED_FILES,
    NoUsableFile,
    file_load_report,
    load_csv_as_is,
    load_folder,
)
from podium.plans.intake import REJECTED_ROWS
from podium.plans.load import read_stored_speeches
from podium.plans.variants import AS_IS
from podium.quality.files import check_csv_files
from podium.schema import FILE_COLUMNS
from podium.sources.archive import ARCHIVE_SCHEMA, unpack
from podium.sources.csv_files import MISSING_VALUE_MARKERS, CsvFormat
from podium.sources.files import RejectedFileError, check_files, read_files
from podium.sources.store import TableStore
from podium.sources.tables import literal_table
from podium.streaming.loading import stream_csv_inbox
from tests.datasets import HEADER, RECORD, write_files, write_tables
from tests.helpers import assert_rows_equal, collect_rows

FRAGMENTS = [b'"', b'""', b",", b"\n", b"\r\n", b"\r", b"a"]


def reference_read_csv(content: bytes) -> tuple[str, str | None, list[list]]:
    """Parse a file without splitting it and return its status, missing columns and records."""
    csv.field_size_limit(1 << 30)
    try:
        lines = io.StringIO(content.decode("utf-8-sig"), newline="")
        header, *records = [
            record for record in csv.reader(lines, strict=True) if record
        ] or [None]
    except (UnicodeDecodeError, csv.Error):
        return "unreadable", None, []
    if header is None:
        return "empty", None, []
    if any(len(record) > len(header) for record in records):
        return "unreadable", None, []
    if missing_columns := [name for name in FILE_COLUMNS if name not in header]:
        return "missing_columns", ",".join(missing_columns), []
    projected_rows = (
        [dict(zip(header, row)).get(name, "") for name in FILE_COLUMNS]
        for row in records
    )
    return (
        "ok",
        None,
        [
            [None if c in MISSING_VALUE_MARKERS else c for c in row]
            for row in projected_rows
        ],
    )


def reference_valid_speeches(records: list[list]) -> list[tuple]:
    speeches = []
    for raw_date, speaker, party, text, *raw_scores in records:
        try:
            scores = [float(score or 0) for score in raw_scores]
            speech_date = date.fromisoformat(
                re.match(r"\d{4}-\d\d-\d\d|", raw_date or "")[0]
            )
        except ValueError:
            continue
        if speaker and party and max(map(abs, scores)) < 1e38:
            speeches.append(
                (speech_date, speaker, party, text, *np.float32(scores).tolist())
            )
    return speeches


@pytest.fixture(scope="module")
def archived(sample) -> dict[int, tuple]:
    files = pq.read_table(f"{sample}/csv_files.parquet").to_pylist()
    return {file["file_id"]: reference_read_csv(file["content"]) for file in files}


def test_file_check_matches_reference_reader(spark, sample, archived):
    expected = [
        (file_id, status, missing_columns, len(records) if status == "ok" else None)
        for file_id, (status, missing_columns, records) in archived.items()
    ]
    assert_rows_equal(check_csv_files(spark, sample), expected)


def test_load_matches_reference_reader(spark, sample, archived):
    records = [record for _, _, records in archived.values() for record in records]
    assert_rows_equal(load_csv_as_is(spark, sample), reference_valid_speeches(records))


def test_inbox_stream_matches_reference_reader(spark, sample, archived, target):
    expected_file_stats, expected_speeches = [], []
    for file_id, (status, _, records) in archived.items():
        valid_rows = reference_valid_speeches(records)
        expected_file_stats.append(
            (
                file_id,
                status != "ok",
                len(records),
                len(valid_rows),
                len(records) - len(valid_rows),
            )
        )
        expected_speeches += valid_rows
    assert_rows_equal(stream_csv_inbox(spark, sample, target), expected_file_stats)
    assert_rows_equal(
        read_stored_speeches(spark, target).drop("speech_id"), expected_speeches
    )


@pytest.mark.parametrize("piece_bytes", [1 << 20, 16])
def test_reports_reason_for_each_rejected_file(spark, tmp_path, piece_bytes):
    cases = {
        "no_bytes": (b"", "empty", None),
        "only_blank_lines": (b"\xef\xbb\xbf\r\n\n", "empty", None),
        "only_header": (HEADER[:-1], "ok", 0),
        "blank_lines": (
            b"\n" + HEADER + b"\r\n" + RECORD + b"\n\n" + RECORD[:-1],
            "ok",
            2,
        ),
        "one_empty_cell": (HEADER + b'""\n', "ok", 1),
        "bad_bytes": (HEADER + RECORD * 3 + b"\xe9\n" + RECORD, "unreadable", None),
        "open_quote": (
            HEADER + RECORD + b'"never\nclosed\n' + RECORD,
            "unreadable",
            None,
        ),
        "long_record": (HEADER + RECORD + RECORD[:-1] + b",\n", "unreadable", None),
        "lacks_columns": (HEADER.replace(b"joy", b"Joy")[5:], "missing_columns", None),
        "lacks_and_long": (b"Date\n" + RECORD, "unreadable", None),
    }
    input_dir = write_files(tmp_path, **{name: case[0] for name, case in cases.items()})
    files_df, rows_df = read_files(spark, input_dir, CsvFormat(piece_bytes=piece_bytes))
    assert_rows_equal(
        files_df.drop("detail"), [(name, *case[1:]) for name, case in cases.items()]
    )
    assert_rows_equal(
        files_df.filter("status = 'missing_columns'").select("detail"), [("Date,joy",)]
    )
    assert_rows_equal(
        rows_df.select("file_name"), [("blank_lines",)] * 2 + [("one_empty_cell",)]
    )


@pytest.mark.parametrize("piece_bytes", [1 << 20, 7, 64])
def test_preserves_fields_and_order_across_split_boundaries(
    spark, tmp_path, piece_bytes
):
    texts = [
        'say ""no"",\r\n\n",\nthen',
        " é\\ 😀 ",
        RECORD.decode() * 5,
        '\n"\n',
        "x" * 500,
    ] * 3
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=csv.QUOTE_ALL)
    writer.writerow(
        ["Text", "extra\ncolumn", *reversed([c for c in FILE_COLUMNS if c != "Text"])]
    )
    writer.writerows(
        [text, "", 5, 4, 3, 2, 1, "-", "NA", "2020-03-01"] for text in texts
    )
    buffer.write('a 5" nail\n')
    input_dir = write_files(tmp_path, big=buffer.getvalue().encode("utf-8-sig"))

    rows_df = read_files(spark, input_dir, CsvFormat(piece_bytes=piece_bytes)).rows
    expected = [("2020-03-01", None, "-", text, *"12345") for text in texts]
    expected.append((None, None, None, 'a 5" nail', *[None] * 5))
    assert [row[1:-1] for row in sorted(collect_rows(rows_df))] == expected


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)), st.integers(1, 12))
def test_split_decoding_matches_whole_file_decoding(fragments, piece_bytes):
    content = HEADER + b"".join(fragments)

    def decode_splits(file_format: CsvFormat) -> list | str:
        rows, in_quotes = [], False
        for index in range(math.ceil(len(content) / file_format.piece_bytes)):
            split = {"index": index, "size": len(content), "in_quotes": in_quotes}
            try:
                for columns in file_format.decode(io.BytesIO(content), split):
                    rows += zip(*(column.to_pylist() for column in columns))
            except RejectedFileError as error:
                return error.status
            in_quotes = file_format.end_states(io.BytesIO(content), split)[in_quotes]
        return rows

    assert decode_splits(CsvFormat(piece_bytes=piece_bytes)) == decode_splits(
        CsvFormat()
    )


def test_load_quarantines_invalid_files_and_records(spark, tmp_path, target):
    scores = [b"2.5e-1", b"NA", b"high", b'"0,25"', b"1e300", b"1f", b"inf"]
    records = b"".join(b"2020-03-01,Ada,Red,None," + score + b"\n" for score in scores)
    input_dir = write_files(tmp_path, good=HEADER + records, bad=b"Date\n")

    report = load_folder(spark, input_dir, target, CsvFormat(), AS_IS)

    store = TableStore(spark, target)
    assert (report.rows_read, report.speeches_inserted, report.rows_skipped) == (
        7,
        2,
        5,
    )
    assert_rows_equal(
        read_stored_speeches(spark, target).select("text", "anger"),
        [(None, 0.25), (None, 0.0)],
    )
    assert_rows_equal(
        store.read(REJECTED_FILES).drop("detail"), [("bad", "missing_columns")]
    )
    assert_rows_equal(
        store.read(REJECTED_ROWS).select("anger", "reject_reason"),
        [(score, "bad_score") for score in ("high", "0,25", "1e300", "1f", "inf")],
    )


def test_loads_single_file_and_preserves_warehouse_on_rejection(
    spark, tmp_path, target
):
    input_dir = write_files(
        tmp_path, good=HEADER + RECORD, other=HEADER + RECORD, bad=b""
    )
    load_folder(spark, f"{input_dir}/good", target, CsvFormat(), AS_IS)
    with pytest.raises(ValueError, match="no file that can be loaded"):
        load_folder(spark, f"{input_dir}/bad", target, CsvFormat(), AS_IS)
    assert read_stored_speeches(spark, target).count() == 1


def test_loads_nested_files_and_treats_bare_carriage_return_as_text(
    spark, tmp_path, target
):
    bare_cr_csv = HEADER + RECORD.replace(b"Order", b'one\r"two\r')
    input_dir = write_files(
        tmp_path,
        **{
            "a": HEADER + RECORD,
            "day=2/a": bare_cr_csv,
            "x/y/a": b"",
            "_x/a": bare_cr_csv,
        },
    )
    report = load_folder(spark, input_dir, target, CsvFormat(), AS_IS)
    assert (report.files_found, report.files_refused) == (3, 1)
    assert_rows_equal(report.refusals, [("x/y/a", "empty", None)])
    assert_rows_equal(
        read_stored_speeches(spark, target).select("text"),
        [("Order",), ('one\r"two\r',)],
    )


def test_missing_or_empty_directory_publishes_no_tables(spark, tmp_path, target):
    for input_dir in (str(tmp_path / "absent"), write_files(tmp_path)):
        with pytest.raises(NoUsableFile):
            load_folder(spark, input_dir, target, CsvFormat(), AS_IS)
    assert TableStore(spark, target).tables == []


def test_load_report_includes_status_of_each_run(spark, tmp_path):
    files = [(1, "a", HEADER + RECORD + b"undated\n"), (2, "a", b""), (3, "b", HEADER)]
    assert_rows_equal(
        file_load_report(spark, write_tables(tmp_path, csv_files=files)),
        [
            ("as_is", "delivery", "partial", True, 3, 1, 2, 1, 1),
            ("as_is", "retry", "failed", False, 1, 1, 0, 0, 0),
            ("proportional", "delivery", "failed", False, 0, 0, 0, 0, 0),
            ("proportional", "retry", "failed", False, 0, 0, 0, 0, 0),
        ],
    )


def test_check_files_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        check_files(spark, str(tmp_path / "absent"), CsvFormat())


def test_unpack_prevents_path_traversal_and_name_collisions(spark, tmp_path):
    files = [
        (1, "../escape.csv", b"a"),
        (2, "_hidden.gz", b""),
        (-3, "_hidden.gz", b"c"),
    ]
    unpack(literal_table(spark, files, ARCHIVE_SCHEMA), str(tmp_path / "inbox"))
    assert [path.name for path in tmp_path.iterdir()] == ["inbox"]
    assert sorted(path.read_bytes() for path in (tmp_path / "inbox").iterdir()) == [
        b"",
        b"a",
        b"c",
    ]

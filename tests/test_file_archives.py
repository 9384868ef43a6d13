"""Tests for compressed files and date formats. All files, including corrupt ones, are synthetic."""

import bz2
import gzip
import io
import lzma
import tracemalloc
import zipfile
from dataclasses import replace
from datetime import date

import pytest

from podium.functions.dates import DATE_FORMATS, parse_date_prefix
from podium.plans.file_load import (
    FILE_DATE_FORMATS,
    load_archive,
    read_speeches_with_files,
)
from podium.plans.quarantine import recover_parties
from podium.plans.variants import AS_IS
from podium.sources.csv_files import PLAIN_CSV, CsvFormat
from podium.sources.files import RejectedFileError, read_files
from podium.sources.store import TableStore
from podium.streaming.loading import watch_inbox
from tests.datasets import HEADER, RECORD, write_files
from tests.helpers import assert_rows_equal, collect_rows

MARCH_4 = date(2020, 3, 4)
MARCH_25 = date(2020, 3, 25)
APRIL_3 = date(2020, 4, 3)


def build_csv_with_dates(*dates: str) -> bytes:
    return HEADER + b"".join(
        RECORD.replace(b"2020-03-01", date_str.encode()) for date_str in dates
    )


def build_zip(*members: bytes) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for index, content in enumerate(members):
            archive.writestr(f"{index}.csv", content)
    return buffer.getvalue()


def count_decoded_records(file_name: str, stream, file_format=CsvFormat()) -> int:
    split = {"file_name": file_name, "index": 0, "size": 1 << 20}
    return sum(len(columns[0]) for columns in file_format.decode(stream, split))


def test_parse_date_prefix_requires_valid_leading_date_in_format(spark):
    cases = [
        ("MM/dd/yyyy", "03/25/2020T23:30:00-05:00", MARCH_25),
        ("MM/dd/yyyy", "25/03/2020", None),
        ("MM/dd/yyyy", "3/25/2020", None),
        ("MM/dd/yyyy", " 03/25/2020", None),
        ("M/d/yyyy", "3/4/2020 noon", MARCH_4),
        ("dd.MM.yyyy", "29.02.2020", date(2020, 2, 29)),
        ("dd.MM.yyyy", "29.02.2021", None),
        ("dd.MM.yyyy", "25x03x2020", None),
        ("dd.MM.yyyy", "01.01.0000", None),
        ("yyyyMMdd", "20200325", MARCH_25),
        ("d MMM yyyy", "3 APRIL 2020", APRIL_3),
        ("MMM d, yyyy", "mar 25, 2020", MARCH_25),
        ("MMM d, yyyy", "Marc 25, 2020", None),
        ("d'M'yyyy", "", None),
    ]
    parsed_df = spark.range(1).selectExpr(
        *(parse_date_prefix(repr(text), fmt) for fmt, text, _ in cases)
    )
    assert list(parsed_df.first()) == [expected for *_, expected in cases]


@pytest.mark.parametrize(
    "formats", [["yy-MM-dd"], ["MM/yyyy"], ["d M yyyy HH"], ["d/M/yyyy"] * 2]
)
def test_rejects_invalid_date_formats(formats):
    with pytest.raises(ValueError):
        replace(AS_IS, date_formats=tuple(formats))


def test_infers_most_common_date_format_per_file(spark, tmp_path, target):
    files = {
        "iso.csv": build_csv_with_dates("2020-03-04", "2020-03-25 10:00", "03/25/2020"),
        "us.csv.gz": gzip.compress(
            build_csv_with_dates("03/04/2020", "03/25/2020", "NA")
        ),
        "uk.csv": build_csv_with_dates("03/04/2020", "25/03/2020")
        + b"05/04/2020,Ada,,Partyless\n",
        "dotted.csv.xz": lzma.compress(build_csv_with_dates("03.04.2020", "soon")),
        "either.csv": build_csv_with_dates("03/04/2020"),
        "undated.csv": build_csv_with_dates("soon"),
        "cut.csv.gz": gzip.compress(build_csv_with_dates("1999-01-01"))[:-10],
    }
    report = load_archive(spark, write_files(tmp_path, **files), target)
    assert_rows_equal(
        report.date_formats,
        [
            ("iso.csv", "yyyy-MM-dd", 2, False, None),
            ("us.csv.gz", "MM/dd/yyyy", 2, False, None),
            ("uk.csv", "dd/MM/yyyy", 3, False, None),
            ("dotted.csv.xz", "dd.MM.yyyy", 1, False, None),
            ("either.csv", "MM/dd/yyyy", 1, True, "MM/dd/yyyy or dd/MM/yyyy"),
            ("undated.csv", "yyyy-MM-dd", 0, False, None),
        ],
    )
    assert_rows_equal(report.refusals.drop("detail"), [("cut.csv.gz", "unreadable")])
    assert (report.rows_read, report.rows_skipped, report.calendar_days) == (13, 5, 33)

    recover_parties(store := TableStore(spark, target))
    dates_by_file = {"iso.csv": [MARCH_4, MARCH_25], "us.csv.gz": [MARCH_4, MARCH_25]}
    dates_by_file |= {"uk.csv": [APRIL_3, MARCH_25, date(2020, 4, 5)]}
    dates_by_file |= {"dotted.csv.xz": [APRIL_3], "either.csv": [MARCH_4]}
    actual_df = read_speeches_with_files(store).select("file_name", "speech_day")
    assert_rows_equal(
        actual_df,
        [(name, day) for name in dates_by_file for day in dates_by_file[name]],
    )


def test_streaming_load_infers_date_formats_and_can_reject_ambiguous_files(
    spark, tmp_path, target
):
    inbox = write_files(tmp_path, either=build_csv_with_dates("03/04/2020"))
    write_files(
        tmp_path, **{"uk.gz": gzip.compress(build_csv_with_dates("25/03/2020"))}
    )
    variant = replace(AS_IS, date_formats=DATE_FORMATS, refuse_ambiguous=True)
    watch_inbox(spark, inbox, target, CsvFormat(), variant).awaitTermination()
    store = TableStore(spark, target)
    assert_rows_equal(
        store.read("file_ledger"),
        [
            ("either", "ambiguous_dates", "MM/dd/yyyy or dd/MM/yyyy", 0, 0, 0),
            ("uk.gz", "ok", None, 1, 1, 0),
        ],
    )
    assert_rows_equal(
        read_speeches_with_files(store).select("delivery", "speech_day"),
        [("inbox", MARCH_25)],
    )
    assert store.read(FILE_DATE_FORMATS).count() == 2


def test_compressed_files_match_uncompressed_rows_or_are_rejected(spark, tmp_path):
    multiline_record = RECORD.replace(b"Order", b'"two\r\nlines"')
    raw_csv = b"\xef\xbb\xbf" + HEADER + multiline_record * 30 + RECORD[:-1]
    gzipped = gzip.compress(raw_csv)
    valid_files = {
        "a": raw_csv,
        "a.GZ": gzipped,
        "a.bz2": bz2.compress(raw_csv),
        "a.xz": lzma.compress(raw_csv),
    }
    valid_files["members.gz"] = gzip.compress(raw_csv[:99]) + gzip.compress(
        raw_csv[99:]
    )
    valid_files["a.zip"] = build_zip(raw_csv)
    invalid_files = {
        f"cut_{name}": valid_files[name][:-3]
        for name in ("a.GZ", "a.bz2", "a.xz", "a.zip")
    }
    invalid_files |= dict.fromkeys(["plain.gz", "plain.bz2", "plain.xz"], raw_csv)
    invalid_files["two_members.zip"] = build_zip(raw_csv, raw_csv)
    invalid_files["checksum.gz"] = gzipped[:-8] + bytes(4) + gzipped[-4:]
    invalid_files["open_quote.gz"] = gzip.compress(HEADER + b'"never closed\n')
    invalid_files["late.gz"] = gzip.compress(HEADER + RECORD * 25_000)[:-1]

    folder = write_files(tmp_path, **valid_files, **invalid_files)
    files_df, rows_df = read_files(spark, folder, CsvFormat(piece_bytes=64))
    expected_statuses = [(name, "ok", 31) for name in valid_files] + [
        (n, "unreadable", None) for n in invalid_files
    ]
    assert_rows_equal(files_df.drop("detail"), expected_statuses)
    uncompressed_rows = collect_rows(
        rows_df.filter("file_name = 'a'").drop("row_id", "file_name")
    )
    assert_rows_equal(
        rows_df.drop("row_id"),
        [(*row, name) for name in valid_files for row in uncompressed_rows],
    )


def test_decompression_uses_bounded_memory():
    record = RECORD.replace(b"Order", b"x" * 200_000)
    gzipped = gzip.compress(HEADER) + gzip.compress(record * 100) * 15
    tracemalloc.start()
    try:
        assert count_decoded_records("300 MB.gz", io.BytesIO(gzipped)) == 1500
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_storage_error_is_not_treated_as_file_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise OSError("connection lost")

    with pytest.raises(OSError, match="connection lost"):
        count_decoded_records("a.gz", FailingStream())
    with pytest.raises(RejectedFileError):
        count_decoded_records("a.gz", io.BytesIO(gzip.compress(HEADER)), PLAIN_CSV)

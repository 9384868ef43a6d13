"""Test ingestion of R data (RDS) files. All files built here, valid or corrupt, are synthetic."""

import bz2
import lzma
import math
from datetime import date
from math import inf, nan

from podium.plans.file_append import append_folder
from podium.plans.file_load import RDS_PROPORTIONAL, load_folder, load_rds_proportional
from podium.plans.intake import REJECTED_ROWS
from podium.plans.load import read_stored_speeches
from podium.quality.drift import Limits
from podium.quality.files import check_rds_files
from podium.schema import EMOTIONS, FILE_COLUMNS
from podium.sources.files import check_files, read_files
from podium.sources.rds_files import RdsFormat
from podium.sources.store import TableStore
from tests import r_files as r
from tests.datasets import write_files
from tests.helpers import assert_rows_equal, collect_rows

FACTOR_ATTRIBUTES = {"levels": r.strings(["", "NA"]), "class": r.strings(["factor"])}
TIMESTAMP_ATTRIBUTES = {"class": r.strings(["POSIXct", "POSIXt"])}
COLUMNS = {
    "Sitting": r.strings(["morning"] * 5),
    "Text": r.strings(["Мир 😀", None, "", "early", "endless"]),
    "Date": r.encode_doubles(
        [18322.9, 18322, 18323, -1, 18322], {"class": r.strings(["Date"])}
    ),
    "Speaker_name": r.strings(["Ada", "NA", "", "Ada", "Ada"]),
    "Speaker_party_name": r.integers([1, 2, 2, 1, 1], FACTOR_ATTRIBUTES),
    "anger": r.encode_doubles([1, nan, 1, 1, inf]),
    "disgust": r.integers([3, 1, -1, 0, 0]),
    "fear": r.integers([0, r.NA_INTEGER, r.NA_INTEGER, 0, 0]),
    "joy": r.encode_doubles([0, 0.1 + 0.2, 0, 0, 0]),
    "sadness": r.encode_doubles([0] * 5),
}


def test_file_validation_reports_rejection_reasons(spark, tmp_path):
    valid_frame = r.encode_data_frame(COLUMNS)
    incomplete_columns = {
        name: column for name, column in COLUMNS.items() if name not in ("joy", "Text")
    }
    cases = {
        "good": (r.encode_rds(valid_frame), "ok", 5),
        "no_rows": (
            r.encode_rds(
                r.encode_data_frame(dict.fromkeys(FILE_COLUMNS, r.strings([])))
            ),
            "ok",
            0,
        ),
        "bzip2": (r.encode_rds(valid_frame, 3, bz2.compress), "ok", 5),
        "xz": (r.encode_rds(valid_frame, 3, lzma.compress), "ok", 5),
        "no_bytes": (b"", "empty", None),
        "not_packed": (b"Date,Text\n", "unreadable", None),
        "cut_outside": (r.encode_rds(valid_frame)[:-9], "unreadable", None),
        "cut_inside": (r.encode_rds(valid_frame[:-9]), "unreadable", None),
        "trailing_bytes": (r.encode_rds(valid_frame + r.NIL), "unreadable", None),
        "absurd_length": (
            r.encode_rds(r.word(14) + r.word(2**31 - 1)),
            "unreadable",
            None,
        ),
        "vector": (r.encode_rds(r.encode_doubles([1])), "no_frame", None),
        "list": (
            r.encode_rds(r.encode_data_frame(COLUMNS, classes=["list"])),
            "no_frame",
            None,
        ),
        "partial": (
            r.encode_rds(r.encode_data_frame(incomplete_columns)),
            "missing_columns",
            None,
        ),
    }
    folder = write_files(tmp_path, **{name: case[0] for name, case in cases.items()})
    files_df = check_files(spark, folder, RdsFormat())
    assert_rows_equal(
        files_df.drop("detail"), [(name, *case[1:]) for name, case in cases.items()]
    )
    assert_rows_equal(
        files_df.filter("status = 'missing_columns'").select("detail"), [("Text,joy",)]
    )


def test_load_stores_proportions_and_keeps_missing_counts_as_nan(
    spark, tmp_path, target
):
    folder = write_files(tmp_path, frame=r.encode_rds(r.encode_data_frame(COLUMNS)))

    report = load_folder(spark, folder, target, RdsFormat(), RDS_PROPORTIONAL)

    assert (report.speeches_inserted, report.rows_skipped, report.zero_sum_rows) == (
        3,
        2,
        1,
    )
    assert report.calendar_days == 9497
    assert_rows_equal(
        read_stored_speeches(spark, target).drop("speech_id"),
        [
            (date(2020, 3, 1), "Ada", "", "Мир 😀", 0.25, 0.75, 0.0, 0.0, 0.0),
            (
                date(2020, 3, 1),
                "NA",
                "NA",
                None,
                nan,
                0.7692307829856873,
                nan,
                0.230769231915,
                0.0,
            ),
            (date(2020, 3, 2), "", "NA", "", 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )
    assert_rows_equal(
        TableStore(spark, target).read(REJECTED_ROWS).select("date", "reject_reason"),
        [("1969-12-31", "date_out_of_calendar"), ("2020-03-01", "bad_score")],
    )


def test_drift_checked_append_creates_warehouse_and_deduplicates_recompressed_file(
    spark, tmp_path, target
):
    frame = r.encode_data_frame(COLUMNS)
    folder = write_files(
        tmp_path, a=r.encode_rds(frame), b=r.encode_rds(frame, 3, lzma.compress)
    )
    ledger_df = append_folder(
        spark, folder, target, RdsFormat(), RDS_PROPORTIONAL, Limits()
    )
    assert_rows_equal(
        ledger_df.drop("delivery", "detail"),
        [("a", "ok", 5, 3, 2), ("b", "resent", 0, 0, 0)],
    )
    proportions_df = read_stored_speeches(spark, target).select("speaker_name", "anger")
    assert_rows_equal(proportions_df, [("Ada", 0.25), ("NA", nan), ("", 0.0)])


def test_reads_timestamps_na_values_and_altrep_vectors(spark, tmp_path):
    columns = dict.fromkeys(FILE_COLUMNS, r.encode_doubles([0, 0])) | {
        "Date": r.encode_doubles([86400 * 18322 + 86399, nan], TIMESTAMP_ATTRIBUTES),
        "Speaker_name": r.encode_altrep(
            "wrap_string", r.encode_pairlist(r.strings(["a", None]), r.integers([0]))
        ),
        "Speaker_party_name": r.integers([r.NA_INTEGER, 2], FACTOR_ATTRIBUTES),
        "Text": r.encode_altrep(
            "deferred_string", r.word(2) + r.integers([7, 8]) + r.integers([0])
        ),
        "anger": r.encode_altrep("compact_intseq", r.encode_doubles([2, 5, -1])),
    }
    folder = write_files(
        tmp_path, frame=r.encode_rds(r.encode_data_frame(columns), version=3)
    )
    df = read_files(spark, folder, RdsFormat()).rows.select(*FILE_COLUMNS[:5])
    assert_rows_equal(
        df, [("2020-03-01", "a", None, "7", "5"), (None, None, "NA", "8", "4")]
    )


def test_every_sample_row_is_loaded_or_quarantined(spark, sample, target):
    loaded_rows = collect_rows(
        load_rds_proportional(spark, sample, target).select(*EMOTIONS)
    )
    rejected_count = TableStore(spark, target).read(REJECTED_ROWS).count()
    files = check_rds_files(spark, sample).collect()

    assert (
        len(loaded_rows) + rejected_count
        == sum(file.row_count or 0 for file in files)
        > 2 * rejected_count
    )
    assert len({file.status for file in files}) == 5
    for row in loaded_rows:
        non_nan_scores = [score for score in row if not math.isnan(score)]
        assert row == (0,) * 5 or math.isclose(sum(non_nan_scores), 1, rel_tol=1e-5)

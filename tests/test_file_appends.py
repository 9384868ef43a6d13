"""Tests for folder appends and per-file drift checks. All files built here are synthetic."""

import gzip
from dataclasses import replace
from datetime import date
from math import inf, log, nan, sqrt

import numpy as np
import pyarrow.parquet as pq
import pytest

from podium.cli import main
from podium.functions.dates import DATE_FORMATS
from podium.operators.quantiles import ks_distances_from_baseline
from podium.plans.file_append import APPENDED_FILES, append_csv_files, append_folder
from podium.plans.file_load import load_folder, read_speeches_with_files
from podium.plans.quarantine import recover_parties
from podium.plans.variants import AS_IS, PROPORTIONAL, VariantMismatchError
from podium.plans.withdrawal import withdraw
from podium.quality.constraints import audit
from podium.quality.file_drift import csv_file_drift
from podium.schema import DELIVERY_COLUMNS, EMOTIONS
from podium.sources.csv_files import CsvFormat
from podium.sources.file_contents import compute_file_digests, find_duplicate_files
from podium.sources.store import TableStore
from podium.sources.tables import literal_table
from podium.warehouse import SPEECH_COLUMNS, Warehouse
from tests.datasets import HEADER, RECORD, write_files
from tests.helpers import assert_rows_equal, run_sql
from tests.test_csv_files import reference_valid_speeches, reference_read_csv


def reference_distance(left, right) -> float:
    points = np.concatenate([left, right])
    left_cdf, right_cdf = (
        np.sort(values).searchsorted(points, "right") / len(values)
        for values in (left, right)
    )
    return float(abs(left_cdf - right_cdf).max())


def reference_file_metrics(records: list[list], baseline: dict) -> tuple:
    """Return a file's reject rate, five KS distances, and the metrics exceeding their thresholds."""

    def sampling_margin(size: int) -> float:
        return sqrt(log(2000) / (2 * size))

    valid_rows = reference_valid_speeches(records)
    metrics = {
        "reject_share": (
            1 - len(valid_rows) / len(records),
            sampling_margin(len(records)),
        )
    }
    for column_index, (emotion, baseline_scores) in enumerate(baseline.items(), 4):
        metrics[f"{emotion}_distance"] = (None, None)
        if file_scores := [row[column_index] for row in valid_rows]:
            tolerance = sampling_margin(len(file_scores)) + sampling_margin(
                len(baseline_scores)
            )
            metrics[f"{emotion}_distance"] = (
                reference_distance(file_scores, baseline_scores),
                tolerance,
            )
    violations = [
        name
        for name, (value, tolerance) in metrics.items()
        if tolerance and value > 0.25 + tolerance
    ]
    return *(value for value, _ in metrics.values()), ",".join(violations) or None


def build_csv_with_anger_scores(*scores: float, day: str = "2020-03-01") -> bytes:
    return (
        HEADER
        + "".join(f"{day},Ada,Red,Order,{score},0,0,0,0\n" for score in scores).encode()
    )


@pytest.fixture(scope="module")
def judged(sample) -> dict[int, tuple]:
    """Return the expected status, records and drift metrics per archived file, ordered by file ID."""
    query = f"SELECT {', '.join(EMOTIONS)} FROM speech JOIN speech_score s ON s.id = score_id"
    baseline = run_sql(sample, query).to_pydict()
    results = {}
    for file in (
        pq.read_table(f"{sample}/csv_files.parquet").sort_by("file_id").to_pylist()
    ):
        status, _, records = reference_read_csv(file["content"])
        results[file["file_id"]] = (
            status,
            records,
            records and reference_file_metrics(records, baseline),
        )
    return results


def test_ks_distances_from_baseline_match_reference(spark, many_partitions):
    rng = np.random.default_rng(3)
    baseline = [*rng.normal(0, 1, 900), *[0.0] * 500, -0.0, nan, inf]
    samples = {
        "alike": rng.normal(0, 1, 2000),
        "above": [9.0, 10.0],
        "below": [-9.0],
        "tied": [0.0, -0.0] * 40 + [0.5],
        "not finite": [nan, nan, -inf, inf],
        "same": baseline,
    }
    rows = [
        (name, "a", float(value))
        for name, values in samples.items()
        for value in values
    ]
    rows += [("below", "a", None), ("alone", "b", 1.0)]
    incoming_df = literal_table(spark, rows, "name string, kind string, score double")
    rows = [("a", float(value)) for value in baseline] + [("b", None), ("c", 1.0)]
    baseline_df = literal_table(spark, rows, "kind string, score double")
    expected = [
        (name, "a", reference_distance(values, baseline), len(values), len(baseline))
        for name, values in samples.items()
    ]
    actual_df = ks_distances_from_baseline(
        incoming_df, baseline_df, "name", ["kind"], "score"
    )
    assert_rows_equal(actual_df, [*expected, ("alone", "b", None, 1, 0)])


def test_duplicate_files_require_same_multiset_of_records(spark):
    record_a, record_b = ("x", None), (None, "x")
    files = {
        "a": [record_a, record_b],
        "b": [record_b, record_a],
        "c": [record_a, record_a],
        "d": [record_a],
        "e": [record_b],
    }
    rows = [
        (name, *fields, *[None] * 7)
        for name, records in files.items()
        for fields in records
    ]
    schema = ", ".join(f"{name} string" for name in ("file_name", *DELIVERY_COLUMNS))
    digests_df = compute_file_digests(literal_table(spark, rows, schema))
    existing_df = digests_df.filter("file_name = 'd'").selectExpr(
        "'z' AS file_name", "digest"
    )
    assert_rows_equal(
        find_duplicate_files(digests_df, existing_df), [("b", "a"), ("d", "z")]
    )


def test_file_drift_matches_reference(spark, sample, judged):
    expected = [
        (file_id, len(rows), *metrics)
        for file_id, (_, rows, metrics) in judged.items()
        if rows
    ]
    assert_rows_equal(csv_file_drift(spark, sample), expected)


def test_append_matches_reference_reader(spark, sample, judged, target):
    ledger, speeches, seen = [], [], []
    for file_id, (status, records, metrics) in judged.items():
        if records:
            content = sorted(map(repr, records))
            status = (
                "resent"
                if content in seen
                else "unlike_stored" if metrics[-1] else status
            )
            seen.append(content)
        input_rows = records if status == "ok" else []
        speeches += (valid_rows := reference_valid_speeches(input_rows))
        ledger.append(
            (
                file_id,
                status,
                len(input_rows),
                len(valid_rows),
                len(input_rows) - len(valid_rows),
            )
        )
    assert main(["copy", sample, target]) == 0
    assert_rows_equal(append_csv_files(spark, sample, target), ledger)
    assert_rows_equal(
        read_speeches_with_files(TableStore(spark, target)).select(*SPEECH_COLUMNS),
        speeches,
    )


def test_incremental_append_ingests_each_file_once(
    spark, tmp_path, target, monkeypatch
):
    def run_append(path: str, **options):
        variant = replace(AS_IS, date_formats=DATE_FORMATS)
        return append_folder(spark, path, target, CsvFormat(), variant, **options)

    def fail_publish(store: TableStore):
        raise InterruptedError

    folder = write_files(tmp_path, old=HEADER + RECORD)
    load_folder(spark, folder, target, CsvFormat(), AS_IS)
    new_csv = (
        build_csv_with_anger_scores(0.5, day="25/03/2020")
        + b"26/03/2020,Ada,,Partyless\n"
    )
    gzipped_duplicate = gzip.compress((HEADER + RECORD).replace(b"\n", b"\r\n"))
    write_files(
        tmp_path, new=new_csv, twin=new_csv, bad=b"", **{"again.gz": gzipped_duplicate}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "publish", fail_publish)
        run_append(folder)
    expected = [
        ("files_2", "new", "ok", None, 2, 1, 1),
        ("files_2", "twin", "resent", "new", 0, 0, 0),
        ("files_2", "old", "resent", "old", 0, 0, 0),
        ("files_2", "again.gz", "resent", "old", 0, 0, 0),
        ("files_2", "bad", "empty", None, 0, 0, 0),
    ]
    assert_rows_equal(run_append(folder), expected)
    recover_parties(store := TableStore(spark, target))
    assert_rows_equal(store.read(APPENDED_FILES), expected)
    expected_dates = [
        ("old", date(2020, 3, 1)),
        ("new", date(2020, 3, 25)),
        ("new", date(2020, 3, 26)),
    ]
    assert_rows_equal(
        read_speeches_with_files(store).select("file_name", "speech_day"),
        expected_dates,
    )

    assert withdraw(store, literal_table(spark, [("new",)], "file_name string")) == 2
    assert_rows_equal(
        run_append(folder).select("delivery", "rows_read"), [(None, 0)] * 5
    )
    assert TableStore(spark, target).version == store.version
    assert_rows_equal(
        run_append(f"{folder}/new", take_resent=True).drop("delivery"),
        [expected[0][1:]],
    )
    assert (
        audit(Warehouse.in_store(TableStore(spark, target)))
        .filter("violations > 0")
        .isEmpty()
    )
    with pytest.raises(VariantMismatchError):
        append_folder(spark, folder, target, CsvFormat(), PROPORTIONAL)


def test_drift_check_rejects_individual_files_and_tolerates_small_samples(
    spark, tmp_path, target
):
    def run_cli(command: str, *options: str):
        assert (
            main(
                [command, folder, target, "--output", f"{tmp_path}/{command}", *options]
            )
            == 0
        )
        return spark.read.parquet(f"{tmp_path}/{command}")

    rng = np.random.default_rng(8)
    folder = write_files(tmp_path, first=build_csv_with_anger_scores(*rng.random(2000)))
    assert main(["stream-inbox", folder, target]) == 0
    valid_files = {
        "sound": build_csv_with_anger_scores(*rng.random(900)),
        "short": build_csv_with_anger_scores(0.99, 0.98),
    }
    invalid_files = {
        "counts": build_csv_with_anger_scores(*range(40)),
        "undated": build_csv_with_anger_scores(*rng.random(40), day="soon"),
    }
    write_files(tmp_path, **valid_files, **invalid_files)
    violations = [("counts", "anger_distance"), ("undated", "reject_share")]
    assert_rows_equal(
        run_cli("compare-files").select("file_name", "broken").dropna(), violations
    )
    assert_rows_equal(
        run_cli("append-files", "--gated").select(
            "file_name", "detail", "status", "speeches_inserted"
        ),
        [
            ("first", "first", "resent", 0),
            ("sound", None, "ok", 900),
            ("short", None, "ok", 2),
        ]
        + [(*violation, "unlike_stored", 0) for violation in violations],
    )

"""Tests that withdrawing source files removes only their rows from the warehouse."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from podium.plans.append import append, append_rows
from podium.plans.load import load, read_stored_speeches
from podium.plans.quarantine import recover_parties
from podium.plans.recovery import Stopped, FaultInjectingStore
from podium.plans.variants import AS_IS
from podium.plans.withdrawal import WITHDRAWN_SPEECHES, withdraw, withdraw_files
from podium.quality.constraints import audit
from podium.schema import DELIVERY_SCHEMA, SPEECH
from podium.session import temporary_settings
from podium.sources.store import TableStore
from podium.sources.tables import literal_table
from podium.warehouse import open_warehouse
from tests.datasets import make_delivery_row
from tests.helpers import assert_rows_equal, collect_rows
from tests.test_csv_files import reference_valid_speeches, reference_read_csv


def create_delivery_df_with_file_names(spark, *rows: tuple):
    return literal_table(spark, rows, f"{DELIVERY_SCHEMA}, file_name string")


def test_duplicate_file_withdrawal_matches_reference_implementation(spark, sample):
    seen_contents, expected = set(), []
    for file in (
        pq.read_table(f"{sample}/csv_files.parquet").sort_by("file_id").to_pylist()
    ):
        status = "withdrawn" if file["content"] in seen_contents else "kept"
        speeches = reference_valid_speeches(reference_read_csv(file["content"])[2])
        expected += [(file["file_id"], status, *speech) for speech in speeches]
        seen_contents.add(file["content"])
    assert_rows_equal(withdraw_files(spark, sample), expected)


def test_withdrawal_rewrites_only_affected_files_and_retries_idempotently(
    spark, target
):
    rows = [
        (*make_delivery_row(n), "bad" if n in (4, 5) else "good") for n in range(30)
    ]
    rows += [
        (*make_delivery_row(30 + n, party=None), file_name)
        for n, file_name in enumerate(["bad", "good"])
    ]
    store = TableStore(spark, target, "withdrawals")
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": 3}):
        load(create_delivery_df_with_file_names(spark, *rows), store, AS_IS)
    rows_before = collect_rows(read_stored_speeches(spark, target))
    files_before = set(store.read("speech").inputFiles())
    files_to_withdraw_df = literal_table(
        spark, [("bad",), ("bad",), ("unknown",)], "file_name string"
    )

    with pytest.raises(Stopped):
        withdraw(
            FaultInjectingStore(spark, target, before="speech_score"),
            files_to_withdraw_df,
        )
    assert [withdraw(store, files_to_withdraw_df) for _ in range(2)] == [
        2,
        0,
    ] and store.version == 2

    expected_remaining = [row for row in rows_before if row[0] not in (4, 5)]
    assert_rows_equal(read_stored_speeches(spark, target), expected_remaining)
    for table in ("speech", "speech_score"):
        assert_rows_equal(
            spark.table(f"withdrawals.{table}").select("id"),
            [row[:1] for row in expected_remaining],
        )
    expected_withdrawn = [
        (row[0], "load", "bad", *row[1:])
        for row in rows_before
        if row not in expected_remaining
    ]
    assert_rows_equal(store.read(WITHDRAWN_SPEECHES), expected_withdrawn)
    replaced_files = {
        Path(file).name
        for file in files_before - set(store.read("speech").inputFiles())
    }
    assert 1 <= len(replaced_files) <= 2 < len(files_before)
    assert replaced_files <= {Path(path).name for path in store.superseded_paths()}

    recover_parties(store)
    assert_rows_equal(store.read("recovered_rows").select("row_id"), [(31,)])
    assert_rows_equal(store.read("withdrawn_rejected_rows").select("row_id"), [(30,)])


def test_withdrawal_preserves_same_named_files_in_other_deliveries_and_shared_scores(
    spark, target
):
    store = TableStore(spark, target)
    delivery_df = create_delivery_df_with_file_names(
        spark, (*make_delivery_row(1), "a.csv")
    )
    load(delivery_df, store, AS_IS)
    append(delivery_df, store, name="later")
    append_rows(
        {"speech": literal_table(spark, [(9, None, None, "", 1)], SPEECH.schema)}, store
    )
    files_to_withdraw_df = literal_table(
        spark, [("a.csv", "load")], "file_name string, delivery string"
    )
    assert withdraw(store, files_to_withdraw_df) == 1
    assert_rows_equal(
        read_stored_speeches(spark, target).select("speech_id", "anger"),
        [(2, 1.0), (9, 1.0)],
    )
    assert audit(open_warehouse(spark, target)).filter("violations > 0").isEmpty()


def test_withdrawn_speech_id_is_not_reused(spark, target):
    store = TableStore(spark, target)
    delivery_df = create_delivery_df_with_file_names(
        spark, (*make_delivery_row(1), "a.csv")
    )
    load(delivery_df, store, AS_IS)
    withdraw(store, delivery_df)
    assert read_stored_speeches(spark, target).isEmpty()
    assert append(delivery_df, store).first_speech_id == 2

"""Test that streams process data exactly once despite failures just before or after a commit."""

from datetime import date
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from podium.plans.append import append
from podium.plans.load import load, read_stored_speeches
from podium.plans.variants import AS_IS
from podium.quality.constraints import audit
from podium.schema import DELIVERY_SCHEMA
from podium.sources.csv_files import CsvFormat
from podium.sources.store import TableStore
from podium.streaming import (
    duckdb_sql,
    loading,
    pairing,
    redeliveries,
    spells,
    summaries,
)
from podium.streaming.runner import read_folder_stream
from podium.warehouse import VARIANT, open_warehouse
from tests.datasets import (
    HEADER,
    RECORD,
    make_edge_case_tables,
    make_delivery_row,
    delivery,
    write_files,
    write_table,
)
from tests.helpers import assert_matches_sql, assert_rows_equal, get_reference_sql


@pytest.fixture(scope="module")
def scattered(tmp_path_factory) -> str:
    """Write each delivery table as three files of unordered rows and return the root folder."""
    folder = tmp_path_factory.mktemp("scattered")
    tables = make_edge_case_tables(seed=11)
    for name in ("scored_speeches", "counted_speeches"):
        for part in range(3):
            path = folder / f"{name}.parquet" / f"{part}.parquet"
            write_table(path, tables[name][part::3], DELIVERY_SCHEMA)
    return str(folder)


@pytest.fixture
def two_stops(monkeypatch):
    """Fail the second micro-batch just before it is published, and its retry just after."""
    original_publish, calls = TableStore.publish, []

    def flaky_publish(store: TableStore) -> None:
        calls.append(store)
        if len(calls) != 2:
            original_publish(store)
        if len(calls) in (2, 3):
            raise RuntimeError("stopped")

    monkeypatch.setattr(TableStore, "publish", flaky_publish)


ROW_STREAMS = [
    loading.stream_load_as_is,
    summaries.stream_leaderboards,
    summaries.stream_monthly_shares,
    summaries.stream_corrected_summary,
    summaries.stream_arrival_monitor,
    redeliveries.stream_drop_redeliveries,
    pairing.stream_pair_dictionaries,
    spells.stream_speaker_spells,
]


@pytest.mark.parametrize("stream", ROW_STREAMS)
def test_stream_processes_files_added_between_runs(spark, tmp_path, target, stream):
    source = tmp_path / "source"
    tables = make_edge_case_tables(seed=12)
    for parts in ([0], [1], [2, 3]):
        for name, part in product(("scored_speeches", "counted_speeches"), parts):
            path = source / f"{name}.parquet" / f"{part}.parquet"
            write_table(path, tables[name][part:80:4], DELIVERY_SCHEMA)
        assert_matches_sql(
            stream(spark, str(source), target),
            source,
            get_reference_sql(stream, duckdb_sql),
        )


@pytest.mark.parametrize("stream", ROW_STREAMS)
def test_results_are_independent_of_restarts_and_arrival_order(
    spark, scattered, target, two_stops, stream
):
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            stream(spark, scattered, target)
    assert_matches_sql(
        stream(spark, scattered, target),
        scattered,
        get_reference_sql(stream, duckdb_sql),
    )
    metadata = TableStore(spark, target).marks
    assert [batch_id for key, batch_id in metadata.items() if key != VARIANT] == [2]
    assert audit(open_warehouse(spark, target)).filter("violations > 0").isEmpty()


def test_inbox_appends_each_file_exactly_once_across_failures(
    spark, tmp_path, target, request
):
    load(delivery(spark, make_delivery_row(1)), TableStore(spark, target), AS_IS)
    request.getfixturevalue("two_stops")
    inbox = write_files(tmp_path, a=HEADER + RECORD, empty=b"", bad=b"Date\n")
    write_files(tmp_path, **{"b 100%.csv": HEADER + RECORD * 2 + b"undated\n"})

    def process_inbox() -> None:
        loading.watch_inbox(
            spark, inbox, target, CsvFormat(), AS_IS, 2
        ).awaitTermination()

    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            process_inbox()
    write_files(tmp_path, late_and_empty=b"")
    process_inbox()

    assert_rows_equal(
        TableStore(spark, target).read(loading.FILE_LEDGER).drop("detail"),
        [
            ("a", "ok", 1, 1, 0),
            ("b 100%.csv", "ok", 3, 2, 1),
            ("bad", "missing_columns", 0, 0, 0),
            ("empty", "empty", 0, 0, 0),
            ("late_and_empty", "empty", 0, 0, 0),
        ],
    )
    assert read_stored_speeches(spark, target).count() == 4
    assert audit(open_warehouse(spark, target)).filter("violations > 0").isEmpty()


def test_inbox_ids_do_not_collide_with_append_between_batches(spark, tmp_path, target):
    inbox = write_files(tmp_path, first=HEADER + RECORD)
    query = loading.watch_inbox(
        spark, inbox, target, CsvFormat(), AS_IS, interval="1 second"
    )
    try:
        query.processAllAvailable()
        append(
            delivery(spark, make_delivery_row(1)),
            TableStore(spark, target),
            AS_IS,
            "between",
        )
        (tmp_path / "second").write_bytes(HEADER + RECORD)
        (tmp_path / "second").rename(f"{inbox}/second")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        read_stored_speeches(spark, target).select("speech_id"), [(1,), (2,), (3,)]
    )


def test_inbox_tracks_nested_files_by_path_and_is_listed_once(
    spark, tmp_path, target, monkeypatch
):
    files = {"a": HEADER + RECORD, "day=2/a": HEADER + RECORD * 2, "day=2/late/a": b""}
    list_files_spy = Mock(wraps=loading.list_files)
    monkeypatch.setattr(loading, "list_files", list_files_spy)
    inbox = write_files(tmp_path, **files)
    loading.watch_inbox(spark, inbox, target, CsvFormat(), AS_IS, 1).awaitTermination()
    ledger_df = TableStore(spark, target).read(loading.FILE_LEDGER)
    assert_rows_equal(
        ledger_df.select("file_name", "speeches_inserted"), zip(files, (1, 2, 0))
    )
    assert list_files_spy.call_count == 1


def test_duplicate_and_null_row_ids_are_quarantined(spark, tmp_path, target):
    first_batch = [
        make_delivery_row(1, text="first"),
        make_delivery_row(2),
        make_delivery_row(2),
        make_delivery_row(None),
    ]
    second_batch = [
        make_delivery_row(1, text="second"),
        make_delivery_row(3, text="third"),
    ]
    for name, rows in (("first", first_batch), ("second", second_batch)):
        write_table(tmp_path / "arrivals" / name, rows, DELIVERY_SCHEMA)
        loading.keep_loaded(
            read_folder_stream(spark, f"{tmp_path}/arrivals"), target
        ).awaitTermination()
    speeches_df = read_stored_speeches(spark, target).select("speech_id", "text")
    assert_rows_equal(speeches_df, [(1, "first"), (3, "third")])
    quarantined_df = TableStore(spark, target).read(loading.CLASHING_ROWS)
    assert_rows_equal(quarantined_df.select("row_id"), [(1,), (2,), (2,), (None,)])


def test_row_stream_rejects_warehouse_it_did_not_create(spark, scattered, target):
    load(delivery(spark, make_delivery_row(1)), TableStore(spark, target), AS_IS)
    with pytest.raises(StreamingQueryException, match="could clash"):
        loading.stream_load_as_is(spark, scattered, target)


def test_late_speech_merges_sessions_across_year_boundary(spark, tmp_path, target):
    def ingest_batch(file_name: str, *days: str):
        rows = [make_delivery_row(1, day) for day in days]
        write_table(Path(tmp_path, "arrivals", file_name), rows, DELIVERY_SCHEMA)
        spells.keep_spells(
            read_folder_stream(spark, f"{tmp_path}/arrivals"), target
        ).awaitTermination()
        return (
            TableStore(spark, target)
            .read(spells.SPELLS)
            .select("last_day", "speech_count")
        )

    old_session = (date(2010, 5, 5), 1)
    unmerged_df = ingest_batch("first", "2010-05-05", "2019-12-16", "2020-02-14")
    assert_rows_equal(
        unmerged_df, [old_session, (date(2019, 12, 16), 1), (date(2020, 2, 14), 1)]
    )
    assert_rows_equal(
        ingest_batch("second", "2020-01-15"), [old_session, (date(2020, 2, 14), 3)]
    )

"""Readers see a consistent snapshot when a load is published or restored."""

import json
from pathlib import Path

import duckdb
import pytest

from podium.plans.history import (
    list_expired_paths,
    list_loads,
    restore,
    drop_expired_views,
)
from podium.sources import views
from podium.sources.store import TableStore
from podium.sources.tables import literal_table
from tests.helpers import assert_rows_equal

SPEAKERS_SQL = (
    "SELECT name, text FROM {speech} s JOIN {politician} p ON p.id = s.speaker"
)


def publish_load(store: TableStore, name: str) -> None:
    """Publish a load with fixed IDs, so that tables from different loads would still join."""
    store.start_afresh()
    store.replace(
        "politician", literal_table(store.spark, [(1, name)], "id long, name string")
    )
    store.replace(
        "speech", literal_table(store.spark, [(1, name)], "speaker long, text string")
    )
    store.marks["by"] = name
    store.publish()


def read_as_sql_client(spark, database: str):
    """Query the current load from a separate session using only SQL."""
    client_session = spark.newSession()
    current_load_df = client_session.sql(
        f"SELECT table_name, address FROM {database}.current_load"
    )
    return client_session.sql(SPEAKERS_SQL.format(**dict(current_load_df.collect())))


def test_failure_between_view_updates_preserves_snapshot_consistency(
    spark, target, monkeypatch
):
    publish_load(TableStore(spark, target, "stops"), "Old")
    original_sql = spark.sql
    observed_rows = []
    old_snapshot_df = read_as_sql_client(spark, "stops")
    for fail_after in range(5):
        remaining_updates = iter(range(fail_after))

        def run_sql_with_fault(statement: str):
            if " VIEW " in statement and next(remaining_updates, None) is None:
                raise InterruptedError
            return original_sql(statement)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(spark, "sql", run_sql_with_fault)
            publish_load(TableStore(spark, target), f"New {fail_after}")
        observed_rows += map(tuple, read_as_sql_client(spark, "stops").collect())
    assert observed_rows == [
        (name, name) for name in ("Old", "Old", "Old", "New 3", "New 4")
    ]
    assert_rows_equal(old_snapshot_df, [("Old", "Old")])

    store = TableStore(spark, target)
    restore(store, store.version)
    unversioned_query = SPEAKERS_SQL.format(
        speech="stops.speech", politician="stops.politician"
    )
    assert_rows_equal(spark.sql(unversioned_query), [("New 4", "New 4")])


def test_restore_is_idempotent_and_reversible(spark, target):
    store = TableStore(spark, target, "restored")
    publish_load(store, "Good")
    store.append(
        "speech", literal_table(spark, [(1, "Added")], "speaker long, text string")
    )
    store.publish()
    publish_load(store, "Bad")
    for _ in range(2):
        restore(store, 2)
        assert_rows_equal(
            read_as_sql_client(spark, "restored"), [("Good", "Good"), ("Good", "Added")]
        )
        assert (store.version, store.marks) == (4, {"by": "Good"})
    loads_df = list_loads(store).select("version", "is_current", "is_kept")
    assert_rows_equal(loads_df, [(4, True, True), (3, False, True), (2, False, True)])

    drop_expired_views(store, kept_loads=1)
    assert not any(map(spark.catalog.tableExists, store.at(3).views.values()))
    restore(store, 3)
    assert views.get_current_views(spark, "restored") == store.at(3).views
    assert_rows_equal(read_as_sql_client(spark, "restored"), [("Bad", "Bad")])


def test_external_engine_reads_current_load_from_manifest(spark, target):
    for name in ("Old", "New"):
        publish_load(TableStore(spark, target), name)
    tables = json.loads(max(Path(target, "_manifests").glob("*.json")).read_text())[
        "tables"
    ]
    files = {
        n: [f"{target}/{n}/{f}/*.parquet" for f in tables[n]["folders"]] for n in tables
    }
    query = SPEAKERS_SQL.format(
        **{name: f"read_parquet({files[name]})" for name in files}
    )
    assert duckdb.sql(query).fetchall() == [("New", "New")]


def test_retention_preserves_recent_loads_and_restore_fails_for_missing_ones(
    spark, tmp_path, target
):
    store = TableStore(spark, target)
    for name in ("First", "Second", "Third"):
        publish_load(store, name)
    first_snapshot = store.at(1)
    assert list_expired_paths(store) == first_snapshot.paths(
        "politician"
    ) + first_snapshot.paths("speech")
    Path(first_snapshot.paths("speech")[0]).rename(tmp_path / "archived elsewhere")
    assert_rows_equal(
        list_loads(store).select("version", "is_kept"),
        [(3, True), (2, True), (1, False)],
    )
    for version, error in ((1, FileNotFoundError), (9, LookupError), (0, LookupError)):
        with pytest.raises(error):
            restore(store, version)
    assert TableStore(spark, target).version == 3

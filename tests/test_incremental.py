"""Merges, appends and upserts preserve existing IDs and are idempotent."""

from datetime import datetime

import pytest

from podium.plans import dimensions, duckdb_sql
from podium.plans.append import append, append_delivery
from podium.plans.compaction import compact
from podium.plans.corrections import SPEECH_VERSIONS, read_current_speeches, upsert
from podium.plans.load import load
from podium.plans.quarantine import recover_parties, replay_quarantine
from podium.plans.recovery import Stopped, FaultInjectingStore
from podium.plans.staged import publish, publish_staged
from podium.plans.variants import AS_IS
from podium.quality.constraints import audit, read_staged
from podium.schema import STAGED_TABLES
from podium.sources.store import TableStore
from podium.warehouse import copy_warehouse, open_warehouse
from tests.datasets import make_delivery_row, delivery, write_tables
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    get_reference_sql,
)

MERGES = [
    dimensions.merge_parties,
    dimensions.merge_politicians,
    dimensions.merge_calendar,
]


def test_party_dimension(spark, tables):
    parties_df = dimensions.party_dim(spark, tables)
    assert_matches_sql(parties_df.drop("id"), tables, duckdb_sql.PARTY_DIM_SQL)
    ids = collect_rows(parties_df.select("id", "variant"))
    assert len(set(ids)) == len(ids) and min(ids)[0] > 0


def test_politician_dimension(spark, tables):
    politicians_df = dimensions.politician_dim(spark, tables)
    assert_matches_sql(
        politicians_df.drop("id", "party_id"), tables, duckdb_sql.POLITICIAN_DIM_SQL
    )
    rows = politicians_df.collect()
    assert len({(row.variant, row.id) for row in rows if row.id > 0}) == len(rows)
    parties = set(collect_rows(dimensions.party_dim(spark, tables)))
    assert {(row.variant, row.party_id, row.party_name) for row in rows} <= parties


@pytest.mark.parametrize("merge", MERGES)
def test_merge_preserves_existing_ids_and_assigns_higher_ids(spark, tables, merge):
    merged_df = merge(spark, tables)
    assert_matches_sql(
        merged_df.drop("id"), tables, get_reference_sql(merge, duckdb_sql)
    )
    rows = merged_df.collect()
    existing_ids = [row.id for row in rows if row.id == row.stored_id]
    new_ids = {row.id for row in rows if row.stored_id is None}
    assert len(existing_ids) + len(new_ids) == len(rows) and min(new_ids) > max(
        existing_ids
    )


def test_merge_is_idempotent(spark, awkward):
    target = copy_warehouse(spark, awkward)
    for merge in MERGES:
        first_result = collect_rows(merge(spark, awkward, target))
        assert_rows_equal(merge(spark, awkward, target), first_result)


def test_append_preserves_existing_speeches_and_assigns_higher_ids(spark, tables):
    speeches_df = append_delivery(spark, tables)
    assert_matches_sql(
        speeches_df.drop("speech_id"), tables, duckdb_sql.APPEND_DELIVERY_SQL
    )
    rows = speeches_df.select("origin", "source_id", "speech_id").collect()
    existing_ids = [
        row.speech_id for row in rows if row.origin == "stored" and row[1] == row[2]
    ]
    new_ids = {row.speech_id for row in rows if row.origin == "delivered"}
    assert len(existing_ids) + len(new_ids) == len(rows) and min(new_ids) > max(
        existing_ids
    )


def test_append_creates_no_duplicates_after_failure_or_rerun(spark, target):
    load(delivery(spark, make_delivery_row(7)), TableStore(spark, target), AS_IS)
    delivery_df = delivery(
        spark,
        make_delivery_row(7),
        make_delivery_row(8, "2020-03-04", "Ben"),
        make_delivery_row(9, None),
    )

    with pytest.raises(ValueError, match="row_id must be filled and unique"):
        append(
            delivery_df.union(delivery_df), TableStore(spark, target), AS_IS, "march"
        )
    failing_store = FaultInjectingStore(spark, target, before="speech")
    with pytest.raises(Stopped):
        append(delivery_df, failing_store, AS_IS, "march")
    retry_result = append(delivery_df, failing_store, AS_IS, "march")
    assert (
        append(delivery_df, TableStore(spark, target), AS_IS, "march") == retry_result
    )

    store = TableStore(spark, target)
    assert {name: store.read(name).count() for name in store.tables} == {
        "party": 1,
        "politician": 2,
        "date_dim": 4,
        "speech": 3,
        "speech_score": 3,
        "rejected_rows": 0,
        "rejected_rows_march": 1,
    }
    assert audit(open_warehouse(spark, target)).filter("violations > 0").isEmpty()


def test_upsert_keeps_latest_version_and_skips_unaffected_partitions(spark, target):
    monday = datetime(2020, 3, 2)
    tuesday = datetime(2020, 3, 3)
    initial_df = delivery(
        spark,
        make_delivery_row(5, ref=1, received=tuesday),
        make_delivery_row(6, ref=2, received=monday),
        make_delivery_row(7, ref=3 << 20, received=monday),
    )
    updates_df = delivery(
        spark,
        make_delivery_row(8, ref=1, received=monday),
        make_delivery_row(9, ref=1, received=None),
        make_delivery_row(10, ref=2, received=monday),
        make_delivery_row(11, day="undated", ref=2, received=tuesday),
    )
    store = TableStore(spark, target)
    upsert(initial_df, store)
    unaffected_paths = store.paths(SPEECH_VERSIONS, parts=[3])
    for _ in range(2):
        upsert(updates_df, store)
        assert_rows_equal(
            read_current_speeches(store).select("row_id"), [(5,), (7,), (10,)]
        )
    assert store.paths(SPEECH_VERSIONS, parts=[3]) == unaffected_paths != []


def test_staged_rows_are_published_or_quarantined_once(spark, sample):
    target = copy_warehouse(spark, sample)
    with pytest.raises(Stopped):
        publish(
            read_staged(spark, sample),
            FaultInjectingStore(spark, target, "speech"),
            "staged",
        )
    outcomes = collect_rows(publish_staged(spark, sample, target))
    assert_rows_equal(publish_staged(spark, sample, target), outcomes)

    store = TableStore(spark, target)
    original_warehouse = open_warehouse(spark, sample)
    for name in STAGED_TABLES:
        published_flags = [
            outcome == "published" for table, _, outcome in outcomes if table == name
        ]
        assert store.read(name).count() == original_warehouse.table(name).count() + sum(
            published_flags
        )
        assert store.read(f"quarantined_{name}").count() == published_flags.count(False)
    assert audit(open_warehouse(spark, target)).filter("violations > 0").isEmpty()


def test_upsert_does_not_rewrite_unchanged_text(spark, target):
    store = TableStore(spark, target)
    upsert(
        delivery(
            spark, *(make_delivery_row(n, text=f"old {n}", ref=n) for n in range(3))
        ),
        store,
    )
    existing_paths = set(store.paths(SPEECH_VERSIONS))
    correction = make_delivery_row(9, text="new 1", ref=1)
    upsert(
        delivery(
            spark, correction, correction, make_delivery_row(2, text="old 2", ref=2)
        ),
        store,
    )
    new_paths = set(store.paths(SPEECH_VERSIONS)) - existing_paths
    assert_rows_equal(spark.read.parquet(*new_paths).select("text"), [("new 1",)])

    expected = [("old 0",), ("new 1",), ("old 2",)]
    assert_rows_equal(read_current_speeches(store).select("text"), expected)
    compact(store)
    assert_rows_equal(store.read(SPEECH_VERSIONS).select("text"), expected)
    assert_rows_equal(read_current_speeches(store).select("text"), expected)


@pytest.mark.parametrize("job", [append_delivery, publish_staged])
def test_replayed_deliveries_are_each_ingested_once(spark, tmp_path, target, job):
    for speech_id, text in enumerate("AB"):
        write_tables(
            tmp_path / text,
            scored_speeches=[make_delivery_row(1, text=text)],
            staged_speech=[(speech_id, None, None, text, None)],
        )
    for text in "AABBA":
        job(spark, str(tmp_path / text), target)
    assert_rows_equal(
        open_warehouse(spark, target).speeches().select("text"), [("A",), ("B",)]
    )


def test_append_rejects_reused_delivery_name_with_different_rows(spark, target):
    store = TableStore(spark, target)
    append(delivery(spark, make_delivery_row(1)), store, AS_IS, "march")
    with pytest.raises(ValueError, match="other rows"):
        append(delivery(spark, make_delivery_row(1, text=None)), store, AS_IS, "march")


def test_missing_party_is_imputed_from_nearest_donor_idempotently(spark, target):
    rows = [
        make_delivery_row(1, "2020-03-11", party="Blue"),
        make_delivery_row(2, "2020-03-01", party="Red"),
        make_delivery_row(3, "2020-03-01", party="Green"),
        make_delivery_row(4, "2020-03-05", party=None),
        make_delivery_row(5, "2020-03-06", party=None),
        make_delivery_row(6, "2020-03-01", party=None),
        make_delivery_row(7, "2020-03-01", "ada", party=None),
        make_delivery_row(8, "undated", party=None),
        make_delivery_row(9, party=None, scores=(1e300, 0.0, 0.0, 0.0, 0.0)),
    ]
    load(delivery(spark, *rows), TableStore(spark, target), AS_IS)
    with pytest.raises(Stopped):
        recover_parties(FaultInjectingStore(spark, target, before="recovered_rows"))
    for _ in range(2):
        outcomes_df = replay_quarantine(spark, "not read again", target)
        assert_rows_equal(
            outcomes_df.select("row_id", "outcome", "donor_row_id", "party_name"),
            [
                (4, "recovered", 2, "Red"),
                (5, "recovered", 1, "Blue"),
                (6, "recovered", 2, "Red"),
                (7, "no_donor", None, None),
                (8, "other_fault", None, None),
                (9, "other_fault", None, None),
            ],
        )
    assert open_warehouse(spark, target).speeches().count() == 6

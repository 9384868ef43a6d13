"""Warehouse load history: listing, rollback and retention.

A load writes new folders and deletes none, so a rollback only republishes the earlier folders.
A load is identified by its last `version`, and therefore includes its appends.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import suppress
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from podium.functions.scores import expand_per_emotion
from podium.plans.load import load
from podium.plans.recovery import Stopped, FaultInjectingStore
from podium.plans.variants import AS_IS, get_stored_variant
from podium.sources.folders import Folder
from podium.sources.store import TableStore
from podium.sources.tables import literal_table, read_table
from podium.sources.views import get_current_views, drop_snapshot_views
from podium.warehouse import copy_warehouse

RETAINED_LOADS = 2

_LOADS_SCHEMA = "version bigint, published_at string, variant string, is_current boolean, is_kept boolean"

# The query a SQL-only client would run against the five views resolved through the pointer.
_SPEAKER_SUMMARY_SQL = f"""
SELECT politician.name AS speaker_name, party.name AS party_name, count(*) AS speech_count,
    min(date) AS first_day, max(date) AS last_day, {", ".join(expand_per_emotion("avg({e}) average_{e}"))}
FROM IDENTIFIER(:speech) speech
LEFT JOIN IDENTIFIER(:politician) politician ON politician.id = speech.speaker
LEFT JOIN IDENTIFIER(:party) party ON party.id = politician.party
LEFT JOIN IDENTIFIER(:date_dim) date_dim ON date_dim.id = speech.speech_date
LEFT JOIN IDENTIFIER(:speech_score) speech_score ON speech_score.id = speech.score_id
GROUP BY ALL
"""


def list_loads(store: TableStore) -> DataFrame:
    """List every load and restore, newest first. `is_kept` means all its folders still exist."""
    rows = []
    for snapshot in _iter_loads(store):
        variant = get_stored_variant(snapshot)
        details = (
            variant and variant.name,
            snapshot.version == store.version,
            not _find_missing_paths(snapshot),
        )
        rows.append((snapshot.version, snapshot.published_at, *details))
    return literal_table(store.spark, rows, _LOADS_SCHEMA)


def restore(store: TableStore, version: int) -> None:
    """Restore an earlier version, including its rows, ids, quarantine and variant.

    No data is read or copied. The version may also lie between two appends. Later deliveries are
    treated as new again, but a stream does not replay its batches. The replaced version stays in
    the history and can itself be restored. Restoring the current version changes nothing.
    """
    store.refresh()
    snapshot = store.at(version)
    if not snapshot.tables:
        raise LookupError(f"Version {version} of {store.root} has no tables")
    if missing_paths := _find_missing_paths(snapshot):
        raise FileNotFoundError(
            f"Version {version} is no longer kept: {missing_paths[0]} is gone"
        )
    if snapshot.content == store.content:
        store.point_readers()
    else:
        store.start_afresh(like=snapshot)
        store.publish()


def list_expired_paths(
    store: TableStore, kept_loads: int = RETAINED_LOADS
) -> list[str]:
    """List the paths safe to delete when retaining `kept_loads` loads, including the current one."""
    return store.superseded_paths(*islice(_iter_loads(store), kept_loads))


def drop_expired_views(store: TableStore, kept_loads: int = RETAINED_LOADS) -> None:
    """Drop the snapshot views of expired versions from the catalog. A restore recreates them."""
    retained_views = [
        view
        for snapshot in islice(_iter_loads(store), kept_loads)
        for view in snapshot.views.values()
    ]
    if store.views:
        drop_snapshot_views(store.spark, store.database, retained_views)


def roll_back_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a rollback drill: reload and restore a copy of the warehouse, querying as a SQL client.

    Returns the speaker summary at each stage: 'stopped', after a reload interrupted between two
    tables; 'switched', after its rerun; 'pinned', for a reader that resolved the pointer before
    the switch and reads after it; and 'restored'. Only 'switched' shows the new speeches.
    """
    database = database or f"warehouse_{uuid.uuid4().hex[:12]}"
    store = TableStore(spark, copy_warehouse(spark, source, target, database=database))
    initial_version = store.version
    delivery = read_table(spark, source, AS_IS.delivery)

    def query_summary(stage: str, views: Mapping[str, str]) -> DataFrame:
        return spark.sql(_SPEAKER_SUMMARY_SQL, views).selectExpr(
            f"'{stage}' AS stage", "*"
        )

    with suppress(Stopped):
        load(
            delivery,
            FaultInjectingStore(spark, store.root, before_view="speech_score"),
            AS_IS,
        )
    pinned_views = get_current_views(spark, database)
    stages = [query_summary("stopped", pinned_views)]
    load(delivery, store, AS_IS)
    stages += [
        query_summary("switched", get_current_views(spark, database)),
        query_summary("pinned", pinned_views),
    ]
    restore(store, initial_version)
    return reduce(
        DataFrame.union,
        [*stages, query_summary("restored", get_current_views(spark, database))],
    )


def _iter_loads(store: TableStore) -> Iterator[TableStore]:
    store.refresh()
    while store.version:
        yield store
        store = store.at(store.began - 1)


def _find_missing_paths(store: TableStore) -> list[str]:
    locations = {
        p: Folder(store.spark, p) for table in store.tables for p in store.paths(table)
    }
    return [
        path
        for path, location in locations.items()
        if not (location.exists() or location.is_file())
    ]

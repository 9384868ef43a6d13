"""Withdraw incorrectly loaded files from a warehouse without a full reload.

Loads, appends and the inbox record each speech's source file in `speech_files`. A withdrawal scans
the id columns to find the Parquet files containing the affected speeches and rewrites only those.
"""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.execution import (
    run_concurrently,
    new_scratch_path,
    stage_to_parquet,
)
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate
from podium.plans.dimensions import LAST_RETIRED_ID
from podium.plans.file_load import load_if_usable, read_speeches_with_files
from podium.plans.intake import SPEECH_FILES, get_quarantine_tables
from podium.plans.quarantine import RECOVERED_ROWS
from podium.plans.variants import AS_IS
from podium.sources.archive import (
    ARCHIVE_SCHEMA,
    FILE_ID_EXPR,
    UNPACKED_NAME_EXPR,
    unpack_to_scratch,
)
from podium.sources.csv_files import PLAIN_CSV
from podium.sources.folders import Folder
from podium.sources.store import SOURCE_FILE_EXPR, TableStore
from podium.sources.tables import read_table
from podium.warehouse import SPEECH_COLUMNS, Warehouse

WITHDRAWN_SPEECHES = "withdrawn_speeches"


def withdraw(store: TableStore, files: DataFrame) -> int:
    """Delete the given files' speeches and score rows, and return the number of speeches deleted.

    `files` lists each `file_name` as reported by the load. An optional `delivery` column (e.g.
    'inbox') disambiguates files with the same name. Deleted speeches are archived, denormalized,
    in `withdrawn_speeches`. The files' quarantined rows move to `withdrawn_<quarantine>` so that
    recovery cannot restore them. All other rows keep their ids, and ids are never reused.

    All changes are published atomically. Unknown or already withdrawn files are ignored.
    """
    store.refresh()
    if SPEECH_FILES not in store.tables:
        raise LookupError(f"{store.root} holds no speeches that were loaded from files")
    join_keys = (
        ["file_name", "delivery"] if "delivery" in files.columns else ["file_name"]
    )
    files = stage_to_parquet(files.select(join_keys), "files")
    lineage_df = stage_to_parquet(
        lookup_join(store.read(SPEECH_FILES), files, join_keys, "semi"), "withdrawn"
    )
    speech_count, max_id = lineage_df.selectExpr("count(*)", "max(speech_id)").first()
    tasks = [
        partial(_move_rejects, store, files, *item)
        for item in get_quarantine_tables(store).items()
    ]
    rejects_moved = run_concurrently(store.spark, *tasks)
    if speech_count:
        _remove_speeches(store, lineage_df)
        store.marks[LAST_RETIRED_ID] = max(max_id, store.marks.get(LAST_RETIRED_ID, 0))
    if speech_count or any(rejects_moved):
        store.publish()
    return speech_count


def find_resent_files(archive_df: DataFrame) -> DataFrame:
    """Return `file_id` and `file_name` of files whose content duplicates a file with a lower id."""
    digests_df = archive_df.selectExpr(
        "file_id", "file_name", "sha2(content, 256) AS digest"
    )
    digests_df = stage_to_parquet(digests_df, "digests")
    first_ids_df = aggregate(digests_df, ["digest"], "min(file_id) AS first_id")
    return (
        lookup_join(digests_df, first_ids_df, ["digest"])
        .filter("file_id > first_id")
        .select(digests_df.columns[:2])
    )


def withdraw_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all archived CSV files, then withdraw duplicate files, keeping the lowest id of each.

    Returns every loaded speech with its file id and a status of 'kept' or 'withdrawn'.
    """
    target = target or new_scratch_path(spark, "warehouse")
    store = load_if_usable(
        spark, unpack_to_scratch(spark, source, "csv_files"), target, PLAIN_CSV, AS_IS
    )
    if store.tables:
        resent_df = find_resent_files(
            read_table(spark, source, "csv_files", ARCHIVE_SCHEMA)
        )
        withdraw(store, resent_df.selectExpr(f"{UNPACKED_NAME_EXPR} AS file_name"))
    retained_df = read_speeches_with_files(store)
    withdrawn_df = store.read(WITHDRAWN_SPEECHES, retained_df.schema)
    return retained_df.selectExpr(
        FILE_ID_EXPR, "'kept' AS status", *SPEECH_COLUMNS
    ).union(
        withdrawn_df.selectExpr(FILE_ID_EXPR, "'withdrawn' AS status", *SPEECH_COLUMNS)
    )


def _remove_speeches(store: TableStore, lineage_df: DataFrame) -> None:
    speech_ids_df = lineage_df.selectExpr("speech_id AS id")
    pruned_warehouse = Warehouse.in_store(
        store, _find_files_with_keys(store, "speech", speech_ids_df)
    )
    withdrawn_df = pruned_warehouse.flat_speeches().join(lineage_df, "speech_id")
    withdrawn_df = withdrawn_df.select(*lineage_df.columns, *SPEECH_COLUMNS)
    score_ids_df = stage_to_parquet(
        pruned_warehouse.table("speech")
        .join(speech_ids_df, "id", "semi")
        .select("score_id"),
        "scores",
    )
    # Speeches appended verbatim may share a score row, so keep scores that are still referenced.
    referencing_df = (
        store.read("speech")
        .join(score_ids_df, "score_id", "semi")
        .join(speech_ids_df, "id", "anti")
    )
    unreferenced_ids_df = stage_to_parquet(
        score_ids_df.join(referencing_df, "score_id", "anti").toDF("id"), "scores"
    )
    run_concurrently(
        store.spark,
        lambda: store.append(WITHDRAWN_SPEECHES, withdrawn_df),
        lambda: _delete_by_keys(store, "speech", speech_ids_df),
        lambda: _delete_by_keys(store, "speech_score", unreferenced_ids_df),
        lambda: _delete_by_keys(store, SPEECH_FILES, lineage_df.select("speech_id")),
        lambda: _delete_by_keys(store, RECOVERED_ROWS, lineage_df.select("speech_id")),
    )


def _move_rejects(
    store: TableStore, files: DataFrame, delivery: str, table: str
) -> bool:
    if "file_name" not in store.read(table).columns:
        return False
    delivery_files_df = (
        files.filter(F.col("delivery") == delivery)
        if "delivery" in files.columns
        else files
    )
    if (
        deleted_df := _delete_by_keys(
            store, table, delivery_files_df.select("file_name")
        )
    ) is not None:
        store.append(f"withdrawn_{table}", deleted_df)
    return deleted_df is not None


def _find_files_with_keys(
    store: TableStore, table: str, keys_df: DataFrame
) -> list[str]:
    """Return the table's Parquet files that contain any of the given keys."""
    if not store.folders(table):
        return []
    table_df = store.read(table).selectExpr(*keys_df.columns, "_metadata")
    files_df = (
        table_df.join(keys_df, keys_df.columns, "semi")
        .selectExpr(SOURCE_FILE_EXPR)
        .distinct()
    )
    return sorted(name for (name,) in files_df.collect())


def _delete_by_keys(
    store: TableStore, table: str, keys_df: DataFrame
) -> DataFrame | None:
    """Delete matching rows by rewriting their files. Return those rows, or None if none match."""
    if not (affected_files := _find_files_with_keys(store, table, keys_df)):
        return None
    affected_folders = set(map(posixpath.dirname, affected_files))
    entries = set()
    for folder, path in zip(store.folders(table), store.paths(table)):
        file_names = (
            Folder(store.spark, path).names() if folder in affected_folders else ()
        )
        entries.update([f"{folder}/{name}" for name in file_names] or [folder])
    affected_df = store.scan(table, affected_files)
    store.keep_only(table, sorted(entries.difference(affected_files)))
    store.append(
        table,
        lookup_join(affected_df, keys_df, keys_df.columns, "anti"),
        extras=store.extras(table),
    )
    return lookup_join(affected_df, keys_df, keys_df.columns, "semi")

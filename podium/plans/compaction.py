"""Compact the small files produced by appends and streaming loads."""

import math
from functools import partial

from pyspark.sql import DataFrame

from podium.operators.execution import run_concurrently
from podium.plans.corrections import REPLACED_VERSIONS, drop_replaced_versions
from podium.plans.periods import is_partitioned_by_day, write_by_day
from podium.sources.store import TableStore
from podium.sources.tables import literal_table

TARGET_FILE_BYTES = 128 << 20

_REPORT_SCHEMA = (
    "table_name string, files_before bigint, files_after bigint, bytes_after bigint"
)


def compact(store: TableStore, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each table whose average file size is under a quarter of `file_bytes`.

    Rows are unchanged. All tables are committed atomically with the record of applied deliveries
    and batches, so an interrupted run has no effect. Returns each table's file count before and
    after, and its final size. Speeches partitioned by day keep that layout and are rewritten if
    any data was appended.
    """

    def compact_table(table: str) -> tuple:
        num_files, total_bytes = _get_file_stats(store, table)
        files_before, prev_num_files = num_files, math.inf
        # Partitions are never merged with each other, so each needs at least one file.
        partitions = {
            path.rpartition("/")[2] for path in store.paths(table) if store.part(table)
        }
        # Tiny files are mostly overhead, so a table may shrink enough to need another pass.
        while (
            max(math.ceil(4 * total_bytes / file_bytes), len(partitions))
            < num_files
            < prev_num_files
        ):
            _rewrite_table(store, table, math.ceil(total_bytes / file_bytes))
            prev_num_files, (num_files, total_bytes) = num_files, _get_file_stats(
                store, table
            )
        return table, files_before, num_files, total_bytes

    store.refresh()
    if not store.tables:
        raise ValueError(f"{store.root} has no published tables")
    if REPLACED_VERSIONS in store.tables:
        drop_replaced_versions(store)
    tables, report = store.tables, []
    if is_partitioned_by_day(store):
        tables.remove("speech")
        files_before, _ = _get_file_stats(store, "speech")
        if len({folder.partition("/")[0] for folder in store.folders("speech")}) > 1:
            write_by_day(store)
        report.append(("speech", files_before, *_get_file_stats(store, "speech")))
    report += run_concurrently(
        store.spark, *(partial(compact_table, table) for table in tables)
    )
    store.publish()
    return literal_table(store.spark, report, _REPORT_SCHEMA)


def _rewrite_table(store: TableStore, table: str, num_files: int) -> None:
    """Rewrite a table as `num_files` files, or as a few files per partition if it is partitioned."""
    df = store.scan(table, store.folders(table))
    # Producing more files than the scan has partitions requires a shuffle.
    df = (
        df.repartition(num_files)
        if num_files > df.rdd.getNumPartitions()
        else df.coalesce(num_files)
    )
    store.keep_only(table, [])
    store.append(table, df, store.part(table), store.extras(table))


def _get_file_stats(store: TableStore, table: str) -> tuple[int, int]:
    if not (paths := store.paths(table)):
        return 0, 0
    files_df = store.spark.read.format("binaryFile").load(paths)
    return tuple(files_df.selectExpr("count(*)", "coalesce(sum(length), 0)").first())

"""Append a folder of CSV or R files to a warehouse, skipping files that were already ingested."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.execution import run_concurrently, stage_to_parquet
from podium.operators.totals import aggregate
from podium.plans.dimensions import DimensionLoader
from podium.plans.enforcement import enforce_constraints
from podium.plans.file_load import FILE_DATE_FORMATS
from podium.plans.intake import DeliveryIngestor, get_quarantine_table_name
from podium.plans.variants import AS_IS, Variant, register_variant
from podium.quality.drift import Limits
from podium.quality.file_drift import measure_file_drift
from podium.sources.archive import FILE_ID_EXPR, unpack_to_scratch
from podium.sources.csv_files import PLAIN_CSV
from podium.sources.date_formats import with_date_formats
from podium.sources.file_contents import (
    FILE_CONTENTS,
    FILE_CONTENTS_SCHEMA,
    compute_file_digests,
    find_duplicate_files,
)
from podium.sources.files import FileFormat, read_files
from podium.sources.store import TableStore
from podium.warehouse import Warehouse, copy_warehouse

APPENDED_FILES = "appended_files"
RESENT, UNLIKE_STORED = "resent", "unlike_stored"


def append_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    file_format: FileFormat,
    variant: Variant | None = None,
    limits: Limits | None = None,
    take_resent: bool = False,
) -> DataFrame:
    """Append the new files in a folder and its subfolders, and return each file's status.

    File validation and date format detection work as in a full load. A file is marked 'resent' if
    its records duplicate those of a file already ingested by a load, the inbox or an append, or of
    a file in the folder whose name sorts earlier; `detail` names the original. Files can therefore
    accumulate in the folder between runs. A withdrawn file still counts as ingested and is only
    reloaded with `take_resent`. If `limits` is set, files flagged by `measure_file_drift` are marked
    'unlike_stored'. Skipped files contribute no rows and are re-evaluated on later runs.

    The remaining files form one batch, which must satisfy the warehouse's key constraints. It is
    published together with the returned ledger entries, which are added to `appended_files` with
    the batch name in `delivery`. If no records are new, nothing is published and `delivery` is null.
    """
    store = TableStore(spark, target)
    delivery_name = f"files_{store.version + 1}"
    variant = register_variant(store, variant, delivery_name)
    delivery, date_formats = with_date_formats(
        read_files(spark, folder, file_format),
        variant.date_formats,
        variant.refuse_ambiguous,
    )
    digests = stage_to_parquet(compute_file_digests(delivery.rows), "contents")
    if not take_resent:
        existing_digests = store.read(FILE_CONTENTS, FILE_CONTENTS_SCHEMA)
        delivery = delivery.without(
            find_duplicate_files(digests, existing_digests), RESENT
        )
    if limits:
        drift = measure_file_drift(
            delivery.rows, variant, Warehouse.in_store(store), limits
        )
        delivery = delivery.without(
            drift.select("file_name", "broken").dropna(), UNLIKE_STORED
        )

    accepted_files = delivery.files.filter("row_count > 0")
    if accepted_files.isEmpty():
        return _with_delivery_name(
            None, build_ledger_entries(delivery.files, delivery.rows.limit(0))
        )
    ingestor, dimension_loader = run_concurrently(
        spark,
        lambda: DeliveryIngestor(delivery.rows, variant),
        lambda: DimensionLoader(store),
    )
    id_offset = dimension_loader.last_speech_id() + 1 - ingestor.tally.first_row_id
    ingestor.write(store, dimension_loader, id_offset, delivery_name)
    enforce_constraints(store, delivery_name)

    ledger = _with_delivery_name(
        delivery_name,
        build_ledger_entries(
            delivery.files, store.read(get_quarantine_table_name(delivery_name))
        ),
    )
    metadata_tables = {
        APPENDED_FILES: ledger,
        FILE_CONTENTS: digests.join(accepted_files, "file_name", "semi"),
    }
    if date_formats is not None:
        metadata_tables[FILE_DATE_FORMATS] = date_formats.join(
            accepted_files, "file_name", "semi"
        )
    run_concurrently(
        spark, *(partial(store.append, *item) for item in metadata_tables.items())
    )
    store.publish()
    return store.scan(APPENDED_FILES, store.folders(APPENDED_FILES)[-1:])


def build_ledger_entries(files: DataFrame, rejected_rows: DataFrame) -> DataFrame:
    """Return each file's status and its counts of rows read, inserted and skipped."""
    skipped_counts = aggregate(rejected_rows, ["file_name"], "count(*) AS skipped")
    return files.join(skipped_counts, "file_name", "left").selectExpr(
        "file_name",
        "status",
        "detail",
        "coalesce(row_count, 0) AS rows_read",
        "coalesce(row_count, 0) - coalesce(skipped, 0) AS speeches_inserted",
        "coalesce(skipped, 0) AS rows_skipped",
    )


def append_csv_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new archived CSV files that pass the drift check, and return per-file results.

    `target` defaults to a new copy of the stored warehouse.
    """
    target, folder = run_concurrently(
        spark,
        lambda: target or copy_warehouse(spark, source),
        lambda: unpack_to_scratch(spark, source, "csv_files"),
    )
    ledger = append_folder(spark, folder, target, PLAIN_CSV, AS_IS, Limits())
    return ledger.selectExpr(
        FILE_ID_EXPR, "status", "rows_read", "speeches_inserted", "rows_skipped"
    )


def _with_delivery_name(delivery_name: str | None, ledger: DataFrame) -> DataFrame:
    return ledger.select(F.lit(delivery_name).cast("string").alias("delivery"), "*")

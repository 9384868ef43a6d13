"""Streaming ingestion of rows or files into a warehouse."""

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.operators.execution import (
    run_concurrently,
    new_scratch_path,
    stage_to_parquet,
)
from podium.operators.joins import lookup_join
from podium.plans.dimensions import DimensionLoader
from podium.plans.enforcement import enforce_constraints
from podium.plans.file_append import build_ledger_entries
from podium.plans.file_load import FILE_DATE_FORMATS
from podium.plans.intake import INBOX, DeliveryIngestor, get_quarantine_table_name
from podium.plans.load import read_stored_speeches
from podium.plans.variants import AS_IS, Variant, register_variant
from podium.schema import SPEECH
from podium.session import FILE_LISTING_SETTINGS, temporary_settings
from podium.sources.archive import ARCHIVE_SCHEMA, FILE_ID_EXPR, unpack
from podium.sources.csv_files import PLAIN_CSV
from podium.sources.date_formats import with_date_formats
from podium.sources.file_contents import FILE_CONTENTS, compute_file_digests
from podium.sources.files import FileDelivery, FileFormat, list_files, read_listed_files
from podium.sources.folders import Folder, TaskFolder
from podium.sources.store import TableStore
from podium.sources.tables import read_table
from podium.streaming.runner import (
    MAX_FILE_AGE,
    FILES_PER_BATCH,
    apply_batches,
    compute_files_per_batch,
    replay,
)

FILE_LEDGER = "file_ledger"
CLASHING_ROWS = "clashing_rows"

_LAST_WRITE = "inbox:last_write"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LEDGER_SCHEMA = (
    "file_name string, status string, detail string, "
    "rows_read bigint, speeches_inserted bigint, rows_skipped bigint"
)


def keep_loaded(
    rows: DataFrame,
    target: str,
    variant: Variant | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream rows into a new warehouse, using `row_id` as the speech ID.

    Rows whose ID is null, duplicated within the batch or already stored go to `clashing_rows`.
    No other job may add speeches to this warehouse, as their IDs could collide with later rows.
    """

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        if "speech" in store.tables and "stream:load" not in store.marks:
            raise ValueError(
                f"{target} holds speeches whose ids the stream's could clash with"
            )
        resolved_variant = register_variant(store, variant)
        ingestor, dimensions = run_concurrently(
            store.spark,
            lambda: DeliveryIngestor(
                _exclude_id_conflicts(batch, store), resolved_variant
            ),
            lambda: DimensionLoader(store, scan_speeches=False),
        )
        ingestor.write(store, dimensions)
        enforce_constraints(store, "stream")

    return apply_batches(rows, target, "load", process_batch, interval)


def watch_inbox(
    spark: SparkSession,
    inbox: str,
    target: str,
    file_format: FileFormat,
    variant: Variant | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    sweep_seconds: float = 3600,
) -> StreamingQuery:
    """Watch the inbox recursively, ingesting each file once and recording it in `file_ledger`.

    Files must be fully written before they are moved in. A rejected file produces no rows and is
    left in place, with the reason in the ledger. Skipped records go to `rejected_rows_inbox`. The
    variant defaults to the warehouse's; an incompatible one is rejected before the stream starts.

    Each batch opens only its own files. Spark emits no row for a zero-byte file, so the inbox is
    scanned for those at startup and then at most once every `sweep_seconds`.
    """
    inbox_uri = Folder(spark, inbox).address
    variant = register_variant(TableStore(spark, target), variant)

    def scan_empty_files() -> tuple[DataFrame, float]:
        return (
            list_files(spark, inbox)[1].filter("size = 0"),
            time.monotonic() + sweep_seconds,
        )

    empty_files_df, next_scan_time = scan_empty_files()

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        nonlocal empty_files_df, next_scan_time
        if time.monotonic() > next_scan_time:
            empty_files_df, next_scan_time = scan_empty_files()
        if empty_files_df is not None:
            recorded_df = store.read(FILE_LEDGER, _LEDGER_SCHEMA).filter(
                "status = 'empty'"
            )
            batch = batch.union(empty_files_df.join(recorded_df, "file_name", "anti"))
            empty_files_df = None
        _append_files(
            read_listed_files(TaskFolder(inbox_uri), batch, file_format), store, variant
        )

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        inbox,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=MAX_FILE_AGE,
    )
    listing_df = files_df.selectExpr(
        f"substr(path, {len(inbox_uri) + 2}) AS file_name", "length AS size"
    )
    return apply_batches(listing_df, target, INBOX, process_batch, interval)


def stream_load_as_is(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the scored speeches into a new warehouse and return them joined to their dimensions."""
    target = target or new_scratch_path(spark, "warehouse")
    keep_loaded(replay(spark, source, AS_IS, target), target, AS_IS).awaitTermination()
    return read_stored_speeches(spark, target)


def stream_csv_inbox(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest the archived CSV files through an inbox and return per-file load statistics."""
    target = target or new_scratch_path(spark, "warehouse")
    inbox = f"{target}/inbox"
    unpack(read_table(spark, source, "csv_files", ARCHIVE_SCHEMA), inbox)
    with temporary_settings(spark, FILE_LISTING_SETTINGS):
        query = watch_inbox(
            spark,
            inbox,
            target,
            PLAIN_CSV,
            AS_IS,
            compute_files_per_batch(spark, inbox),
        )
        query.awaitTermination()
    ledger_df = TableStore(spark, target).read(FILE_LEDGER, _LEDGER_SCHEMA)
    return ledger_df.selectExpr(
        FILE_ID_EXPR,
        "status != 'ok' AS refused",
        "rows_read",
        "speeches_inserted",
        "rows_skipped",
    )


def _exclude_id_conflicts(batch: DataFrame, store: TableStore) -> DataFrame:
    """Quarantine rows with null or duplicate IDs, reading only stored IDs in the batch's range."""
    min_id, max_id = batch.selectExpr("min(row_id)", "max(row_id)").first()
    stored_df = store.read("speech", SPEECH.schema).select("id")
    ids_df = batch.select("row_id").union(
        stored_df.filter(stored_df.id.between(min_id, max_id))
    )
    conflicts_df = (
        ids_df.groupBy("row_id")
        .count()
        .filter("count > 1 OR row_id IS NULL")
        .select("row_id")
    )
    if conflicts_df.isEmpty():
        return batch
    conflicts_df = stage_to_parquet(conflicts_df, "clashes")
    store.append(CLASHING_ROWS, lookup_join(batch, conflicts_df, ["row_id"], "semi"))
    return lookup_join(batch, conflicts_df, ["row_id"], "anti")


def _append_files(delivery: FileDelivery, store: TableStore, variant: Variant) -> None:
    """Append a batch of files and record its last ID as a high-water mark.

    The mark lets the next batch skip a table scan, unless another job has committed in between.
    """
    register_variant(store, variant, INBOX)
    last_write = store.marks.get(_LAST_WRITE, {})
    is_current = last_write.get("version") == store.version
    dimensions, ((files_df, rows_df), formats_df) = run_concurrently(
        store.spark,
        lambda: DimensionLoader(store, scan_speeches=not is_current),
        lambda: with_date_formats(
            delivery, variant.date_formats, variant.refuse_ambiguous
        ),
    )
    # Continue row IDs across batches so that quarantined rows also have unique IDs.
    last_id = max(last_write.get("last_id", 0), dimensions.last_speech_id())
    ingestor = DeliveryIngestor(
        rows_df.withColumn("row_id", rows_df.row_id + last_id), variant
    )
    ingestor.write(store, dimensions, name=INBOX)
    skipped_df = store.scan(
        get_quarantine_table_name(INBOX),
        store.folders(get_quarantine_table_name(INBOX))[-1:],
    )
    audit_tables = {
        FILE_LEDGER: build_ledger_entries(files_df, skipped_df),
        FILE_CONTENTS: compute_file_digests(rows_df),
    }
    audit_tables |= {} if formats_df is None else {FILE_DATE_FORMATS: formats_df}
    run_concurrently(
        store.spark, *(partial(store.append, *entry) for entry in audit_tables.items())
    )
    enforce_constraints(store, INBOX)
    last_id = max(last_id, ingestor.tally.last_row_id)
    store.marks[_LAST_WRITE] = {"version": store.version + 1, "last_id": last_id}

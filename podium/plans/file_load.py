"""Full loads from a folder of delivered CSV or R files."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from podium.functions.dates import DATE_FORMATS
from podium.operators.execution import run_concurrently, new_scratch_path
from podium.plans.intake import SPEECH_FILES, SPEECH_FILES_SCHEMA
from podium.plans.load import LoadReport, load
from podium.plans.variants import AS_IS, PROPORTIONAL, Variant
from podium.quality.drift import Limits
from podium.sources.archive import (
    ARCHIVE_SCHEMA,
    FILE_ID_EXPR,
    unpack,
    unpack_to_scratch,
)
from podium.sources.csv_files import PLAIN_CSV, CsvFormat
from podium.sources.date_formats import with_date_formats
from podium.sources.file_contents import FILE_CONTENTS, compute_file_digests
from podium.sources.files import FileFormat, read_files
from podium.sources.rds_files import RdsFormat
from podium.sources.store import TableStore
from podium.sources.tables import literal_table, read_table
from podium.warehouse import SPEECH_COLUMNS, Warehouse

REJECTED_FILES = "refused_files"
FILE_DATE_FORMATS = "file_date_formats"

# R data frames mark unmeasured counts as missing, so their proportions stay unknown rather than 0.
RDS_PROPORTIONAL = replace(PROPORTIONAL, missing_as_nan=True)

_RUNS_SCHEMA = (
    "variant string, run string, outcome string, published boolean, files_found bigint, "
    "files_refused bigint, rows_read bigint, speeches_inserted bigint, rows_skipped bigint"
)

log = logging.getLogger(__name__)


class NoUsableFile(ValueError):
    """Raised when a delivery has no loadable files. Nothing is published; `report` has details."""

    def __init__(self, folder: str, report: LoadReport):
        super().__init__(
            f"{folder} has no file that can be loaded, of {report.files_found} found"
        )
        self.report = report


def load_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    file_format: FileFormat,
    variant: Variant,
    strict: bool = False,
    database: str | None = None,
    limits: Limits | None = None,
) -> LoadReport:
    """Overwrite the target warehouse from a folder (read recursively) or a single file.

    All files are validated before any table is written. Rejected files contribute no rows, are left
    in place, and are listed with a reason in the report and in the `refused_files` table.
    Raises `NoUsableFile` if the folder is missing or empty, or if all files are rejected.

    `speech_files` records each speech's source file, and `file_contents` stores file digests so later
    appends can detect duplicates. If the variant lists date formats, each file's detected format is
    recorded in the report and in `file_date_formats`. `strict` and `limits` are passed to `load`.
    """
    empty_report = LoadReport(
        variant.name, 0, 0, 0, 0, 0, 0, None, files_found=0, files_refused=0
    )
    try:
        delivery = read_files(spark, folder, file_format)
    except FileNotFoundError as error:
        raise NoUsableFile(folder, empty_report) from error
    (files, rows), date_formats = with_date_formats(
        delivery, variant.date_formats, variant.refuse_ambiguous
    )
    file_count, rejected_count = files.selectExpr(
        "count(*)", "count_if(status != 'ok')"
    ).first()
    rejected_files = files.filter("status != 'ok'").drop("row_count")
    report_fields = {
        "files_found": file_count,
        "files_refused": rejected_count,
        "refusals": rejected_files,
    }
    if file_count == rejected_count:
        raise NoUsableFile(folder, empty_report._replace(**report_fields))
    store = TableStore(spark, target, database)
    metadata_tables = {
        REJECTED_FILES: rejected_files,
        FILE_CONTENTS: compute_file_digests(rows),
    }
    metadata_tables |= {} if date_formats is None else {FILE_DATE_FORMATS: date_formats}
    report = load(rows, store, variant, strict, metadata_tables, limits)
    report = report._replace(**report_fields, date_formats=date_formats)
    log.log(
        logging.WARNING if rejected_count else logging.INFO,
        "Loaded %s: %s",
        folder,
        report,
    )
    return report


def load_archive(
    spark: SparkSession,
    folder: str,
    target: str,
    date_formats: Sequence[str] = DATE_FORMATS,
    refuse_ambiguous: bool = False,
) -> LoadReport:
    """Load plain or compressed CSV files from multiple sources as-is, detecting their date formats.

    Each file uses the candidate format that parses the most of its dates. On a tie, the file is
    reported as ambiguous and the first tied format is used, unless `refuse_ambiguous` is set.
    """
    variant = replace(
        AS_IS, date_formats=tuple(date_formats), refuse_ambiguous=refuse_ambiguous
    )
    return load_folder(spark, folder, target, CsvFormat(), variant)


def load_if_usable(
    spark: SparkSession,
    folder: str,
    target: str,
    file_format: FileFormat,
    variant: Variant,
) -> TableStore:
    """Load a folder and return the store. With no usable files, log an error and return an empty one."""
    try:
        load_folder(spark, folder, target, file_format, variant)
    except NoUsableFile as error:
        log.error("%s; nothing was published", error)
        target = new_scratch_path(spark, "warehouse")
    return TableStore(spark, target)


def read_speeches_with_files(store: TableStore) -> DataFrame:
    """Return the denormalized speeches that were loaded from files, each with its source file."""
    lineage = store.read(SPEECH_FILES, SPEECH_FILES_SCHEMA)
    speeches = Warehouse.in_store(store).flat_speeches().join(lineage, "speech_id")
    return speeches.select(*lineage.columns, *SPEECH_COLUMNS)


def load_csv_as_is(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build a warehouse from the archived CSV files, keeping the scores as delivered."""
    return _load_and_read_speeches(
        spark, unpack_to_scratch(spark, source, "csv_files"), target, PLAIN_CSV, AS_IS
    )


def load_rds_proportional(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build a warehouse from the archived R data frames, normalizing word counts to proportions."""
    folder = unpack_to_scratch(spark, source, "rds_files")
    return _load_and_read_speeches(spark, folder, target, RdsFormat(), RDS_PROPORTIONAL)


def file_load_report(spark: SparkSession, source: str) -> DataFrame:
    """Load the CSV and RDS archives, retry only the rejected files of each, and report all runs.

    A run is 'complete', 'partial' if any file was rejected, or 'failed' if no file was usable.
    Each run uses a new target, and `published` indicates whether a warehouse was published there.
    """

    def load_with_retry(
        table_name: str, file_format: FileFormat, variant: Variant
    ) -> list[tuple]:
        archive = read_table(spark, source, table_name, ARCHIVE_SCHEMA)
        report_rows = []
        for run in ("delivery", "retry"):
            folder = new_scratch_path(spark, table_name)
            target = new_scratch_path(spark, "warehouse")
            unpack(archive, folder)
            try:
                report = load_folder(spark, folder, target, file_format, variant)
                outcome = "partial" if report.files_refused else "complete"
            except NoUsableFile as error:
                report, outcome = error.report, "failed"
            published = bool(TableStore(spark, target).tables)
            file_counts = (report.files_found, report.files_refused)
            row_counts = (
                report.rows_read,
                report.speeches_inserted,
                report.rows_skipped,
            )
            report_rows.append(
                (variant.name, run, outcome, published, *file_counts, *row_counts)
            )
            archive = archive.join(
                report.refusals.selectExpr(FILE_ID_EXPR), "file_id", "semi"
            )
        return report_rows

    results = run_concurrently(
        spark,
        partial(load_with_retry, "csv_files", PLAIN_CSV, AS_IS),
        partial(load_with_retry, "rds_files", RdsFormat(), RDS_PROPORTIONAL),
    )
    return literal_table(spark, list(chain(*results)), _RUNS_SCHEMA)


def _load_and_read_speeches(
    spark: SparkSession,
    folder: str,
    target: str | None,
    file_format: FileFormat,
    variant: Variant,
) -> DataFrame:
    target = target or new_scratch_path(spark, "warehouse")
    store = load_if_usable(spark, folder, target, file_format, variant)
    return Warehouse.in_store(store).flat_speeches().select(*SPEECH_COLUMNS)

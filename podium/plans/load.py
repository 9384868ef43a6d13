"""The full load: replace a warehouse with the contents of one delivery."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from podium.operators.execution import run_concurrently, new_scratch_path
from podium.operators.totals import aggregate
from podium.plans.dimensions import DimensionLoader
from podium.plans.intake import REJECTED_ROWS, DeliveryIngestor
from podium.plans.screening import get_rejected_rows, validate_delivery
from podium.plans.variants import (
    AS_IS,
    FIXED_CALENDAR,
    PROPORTIONAL,
    VARIANTS,
    DateRange,
    Variant,
    register_variant,
    union_variants,
)
from podium.quality.constraints import audit
from podium.quality.drift import DriftMetrics, Limits, enforce_drift_thresholds
from podium.sources.store import TableStore
from podium.sources.tables import literal_table, read_table
from podium.warehouse import SPEECH_COLUMNS, Warehouse

log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Counts of rows read, stored and skipped. `zero_sum_rows` is set only for share-based scores.

    A file load also counts its files and lists the `refusals` by `file_name`, `status` and `detail`,
    along with any inferred `date_formats`. `comparison` is set if the load ran a drift check.
    """

    variant: str
    rows_read: int
    speeches_inserted: int
    rows_skipped: int
    parties: int
    politicians: int
    calendar_days: int
    zero_sum_rows: int | None
    files_found: int | None = None
    files_refused: int | None = None
    refusals: DataFrame | None = None
    date_formats: DataFrame | None = None
    comparison: DriftMetrics | None = None


class UnparseableDatesError(ValueError):
    """Raised when a strict load finds unparseable dates. Use `unreadable_dates` to list them."""


class BrokenWarehouse(RuntimeError):
    """Raised when the written tables fail their audit and are not published."""


def load(
    delivery: DataFrame,
    store: TableStore,
    variant: Variant,
    strict: bool = False,
    extra_tables: Mapping[str, DataFrame] | None = None,
    limits: Limits | None = None,
) -> LoadReport:
    """Replace the store's tables with the delivery, and quarantine the rejected rows.

    The delivery is validated before anything is written and the tables are audited before they
    are published. If the load fails or is interrupted, readers still see the previous version.
    With `strict`, a single unparseable date fails the load instead of rejecting only its row.
    With `limits`, a delivery that drifts too far from the stored load raises `DataDriftError`.
    """
    store.refresh()
    ingestor = DeliveryIngestor(delivery, variant)
    profile = ingestor.tally
    if strict and profile.unreadable_dates:
        raise UnparseableDatesError(
            f"{profile.unreadable_dates} rows have a date that cannot be read"
        )
    baseline = Warehouse.in_store(store)
    drift_metrics = (
        enforce_drift_thresholds(delivery, variant, baseline, limits)
        if limits
        else None
    )

    store.start_afresh()
    register_variant(store, variant)
    write_metrics, *_ = run_concurrently(
        store.spark,
        lambda: ingestor.write(
            store, DimensionLoader(store), default_days=FIXED_CALENDAR
        ),
        *(
            partial(store.replace, name, df)
            for name, df in (extra_tables or {}).items()
        ),
    )
    row_counts = _audit_and_count_rows(
        Warehouse.in_store(store), write_metrics.speeches_inserted
    )
    store.publish()
    return LoadReport(
        variant=variant.name,
        rows_read=write_metrics.rows_read,
        speeches_inserted=row_counts["speech"],
        rows_skipped=write_metrics.rows_skipped,
        parties=row_counts["party"],
        politicians=row_counts["politician"],
        calendar_days=row_counts["date_dim"],
        zero_sum_rows=write_metrics.zero_sum_rows if variant.shares else None,
        comparison=drift_metrics,
    )


def load_table(
    spark: SparkSession,
    source: str,
    target: str,
    variant: Variant,
    strict: bool = False,
    limits: Limits | None = None,
) -> LoadReport:
    """Load the variant's delivery from the source folder, without imposing a schema on read."""
    delivery = read_table(spark, source, variant.delivery)
    return load(delivery, TableStore(spark, target), variant, strict, limits=limits)


def unreadable_dates(delivery: DataFrame, variant: Variant) -> DataFrame:
    """Return each date that would fail a strict load, with its row count and first row id."""
    invalid_df = validate_delivery(delivery, variant).filter(
        "date IS NOT NULL AND speech_day IS NULL"
    )
    dates = invalid_df.withColumnRenamed("date", "date_text")
    return aggregate(
        dates, ["date_text"], "count(*) AS row_count", "min(row_id) AS first_row_id"
    )


def read_stored_speeches(spark: SparkSession, target: str) -> DataFrame:
    """Read a warehouse's published speeches, joined to their dimensions and scores."""
    speeches = Warehouse.in_store(TableStore(spark, target)).flat_speeches()
    return speeches.select("speech_id", *SPEECH_COLUMNS)


def load_as_is(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build a warehouse from the scored speeches, keeping their scores as delivered."""
    target = target or new_scratch_path(spark, "warehouse")
    load_table(spark, source, target, AS_IS)
    return read_stored_speeches(spark, target)


def load_proportional(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    days: DateRange = FIXED_CALENDAR,
) -> DataFrame:
    """Build a warehouse over a fixed date range, with word counts as shares of each speech's total."""
    target = target or new_scratch_path(spark, "warehouse")
    load_table(spark, source, target, replace(PROPORTIONAL, calendar=days))
    return read_stored_speeches(spark, target)


def load_both_with_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run both loads concurrently, each into `<target>/<variant>`, and report on each.

    If one fails, the other still finishes and publishes before the failure is raised.
    """
    reports = _load_both(spark, source, target, load_table)
    fields = LoadReport._fields[: LoadReport._fields.index("files_found")]
    counts_ddl = ", ".join(f"{name} bigint" for name in fields[1:])
    rows = [report[: len(fields)] for report in reports]
    return literal_table(spark, rows, f"variant string, {counts_ddl}")


def strict_load_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run both loads in strict mode and list the unparseable dates. No rows means both loaded."""

    def try_strict_load(
        spark: SparkSession, source: str, target: str, variant: Variant
    ) -> DataFrame:
        dates = unreadable_dates(variant.read(spark, source), variant)
        try:
            load_table(spark, source, target, variant, strict=True)
        except UnparseableDatesError as error:
            log.warning("The %s load was stopped: %s", variant.name, error)
            return dates
        return dates.filter("false")

    return union_variants(
        dict(zip(VARIANTS, _load_both(spark, source, target, try_strict_load))).get
    )


def rejected_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine the full rows that either load would reject, and list them with the reason."""
    store = TableStore(spark, target or new_scratch_path(spark, "quarantine"))
    rejected_df = union_variants(
        lambda variant: get_rejected_rows(
            validate_delivery(variant.read(spark, source), variant)
        )
    )
    store.replace(REJECTED_ROWS, rejected_df)
    store.publish()
    return store.read(REJECTED_ROWS).selectExpr(
        "variant",
        "row_id",
        "date AS date_text",
        "speaker_name",
        "speaker_party_name AS party_name",
        "reject_reason",
    )


def _load_both(
    spark: SparkSession, source: str, target: str | None, load_fn: Callable
) -> list:
    target = target or new_scratch_path(spark, "warehouses")
    loads = (
        partial(load_fn, spark, source, f"{target}/{variant.name}", variant)
        for variant in VARIANTS
    )
    return run_concurrently(spark, *loads)


def _audit_and_count_rows(
    warehouse: Warehouse, expected_speeches: int
) -> dict[str, int]:
    findings = audit(warehouse).collect()
    row_counts = {
        row.table_name: row.rows_checked
        for row in findings
        if row.rule == "primary_key"
    }
    errors = [
        f"{row.violations} rows of {row.table_name} break {row.rule} ({row.column_names})"
        for row in findings
        if row.violations
    ]
    if row_counts["speech"] != expected_speeches:
        errors.append(
            f"{expected_speeches} rows were accepted but {row_counts['speech']} written"
        )
    if errors:
        raise BrokenWarehouse("; ".join(errors))
    return row_counts

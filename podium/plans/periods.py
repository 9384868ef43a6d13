"""Range partitioning of speeches by date, so that period queries can prune partitions.

A speech holds only a surrogate date key, and keys are not in date order, so Parquet statistics
cannot skip any data. Instead, the calendar is split into spans with similar speech counts, each
span is written to its own folder, and the store records every folder's date range. Queries prune
folders outside the period. Folders without a recorded range are always read, so results stay
correct after any later change.
"""

import posixpath
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.totals import aggregate
from podium.plans.variants import DateRange
from podium.schema import SPEECH
from podium.sources.store import TableStore, is_store
from podium.sources.tables import literal_table
from podium.warehouse import (
    DENORMALIZED_SCORE_COLUMNS,
    HAS_UNSCORED_SPEECHES,
    SPEECH_COLUMNS,
    Warehouse,
    WarehouseSource,
    copy_warehouse,
    has_denormalized_scores,
    open_warehouse,
)

MAX_SPEECHES_PER_SPAN = 1_000_000

# A period query over-reads at most two spans: 5% of all speeches, or 1,000 rows.
_FEWEST_SPANS, _SMALLEST_SPAN = 40, 500

_FOLDER_DATE_RANGES = "days_of_folders"
_UNDATED_SPAN = -1
_EMPTY_DATE_RANGE: DateRange = (date.max, date.min)


def partition_by_day(
    store: TableStore, max_speeches_per_span: int = MAX_SPEECHES_PER_SPAN
) -> None:
    """Rewrite and publish the speeches partitioned by date range, without changing any row or id.

    A multi-day span holds at most `max_speeches_per_span`. A larger day gets its own span and is
    written by multiple tasks. Scores are denormalized onto their speeches, so reads need no large
    join. Appends record their own date ranges, and compaction repartitions the table.
    """
    store.refresh()
    write_by_day(store, max_speeches_per_span)
    store.publish()


def write_by_day(
    store: TableStore, max_speeches_per_span: int = MAX_SPEECHES_PER_SPAN
) -> None:
    """Rewrite the speeches as `partition_by_day` does, without publishing."""
    if "speech" not in store.tables:
        raise LookupError(f"{store.root} holds no warehouse")
    warehouse = Warehouse.in_store(store)
    spans = _group_days_into_spans(
        count_speeches_per_day(warehouse), max_speeches_per_span
    )
    day_spans = [(day, span_id) for span_id, span in enumerate(spans) for day in span]
    span_lookup = literal_table(store.spark, day_spans, "speech_day date, span int")
    speeches = warehouse.scored_speeches("left").withColumnRenamed("speech_id", "id")
    dated = warehouse.with_day(speeches, "left")
    output_df = dated.join(span_lookup, "speech_day", "left").fillna(
        _UNDATED_SPAN, "span"
    )
    output_df = output_df.select(
        *SPEECH.columns, *DENORMALIZED_SCORE_COLUMNS, "span"
    ).hint("rebalance", "span")
    folders = store.write("speech", output_df, "span")

    if not has_denormalized_scores(store):
        store.marks[HAS_UNSCORED_SPEECHES] = True
    store.keep_only("speech", [])
    store.adopt("speech", folders, SPEECH.schema, DENORMALIZED_SCORE_COLUMNS)
    store.marks[_FOLDER_DATE_RANGES] = {}
    ranges = {span_id: (span[0], span[-1]) for span_id, span in enumerate(spans)}
    for folder in folders:
        record_folder_date_range(
            store, folder, ranges.get(int(folder.rpartition("=")[2]), _EMPTY_DATE_RANGE)
        )


def is_partitioned_by_day(store: TableStore) -> bool:
    return _FOLDER_DATE_RANGES in store.marks


def record_folder_date_range(
    store: TableStore, folder: str, date_range: DateRange
) -> None:
    """Record the date range of a new folder's speeches, if the warehouse is partitioned by day."""
    if is_partitioned_by_day(store):
        store.marks[_FOLDER_DATE_RANGES][folder] = [
            day.isoformat() for day in date_range
        ]


def count_speeches_per_day(warehouse: Warehouse) -> dict[date, int]:
    """Count speeches for each day that has any, in date order. The calendar bounds the result size."""
    per_key = aggregate(warehouse.speeches(), ["speech_date"], "count(*) AS speeches")
    per_day = aggregate(warehouse.with_day(per_key), ["speech_day"], "sum(speeches)")
    return dict(sorted(per_day.collect()))


def open_period(
    spark: SparkSession, source: WarehouseSource, start: date | None, end: date | None
) -> Warehouse:
    """Open a warehouse filtered to the speeches from `start` to `end` inclusive, for any report.

    A bound of None is open-ended. Undated speeches are included only when both bounds are None.
    """
    return _filter_to_period(_prune_to_period(spark, source, start, end), start, end)


def fetch_period(
    spark: SparkSession, source: WarehouseSource, start: date | None, end: date | None
) -> DataFrame:
    """Return the speeches of `open_period`, joined to their dimensions and scores.

    `speeches_scanned` counts all speeches in the files that remain after pruning.
    """
    pruned = _prune_to_period(spark, source, start, end)
    scanned_count = (
        F.lit(pruned.table("speech").count()).cast("bigint").alias("speeches_scanned")
    )
    return (
        _filter_to_period(pruned, start, end)
        .flat_speeches()
        .select("speech_id", *SPEECH_COLUMNS, scanned_count)
    )


def speeches_in_period(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Partition a copy of a warehouse, and fetch its busiest month, last 365 days and full history.

    Ties for the busiest month go to the earliest. The 365 days end on the latest speech date.
    """
    store = TableStore(spark, copy_warehouse(spark, source, target))
    partition_by_day(store)
    daily_counts = count_speeches_per_day(Warehouse.in_store(store))
    periods = {
        "busiest_month": _EMPTY_DATE_RANGE,
        "last_365_days": _EMPTY_DATE_RANGE,
        "all": (None, None),
    }
    if daily_counts:
        window_start = date.fromordinal(max(max(daily_counts).toordinal() - 364, 1))
        periods["busiest_month"] = _find_busiest_month(daily_counts)
        periods["last_365_days"] = window_start, max(daily_counts)
    period_dfs = (
        fetch_period(spark, store.root, *date_range).selectExpr(
            f"'{name}' AS period", "*"
        )
        for name, date_range in periods.items()
    )
    return reduce(DataFrame.union, period_dfs)


def _group_days_into_spans(
    daily_counts: dict[date, int], max_speeches_per_span: int
) -> list[list[date]]:
    limit = min(
        max_speeches_per_span,
        max(sum(daily_counts.values()) // _FEWEST_SPANS, _SMALLEST_SPAN),
    )
    spans, remaining_capacity = [], 0
    for day, speech_count in daily_counts.items():
        if speech_count > remaining_capacity:
            spans.append([])
            remaining_capacity = limit
        spans[-1].append(day)
        remaining_capacity -= speech_count
    return spans


def _find_busiest_month(daily_counts: dict[date, int]) -> DateRange:
    months = (
        list(days)
        for _, days in groupby(daily_counts, lambda day: (day.year, day.month))
    )
    busiest = max(months, key=lambda days: sum(map(daily_counts.get, days)))
    return busiest[0], busiest[-1]


def _prune_to_period(
    spark: SparkSession, source: WarehouseSource, start: date | None, end: date | None
) -> Warehouse:
    """Open the warehouse, skipping the files known to hold no speeches in the period."""
    if (
        not (start or end)
        or isinstance(source, Warehouse)
        or not is_store(spark, source)
    ):
        return open_warehouse(spark, source)
    store = TableStore(spark, source)
    folder_ranges = store.marks.get(_FOLDER_DATE_RANGES, {})

    def overlaps(folder: str) -> bool:
        # After a withdrawal the table can reference individual files, so also check the parent folder.
        if not (
            date_range := folder_ranges.get(folder)
            or folder_ranges.get(posixpath.dirname(folder))
        ):
            return True
        earliest, latest = map(date.fromisoformat, date_range)
        return max(earliest, start or date.min) <= min(latest, end or date.max)

    return Warehouse.in_store(store, list(filter(overlaps, store.folders("speech"))))


def _filter_to_period(
    warehouse: Warehouse, start: date | None, end: date | None
) -> Warehouse:
    if not (start or end):
        return warehouse
    predicates = [
        f"date {op} DATE'{day}'" for op, day in ((">=", start), ("<=", end)) if day
    ]
    date_keys = (
        warehouse.table("date_dim")
        .filter(" AND ".join(predicates))
        .selectExpr("id AS speech_date")
    )
    return warehouse.narrowed(lambda df: df.join(date_keys, "speech_date", "semi"))

"""Test that date range queries prune most speech files outside the requested period."""

import random
from datetime import date, timedelta
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from podium.plans.append import append
from podium.plans.compaction import compact
from podium.plans.duckdb_sql import SPEECHES_IN_PERIOD_SQL
from podium.plans.periods import (
    partition_by_day,
    fetch_period,
    open_period,
    speeches_in_period,
)
from podium.reports.duckdb_sql import REPORT_SUITE_SQL
from podium.reports.leaderboards import report_suite, total_speeches
from podium.sources.store import TableStore
from podium.warehouse import copy_warehouse
from tests.datasets import calendar_row, make_delivery_row, delivery, write_tables
from tests.helpers import query_rows, assert_matches_sql, assert_rows_equal

START_DATE = date(2010, 1, 1)


def test_partitioning_preserves_rows_and_reports(spark, tables, target):
    period_df = speeches_in_period(spark, tables, target)
    assert_matches_sql(
        period_df.drop("speeches_scanned"), tables, SPEECHES_IN_PERIOD_SQL
    )
    for _, rows_scanned, row_count in (
        period_df.groupBy("period", "speeches_scanned").count().collect()
    ):
        assert row_count <= rows_scanned <= row_count + 1000
    assert_rows_equal(
        TableStore(spark, target).read("speech"), query_rows(tables, "FROM speech")
    )
    assert_matches_sql(report_suite(spark, target), tables, REPORT_SUITE_SQL)


def test_period_queries_prune_files_before_and_after_appends(spark, tmp_path, target):
    rng = random.Random(3)
    date_keys = rng.sample(range(2000), 2000)
    # Skew the data: a third of the speeches share one date and a tenth have a null date.
    offsets = (
        [rng.randrange(2000) for _ in range(34_000)] + [700] * 20_000 + [None] * 6000
    )
    source = write_tables(
        tmp_path / "source",
        date_dim=[
            calendar_row(key, START_DATE + timedelta(n))
            for n, key in enumerate(date_keys)
        ],
        speech=[
            (n, None, None if offset is None else date_keys[offset], "", n)
            for n, offset in enumerate(offsets)
        ],
    )
    partition_by_day(store := TableStore(spark, copy_warehouse(spark, source, target)))

    def assert_scan_pruned(start: int, end: int) -> None:
        period_df = fetch_period(
            spark, target, START_DATE + timedelta(start), START_DATE + timedelta(end)
        )
        files = [unquote(urlparse(file).path) for file in period_df.inputFiles()]
        rows_scanned = sum(
            pq.read_metadata(file).num_rows for file in files if "/speech/" in file
        )
        expected_count = sum(
            offset is not None and start <= offset <= end for offset in offsets
        )
        assert_rows_equal(
            period_df.groupBy("speeches_scanned").count(),
            [(rows_scanned, expected_count)],
        )
        assert rows_scanned <= expected_count + len(offsets) / 20
        assert not any("/speech_score/" in file for file in files)

    for period in [(31, 58), (699, 699), (700, 700), (701, 1500), (-50, 5000)]:
        assert_scan_pruned(*period)

    append(
        delivery(spark, *(make_delivery_row(n, "2010-01-10") for n in range(4000))),
        store,
    )
    offsets += [9] * 4000
    for _ in range(2):
        assert_scan_pruned(5, 9)
        assert_scan_pruned(400, 430)
        compact(store)
    recent_warehouse = open_period(spark, target, START_DATE + timedelta(1990), None)
    assert_rows_equal(
        total_speeches(spark, recent_warehouse),
        [(sum((offset or 0) >= 1990 for offset in offsets),)],
    )

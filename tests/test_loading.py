"""Tests for load validation and atomicity: a failed load leaves the warehouse unchanged."""

from dataclasses import replace
from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from podium.plans.intake import REJECTED_ROWS, DeliveryChangedError
from podium.plans.load import (
    BrokenWarehouse,
    LoadReport,
    UnparseableDatesError,
    load,
    load_as_is,
    load_both_with_report,
    load_proportional,
    read_stored_speeches,
    strict_load_check,
)
from podium.plans.recovery import Stopped, FaultInjectingStore
from podium.plans.screening import MissingColumnsError, clean, validate_delivery
from podium.plans.variants import AS_IS, PROPORTIONAL
from podium.schema import DELIVERY_SCHEMA, EMOTIONS, TABLES
from podium.sources.store import TableStore
from tests.datasets import make_delivery_row, delivery, write_table, write_tables
from tests.helpers import assert_rows_equal


def test_reject_reason_is_first_failed_validation(spark):
    cases = [
        ({"speaker": None, "party": None, "day": None}, "missing_speaker"),
        ({"party": None, "day": None}, "missing_party"),
        ({"day": None, "scores": [inf] * 5}, "missing_date"),
        ({"day": ""}, "bad_date"),
        ({"day": "2021-02-29"}, "bad_date"),
        ({"day": "2020-3-1 noon"}, "bad_date"),
        ({"day": "1999-12-31", "scores": [inf] * 5}, "date_out_of_calendar"),
        ({"scores": [0.0, 0.0, -1e300, 0.0, 0.0]}, "bad_score"),
        ({"speaker": "", "party": "NA", "text": None, "day": "2020-02-29T25:61"}, None),
        ({"scores": [None, nan, -1.0, 3.4e38, 0.0]}, None),
    ]
    delivery_df = delivery(
        spark,
        *(make_delivery_row(row_id, **case[0]) for row_id, case in enumerate(cases)),
    )
    reasons_df = validate_delivery(delivery_df, PROPORTIONAL).select(
        "row_id", "reject_reason"
    )
    assert_rows_equal(
        reasons_df, [(row_id, case[1]) for row_id, case in enumerate(cases)]
    )


def test_normalizes_counts_to_proportions_unless_sum_is_zero(spark):
    counts = [(2.0, None, 1.0, 1.0, nan), (1.0, -1.0, 0.0, 0.0, 0.0), (None,) * 5]
    delivery_df = delivery(
        spark, *(make_delivery_row(1, scores=scores) for scores in counts)
    )
    proportions_df = clean(delivery_df, PROPORTIONAL).select(*EMOTIONS)
    assert_rows_equal(
        proportions_df, [(0.5, 0.0, 0.25, 0.25, 0.0), (0.0,) * 5, (0.0,) * 5]
    )


def test_parses_dates_with_utc_offset_custom_pattern_or_timestamp_type(spark):
    def parse_dates(df, variant=AS_IS):
        return validate_delivery(df, variant).select("speech_day")

    late_evening_row = make_delivery_row(
        1, "2020-03-01T23:30:00-05:00", received=datetime(2020, 3, 1, 23)
    )
    timestamp_df = (
        delivery(spark, late_evening_row)
        .drop("date")
        .withColumnRenamed("received_at", "Date")
    )
    custom_pattern_df = delivery(
        spark, make_delivery_row(1, "01.03.2020"), make_delivery_row(2, "31.04.2020")
    )
    expected_row = (date(2020, 3, 1),)
    assert_rows_equal(parse_dates(delivery(spark, late_evening_row)), [expected_row])
    assert_rows_equal(parse_dates(timestamp_df), [expected_row])
    assert_rows_equal(
        parse_dates(custom_pattern_df, replace(AS_IS, date_pattern="dd'.'MM'.'yyyy")),
        [expected_row, (None,)],
    )


def test_dimensions_include_values_from_rejected_rows(spark, target):
    rows = [
        make_delivery_row(1, "2020-02-28"),
        make_delivery_row(2, "2020-02-28"),
        make_delivery_row(3, party="Blue"),
        make_delivery_row(4, "2020-03-03", speaker=None, party="Green"),
        make_delivery_row(5, speaker="Cy", party=None),
        make_delivery_row(6, day=None, speaker="Dee"),
    ]
    store = TableStore(spark, target)
    assert load(delivery(spark, *rows), store, AS_IS) == LoadReport(
        "as_is", 6, 3, 3, 3, 3, 5, None
    )
    reasons = ["missing_speaker", "missing_party", "missing_date"]
    assert_rows_equal(
        store.read(REJECTED_ROWS),
        [(*row, reason) for row, reason in zip(rows[3:], reasons)],
    )
    for name, table in TABLES.items():
        assert store.read(name).dtypes == list(table.columns.items())


def test_empty_delivery_uses_fixed_calendar(spark, target):
    report = load(delivery(spark), TableStore(spark, target), AS_IS)
    assert report == LoadReport("as_is", 0, 0, 0, 0, 0, 9497, None)


def test_only_successful_load_replaces_warehouse(spark, tmp_path, target):
    initial_df = delivery(spark, make_delivery_row(1, speaker="Old", party="Gone"))
    load(initial_df, TableStore(spark, target), AS_IS)
    delivery_df = delivery(spark, make_delivery_row(2), make_delivery_row(3, "undated"))

    with pytest.raises(AnalysisException):
        load_as_is(spark, str(tmp_path / "absent"), target)
    with pytest.raises(MissingColumnsError) as exc_info:
        load(delivery_df.drop("joy", "date"), TableStore(spark, target), AS_IS)
    assert exc_info.value.columns == ["date", "joy"]
    with pytest.raises(UnparseableDatesError):
        load(delivery_df, TableStore(spark, target), AS_IS, strict=True)
    assert len(list(Path(target).glob("*/v*"))) == len(TABLES) + 1

    with pytest.raises(BrokenWarehouse, match="2 rows of speech break primary_key"):
        load(delivery_df.union(delivery_df), TableStore(spark, target), AS_IS)
    with pytest.raises(Stopped):
        load(delivery_df, FaultInjectingStore(spark, target, before="speech"), AS_IS)
    assert_rows_equal(
        read_stored_speeches(spark, target).select("speech_id", "speaker_name"),
        [(1, "Old")],
    )

    load(delivery_df, TableStore(spark, target), AS_IS)
    assert_rows_equal(
        read_stored_speeches(spark, target).select("speech_id", "speaker_name"),
        [(2, "Ada")],
    )
    assert_rows_equal(
        TableStore(spark, target).read("party").select("name"), [("Red",)]
    )


def test_load_recovers_from_late_task_failures(spark, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    rows = [
        make_delivery_row(key, speaker=f"S{key % 7}", scores=(key, 0, 0, 0, 0))
        for key in range(50)
    ]
    flaky_df = (
        delivery(spark, *rows)
        .repartition(2)
        .mapInArrow(fail_first_attempt, DELIVERY_SCHEMA)
    )
    load(flaky_df, TableStore(spark, target), AS_IS)
    speeches_df = read_stored_speeches(spark, target).select(
        "speech_id", "speaker_name", "anger"
    )
    assert_rows_equal(
        speeches_df, [(key, f"S{key % 7}", float(key)) for key in range(50)]
    )


def test_delivery_is_scanned_twice_and_counted_once_despite_retries(
    spark, tmp_path, target
):
    def record_stage_and_fail_once(batches):
        task_context = TaskContext.get()
        Path(tmp_path, f"pass-{task_context.stageId()}").touch()
        yield from batches
        if task_context.attemptNumber() == 0:
            raise RuntimeError("lost")

    zeros = (0.0,) * 5
    rows = [
        make_delivery_row(1),
        make_delivery_row(2, scores=zeros),
        make_delivery_row(3, None, scores=zeros),
    ]
    instrumented_df = delivery(spark, *rows).mapInArrow(
        record_stage_and_fail_once, DELIVERY_SCHEMA
    )
    report = load(instrumented_df, TableStore(spark, target), PROPORTIONAL)
    assert report == LoadReport("proportional", 3, 2, 1, 1, 1, 9497, 2)
    assert len(list(tmp_path.glob("pass-*"))) == 2


def test_delivery_that_changes_between_scans_is_not_published(spark, target):
    def set_speaker_from_stage_id(batches):
        return (
            pdf.assign(speaker_name=f"S{TaskContext.get().stageId()}")
            for pdf in batches
        )

    nondeterministic_df = delivery(spark, make_delivery_row(1)).mapInPandas(
        set_speaker_from_stage_id, DELIVERY_SCHEMA
    )
    with pytest.raises(DeliveryChangedError):
        load(nondeterministic_df, TableStore(spark, target), AS_IS)
    assert TableStore(spark, target).tables == []


def test_load_failure_in_one_variant_does_not_block_the_other(spark, tmp_path, target):
    write_table(
        tmp_path / "counted_speeches.parquet", [make_delivery_row(1)], DELIVERY_SCHEMA
    )
    with pytest.raises(AnalysisException):
        load_both_with_report(spark, str(tmp_path), target)
    assert read_stored_speeches(spark, f"{target}/proportional").count() == 1
    assert not Path(target, "as_is").exists()


def test_strict_load_succeeds_with_parseable_dates(spark, tmp_path, target):
    source = write_tables(
        tmp_path,
        scored_speeches=[make_delivery_row(1), make_delivery_row(2, None)],
        counted_speeches=[make_delivery_row(1), make_delivery_row(2, "")],
    )
    assert_rows_equal(
        strict_load_check(spark, source, target), [("proportional", "", 1, 2)]
    )
    assert read_stored_speeches(spark, f"{target}/as_is").count() == 1
    assert not Path(target, "proportional").exists()


def test_calendar_bounds_are_configurable(spark, tmp_path):
    source = write_tables(
        tmp_path,
        counted_speeches=[make_delivery_row(1), make_delivery_row(2, "1500-01-02")],
    )
    speeches_df = load_proportional(
        spark, source, days=(date(1500, 1, 1), date(1500, 1, 2))
    )
    assert_rows_equal(
        speeches_df.select("speech_id", "speech_day"), [(2, date(1500, 1, 2))]
    )
    with pytest.raises(ValueError):
        replace(PROPORTIONAL, calendar=(date(2020, 1, 2), date(2020, 1, 1)))

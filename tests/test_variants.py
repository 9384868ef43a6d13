"""Tests that a warehouse stores its load variant and uses it to replay all quarantined rows."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from podium.plans.append import append
from podium.plans.load import load, read_stored_speeches
from podium.plans.quarantine import recover_parties, recovered_rows
from podium.plans.variants import (
    AS_IS,
    PROPORTIONAL,
    VariantMismatchError,
    get_stored_variant,
)
from podium.sources.csv_files import CsvFormat
from podium.sources.store import TableStore
from podium.streaming.loading import watch_inbox
from podium.warehouse import copy_warehouse
from tests.datasets import HEADER, make_delivery_row, delivery, write_files
from tests.helpers import assert_rows_equal

COUNTS = (30.0, 10.0, 0.0, 0.0, 0.0)


def test_proportional_variant_is_enforced_across_append_streaming_and_recovery(
    spark, tmp_path, target
):
    delivery_df = delivery(
        spark,
        make_delivery_row(1, scores=COUNTS),
        make_delivery_row(2, party=None, scores=COUNTS),
    )
    missing_party_csv = HEADER + b"2020-03-01,Ada,,Order,30,10,0,0,0\n"
    inbox = write_files(tmp_path, one=missing_party_csv, two=missing_party_csv)
    store = TableStore(spark, target)
    load(delivery_df, store, PROPORTIONAL)

    paths_before = set(Path(target).rglob("*"))
    for mismatched_call in (
        lambda: append(delivery_df, store, AS_IS),
        lambda: recover_parties(store, AS_IS),
        lambda: watch_inbox(spark, inbox, target, CsvFormat(), AS_IS),
    ):
        with pytest.raises(VariantMismatchError):
            mismatched_call()
    assert set(Path(target).rglob("*")) == paths_before

    dotted_date_df = delivery(
        spark, make_delivery_row(2, "01.03.2020", party=None, scores=COUNTS)
    )
    append(
        dotted_date_df,
        store,
        replace(PROPORTIONAL, date_pattern="dd.MM.yyyy"),
        "dotted",
    )
    watch_inbox(spark, inbox, target, CsvFormat(), files_per_batch=1).awaitTermination()
    for _ in range(2):
        recover_parties(store)
        speeches_df = read_stored_speeches(spark, target).select(
            "speech_day", "party_name", "anger"
        )
        assert_rows_equal(speeches_df, [(date(2020, 3, 1), "Red", 0.75)] * 5)
    recovered_counts_df = recovered_rows(store).groupBy("delivery").count()
    assert_rows_equal(recovered_counts_df, [("load", 1), ("dotted", 1), ("inbox", 2)])
    assert (
        get_stored_variant(TableStore(spark, copy_warehouse(spark, target)))
        == PROPORTIONAL
    )

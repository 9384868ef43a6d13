"""Tests both load variants on 13 synthetic speeches against hand-calculated results."""

from dataclasses import replace
from math import isnan

import pytest

from podium.plans.load import LoadReport, load
from podium.plans.variants import AS_IS, PROPORTIONAL
from podium.reports.leaderboards import highest_anger, lowest_anger, top_speakers
from podium.sources.store import TableStore
from tests.datasets import make_delivery_row, delivery
from tests.helpers import collect_rows

SPEECHES = [
    make_delivery_row(1, "2020-02-28", "Ada", "Red", "a", (2, 0, 1, 1, 0)),
    make_delivery_row(2, "2020-03-01", "Ada", "Red", "b", (0, 0, 0, 0, 0)),
    make_delivery_row(3, "2020-03-01", "Ada", "Blue", "c", (1, 1, 1, 1, 4)),
    make_delivery_row(4, "2020-02-28", "Ben", "Red", "d", (None, 1, 1, 2, 0)),
    make_delivery_row(5, "2020-02-28", "Ben", "Red", None, (None,) * 5),
    make_delivery_row(6, "2020-02-28", "Ada", "Red", "a", (2, 0, 1, 1, 0)),
    make_delivery_row(7, "2020-02-28", None, "Green", "e", (1, 0, 0, 0, 0)),
    make_delivery_row(8, "2020-02-28", "Cy", None, "f", (1, 0, 0, 0, 0)),
    make_delivery_row(9, None, "Dee", "Blue", "g", (1, 0, 0, 0, 0)),
    make_delivery_row(10, "1999-12-31", "Eli", "Blue", "h", (0, 0, 0, 3, 1)),
    make_delivery_row(11, "2000-01-01", "Eli", "Blue", "i", (1, 0, 0, 3, 0)),
    make_delivery_row(12, "2025-12-31", "Fay", "Blue", "j", (1, 0, 0, 0, 3)),
    make_delivery_row(13, "2026-01-01", "Fay", "Blue", "k", (4, 0, 0, 0, 0)),
]


def test_as_is_load_produces_expected_report_and_leaderboards(spark, target):
    report = load(delivery(spark, *SPEECHES), TableStore(spark, target), AS_IS)
    assert report == LoadReport("as_is", 13, 10, 3, 3, 6, 9499, None)
    assert collect_rows(top_speakers(spark, target, k=3)) == [
        ("Ada", "Red", 3),
        ("Ben", "Red", 2),
        ("Eli", "Blue", 2),
    ]
    assert collect_rows(highest_anger(spark, target)) == [
        ("Fay", "Blue", 2.5),
        ("Ada", "Red", pytest.approx(4 / 3)),
        ("Ada", "Blue", 1.0),
        ("Eli", "Blue", 0.5),
        ("Ben", "Red", 0.0),
    ]


def test_proportional_load_produces_expected_report_and_leaderboard(spark, target):
    report = load(delivery(spark, *SPEECHES), TableStore(spark, target), PROPORTIONAL)
    assert report == LoadReport("proportional", 13, 8, 5, 3, 6, 9497, 2)
    assert collect_rows(highest_anger(spark, target)) == [
        ("Ada", "Red", pytest.approx(1 / 3)),
        ("Eli", "Blue", 0.25),
        ("Fay", "Blue", 0.25),
        ("Ada", "Blue", 0.125),
        ("Ben", "Red", 0.0),
    ]


def test_missing_score_yields_nan_average_that_sorts_highest(spark, target):
    variant = replace(PROPORTIONAL, missing_as_nan=True)
    load(delivery(spark, *SPEECHES), TableStore(spark, target), variant)
    first = highest_anger(spark, target).first()
    last = lowest_anger(spark, target).collect()[-1]
    assert first.speaker_name == last.speaker_name == "Ben" and isnan(
        first.average_anger
    )

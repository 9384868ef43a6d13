"""Test that corrections update the monthly summary exactly, rewriting only affected partitions."""

import random
from datetime import date, datetime
from math import fsum, inf, isnan, nan

import numpy as np

from podium.operators.exact_sums import exact_sums, merge_exact_sums, exact_total_sql
from podium.plans.corrected_summary import CORRECTED_SUMMARY, read_summary
from podium.plans.corrections import upsert
from podium.sources.store import TableStore
from podium.sources.tables import literal_table
from tests.datasets import make_delivery_row, delivery
from tests.helpers import assert_rows_equal

MARCH = date(2020, 3, 1)
APRIL = date(2020, 4, 1)
LONG_AGO = date(2011, 5, 1)


def version(
    ref: int, hour: int, anger: float, day: date = MARCH, party: str | None = "Red"
):
    scores = (anger, 0.0, 0.0, 0.0, 0.0)
    received_at = datetime(2020, 5, 1, hour)
    return make_delivery_row(
        hour, str(day), party=party, scores=scores, ref=ref, received=received_at
    )


def test_retraction_yields_exact_sums_of_remaining_values(spark):
    rng = random.Random(2)
    wide_range_values = (
        rng.uniform(-1, 1) * 2.0 ** rng.randrange(-149, 128) for _ in range(400)
    )
    retracted = [
        *np.float32([*wide_range_values, 2.0**16, 2.0**-16, 3.4e38, 1e-45]).tolist(),
        nan,
        inf,
    ]
    remaining = np.float32([rng.random() for _ in range(50)] + [0, 1e-30]).tolist()

    def compute_sums(values: list[float], weight: int):
        df = literal_table(
            spark, [(1, value) for value in values], "party int, score double"
        )
        return exact_sums(df, ["party"], ["score"], str(weight))

    total_sums_df = compute_sums(retracted + remaining, 1)
    net_sums_df = merge_exact_sums(
        total_sums_df.union(compute_sums(retracted, -1)), ["party"]
    )
    assert isnan(total_sums_df.selectExpr(exact_total_sql("score")).first()[0])
    assert net_sums_df.collect() == compute_sums(remaining, 1).collect()
    assert_rows_equal(
        net_sums_df.selectExpr(exact_total_sql("score")), [(fsum(remaining),)]
    )


def test_corrections_regroup_speeches_and_fully_retract_old_values(spark, target):
    store = TableStore(spark, target)

    def upsert_and_read_summary(*versions: tuple, summarize: bool = False):
        upsert(delivery(spark, *versions), store, summarize=summarize)
        return read_summary(store).select(read_summary(store).columns[:4])

    upsert(delivery(spark, version(1, 5, 0.25), version(9, 5, 0.5, LONG_AGO)), store)
    historical_row = ("Red", LONG_AGO, 1, 0.5)
    outlier_row = version(2, 5, 2.0**120)
    blue_party_row = version(3, 5, 1.0, party="Blue")
    initial_df = upsert_and_read_summary(outlier_row, blue_party_row, summarize=True)
    assert_rows_equal(
        initial_df,
        [historical_row, ("Red", MARCH, 2, 2.0**119), ("Blue", MARCH, 1, 1.0)],
    )
    historical_paths = store.paths(CORRECTED_SUMMARY, [2011])

    stale_row = version(1, 4, 9.0)
    invalid_row = version(1, 9, 9.0, party=None)
    corrections = version(2, 6, 0.5), version(3, 6, 0.75, APRIL), stale_row, invalid_row
    for _ in range(2):
        corrected_df = upsert_and_read_summary(*corrections)
        assert_rows_equal(
            corrected_df,
            [historical_row, ("Red", MARCH, 2, 0.375), ("Red", APRIL, 1, 0.75)],
        )
    assert store.paths(CORRECTED_SUMMARY, [2011]) == historical_paths != []

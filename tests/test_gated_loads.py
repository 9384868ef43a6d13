"""A reload is rejected if the delivery exceeds the drift thresholds against the current load."""

from math import inf, nan

import numpy as np
import pytest

from podium.operators.quantiles import ks_distances
from podium.plans.load import load
from podium.plans.variants import AS_IS
from podium.quality.drift import Limits, DataDriftError
from podium.sources.store import TableStore
from podium.sources.tables import literal_table
from tests.datasets import make_delivery_row, delivery
from tests.helpers import assert_rows_equal


def test_ks_distances_match_reference(spark, many_partitions):
    rng = np.random.default_rng(5)
    samples = {
        "shifted": (rng.normal(0, 1, 3000), rng.normal(0.2, 1, 500)),
        "alike": (rng.random(2000), rng.random(2000)),
        "within one band": (1 + rng.random(300) / 1000, 1 + rng.random(300) / 900),
        "tied": (rng.integers(-2, 3, 900) / 4, [0.0, -0.0] * 200 + [0.25]),
        "not finite": ([0.5, nan, nan, inf], [-inf, 0.5, 0.5, inf]),
        "same": ([1.0, 2.0], [2.0, 1.0] * 3),
    }
    rows = [("one side", 1.0, True), ("one side", None, False)]
    expected = []
    for name, sample_pair in samples.items():
        rows += [
            (name, float(value), side == 0)
            for side in (0, 1)
            for value in sample_pair[side]
        ]
        points = np.concatenate(sample_pair)[:, None]
        left_cdf, right_cdf = (
            (np.array(values) <= points).mean(axis=1) for values in sample_pair
        )
        expected.append((name, float(abs(left_cdf - right_cdf).max())))
    df = literal_table(spark, rows, "name string, score double, is_old boolean")
    assert_rows_equal(ks_distances(df, ["name"], "score", "is_old"), expected)


def test_reload_requires_distance_and_reject_rate_within_thresholds(spark, target):
    def build_delivery(*anger_scores: float, undated_count: int = 0):
        scored_rows = [
            make_delivery_row(n, scores=(a, 0.0, 0.0, 0.0, 0.0))
            for n, a in enumerate(anger_scores)
        ]
        return delivery(
            spark,
            *scored_rows,
            *(make_delivery_row(-1 - n, None) for n in range(undated_count)),
        )

    def get_drift_violations(incoming_df) -> list[str]:
        with pytest.raises(DataDriftError) as exc_info:
            load(incoming_df, store, AS_IS, limits=Limits())
        return exc_info.value.broken

    load(build_delivery(0.0, 0.1, 0.2, 0.3), store := TableStore(spark, target), AS_IS)
    assert get_drift_violations(build_delivery(0.0, 1.0, 2.0, 7.0)) == [
        "anger distance 0.750 exceeds 0.25"
    ]
    assert get_drift_violations(
        build_delivery(0.0, 0.1, 0.2, 0.3, undated_count=4)
    ) == ["reject share 0.500 exceeds 0.25"]
    assert get_drift_violations(build_delivery())[:2] == [
        "reject share is unknown",
        "anger distance is unknown",
    ]
    assert TableStore(spark, target).version == 1

    report = load(
        build_delivery(0.0, 0.1, 0.2, undated_count=1), store, AS_IS, limits=Limits()
    )
    assert (report.comparison.reject_share, report.comparison.distances["anger"]) == (
        0.25,
        0.25,
    )
    assert [store.read(name).count() for name in ("speech", "rejected_rows")] == [3, 1]

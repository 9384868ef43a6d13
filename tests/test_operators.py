"""Test the generic operators against single-machine reference implementations on skewed data."""

import random
from itertools import groupby, pairwise

import numpy as np
import pytest

from podium.operators.graphs import connected_components
from podium.operators.joins import lookup_join
from podium.operators.neighbours import nearest_neighbours
from podium.operators.ordering import consecutive_pairs, with_surrogate_ids, with_runs
from podium.operators.quantiles import exact_quantiles
from podium.operators.ranking import with_rank_counts
from podium.operators.totals import aggregate
from podium.session import temporary_settings
from podium.sources.tables import literal_table
from tests.helpers import (
    AGGRESSIVE_SKEW_JOIN_SETTINGS,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_GROUP_KEYS = ["hot"] * 300 + [None] * 40 + ["small"] * 5 + ["single"]


def test_rank_counts_report_lower_equal_and_higher_rows(spark):
    rng = random.Random(1)
    rows = [
        (group, rng.choice([0.0, rng.randrange(-30, 30) / 4]))
        for group in SKEWED_GROUP_KEYS
    ]
    expected = []
    for group, value in rows:
        values = np.array([other for name, other in rows if name == group])
        counts = (
            int((mask).sum())
            for mask in (values < value, values == value, values > value)
        )
        expected.append((group, value, *counts))
    df = literal_table(spark, rows, "name string, value double")
    assert_rows_equal(with_rank_counts(df, ["name"], "value"), expected)


def test_quantiles_match_numpy_interpolation(spark):
    rng = random.Random(2)
    rows = [
        (group, rng.choice([0.0, rng.random() - 0.3])) for group in SKEWED_GROUP_KEYS
    ]
    probabilities = {
        "low": 0.0,
        "tenth": 0.1,
        "middle": 0.5,
        "most": 0.999,
        "high": 1.0,
    }
    expected = []
    for group in set(SKEWED_GROUP_KEYS):
        values = [value for name, value in rows if name == group]
        expected.append(
            (
                group,
                len(values),
                *np.quantile(values, list(probabilities.values())).tolist(),
            )
        )
    df = literal_table(spark, rows, "name string, value double")
    assert_rows_equal(exact_quantiles(df, ["name"], "value", probabilities), expected)


@pytest.mark.parametrize("run_length", [1, 7, 120])
def test_runs_continue_across_blocks(spark, run_length):
    rows = [
        (group, pos, "ab"[pos // run_length % 2])
        for pos, group in enumerate(SKEWED_GROUP_KEYS)
    ]
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group_rows, key=lambda row: row[2])]
        for run_index, (first, *rest) in enumerate(runs):
            previous_label = runs[run_index - 1][0][2] if run_index else None
            expected.append((*first, run_index + 1, len(runs), previous_label))
            expected += [(*row, run_index + 1, len(runs), None) for row in rest]
    df = literal_table(spark, rows, "name string, at long, label string")
    assert_rows_equal(with_runs(df, ["name"], ["at"], "label"), expected)


def test_consecutive_pairs_handle_full_int64_range(spark):
    rng = random.Random(3)
    positions = {
        rng.choice([-1, 1]) * rng.getrandbits(rng.randint(1, 63))
        for _ in SKEWED_GROUP_KEYS
    }
    rows = list(zip(SKEWED_GROUP_KEYS, [-(2**63), 2**63 - 1, *positions]))
    expected = [
        pair
        for group in set(SKEWED_GROUP_KEYS)
        for pair in pairwise(sorted(pos for name, pos in rows if name == group))
    ]
    df = literal_table(spark, rows, "name string, at long")
    assert_rows_equal(consecutive_pairs(df, "name", "at", "at"), expected)


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(5000).toDF("key")
    rows_with_ids = collect_rows(with_surrogate_ids(keys_df, ["key"], above=2**40))
    assert (
        len({new_id for new_id, _ in rows_with_ids if 2**40 < new_id < 2**40 + 25_000})
        == 5000
    )
    assert_rows_equal(
        with_surrogate_ids(keys_df.repartition(3), ["key"], above=2**40), rows_with_ids
    )


def test_lookup_join_supports_aqe_skew_handling(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "id"
    )
    counts_df = aggregate(df, ["key"], "count(*) AS size")
    with temporary_settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        joined_df = lookup_join(df, counts_df, ["key"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert joined_df.filter("key IS NULL AND size = 20000").count() == 20_000


def test_connected_components_handle_long_chains(spark):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    components = [range(-100, 100), shuffled_nodes, [5000, 5001]]
    edges = [edge for nodes in components for edge in pairwise(nodes)]
    edges += [(7000, leaf) for leaf in range(6000, 6050)] + [(9000, 9000), (5001, 5000)]
    components.append([7000, *range(6000, 6050)])
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_rows_equal(
        connected_components(literal_table(spark, edges, "a long, b long")), expected
    )


@pytest.mark.parametrize(("count", "cell_size"), [(1, 50), (4, 50), (7, 3), (600, 20)])
def test_nearest_neighbours_are_exact_with_many_duplicate_points(
    spark, count, cell_size
):
    vectors = np.random.default_rng(5).exponential(size=(count, 3))
    vectors[::3] = 0
    vectors[1::5, 0] = 0
    points_df = literal_table(
        spark, [*enumerate(vectors.tolist())], "id long, vector array<double>"
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)

    actual = nearest_neighbours(
        points_df, dimensions=3, k=5, cell_size=cell_size
    ).toArrow()

    nearest = np.sort(distances, axis=1)[:, 1:6]
    expected = [
        (point, rank + 1, dist.item())
        for (point, rank), dist in np.ndenumerate(nearest)
    ]
    assert_rows_equal(actual.select(["id", "place", "distance"]), expected)
    pairs = {
        (point, neighbour)
        for point, _, neighbour, _ in collect_rows(actual)
        if point != neighbour
    }
    assert_rows_equal(
        actual.drop_columns("place"),
        [(*pair, distances[pair].item()) for pair in pairs],
    )

"""Approximate aggregates and samples stay within their error bounds relative to exact results."""

import math
from collections import defaultdict

import numpy as np

from podium.reports import estimates
from podium.reports.speeches import review_sample
from podium.sources.store import TableStore
from podium.warehouse import Warehouse, open_warehouse
from tests.datasets import make_delivery_row, write_tables
from tests.helpers import query_rows, assert_rows_equal, collect_rows


def test_active_speakers(spark, tables, target):
    exact = query_rows(
        tables,
        """SELECT ['party_year', 'party', 'year', 'all'][grouping(party_name, year) + 1],
            party_name, year, count(*), count(DISTINCT speaker_name)
        FROM flat WHERE speaker_name IS NOT NULL AND year IS NOT NULL
        GROUP BY CUBE (party_name, year)""",
    )
    actual = collect_rows(estimates.approx_active_speakers(spark, tables, target))
    approx_counts = {row[:4]: row[4] for row in actual}
    assert len(actual) == len(exact)
    for *group, exact_count in exact:
        assert abs(approx_counts[tuple(group)] - exact_count) <= 0.03 * exact_count

    sketches_df = TableStore(spark, target).read(estimates.SPEAKER_SKETCHES)
    assert_rows_equal(estimates.roll_up_speakers(sketches_df), actual)


def test_score_quantiles(spark, tables):
    exact = query_rows(
        tables,
        "SELECT year, emotion, list(score) FROM scores WHERE year > 0 GROUP BY ALL",
    )
    scores = {(year, emotion): np.array(values) for year, emotion, values in exact}
    actual = collect_rows(estimates.approx_score_quantiles(spark, tables))
    assert len({row[:3] for row in actual}) == len(actual) == 4 * len(scores)
    for year, emotion, percentile, count, score in actual:
        values = scores[year, emotion]
        assert count == len(values) and score in values
        assert (values < score).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= score).sum() >= (percentile / 100 - 0.001) * count - 1


def assert_frequent_speakers_found(spark, data_dir: str) -> None:
    exact = query_rows(
        data_dir,
        "SELECT speaker_name, speaker_party_name, count(*) FROM scored_speeches "
        "WHERE speaker_name IS NOT NULL AND speaker_party_name IS NOT NULL GROUP BY ALL",
    )
    counts = {row[:2]: row[2] for row in exact}
    total = sum(counts.values())
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_frequent_speakers(spark, data_dir))
    }
    assert {
        speaker for speaker, count in counts.items() if count * 1000 >= total
    } <= set(actual)
    for speaker, (estimate, row_count) in actual.items():
        assert row_count == total and counts[speaker] >= 0.0008 * total
        assert abs(estimate - counts[speaker]) <= 0.0002 * total


def test_frequent_speakers(spark, tables):
    assert_frequent_speakers_found(spark, tables)


def test_frequent_speakers_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    speakers = [
        f"Regular {frequency}" for frequency in range(80, 140) for _ in range(frequency)
    ]
    speakers += [f"Guest {index}" for index in range(120_000 - len(speakers))]
    rows = [
        make_delivery_row(row_id, speaker=name) for row_id, name in enumerate(speakers)
    ]
    assert_frequent_speakers_found(spark, write_tables(tmp_path, scored_speeches=rows))


def test_sample_is_unbiased_and_covers_every_stratum(spark, tables):
    strata = defaultdict(list)
    for party, year, *speech in query_rows(
        tables,
        "SELECT party_name, year, speech_id, text, anger, disgust, fear, joy, sadness "
        "FROM scored WHERE year IS NOT NULL ORDER BY speech_id",
    ):
        strata[party, year].append(tuple(speech))

    sample = review_sample(spark, tables).toArrow()

    expected_draws = [
        (*stratum, draw + 1, len(speeches))
        for stratum, speeches in strata.items()
        for draw in range(min(5, len(speeches)))
    ]
    assert_rows_equal(sample.select(range(4)), expected_draws)
    assert len(sample["speech_id"].unique()) == len(expected_draws)
    ranks = [
        (strata[row[:2]].index(row[4:]) + 0.5, row[3]) for row in collect_rows(sample)
    ]
    relative_ranks = [rank / size for rank, size in ranks if size > 5]
    assert abs(np.mean(relative_ranks) - 0.5) <= 1 / math.sqrt(len(relative_ranks))


def test_sample_depends_on_seed_not_row_order(spark, sample):
    warehouse = open_warehouse(spark, sample)
    shuffled = Warehouse(lambda name: warehouse.table(name).repartition(5))
    baseline = collect_rows(review_sample(spark, warehouse, size=2, seed=1))
    assert_rows_equal(review_sample(spark, shuffled, size=2, seed=1), baseline)
    assert set(collect_rows(review_sample(spark, warehouse, size=2, seed=2))) != set(
        baseline
    )

"""Test models against brute-force references and evaluate trained models on held-out speeches."""

import random
import re
import unicodedata
from collections import Counter
from datetime import date
from itertools import combinations, pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from podium.models.debates import debate_centrality, speaker_day_effects
from podium.models.names import merged_name_leaderboards, speaker_name_groups
from podium.models.predictions import party_from_speech, scores_from_text
from podium.models.profiles import similar_speakers, speaker_clusters
from podium.models.topics import topic_emotions
from podium.plans.duckdb_sql import join_per_emotion
from podium.reports.duckdb_sql import REPORT_SUITE_SQL
from podium.schema import EMOTIONS
from podium.warehouse import Warehouse, open_warehouse
from tests.datasets import calendar_row, write_tables
from tests.helpers import (
    query_rows,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
)


def load_profiles(folder: str) -> tuple[list[tuple], np.ndarray]:
    rows = query_rows(
        folder,
        f"SELECT speaker_name, party_name, {join_per_emotion('avg({e})')} FROM scored "
        "WHERE speaker_name IS NOT NULL GROUP BY ALL",
    )
    return [row[:2] for row in rows], np.array([row[2:] for row in rows])


def test_similar_speakers_match_brute_force_knn(spark, tables):
    speakers, vectors = load_profiles(tables)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    actual = collect_rows(similar_speakers(spark, tables))
    assert (
        len({(*row[:2], *row[3:5]) for row in actual})
        == len(actual)
        == 5 * len(speakers)
    )
    for row in actual:
        speaker = speakers.index(row[:2])
        rank = row[2]
        neighbour = speakers.index(row[3:5])
        assert speaker != neighbour
        assert row[5] == pytest.approx(distances[speaker, neighbour])
        assert row[5] == pytest.approx(np.sort(distances[speaker])[rank])


def test_clusters_match_ten_k_means_iterations(spark, tables):
    speakers, vectors = load_profiles(tables)
    clusters = vectors.argmax(axis=1) + 1
    for _ in range(10):
        cluster_ids = np.unique(clusters)
        centroids = np.array(
            [vectors[clusters == cluster].mean(axis=0) for cluster in cluster_ids]
        )
        distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
        clusters = cluster_ids[distances.argmin(axis=1)]
    sizes = Counter(clusters.tolist())
    assignments = zip(speakers, clusters.tolist(), distances.min(axis=1).tolist())
    expected = [
        (*speaker, cluster, dist, sizes[cluster])
        for speaker, cluster, dist in assignments
    ]
    assert_rows_equal(speaker_clusters(spark, tables), expected)


def test_centrality_matches_twenty_pagerank_iterations(spark, tables):
    turns = query_rows(
        tables,
        "SELECT speech_day, politician_id FROM flat "
        "WHERE speech_day IS NOT NULL AND politician_id IS NOT NULL ORDER BY speech_day, speech_id",
    )
    assert_rows_equal(debate_centrality(spark, tables), reference_centrality(turns))


def test_centrality_redistributes_rank_of_dangling_nodes(spark, tmp_path):
    turns = [(1, 1), (1, 2), (1, 2), (1, 3), (1, 2), (2, 4), (3, 1), (3, 5)]
    folder = write_tables(
        tmp_path,
        date_dim=[calendar_row(day, date(2020, 1, day)) for day in (1, 2, 3)],
        politician=[(key, "Ada", None) for key in range(1, 7)],
        speech=[
            (key, speaker, day, "", None) for key, (day, speaker) in enumerate(turns)
        ],
    )
    assert_rows_equal(debate_centrality(spark, folder), reference_centrality(turns))


def reference_centrality(turns: list[tuple]) -> list[tuple]:
    ids = sorted({speaker for _, speaker in turns})
    adjacency = np.zeros((len(ids), len(ids)), dtype=int)
    for (day, speaker), (next_day, next_speaker) in pairwise(turns):
        adjacency[ids.index(next_speaker), ids.index(speaker)] += (
            day == next_day and speaker != next_speaker
        )
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    ranks = np.full(len(ids), 1 / len(ids))
    for _ in range(20):
        ranks = 0.15 / len(ids) + 0.85 * (ranks / weights.sum(axis=1)) @ weights
    return list(zip(ids, adjacency.sum(axis=0).tolist(), ranks.tolist()))


def test_day_effects_match_ten_backfitting_iterations(spark, tables):
    columns = ["politician_id", "emotion", "speech_day", "score"]
    rows = query_rows(
        tables,
        f"FROM (SELECT {', '.join(columns)} FROM scores) WHERE COLUMNS(*) NOT NULL",
    )
    scores = pd.DataFrame(rows, columns=columns)
    speaker_keys = [scores.politician_id, scores.emotion]
    day_keys = [scores.speech_day, scores.emotion]
    day_effect = 0
    for _ in range(10):
        scores["level"] = (
            (scores.score - day_effect).groupby(speaker_keys).transform("mean")
        )
        day_effect = (scores.score - scores.level).groupby(day_keys).transform("mean")
    expected = scores.groupby(columns[:2], as_index=False).agg(
        count=("score", "size"), plain=("score", "mean"), adjusted=("level", "first")
    )
    assert_rows_equal(
        speaker_day_effects(spark, tables), expected.itertuples(index=False, name=None)
    )


def reference_name_groups(politicians: list[tuple]) -> list[tuple]:
    def normalize_name(name: str) -> str:
        return re.sub(" +", " ", unicodedata.normalize("NFC", name).lower().strip(" "))

    def is_within_one_edit(a: str, b: str) -> bool:
        while a and b and a[0] == b[0]:
            a, b = a[1:], b[1:]
        return a[1:] == b[1:] or a[1:] == b or a == b[1:]

    groups = {key: {key} for key, _, _ in politicians}
    for (id_a, name_a, party_a), (id_b, name_b, party_b) in combinations(
        politicians, 2
    ):
        if party_a == party_b and is_within_one_edit(
            normalize_name(name_a), normalize_name(name_b)
        ):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (key, name, min(groups[key]), len(groups[key])) for key, name, _ in politicians
    ]


def test_name_groups_match_all_pairs_comparison(spark, tables):
    politicians = query_rows(tables, "FROM politician")
    assert_rows_equal(
        speaker_name_groups(spark, tables), reference_name_groups(politicians)
    )


def test_name_groups_link_single_edits_but_not_transpositions(spark, tmp_path):
    rng = random.Random(6)
    names = ["".join(rng.choices("aB😀é", k=rng.randrange(7))) for _ in range(120)]
    politicians = [(key, name, rng.choice([1, None])) for key, name in enumerate(names)]
    politicians += [
        (200, "xy", 2),
        (201, "yx", 2),
        (202, "Chair", 2),
        (203, " chair ", 2),
    ]
    folder = write_tables(tmp_path, politician=politicians)
    assert_rows_equal(
        speaker_name_groups(spark, folder), reference_name_groups(politicians)
    )


def test_merged_leaderboards_use_most_frequent_spelling_per_group(
    spark, tables, tmp_path
):
    politicians = query_rows(tables, "FROM politician")
    speech_counts = Counter(
        speaker for (speaker,) in query_rows(tables, "SELECT speaker FROM speech")
    )
    groups = sorted(
        reference_name_groups(politicians),
        key=lambda row: (speech_counts[row[0]], -row[0]),
    )
    canonical_names = {group: name for _, name, group, _ in groups}
    names_by_id = {key: canonical_names[group] for key, _, group, _ in groups}
    reference_folder = write_tables(
        tmp_path,
        politician=[(key, names_by_id[key], party) for key, _, party in politicians],
        **{
            name: query_rows(tables, f"FROM {name}")
            for name in ("party", "speech", "speech_score")
        },
    )
    assert_matches_sql(
        merged_name_leaderboards(spark, tables), reference_folder, REPORT_SUITE_SQL
    )


def with_replaced_test_labels(spark, folder: str, *keys: str) -> Warehouse:
    """Return the warehouse with each given key column set to a constant in held-out speeches."""
    warehouse = open_warehouse(spark, folder)
    labels = warehouse.table("speech").dropna().first()
    speech_df = warehouse.table("speech").withColumns(
        {key: F.expr(f"IF(id % 5 = 0, {labels[key]}, {key})") for key in keys}
    )
    return warehouse.replacing(speech=speech_df)


def test_party_model_beats_majority_baseline_without_label_leakage(spark, sample):
    result_df = party_from_speech(spark, sample)
    predictions = result_df.toArrow().to_pandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    baseline_accuracy = (test.party_name == train.party_name.mode()[0]).mean()
    assert (test.party_name == test.predicted_party).mean() > baseline_accuracy + 0.3

    masked_df = party_from_speech(
        spark, with_replaced_test_labels(spark, sample, "speaker")
    )
    columns = ["speech_id", "predicted_party"]
    assert_rows_equal(
        masked_df.select(columns), collect_rows(result_df.select(columns))
    )


def test_score_model_beats_mean_baseline_without_label_leakage(spark, sample):
    result_df = scores_from_text(spark, sample)
    for _, rows in result_df.toArrow().to_pandas().groupby("emotion"):
        test = rows[(rows.split == "test") & rows.score.between(0, 1)]
        baseline_mse = (
            (test.score - rows[rows.split == "train"].score.mean()) ** 2
        ).mean()
        assert ((test.score - test.predicted_score) ** 2).mean() < 0.6 * baseline_mse

    masked_df = scores_from_text(
        spark, with_replaced_test_labels(spark, sample, "speaker", "score_id")
    )
    columns = ["speech_id", "emotion", "predicted_score"]
    assert_rows_equal(
        masked_df.select(columns), collect_rows(result_df.select(columns))
    )


def test_predictions_cover_all_speeches_and_match_for_identical_inputs(spark, awkward):
    texts = dict(query_rows(awkward, "SELECT id, coalesce(text, '') FROM speech"))
    parties = party_from_speech(spark, awkward).toArrow().to_pandas()
    assert sorted(parties.speech_id) == sorted(texts)
    assert ((parties.split == "unlabelled") == parties.party_name.isna()).all()
    assert parties.predicted_party.isin(
        parties[parties.split == "train"].party_name
    ).all()
    inputs = dict(
        query_rows(
            awkward,
            f"SELECT speech_id, (text, {join_per_emotion('{e}')})::VARCHAR FROM flat",
        )
    )
    assert (
        parties.groupby(parties.speech_id.map(inputs))
        .predicted_party.nunique()
        .eq(1)
        .all()
    )

    scores = scores_from_text(spark, awkward).toArrow().to_pandas()
    assert len(scores) == 5 * len(texts) and np.isfinite(scores.predicted_score).all()
    by_text = scores.groupby([scores.speech_id.map(texts), "emotion"])
    assert by_text.predicted_score.nunique().eq(1).all()


def test_predictions_are_null_without_training_data(spark, tmp_path):
    folder = write_tables(tmp_path, speech=[(1, None, None, "Order!", None)])
    assert_rows_equal(party_from_speech(spark, folder), [(1, "unlabelled", None, None)])
    expected_scores = [(1, emotion, "unlabelled", None, None) for emotion in EMOTIONS]
    assert_rows_equal(scores_from_text(spark, folder), expected_scores)


def test_party_model_uses_uncapped_vocabulary_and_score_features(spark, tmp_path):
    words = [
        "".join(letters) for letters in product("abcdefghijklmnopqrstuvw", repeat=3)
    ]
    text_only_rows = [
        (key, key // 5 % 20, None, words[key // 5], None)
        for key in range(5 * len(words))
    ]
    score_only_rows = [(-key, key % 2, None, None, key % 2) for key in range(1, 201)]
    folder = write_tables(
        tmp_path,
        party=[(key, f"Party {key}") for key in range(20)],
        politician=[(key, "Ada", key) for key in range(20)],
        speech_score=[(0, 0.3, 0.0, 0.0, 0.0, 0.0), (1, 0.1, 0.0, 0.0, 0.0, 0.0)],
        speech=text_only_rows + score_only_rows,
    )
    assert len(words) > 12_000
    assert (
        party_from_speech(spark, folder)
        .where("NOT party_name <=> predicted_party")
        .isEmpty()
    )


def test_topic_model_recovers_topics_of_undated_speeches(spark, tmp_path):
    rng = random.Random(8)
    topic_words = [
        "tax budget debt deficit levy loan bond rate fund bank".split(),
        "school pupil teacher exam class lesson book grade term study".split(),
    ]
    speeches = [
        (
            key,
            None,
            None,
            " ".join(["the", *rng.sample(topic_words[key % 2], 6)]),
            key % 2,
        )
        for key in range(2000)
    ]
    folder = write_tables(
        tmp_path,
        speech_score=[(0, 1.0, 0.0, 0.0, 0.0, 0.0), (1, 0.0, 0.0, 0.0, 1.0, 0.0)],
        speech=[*speeches, (-1, None, None, None, 0)],
    )
    rows = topic_emotions(spark, folder, topics=2).collect()
    topic_stats = sorted((row.speech_count, row.average_joy) for row in rows)
    assert topic_stats == [(1, 0), (1000, 0), (1000, 1)]
    for row in rows:
        assert set((row.top_words or "").split()) <= set(
            topic_words[int(row.average_joy)]
        )


def test_all_scored_speeches_are_counted_and_those_with_words_get_a_topic(
    spark, tables
):
    topics_df = topic_emotions(spark, tables)
    counts_df = topics_df.groupBy("party_name", topics_df.topic.isNotNull()).sum(
        "speech_count"
    )
    has_word = r"regexp_matches(coalesce(text, ''), '\pL')"
    reference_sql = f"SELECT party_name, {has_word}, count(*) FROM scored GROUP BY ALL"
    assert_rows_equal(counts_df, query_rows(tables, reference_sql))

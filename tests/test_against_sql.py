"""Compare every job expressible in SQL against DuckDB, on both sample and edge-case tables."""

import pytest

from podium.plans import (
    load,
)
from podium.quality import constraints, deliveries, repeats
from podium.quality import duckdb_sql as quality_sql
from podium.reports import (
    dictionaries,
    distributions,
    leaderboards,
    questions,
    speakers,
    speeches,
    timeline,
)
from podium.reports import duckdb_sql as report_sql
from podium.streaming import duckdb_sql as stream_sql
from podium.streaming import loading, pairing, redeliveries, spells, summaries
from tests.helpers import assert_matches_sql, get_reference_sql

CHECK_QUERIES = [
    constraints.constraint_audit,
    constraints.foreign_key_audit,
    constraints.unreferenced_rows,
    deliveries.delivery_profile,
    deliveries.load_dry_run,
    deliveries.reconcile_deliveries,
    repeats.repeated_speeches,
    repeats.party_spellings,
]
REPORT_QUERIES = [
    leaderboards.total_speeches,
    leaderboards.top_speakers,
    leaderboards.highest_anger,
    leaderboards.lowest_anger,
    leaderboards.highest_disgust,
    leaderboards.lowest_disgust,
    leaderboards.highest_fear,
    leaderboards.lowest_fear,
    leaderboards.highest_joy,
    leaderboards.lowest_joy,
    leaderboards.highest_sadness,
    leaderboards.lowest_sadness,
    leaderboards.report_suite,
    leaderboards.regular_speaker_leaderboards,
    leaderboards.party_year_leaderboards,
    speakers.speaker_profiles,
    speakers.speakers_against_party,
    speakers.party_stints,
    distributions.dominant_emotion_mix,
    distributions.score_histograms,
    distributions.party_score_quartiles,
    distributions.emotion_correlations,
    timeline.emotion_summary,
    timeline.party_year_trends,
    timeline.daily_emotion_series,
    timeline.unusual_days,
    timeline.party_mood_shifts,
    speeches.most_emotional_speeches,
    speeches.emotion_transitions,
    speeches.word_emotion_means,
    dictionaries.compare_dictionaries,
    dictionaries.load_and_report,
    dictionaries.dictionary_rank_agreement,
    dictionaries.dictionary_dominant_agreement,
    dictionaries.dictionary_calibration,
    dictionaries.pooled_party_shares,
]
STREAMING_QUERIES = [
    loading.stream_load_as_is,
    summaries.stream_leaderboards,
    summaries.stream_monthly_shares,
    summaries.stream_corrected_summary,
    summaries.stream_arrival_monitor,
    redeliveries.stream_drop_redeliveries,
    pairing.stream_pair_dictionaries,
    spells.stream_speaker_spells,
]


@pytest.mark.parametrize("check", CHECK_QUERIES)
def test_quality_check_matches_duckdb(spark, tables, check):
    assert_matches_sql(
        check(spark, tables), tables, get_reference_sql(check, quality_sql)
    )


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_report_matches_duckdb(spark, tables, report):
    assert_matches_sql(
        report(spark, tables), tables, get_reference_sql(report, report_sql)
    )


@pytest.mark.parametrize("stream", STREAMING_QUERIES)
def test_streaming_query_matches_duckdb(spark, tables, stream):
    assert_matches_sql(
        stream(spark, tables), tables, get_reference_sql(stream, stream_sql)
    )


def test_default_ad_hoc_query_matches_duckdb(spark, tables):
    assert_matches_sql(
        questions.ad_hoc_questions(spark, tables), tables, questions.PARTY_MOOD_SQL
    )

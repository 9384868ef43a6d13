"""Test that the reports' physical plans stay efficient when no table can be broadcast."""

import re
from pathlib import Path

import pytest

from podium.operators.graphs import pagerank
from podium.operators.joins import tiled_join
from podium.plans.catalog import publish_to_catalog
from podium.plans.load import load_as_is
from podium.reports import distributions, leaderboards, speakers, speeches, timeline
from podium.reports.duckdb_sql import REPORT_SUITE_SQL
from podium.session import temporary_settings
from podium.warehouse import open_warehouse
from tests.helpers import (
    AGGRESSIVE_SKEW_JOIN_SETTINGS,
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
)


@pytest.fixture(autouse=True)
def large_tables(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    "report",
    [
        leaderboards.highest_anger,
        leaderboards.report_suite,
        leaderboards.party_year_leaderboards,
        speakers.speaker_profiles,
        speeches.emotion_transitions,
        distributions.score_histograms,
        distributions.emotion_correlations,
        timeline.emotion_summary,
        timeline.party_mood_shifts,
    ],
)
def test_reports_scan_scores_once_and_prune_text_column(spark, sample, report):
    plan = get_executed_plan(report(spark, sample))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("anger" in columns for columns in scans) == 1
    assert not any("text" in columns for columns in scans)
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|rangepartitioning|Broadcast", plan
    )


def test_leaderboard_prunes_unused_scores_and_avoids_global_sort(spark, sample):
    plan = get_executed_plan(leaderboards.lowest_joy(spark, sample))
    assert "TakeOrderedAndProject" in plan and "anger" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    plan = get_executed_plan(leaderboards.report_suite(spark, sample))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize("hot_key", ["speaker", "speech_date", "score_id"])
def test_hot_join_key_triggers_skew_join(spark, sample, hot_key):
    key_exprs = [
        f"IF({name == hot_key} AND id % 3 = 0, 1, id) AS {name}"
        for name in ("speaker", "speech_date", "score_id")
    ]
    speech_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", *key_exprs, "md5(string(id)) AS text"
    )
    warehouse = open_warehouse(spark, sample).replacing(speech=speech_df)
    with temporary_settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        assert f"Join(skew=true) [{hot_key}#" in get_executed_plan(
            warehouse.flat_speeches()
        )


def test_pagerank_uses_only_equi_joins(spark):
    nodes_df = spark.range(3).toDF("node")
    edges_df = nodes_df.selectExpr(
        "node AS source", "(node + 1) % 3 AS target", "1L AS weight"
    )
    plan = get_executed_plan(pagerank(nodes_df, edges_df, iterations=2, damping=0.85))
    assert "Join" in plan and not re.search("Cartesian|NestedLoop", plan)


def test_catalog_tables_join_speeches_to_scores_without_a_shuffle(
    spark, sample, awkward, target
):
    for source in (sample, awkward):
        published = publish_to_catalog(
            spark, open_warehouse(spark, source), "debates", target, 4
        )
    reports_df = leaderboards.report_suite(spark, published)
    assert_matches_sql(reports_df, awkward, REPORT_SUITE_SQL)
    assert "hashpartitioning(score_id" in get_executed_plan(
        leaderboards.report_suite(spark, awkward)
    )
    assert "hashpartitioning(score_id" not in get_executed_plan(reports_df)
    assert len(list(Path(target).glob("*/speech/_SUCCESS"))) == 2


def test_loaded_warehouse_avoids_speech_score_join(spark, awkward, target):
    speeches_df = load_as_is(spark, awkward, target)
    reports_df = leaderboards.report_suite(spark, target)
    assert "score_id" not in get_executed_plan(speeches_df) + get_executed_plan(
        reports_df
    )
    warehouse = open_warehouse(spark, target)
    joined_df = warehouse.replacing(speech=warehouse.table("speech")).flat_speeches()
    assert_rows_equal(speeches_df, collect_rows(joined_df.select(speeches_df.columns)))


def test_tiled_join_distributes_two_sided_skew_across_tasks(spark):
    left_df, right_df = (
        spark.range(size).selectExpr(
            "IF(id < 10, id, -1) AS speech_ref", f"id AS {name}"
        )
        for size, name in ((410, "scored"), (310, "counted"))
    )
    joined_df = tiled_join(left_df, right_df, ["speech_ref"], tile=32)
    actual = (
        joined_df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
    )
    assert (
        len(actual)
        == len(actual.drop_duplicates(["scored", "counted"]))
        == 10 + 400 * 300
    )
    assert actual.task.value_counts().max() < len(actual) / 4

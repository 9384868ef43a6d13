"""Speaker rankings by speech count and by highest and lowest mean emotion score."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.scores import unpivot_emotions, expand_per_emotion
from podium.operators.ranking import top_k
from podium.operators.totals import (
    AVERAGE_TEMPLATE,
    aggregate,
    merge_totals,
    aggregate_scores,
)
from podium.schema import EMOTIONS, SPEAKER_KEYS
from podium.warehouse import Warehouse, WarehouseSource, open_warehouse

# Break ties by name so that rankings are deterministic regardless of partitioning.
_BY_NAME = ("speaker_name", "party_name NULLS LAST")
_SIGNS = {"highest": -1, "lowest": 1}


def aggregate_by_speaker(warehouse: Warehouse) -> DataFrame:
    """Aggregate scored speeches into a count and score sums per speaker.

    Pre-aggregates by politician id so that the dimension joins process one row per politician
    instead of one per speech.
    """
    totals_by_id = aggregate_scores(warehouse.scored_speeches(), ["speaker"])
    return merge_totals(warehouse.with_speaker(totals_by_id), SPEAKER_KEYS)


def leaderboard(
    warehouse: Warehouse, emotion: str, direction: str, k: int = 10
) -> DataFrame:
    """Return the k speakers with the 'highest' or 'lowest' mean score for an emotion."""
    if emotion not in EMOTIONS or direction not in _SIGNS:
        raise ValueError(f"There is no leaderboard for {direction} {emotion}")
    mean_column = f"average_{emotion}"
    mean_expr = f"sum_{emotion} / speech_count AS {mean_column}"
    means = aggregate_by_speaker(warehouse).selectExpr(*SPEAKER_KEYS, mean_expr)
    return _take_top_k(
        means, F.desc(mean_column) if direction == "highest" else F.asc(mean_column), k
    )


def rank_top_and_bottom(means: DataFrame, group_keys: list[str], k: int) -> DataFrame:
    """Return the k 'highest' and k 'lowest' speakers by `average_score` in each group."""
    candidates = means.selectExpr(
        "*", "explode(array('highest', 'lowest')) AS direction"
    )
    order_by = ["IF(direction = 'highest', -average_score, average_score)", *_BY_NAME]
    return top_k(candidates, [*group_keys, "direction"], order_by, k)


def build_leaderboards(
    totals: DataFrame, k: int = 10, scored: str = "speech_count"
) -> DataFrame:
    """Build the eleven leaderboards from one table of speaker totals.

    `scored` names the column that counts the speeches included in the score sums.
    """
    leaderboard_exprs = ["'top_speakers', -1, double(speech_count)"]
    for direction, sign in _SIGNS.items():
        leaderboard_exprs += expand_per_emotion(
            f"'{direction}_{{e}}', {sign}, sum_{{e}} / nullif({scored}, 0)"
        )
    entries = totals.selectExpr(
        *SPEAKER_KEYS,
        f"stack({len(leaderboard_exprs)}, {', '.join(leaderboard_exprs)}) AS (report, sign, measure)",
    )
    order_by = ["sign * measure", *_BY_NAME]
    ranked = top_k(entries.filter("measure IS NOT NULL"), ["report"], order_by, k)
    return ranked.select("report", "place", *SPEAKER_KEYS, "measure")


def total_speeches(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count the speeches in the warehouse."""
    return (
        open_warehouse(spark, source)
        .table("speech")
        .selectExpr("count(*) AS total_speeches")
    )


def top_speakers(
    spark: SparkSession, source: WarehouseSource, k: int = 10
) -> DataFrame:
    """Return the k speakers with the most speeches, including unscored speeches."""
    warehouse = open_warehouse(spark, source)
    counts_by_id = aggregate(
        warehouse.table("speech"), ["speaker"], "count(*) AS speech_count"
    )
    counts = aggregate(
        warehouse.with_speaker(counts_by_id),
        SPEAKER_KEYS,
        "sum(speech_count) AS speech_count",
    )
    return _take_top_k(counts, F.desc("speech_count"), k)


def highest_anger(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the ten speakers with the highest mean anger score."""
    return leaderboard(open_warehouse(spark, source), "anger", "highest")


def lowest_anger(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the ten speakers with the lowest mean anger score."""
    return leaderboard(open_warehouse(spark, source), "anger", "lowest")


def highest_disgust(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the ten speakers with the highest mean disgust score."""
    return leaderboard(open_warehouse(spark, source), "disgust", "highest")


def lowest_disgust(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the ten speakers with the lowest mean disgust score."""
    return leaderboard(open_warehouse(spark, source), "disgust", "lowest")


def highest_fear(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the ten speakers with the highest mean fear score."""
    return leaderboard(open_warehouse(spark, source), "fear", "highest")


def lowest_fear(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the ten speakers with the lowest mean fear score."""
    return leaderboard(open_warehouse(spark, source), "fear", "lowest")


def highest_joy(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the ten speakers with the highest mean joy score."""
    return leaderboard(open_warehouse(spark, source), "joy", "highest")


def lowest_joy(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the ten speakers with the lowest mean joy score."""
    return leaderboard(open_warehouse(spark, source), "joy", "lowest")


def highest_sadness(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the ten speakers with the highest mean sadness score."""
    return leaderboard(open_warehouse(spark, source), "sadness", "highest")


def lowest_sadness(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the ten speakers with the lowest mean sadness score."""
    return leaderboard(open_warehouse(spark, source), "sadness", "lowest")


def report_suite(
    spark: SparkSession, source: WarehouseSource, k: int = 10
) -> DataFrame:
    """Return the speech count and all eleven leaderboards, joining speeches to scores only once."""
    warehouse = open_warehouse(spark, source)
    totals_by_id = aggregate_scores(
        warehouse.scored_speeches("left"), ["speaker"], "count(anger) AS scored"
    )
    totals = merge_totals(
        warehouse.with_speaker(totals_by_id), SPEAKER_KEYS, "sum(scored) AS scored"
    )
    count_report = total_speeches(spark, warehouse).selectExpr(
        "'total_speeches'",
        "1",
        "string(NULL)",
        "string(NULL)",
        "double(total_speeches)",
    )
    return build_leaderboards(totals, k, scored="scored").union(count_report)


def regular_speaker_leaderboards(
    spark: SparkSession, source: WarehouseSource, min_speeches: int = 20, k: int = 10
) -> DataFrame:
    """Rank speakers with at least `min_speeches` scored speeches, including standard errors."""
    warehouse = open_warehouse(spark, source)
    speeches = warehouse.with_speaker(warehouse.scored_speeches())
    totals = aggregate_scores(
        speeches, SPEAKER_KEYS, *expand_per_emotion("stddev_samp({e}) AS spread_{e}")
    )
    means = totals.filter(f"speech_count >= {min_speeches}").selectExpr(
        *SPEAKER_KEYS,
        "speech_count",
        unpivot_emotions(
            average_score=AVERAGE_TEMPLATE,
            standard_error="spread_{e} / sqrt(speech_count)",
        ),
    )
    return rank_top_and_bottom(means, ["emotion"], k).select(
        "emotion",
        "direction",
        "place",
        *SPEAKER_KEYS,
        "speech_count",
        "average_score",
        "standard_error",
    )


def party_year_leaderboards(
    spark: SparkSession, source: WarehouseSource, k: int = 3
) -> DataFrame:
    """Return the top k speakers by mean score for each party, year and emotion."""
    warehouse = open_warehouse(spark, source)
    totals_by_id = aggregate_scores(
        warehouse.with_day(warehouse.scored_speeches()), ["speaker", "year"]
    )
    means = merge_totals(
        warehouse.with_speaker(totals_by_id), [*SPEAKER_KEYS, "year"]
    ).selectExpr(
        *SPEAKER_KEYS,
        "year",
        "speech_count",
        unpivot_emotions(average_score=AVERAGE_TEMPLATE),
    )
    group_keys = ["party_name", "year", "emotion"]
    ranked = top_k(means, group_keys, ["average_score DESC", "speaker_name"], k)
    return ranked.select(
        *group_keys, "place", "speaker_name", "speech_count", "average_score"
    )


def _take_top_k(speakers: DataFrame, order_by: Column, k: int) -> DataFrame:
    return speakers.orderBy(order_by, *map(F.asc_nulls_last, SPEAKER_KEYS)).limit(k)

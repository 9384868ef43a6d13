"""Speaker models based on sitting days: reply-graph centrality and day-adjusted emotion scores."""

from pyspark.sql import DataFrame, SparkSession

from podium.functions.scores import unpivot_emotions, expand_per_emotion
from podium.operators.execution import reliable_checkpoint, stage_to_parquet
from podium.operators.graphs import pagerank
from podium.operators.joins import lookup_join
from podium.operators.ordering import consecutive_pairs
from podium.operators.totals import (
    AVERAGE_TEMPLATE,
    aggregate,
    merge_totals,
    aggregate_scores,
)
from podium.warehouse import WarehouseSource, open_warehouse

_ITERATIONS_PER_CHECKPOINT = 3


def debate_centrality(
    spark: SparkSession,
    source: WarehouseSource,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Rank politicians by PageRank on the graph of consecutive speakers within each day.

    Each speech counts as a reply to the previous speaker. Self-loops are excluded.
    """
    warehouse = open_warehouse(spark, source)
    speeches = warehouse.with_known_speaker(warehouse.with_day(warehouse.speeches()))
    speaker_pairs = consecutive_pairs(speeches, "speech_date", "speech_id", "speaker")
    edges = aggregate(
        speaker_pairs.filter("later != earlier"), ["later", "earlier"], "count(*)"
    )
    edges = stage_to_parquet(edges.toDF("source", "target", "weight"), "replies")
    ranks = pagerank(
        speeches.selectExpr("speaker AS node").distinct(), edges, iterations, damping
    )
    reply_counts = aggregate(edges, ["target"], "sum(weight)").toDF("node", "replies")
    return ranks.join(reply_counts, "node", "left").selectExpr(
        "node AS politician_id", "coalesce(replies, 0) AS replies", "rank AS centrality"
    )


def speaker_day_effects(
    spark: SparkSession, source: WarehouseSource, iterations: int = 10
) -> DataFrame:
    """Return each politician's mean scores, both raw and adjusted for day effects.

    A score is modelled as a speaker effect plus a day effect, fitted by alternating least squares
    with day effects initialized to zero. Speeches are scanned once; fitting runs on aggregates
    per politician and day.
    """
    warehouse = open_warehouse(spark, source)
    speeches = warehouse.with_known_speaker(
        warehouse.with_day(warehouse.scored_speeches())
    )
    daily_totals = stage_to_parquet(
        aggregate_scores(speeches, ["speaker", "speech_date"]), "speaker-days"
    )
    speaker_totals = merge_totals(daily_totals, ["speaker"])

    speaker_effects = speaker_totals.selectExpr(
        "speaker", *expand_per_emotion(AVERAGE_TEMPLATE + " AS {e}")
    )
    for iteration in range(1, iterations):
        day_effects = _mean_residuals(
            daily_totals, speaker_effects, explained="speaker", per="speech_date"
        )
        speaker_effects = _mean_residuals(
            daily_totals, day_effects, explained="speech_date", per="speaker"
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            speaker_effects = reliable_checkpoint(speaker_effects)
    return speaker_totals.join(speaker_effects, "speaker").selectExpr(
        "speaker AS politician_id",
        unpivot_emotions(
            speech_count="speech_count",
            average_score=AVERAGE_TEMPLATE,
            adjusted_score="{e}",
        ),
    )


def _mean_residuals(
    daily_totals: DataFrame, effects: DataFrame, explained: str, per: str
) -> DataFrame:
    """Subtract the `effects` joined on `explained` and return mean residuals grouped by `per`."""
    residual_exprs = expand_per_emotion(
        "sum(sum_{e} - speech_count * {e}) / sum(speech_count) AS {e}"
    )
    return aggregate(
        lookup_join(daily_totals, effects, [explained]), [per], *residual_exprs
    )

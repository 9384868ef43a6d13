"""Per-speaker reports: activity, rank within the party, and party membership history."""

from pyspark.sql import DataFrame, SparkSession

from podium.functions.scores import unpivot_emotions, expand_per_emotion
from podium.operators.execution import reliable_checkpoint
from podium.operators.joins import lookup_join
from podium.operators.ordering import with_runs, with_leave_one_out_sums
from podium.operators.ranking import with_rank_counts
from podium.operators.totals import (
    AVERAGE_TEMPLATE,
    AVERAGE_EXPRS,
    aggregate,
    merge_totals,
    aggregate_scores,
)
from podium.reports.leaderboards import aggregate_by_speaker
from podium.schema import EMOTIONS, SPEAKER_KEYS
from podium.warehouse import WarehouseSource, open_warehouse

_DAY_RANGE = ("min(speech_day) AS first_day", "max(speech_day) AS last_day")


def speaker_profiles(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return each speaker's active days and leaderboard metrics (speech count and mean scores)."""
    speeches = open_warehouse(spark, source).flat_speeches()
    daily_totals = aggregate_scores(
        speeches, [*SPEAKER_KEYS, "speech_day"], "count(anger) AS scored"
    )
    totals = merge_totals(
        daily_totals.filter("speaker_name IS NOT NULL"),
        SPEAKER_KEYS,
        "count(speech_day) AS active_days",
        *_DAY_RANGE,
        "sum(scored) AS scored_count",
    )
    return totals.selectExpr(
        *SPEAKER_KEYS,
        "speech_count",
        "active_days",
        "first_day",
        "last_day",
        "scored_count",
        *expand_per_emotion("try_divide(sum_{e}, scored_count) AS average_{e}"),
    )


def speakers_against_party(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return each speaker's mean, leave-one-out party mean and within-party rank per emotion."""
    speakers = aggregate_by_speaker(open_warehouse(spark, source)).filter(
        "party_name IS NOT NULL"
    )
    sum_columns = ["speech_count", *expand_per_emotion("sum_{e}")]
    totals = reliable_checkpoint(
        with_leave_one_out_sums(speakers, ["party_name"], "speaker_name", sum_columns)
    )
    means = totals.selectExpr(
        *SPEAKER_KEYS,
        unpivot_emotions(
            speech_count="speech_count",
            average_score=AVERAGE_TEMPLATE,
            others_count="others_speech_count",
            others_average="try_divide(others_sum_{e}, others_speech_count)",
        ),
    )
    ranked = with_rank_counts(means, ["party_name", "emotion"], "average_score")
    return ranked.selectExpr(*means.columns, "int(above + 1) AS party_place")


def party_stints(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return each continuous party stint and its mean scores for speakers who changed party.

    Speakers are identified by name, and returning to a party starts a new stint.
    """
    warehouse = open_warehouse(spark, source)
    order_by = ["speech_day", "speech_id"]
    speeches = warehouse.with_speaker(warehouse.with_day(warehouse.scored_speeches()))
    speeches = speeches.filter("party_name IS NOT NULL").select(
        *SPEAKER_KEYS, *order_by, *EMOTIONS
    )

    # Only multi-party speakers can have multiple stints, so filter first to avoid most of the sort.
    names = aggregate(
        warehouse.table("politician"), ["name"], "min(party) < max(party) AS moved"
    )
    multi_party_speakers = names.filter("moved").selectExpr("name AS speaker_name")
    speeches = lookup_join(speeches, multi_party_speakers, ["speaker_name"])

    runs = with_runs(speeches, ["speaker_name"], order_by, "party_name").filter(
        "run_count > 1"
    )
    stints = aggregate_scores(
        runs, [*SPEAKER_KEYS, "run"], "max(previous_label) AS previous", *_DAY_RANGE
    )
    return stints.selectExpr(
        "speaker_name",
        "int(run) AS stint",
        "party_name",
        "previous AS previous_party",
        "first_day",
        "last_day",
        "speech_count",
        *AVERAGE_EXPRS,
    )

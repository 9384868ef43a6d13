"""Sessionize each speaker's speeches into spells (activity sessions), in any arrival order."""

from datetime import MAXYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.operators.totals import AVERAGE_EXPRS, merge_totals, aggregate_scores
from podium.plans.screening import clean
from podium.plans.variants import AS_IS, Variant
from podium.schema import EMOTIONS, SPEAKER_KEYS
from podium.sources.store import TableStore
from podium.streaming.runner import apply_batches, backfill

SPELLS = "spells"


def merge_spells(spells_df: DataFrame, gap_days: int) -> DataFrame:
    """Merge each speaker's spells that overlap or are at most `gap_days` apart.

    The window runs over spells and daily aggregates rather than individual speeches, so its size
    is bounded by the number of calendar days.
    """
    window_spec = f"PARTITION BY {', '.join(SPEAKER_KEYS)} ORDER BY first_day, last_day"
    max_prior_end = f"max(last_day) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = spells_df.selectExpr(
        "*", f"datediff(first_day, {max_prior_end}) > {gap_days} AS after_gap"
    )
    sessionized_df = flagged_df.selectExpr(
        "*", f"count_if(after_gap) OVER ({window_spec}) AS spell"
    )
    bounds = ("min(first_day) AS first_day", "max(last_day) AS last_day")
    return merge_totals(sessionized_df, [*SPEAKER_KEYS, "spell"], *bounds).drop("spell")


def keep_spells(
    rows: DataFrame,
    target: str,
    variant: Variant = AS_IS,
    interval: str | None = None,
    gap_days: int = 30,
) -> StreamingQuery:
    """Maintain the `spells` table, replacing spells that new or late speeches extend or merge.

    The table is partitioned by end year. Years that end more than `gap_days` before a batch's
    earliest speech are neither read nor rewritten.
    """

    def merge_batch(batch: DataFrame, store: TableStore) -> None:
        (first_year,) = batch.selectExpr(f"year(min(speech_day) - {gap_days})").first()
        years = () if first_year is None else range(first_year, MAXYEAR + 1)
        intervals_df = batch.selectExpr(
            "*", "speech_day AS first_day", "speech_day AS last_day"
        )
        daily_df = aggregate_scores(
            intervals_df, [*SPEAKER_KEYS, "first_day", "last_day"]
        )
        merged_df = merge_spells(
            store.read(SPELLS, daily_df.schema, years).unionByName(daily_df), gap_days
        )
        store.replace_parts(SPELLS, merged_df, "year(last_day)", years)

    speeches_df = clean(rows, variant).select(*SPEAKER_KEYS, "speech_day", *EMOTIONS)
    return apply_batches(speeches_df, target, SPELLS, merge_batch, interval)


def stream_speaker_spells(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each speaker's spells, split at gaps of over 30 days, with mean emotion scores."""
    spells_df = backfill(spark, source, target, AS_IS, keep_spells, SPELLS)
    return spells_df.selectExpr(
        *SPEAKER_KEYS, "first_day", "last_day", "speech_count", *AVERAGE_EXPRS
    )

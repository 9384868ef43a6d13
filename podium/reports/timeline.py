"""Time series reports on emotion scores.

Speeches are aggregated to daily or coarser granularity before any window function runs, so
window partition size is bounded by the date range rather than by the number of speeches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.scores import unpivot_emotions
from podium.operators.ranking import top_k
from podium.operators.totals import (
    AVERAGE_TEMPLATE,
    AVERAGE_EXPRS,
    MERGE_TOTALS_EXPRS,
    merge_totals,
    aggregate_scores,
)
from podium.warehouse import Warehouse, WarehouseSource, open_warehouse

_DRILL_DOWN = ("party_name", "year", "month")
_PERIODS = [(), ("year",), ("year", "month")]
_LEVELS = _PERIODS + [("party_name", *period) for period in _PERIODS]


def emotion_summary(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return speech counts and mean emotion scores by party, year and month, with subtotals.

    `level` names each row's grouping columns, which distinguishes a subtotal from a group of
    speeches with a null party or date.
    """
    monthly_df = aggregate_scores(
        _with_party_and_day(open_warehouse(spark, source), "left"), _DRILL_DOWN
    )
    grouping_labels = ", ".join(
        f"IF(grouping({name}) = 0, '{name.removesuffix('_name')}', NULL)"
        for name in _DRILL_DOWN
    )
    level_expr = (
        f"coalesce(nullif(concat_ws('_', {grouping_labels}), ''), 'all') AS level"
    )
    totals_df = monthly_df.groupingSets(_LEVELS, *_DRILL_DOWN).agg(
        *map(F.expr, (level_expr, *MERGE_TOTALS_EXPRS))
    )
    return totals_df.selectExpr("level", *_DRILL_DOWN, "speech_count", *AVERAGE_EXPRS)


def party_year_trends(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return each party's yearly share of speeches and mean scores, with the prior year's means."""
    warehouse = open_warehouse(spark, source)
    speaker_year_df = aggregate_scores(
        warehouse.with_day(warehouse.scored_speeches()), ["speaker", "year"]
    )
    party_year_df = merge_totals(
        warehouse.with_speaker(speaker_year_df, "left"), ["party_name", "year"]
    ).selectExpr(
        "*", "speech_count / sum(speech_count) OVER (PARTITION BY year) AS share"
    )
    averages_df = party_year_df.selectExpr(
        "party_name",
        "year",
        unpivot_emotions(
            speech_count="speech_count",
            floor_share="share",
            average_score=AVERAGE_TEMPLATE,
        ),
    )
    prior_year_window = "PARTITION BY party_name, emotion ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return averages_df.selectExpr(
        "*", f"max(average_score) OVER ({prior_year_window}) AS previous_average"
    )


def daily_emotion_series(
    spark: SparkSession, source: WarehouseSource, days: int = 30
) -> DataFrame:
    """Return each emotion's mean per calendar day and its count-weighted trailing average."""
    daily_df = _aggregate_by_day(open_warehouse(spark, source), "right").selectExpr(
        "speech_day AS date",
        unpivot_emotions(speech_count="coalesce(speech_count, 0)", total="sum_{e}"),
    )
    trailing_window = f"OVER (PARTITION BY emotion ORDER BY unix_date(date) RANGE {days - 1} PRECEDING)"
    return daily_df.selectExpr(
        "date",
        "emotion",
        "speech_count",
        "try_divide(total, speech_count) AS average_score",
        f"sum(speech_count) {trailing_window} AS trailing_count",
        f"try_divide(sum(total) {trailing_window}, sum(speech_count) {trailing_window}) AS trailing_average",
    )


def unusual_days(
    spark: SparkSession,
    source: WarehouseSource,
    baseline_days: int = 30,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the sitting days on which an emotion's mean score is an outlier.

    The z-score is computed against the daily means of the previous `baseline_days` sitting days.
    Days with an incomplete or constant baseline are excluded.
    """
    daily_df = _aggregate_by_day(open_warehouse(spark, source), "inner").selectExpr(
        "speech_day AS date",
        unpivot_emotions(speech_count="speech_count", average_score=AVERAGE_TEMPLATE),
    )
    over_baseline = (
        "(average_score) OVER (PARTITION BY emotion ORDER BY date "
        f"ROWS BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    )
    has_valid_baseline = f"count{over_baseline} = {baseline_days} AND min{over_baseline} < max{over_baseline}"
    baselines_df = daily_df.selectExpr(
        "*",
        f"avg{over_baseline} AS baseline_mean",
        f"IF({has_valid_baseline}, stddev_samp{over_baseline}, NULL) AS baseline_deviation",
    )
    z_score_expr = (
        "try_divide(average_score - baseline_mean, baseline_deviation) AS z_score"
    )
    return baselines_df.selectExpr("*", z_score_expr).filter(
        f"abs(z_score) >= {threshold}"
    )


def party_mood_shifts(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Find the strongest change point in mean score for each party and emotion.

    The selected day maximizes between-group variance, ranked by the product of the speech counts
    before and after and the squared difference of their means. Ties go to the earliest day.
    """
    speeches_df = _with_party_and_day(open_warehouse(spark, source), "inner")
    daily_df = aggregate_scores(
        speeches_df.filter("party_name IS NOT NULL"), ["party_name", "speech_day"]
    )
    window_spec = "PARTITION BY party_name, emotion ORDER BY speech_day"
    before_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    after_window = f"OVER ({window_spec} DESC ROWS UNBOUNDED PRECEDING)"
    candidates_df = daily_df.selectExpr(
        "party_name", "speech_day", "speech_count", unpivot_emotions(total="sum_{e}")
    ).selectExpr(
        "party_name",
        "emotion",
        "speech_day AS shift_day",
        f"sum(speech_count) {before_window} AS count_before",
        f"sum(speech_count) {after_window} AS count_after",
        f"sum(total) {before_window} / sum(speech_count) {before_window} AS average_before",
        f"sum(total) {after_window} / sum(speech_count) {after_window} AS average_after",
    )
    strength_expr = (
        "double(count_before) * count_after * pow(average_after - average_before, 2)"
    )
    order_by = [f"{strength_expr} DESC", "shift_day"]
    change_points_df = top_k(
        candidates_df.filter("count_before > 0"), ["party_name", "emotion"], order_by, 1
    )
    return change_points_df.drop("place")


def _with_party_and_day(warehouse: Warehouse, how: str) -> DataFrame:
    return warehouse.with_speaker(
        warehouse.with_day(warehouse.scored_speeches(), how), how
    )


def _aggregate_by_day(warehouse: Warehouse, how: str) -> DataFrame:
    return warehouse.with_day(
        aggregate_scores(warehouse.scored_speeches(), ["speech_date"]), how
    )

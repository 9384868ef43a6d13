"""Score distributions by party. Speeches with a null party form a separate group."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from podium.functions.scores import (
    dominant_emotion,
    unpivot_emotions,
    expand_per_emotion,
)
from podium.operators.execution import stage_to_parquet
from podium.operators.quantiles import exact_quantiles
from podium.operators.totals import aggregate
from podium.schema import EMOTIONS
from podium.warehouse import WarehouseSource, open_warehouse

_BOX_PLOT = {
    "min_score": 0.0,
    "lower_quartile": 0.25,
    "median_score": 0.5,
    "upper_quartile": 0.75,
    "max_score": 1.0,
}


def dominant_emotion_mix(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute the count and share of each party's speeches by dominant emotion."""
    speeches = _read_party_speeches(spark, source)
    labelled = speeches.selectExpr(
        "party_name", f"{dominant_emotion()} AS dominant_emotion"
    )
    return aggregate(labelled, labelled.columns, "count(*) AS speech_count").selectExpr(
        "*", "speech_count / sum(speech_count) OVER (PARTITION BY party_name) AS share"
    )


def score_histograms(
    spark: SparkSession, source: WarehouseSource, bins: int = 64
) -> DataFrame:
    """Build a cumulative histogram per party and emotion, with equal-width bins between 0 and 1.

    Negative scores fall in bin -1, and scores of 1 or more in the bin numbered `bins`.
    """
    binned = _read_party_speeches(spark, source).selectExpr(
        "party_name",
        unpivot_emotions(
            bin=f"int(floor(least(greatest(double({{e}}) * {bins}, -1), {bins})))"
        ),
    )
    counts = aggregate(binned, binned.columns, "count(*) AS speech_count")
    window_sum_template = "sum(speech_count) OVER (PARTITION BY party_name, emotion {})"
    return counts.selectExpr(
        "*",
        f"{window_sum_template.format('ORDER BY bin')} / {window_sum_template.format('')} AS cumulative_share",
    )


def party_score_quartiles(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute exact box-plot statistics per party and emotion.

    Avoids shuffling all of a party's rows to a single task.
    """
    speeches = stage_to_parquet(
        _read_party_speeches(spark, source).select("party_name", *EMOTIONS), "scores"
    )
    scores = speeches.selectExpr("party_name", unpivot_emotions(score="{e}"))
    quantiles = exact_quantiles(scores, ["party_name", "emotion"], "score", _BOX_PLOT)
    return quantiles.withColumnRenamed("row_count", "speech_count")


def emotion_correlations(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute Pearson's correlation per party and emotion pair, or null if either is constant."""
    pairs = list(combinations(EMOTIONS, 2))
    moments = aggregate(
        _read_party_speeches(spark, source),
        ["party_name"],
        "count(*) AS speeches",
        *expand_per_emotion(
            "IF(min({e}) < max({e}), stddev_pop({e}), NULL) AS spread_{e}"
        ),
        *(f"covar_pop({a}, {b}) AS {a}_{b}" for a, b in pairs),
    )
    stack_args = ", ".join(
        f"'{a}', '{b}', speeches, try_divide({a}_{b}, spread_{a} * spread_{b})"
        for a, b in pairs
    )
    columns = "emotion_a, emotion_b, speech_count, correlation"
    return moments.selectExpr(
        "party_name", f"stack({len(pairs)}, {stack_args}) AS ({columns})"
    )


def _read_party_speeches(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    warehouse = open_warehouse(spark, source)
    return warehouse.with_speaker(warehouse.scored_speeches(), "left")

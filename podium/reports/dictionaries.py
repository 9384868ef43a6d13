"""Reports that compare the two scoring dictionaries using their raw deliveries."""

from pyspark.sql import DataFrame, SparkSession

from podium.functions.scores import (
    dominant_emotion,
    unpivot_emotions,
    overflows_float,
    expand_per_emotion,
    fill_missing_with_zero,
)
from podium.operators.execution import reliable_checkpoint, new_scratch_path
from podium.operators.ranking import with_rank_counts
from podium.operators.totals import AVERAGE_TEMPLATE, aggregate, aggregate_scores
from podium.plans.load import load_both_with_report
from podium.plans.screening import clean
from podium.plans.variants import PROPORTIONAL, read_both_deliveries, union_variants
from podium.quality.deliveries import get_latest_per_speech
from podium.reports.leaderboards import rank_top_and_bottom, report_suite
from podium.schema import EMOTIONS, SPEAKER_KEYS


def compare_dictionaries(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the ten emotion leaderboards for both variants."""
    totals = aggregate_scores(
        _read_accepted_rows(spark, source), ["variant", *SPEAKER_KEYS]
    )
    means = totals.selectExpr(
        "variant", *SPEAKER_KEYS, unpivot_emotions(average_score=AVERAGE_TEMPLATE)
    )
    ranked = rank_top_and_bottom(means, ["variant", "emotion"], k)
    return ranked.select(
        "variant", "emotion", "direction", "place", *SPEAKER_KEYS, "average_score"
    )


def load_and_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline: load both variants, then run the twelve reports on each warehouse."""
    target = target or new_scratch_path(spark, "warehouses")
    load_both_with_report(spark, source, target)
    return union_variants(
        lambda variant: report_suite(spark, f"{target}/{variant.name}")
    )


def dictionary_rank_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compute Spearman's correlation of mean scores per emotion for speakers in both variants."""
    variant_filters = {"scored": "variant = 'as_is'", "counted": "variant != 'as_is'"}
    average_exprs = [
        expr
        for prefix, predicate in variant_filters.items()
        for expr in expand_per_emotion(
            f"avg({{e}}) FILTER (WHERE {predicate}) AS {prefix}_{{e}}"
        )
    ]
    mean_columns = [
        f"{prefix}_{emotion}" for prefix in variant_filters for emotion in EMOTIONS
    ]
    matched_speakers = aggregate(
        _read_accepted_rows(spark, source), SPEAKER_KEYS, *average_exprs
    ).filter("scored_anger IS NOT NULL AND counted_anger IS NOT NULL")
    speakers = reliable_checkpoint(
        matched_speakers.selectExpr(
            "monotonically_increasing_id() AS speaker", *mean_columns
        )
    )

    means = with_rank_counts(
        speakers.unpivot("speaker", mean_columns, "series", "mean"), ["series"], "mean"
    )
    average_rank_template = (
        "max(below + (level + 1) / 2) FILTER (WHERE series = '{0}') AS {0}"
    )
    ranks = aggregate(
        means, ["speaker"], *map(average_rank_template.format, mean_columns)
    )
    stddev_product = "stddev_pop(scored_{e}) * stddev_pop(counted_{e})"
    correlations = ranks.selectExpr(
        "count(*) AS speaker_count",
        *expand_per_emotion(
            f"IF({_build_varies_expr('scored_{e}')} AND {_build_varies_expr('counted_{e}')}, "
            f"try_divide(covar_pop(scored_{{e}}, counted_{{e}}), {stddev_product}), NULL) AS {{e}}"
        ),
    )
    return correlations.selectExpr(
        unpivot_emotions(speakers="speaker_count", rank_correlation="{e}")
    )


def dictionary_dominant_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate dominant emotions using each dictionary's latest record per speech."""
    pairs = _get_matched_speeches(
        spark, source, f"{dominant_emotion()} AS emotion"
    ).selectExpr(
        "scored.emotion AS scored_emotion", "counted.emotion AS counted_emotion"
    )
    return aggregate(pairs, pairs.columns, "count(*) AS speech_count").selectExpr(
        "*",
        "speech_count / sum(speech_count) OVER (PARTITION BY scored_emotion) AS share",
    )


def dictionary_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Fit a least-squares regression of speech score on word-count share for each emotion."""
    overflow_expr = (
        f"{' OR '.join(expand_per_emotion(overflows_float('{e}')))} AS overflows"
    )
    pairs = _get_matched_speeches(
        spark,
        source,
        overflow_expr,
        *expand_per_emotion(fill_missing_with_zero("{e}") + " AS {e}"),
    )
    total_expr = " + ".join(expand_per_emotion("counted.{e}"))
    points = pairs.filter("NOT (scored.overflows OR counted.overflows)").selectExpr(
        *expand_per_emotion("float(scored.{e}) AS score_{e}"),
        *expand_per_emotion(
            f"float(coalesce(try_divide(counted.{{e}}, {total_expr}), 0)) AS share_{{e}}"
        ),
    )

    def build_regression_exprs(statistic: str, *varying_prefixes: str) -> list[str]:
        is_defined = " AND ".join(
            _build_varies_expr(prefix + "_{e}") for prefix in varying_prefixes
        )
        estimate = f"regr_{statistic}(score_{{e}}, share_{{e}})"
        return expand_per_emotion(
            f"IF({is_defined}, {estimate}, NULL) AS {statistic}_{{e}}"
        )

    regression_stats = points.selectExpr(
        "count(*) AS pairs",
        *build_regression_exprs("slope", "share"),
        *build_regression_exprs("intercept", "share"),
        *build_regression_exprs("r2", "share", "score"),
    )
    return regression_stats.selectExpr(
        unpivot_emotions(
            pair_count="pairs",
            slope="slope_{e}",
            intercept="intercept_{e}",
            r_squared="r2_{e}",
        )
    )


def pooled_party_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean per-speech share and the pooled word-count share by party and emotion.

    The mean share weights speeches equally, while the pooled share weights long speeches more.
    """
    totals = aggregate_scores(
        clean(PROPORTIONAL.read(spark, source), PROPORTIONAL),
        ["party_name"],
        "sum(score_total) AS words",
        *expand_per_emotion(
            f"sum({fill_missing_with_zero('scores.{e}')}) AS words_{{e}}"
        ),
    )
    shares_expr = unpivot_emotions(
        speech_count="speech_count",
        mean_share=AVERAGE_TEMPLATE,
        pooled_share="try_divide(words_{e}, words)",
    )
    return totals.selectExpr("party_name", shares_expr)


def _read_accepted_rows(spark: SparkSession, source: str) -> DataFrame:
    return union_variants(lambda variant: clean(variant.read(spark, source), variant))


def _get_matched_speeches(spark: SparkSession, source: str, *fields: str) -> DataFrame:
    speeches = get_latest_per_speech(read_both_deliveries(spark, source), *fields)
    return speeches.filter("scored_rows > 0 AND counted_rows > 0")


def _build_varies_expr(column: str) -> str:
    """Build a SQL predicate that checks whether a column is non-constant.

    Comparing min and max is exact, whereas a variance merged across tasks may be tiny instead of 0.
    """
    return f"min({column}) < max({column})"

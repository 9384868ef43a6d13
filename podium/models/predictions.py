"""Predict a speech's party and emotion scores from its text, to suggest missing values.

Both models learn word weights by aggregation in a fixed number of passes. Speeches whose id is
divisible by five are held out of training and marked 'test', so users can evaluate the models.
Every speech gets a prediction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.scores import unpivot_emotions, expand_per_emotion
from podium.functions.text import distinct_words
from podium.models.keywords import extract_keywords
from podium.operators.execution import stage_to_parquet
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate
from podium.schema import EMOTIONS
from podium.warehouse import WarehouseSource, open_warehouse

# Weights are fixed-point integers in units of 2**-30. Integer sums are order-independent, so
# identical speeches get identical predictions.
_UNIT = 1 << 30

# Keyness at which a keyword gets half its weight: the critical value for p = 0.001.
_EVEN_ODDS_KEYNESS = 10.8

# Each score is bucketed into log2 bins of width 0.5 and added as a token, such as `joy:-7`.
_SCORE_BAND = (
    "concat('{e}:', IF({e} > 0, string(floor(2 * log2({e}))), string(sign({e}))))"
)

# A word affects a score only if its effect is more than this many standard errors from 0. Ridge
# shrinkage keeps the weights of rare words small.
_MIN_STANDARD_ERRORS = 3
_RIDGE = 0.05


def party_from_speech(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Predict every speech's party by naive Bayes over all its words and its five scores."""
    warehouse = open_warehouse(spark, source)
    buckets_expr = f"array_compact(array({', '.join(expand_per_emotion(_SCORE_BAND))}))"
    words_expr = f"concat({distinct_words('text')}, {buckets_expr}) AS words"
    speeches = warehouse.with_speaker(warehouse.scored_speeches("left"), "left")
    speeches = speeches.selectExpr(
        "speech_id", _train_test_split_sql("party_name"), "party_name", words_expr
    )
    speeches = stage_to_parquet(speeches, "words")
    weights = stage_to_parquet(
        party_weights(speeches.filter("split = 'train'")), "party-weights"
    )

    explode_expr = "explode(array_append(words, '')) AS word"
    tokens = speeches.selectExpr("speech_id", "size(words) AS size", explode_expr)
    score_expr = "sum(weight) + max(prior - size * toll) AS fit"
    party_scores = aggregate(
        tokens.join(weights, "word"), ["speech_id", "party_name"], score_expr
    )
    best_party = aggregate(
        party_scores, ["speech_id"], "min(struct(-fit, party_name)).party_name"
    )
    predictions = best_party.toDF("speech_id", "predicted_party")
    return speeches.drop("words").join(predictions, "speech_id", "left")


def party_weights(train_df: DataFrame) -> DataFrame:
    """Learn a `weight` for each party's keywords from the `words` and `party_name` columns.

    A party's score for a speech is its log `prior` plus each word's `weight`, minus a per-word
    penalty (`toll`) that accounts for keywords absent from the speech. The model is a table that
    grows with the vocabulary. An empty `word` maps to the majority party as a fallback for every
    speech.
    """
    confidence_expr = f"1 / (1 + exp(({_EVEN_ODDS_KEYNESS} - keyness) / 2))"
    keywords = extract_keywords(train_df, "party_name").withColumn(
        "trust", F.expr(confidence_expr)
    )
    penalty_expr = (
        f"bigint(sum(trust * (seen - expected) / group_uses) * {_UNIT}) AS toll"
    )
    priors = aggregate(
        train_df, ["party_name"], f"bigint(ln(count(*)) * {_UNIT}) AS prior"
    )
    penalties = aggregate(keywords, ["party_name"], penalty_expr)
    party_params = priors.join(penalties, "party_name", "left").fillna(0)
    weight_expr = f"bigint(trust * ln(seen / expected) * {_UNIT}) AS weight"
    fallback = priors.orderBy(F.desc("prior"), "party_name").limit(1)
    weights = keywords.selectExpr("party_name", "word", weight_expr)
    weights = weights.union(fallback.selectExpr("party_name", "''", "0"))
    return lookup_join(weights, party_params, ["party_name"])


def scores_from_text(
    spark: SparkSession,
    source: WarehouseSource,
    usual_range: tuple[float, float] = (0.0, 1.0),
) -> DataFrame:
    """Predict every speech's five scores from a lexicon learned on the scored speeches.

    A speech's signal is the mean weight of its words. A linear regression per emotion calibrates
    the signal to a score, which corrects for co-occurring words. Training scores are clipped to
    `usual_range` so that a single outlier cannot distort the model.
    """
    columns = (
        "speech_id",
        _train_test_split_sql("anger"),
        *EMOTIONS,
        f"{distinct_words('text')} AS words",
    )
    speeches = open_warehouse(spark, source).scored_speeches("left")
    speeches = stage_to_parquet(speeches.selectExpr(*columns), "words")
    lexicon = stage_to_parquet(
        _emotion_weights(_prepare_training_data(speeches, usual_range)), "lexicon"
    )

    tokens = speeches.selectExpr("speech_id", "explode(words) AS word").join(
        lexicon, "word"
    )
    weight_sums = aggregate(
        tokens, ["speech_id"], *expand_per_emotion("sum(weight_{e}) AS weight_{e}")
    )
    mean_exprs = expand_per_emotion(
        f"nvl(try_divide(weight_{{e}}, size(words)), 0) / {_UNIT} AS signal_{{e}}"
    )
    signals = speeches.join(weight_sums, "speech_id", "left")
    signals = stage_to_parquet(
        signals.selectExpr("speech_id", "split", *EMOTIONS, *mean_exprs), "signals"
    )

    slope = "coalesce(regr_slope({e}, signal_{e}), 0)"
    intercept = f"avg({{e}}) - {slope} * avg(signal_{{e}})"
    coefficients = _global_emotion_stats(
        _prepare_training_data(signals, usual_range),
        f"{slope} AS slope, {intercept} AS base",
    )
    prediction_expr = "line.{e}.base + line.{e}.slope * signal_{e}"
    return signals.withColumn("line", coefficients).selectExpr(
        "speech_id",
        unpivot_emotions(split="split", score="{e}", predicted_score=prediction_expr),
    )


def _emotion_weights(train_df: DataFrame) -> DataFrame:
    """Fit the slope of each emotion score on each word's normalized term frequency."""
    term_freqs = train_df.selectExpr(
        "words", "try_divide(1, size(words)) AS share", *EMOTIONS
    )
    word_stats = aggregate(
        term_freqs.selectExpr("explode(words) AS word", "share", *EMOTIONS),
        ["word"],
        "sum(share) AS shares",
        "sum(share * share) AS squares",
        *expand_per_emotion("sum(share * {e}) AS {e}"),
    )
    global_stats = _global_emotion_stats(
        train_df, "avg({e}) AS mean, stddev_pop({e}) AS spread"
    )
    effect_expr = "({e} - shares * overall.{e}.mean)"
    is_significant = f"abs{effect_expr} > {_MIN_STANDARD_ERRORS} * overall.{{e}}.spread * sqrt(squares)"
    weight_expr = f"bigint({effect_expr} / (squares + {_RIDGE}) * {_UNIT})"
    weights = word_stats.withColumn("overall", global_stats).selectExpr(
        "word",
        *expand_per_emotion(
            f"IF({is_significant}, {weight_expr}, NULL) AS weight_{{e}}"
        ),
    )
    return weights.dropna("all", subset=expand_per_emotion("weight_{e}"))


def _prepare_training_data(
    speeches: DataFrame, usual_range: tuple[float, float]
) -> DataFrame:
    low, high = usual_range
    clipped = {
        name: F.expr(f"least(greatest({name}, {low}D), {high}D)") for name in EMOTIONS
    }
    return speeches.filter("split = 'train'").withColumns(clipped)


def _global_emotion_stats(df: DataFrame, agg_template: str) -> Column:
    """Return per-emotion aggregates over all rows as a scalar subquery."""
    struct_exprs = expand_per_emotion(f"struct({agg_template}) AS {{e}}")
    return df.selectExpr(f"struct({', '.join(struct_exprs)})").scalar()


def _train_test_split_sql(label_col: str) -> str:
    return (
        f"CASE WHEN {label_col} IS NULL THEN 'unlabelled' WHEN speech_id % 5 = 0 THEN 'test' "
        "ELSE 'train' END AS split"
    )

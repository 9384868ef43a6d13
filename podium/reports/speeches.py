"""Reports on individual speeches, their sequence within a day, and word usage."""

from pyspark.sql import DataFrame, SparkSession

from podium.functions.scores import dominant_emotion, unpivot_emotions
from podium.functions.text import distinct_words
from podium.operators.execution import stage_to_parquet
from podium.operators.joins import lookup_join
from podium.operators.ordering import consecutive_pairs
from podium.operators.ranking import top_k
from podium.operators.totals import AVERAGE_EXPRS, aggregate, aggregate_scores
from podium.schema import EMOTIONS, SPEAKER_KEYS
from podium.warehouse import Warehouse, WarehouseSource, open_warehouse


def most_emotional_speeches(
    spark: SparkSession, source: WarehouseSource, k: int = 10
) -> DataFrame:
    """Return the top k speeches by score per year and emotion, with speaker and full text."""
    warehouse = open_warehouse(spark, source)
    scores = warehouse.with_day(warehouse.scored_speeches()).selectExpr(
        "year", "speech_id", "speech_day", unpivot_emotions(score="{e}")
    )
    top_speeches = top_k(scores, ["year", "emotion"], ["score DESC", "speech_id"], k)
    return warehouse.with_speaker(_with_text(warehouse, top_speeches), "left").select(
        "year",
        "emotion",
        "place",
        "speech_id",
        "speech_day",
        *SPEAKER_KEYS,
        "score",
        "text",
    )


def review_sample(
    spark: SparkSession, source: WarehouseSource, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a random sample of speeches, stratified by party and year, for manual score review.

    Speeches are ordered by a seeded hash of their id, so the sample is deterministic for a
    given seed, and a larger sample is a superset of a smaller one.
    """
    warehouse = open_warehouse(spark, source)
    stratum_keys = ["party_name", "year"]
    speeches = warehouse.with_speaker(
        warehouse.with_day(warehouse.scored_speeches()), "left"
    )
    speeches = speeches.select(*stratum_keys, "speech_id", *EMOTIONS)
    sample = top_k(
        speeches, stratum_keys, [f"xxhash64({seed}L, speech_id)", "speech_id"], size
    )
    sample_with_sizes = lookup_join(
        sample,
        aggregate(speeches, stratum_keys, "count(*) AS stratum_size"),
        stratum_keys,
    )
    return _with_text(warehouse, sample_with_sizes).selectExpr(
        *stratum_keys, "place AS draw", "stratum_size", "speech_id", "text", *EMOTIONS
    )


def emotion_transitions(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count dominant-emotion transitions in each day's speeches, within and across parties."""
    warehouse = open_warehouse(spark, source)
    speeches = warehouse.with_speaker(
        warehouse.with_day(warehouse.scored_speeches()), "left"
    )
    turn_expr = f"struct({dominant_emotion()} AS emotion, nvl2(party_name, party, NULL) AS party)"
    turns = speeches.selectExpr("speech_date", "speech_id", f"{turn_expr} AS turn")
    pairs = consecutive_pairs(turns, "speech_date", "speech_id", "turn").selectExpr(
        """CASE earlier.party = later.party WHEN true THEN 'same_party'
                WHEN false THEN 'other_party' ELSE 'unknown' END AS relation""",
        "earlier.emotion AS from_emotion",
        "later.emotion AS to_emotion",
    )
    return aggregate(pairs, pairs.columns, "count(*) AS pair_count").selectExpr(
        "*",
        "pair_count / sum(pair_count) OVER (PARTITION BY relation, from_emotion) AS share",
    )


def word_emotion_means(
    spark: SparkSession, source: WarehouseSource, min_speeches: int = 20
) -> DataFrame:
    """Compute mean speech scores for each word that appears in at least `min_speeches` speeches."""
    speeches = open_warehouse(spark, source).scored_speeches()
    speech_words = speeches.selectExpr(
        f"explode({distinct_words('text')}) AS word", *EMOTIONS
    )
    totals = aggregate_scores(speech_words, ["word"]).filter(
        f"speech_count >= {min_speeches}"
    )
    return totals.selectExpr("word", "speech_count", *AVERAGE_EXPRS)


def _with_text(warehouse: Warehouse, selected_speeches: DataFrame) -> DataFrame:
    """Join text and speaker after ranking. Staging gives Spark the small selection's true size."""
    speeches = warehouse.speeches().select("speech_id", "speaker", "text")
    return speeches.join(stage_to_parquet(selected_speeches, "chosen"), "speech_id")

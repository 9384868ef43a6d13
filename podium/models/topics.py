"""Topic modelling of speeches, with emotion scores aggregated by topic and party.

Speeches are short, so each is assumed to have one topic. The model is a mixture of multinomials,
fitted by expectation-maximisation over the words of all speeches. Feature hashing lets every word
contribute while keeping the model size independent of the vocabulary.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.text import distinct_words
from podium.models.keywords import extract_keywords
from podium.operators.execution import stage_to_parquet
from podium.operators.ranking import top_k
from podium.operators.totals import AVERAGE_EXPRS, aggregate, aggregate_scores
from podium.schema import EMOTIONS
from podium.warehouse import WarehouseSource, open_warehouse

_FEATURES = 1 << 18
_LABEL_WORDS = 8

# Mixture weight of the corpus-wide background distribution. It replaces a stop word list.
_FILLER = 0.5

# Initialize topics to be nearly identical so that they separate on the strongest patterns first.
_STARTING_SPREAD = 0.3


def with_topics(
    speeches: DataFrame, topics: int, seed: int = 0, iterations: int = 16
) -> DataFrame:
    """Add a 1-based `topic` column inferred from `words`. It is null only if there are no words."""
    features = F.expr(
        f"transform(words, word -> int(pmod(xxhash64(word), {_FEATURES})))"
    )
    features_df = speeches.filter("size(words) > 0").select(features.alias("features"))
    features_df = stage_to_parquet(features_df, "features")
    term_freqs = features_df.selectExpr(
        "explode(features) AS feature", "1 / size(features) AS share"
    )
    feature_totals = (
        aggregate(term_freqs, ["feature"], "sum(share) AS share")
        .toArrow()
        .sort_by("feature")
    )
    feature_ids = feature_totals["feature"].to_numpy()
    corpus_freqs = feature_totals["share"].to_numpy()

    def broadcast_model(lifts: np.ndarray) -> Broadcast:
        weights = np.log(_FILLER + (1 - _FILLER) * lifts).astype(np.float32)
        return speeches.sparkSession.sparkContext.broadcast((feature_ids, weights))

    model = broadcast_model(
        np.random.default_rng(seed).lognormal(
            0, _STARTING_SPREAD, (topics, len(feature_ids))
        )
    )
    for _ in range(iterations):
        partial_counts = features_df.mapInArrow(
            partial(_expected_word_counts, model), "cell long, uses double"
        )
        sparse_counts = aggregate(
            partial_counts, ["cell"], "sum(uses) AS uses"
        ).toArrow()
        counts = np.zeros((topics, len(feature_ids)))
        counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["uses"].to_numpy()
        topic_totals = counts.sum(axis=1, keepdims=True).clip(np.finfo(float).tiny)
        model.destroy()
        model = broadcast_model(
            counts / topic_totals * (corpus_freqs.sum() / corpus_freqs)
        )

    @F.arrow_udf("int")
    def predict_topic(feature_lists: pa.Array) -> pa.Array:
        return pa.array(
            _SpeechBatch(model, feature_lists).beliefs.argmax(axis=0) + 1, pa.int32()
        )

    return speeches.withColumn(
        "topic", F.when(F.size("words") > 0, predict_topic(features))
    )


def topic_emotions(
    spark: SparkSession, source: WarehouseSource, topics: int = 12, seed: int = 0
) -> DataFrame:
    """Return the count and mean emotion scores of scored speeches for each topic and party.

    Topics are learned from text alone, including unscored speeches, and labelled with their top
    keywords. Speeches with no words are reported under a null topic.
    """
    warehouse = open_warehouse(spark, source)
    words_expr = f"{distinct_words('text')} AS words"
    speeches = warehouse.scored_speeches("left").selectExpr(
        "speaker", *EMOTIONS, words_expr
    )
    speeches = stage_to_parquet(
        with_topics(stage_to_parquet(speeches, "words"), topics, seed), "topics"
    )
    top_keywords = top_k(
        extract_keywords(speeches, "topic"),
        ["topic"],
        ["keyness DESC", "word"],
        _LABEL_WORDS,
    )
    label_expr = "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS top_words"
    scored = warehouse.with_speaker(speeches.filter("anger IS NOT NULL"), "left")
    totals = aggregate_scores(scored, ["topic", "party_name"])
    labelled = totals.join(
        aggregate(top_keywords, ["topic"], label_expr), "topic", "left"
    )
    return labelled.selectExpr(
        "topic", "top_words", "party_name", "speech_count", *AVERAGE_EXPRS
    )


class _SpeechBatch:
    """A batch of speeches with posterior probabilities in `beliefs`, shaped (topics, speeches)."""

    def __init__(self, model: Broadcast, feature_lists: pa.ListArray):
        feature_ids, weights = model.value
        self.sizes = feature_lists.value_lengths().to_numpy()
        self.words = feature_ids.searchsorted(feature_lists.flatten().to_numpy())
        self.owners = np.repeat(np.arange(len(self.sizes)), self.sizes)
        log_likelihoods = np.stack(
            [np.bincount(self.owners, w[self.words], len(self.sizes)) for w in weights]
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        self.beliefs = likelihoods / likelihoods.sum(axis=0)


def _expected_word_counts(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's expected topic-word counts (the E-step).

    Every speech has equal weight, regardless of its length.
    """
    counts = np.zeros(model.value[1].shape)
    for batch in batches:
        speeches = _SpeechBatch(model, batch["features"])
        for topic_counts, weights in zip(counts, speeches.beliefs / speeches.sizes):
            topic_counts += np.bincount(
                speeches.words, weights[speeches.owners], len(topic_counts)
            )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "uses": counts.flat[nonzero_indices]}
    )

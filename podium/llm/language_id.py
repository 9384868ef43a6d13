"""Identify the languages in a document and estimate their proportions.

A document is modelled as a mixture: each word comes from one language, with a likelihood given by
its byte n-grams. Expectation-maximisation (EM) estimates the proportions. Forward selection adds
languages while each improves the likelihood by more than a penalty, and backward elimination then
removes any that have become redundant. The approach follows Lui, Lau and Baldwin, "Automatic
Detection and Language Identification of Multilingual Documents" (2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import (
    BYTE_MASKS,
    sliding_uint64,
    lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    flatten_text_bytes,
)
from podium.llm.frames import named, sanitize_utf8, with_computed_columns
from podium.llm.words import LETTERS, split_words

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)

# Bounds on the number of hashed n-gram features. Each stores a four-byte probability per language.
_MOST_FEATURES = 1 << 17
_FEWEST_FEATURES = 1 << 8
_FEATURE_BYTES = 4

# Interpolation weight of the all-language background distribution in each language's model.
_SMOOTHING = 0.01

# Lower bound on a word's likelihood in any language, relative to its most likely language.
_WORD_FLOOR = 1e-6

# Bytes per unit of word weight. Weighting by byte length supports scripts without spaces.
_WORD_BYTES = 6

_EM_STEPS = 10

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names and the per-language log probability of each hashed n-gram."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    model_bytes: int = 64 << 20,
) -> LanguageModel:
    """Fit an n-gram model on the full text of every labelled row, including duplicates.

    The model is collected and broadcast, and is capped at `model_bytes` regardless of corpus size.
    Each language gets 512 KiB, or an equal share of the budget if that is smaller. Raises
    `ValueError` if this leaves less than 1 KiB per language. Rows with a null label or no words
    contribute no counts; if there are no other rows, the model has no languages.
    """
    label = named(lang_column).cast("string")
    text = sanitize_utf8(text_column)
    labelled = docs.select(label.alias("lang"), text.alias("text")).filter(
        "lang IS NOT NULL"
    )
    label_count = labelled.select("lang").distinct().count()
    feature_count = min(
        model_bytes // (_FEATURE_BYTES * max(label_count, 1)), _MOST_FEATURES
    )
    if feature_count < _FEWEST_FEATURES:
        raise ValueError(
            f"A model of {model_bytes} bytes cannot hold {label_count} languages"
        )
    count_ngrams = partial(_count_ngrams, feature_count)
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, feature int, seen double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), feature_count))
    lang_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[lang_indices, totals["feature"].to_numpy()] = totals["seen"].to_numpy()
    lang_probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = (lang_probs.sum(axis=0) + 1 / feature_count) / (
        len(languages) + 1
    )
    smoothed = (1 - _SMOOTHING) * lang_probs + _SMOOTHING * background_probs
    return LanguageModel(languages.to_pylist(), np.log(smoothed).astype(np.float32))


def with_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    penalty: float = 2.0,
) -> DataFrame:
    """Add `lang_pred`, `score` and `languages` (detected languages and shares, largest first).

    `lang_pred` is the language with the largest share. `score` is its share in a mixture over all
    of the model's languages, so it is low for both multilingual and ambiguous texts. An additional
    language is selected if it improves the log likelihood by more than `penalty * ln(2 + words)`.
    Ties are broken by language name.

    Texts that are null or contain no letters get `und`, a score of 0 and no languages, as do all
    texts if the model is empty. Results depend only on the full text, so duplicate rows get the
    same result. Other columns are preserved unless they collide with an output column. Empty input
    returns no rows.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    identify = partial(_identify_languages, model.languages, broadcast_table, penalty)
    slice_size = (4 << 20) // max(4, len(model.languages))
    return with_computed_columns(
        docs, sanitize_utf8(text_column), identify, _RESULT_SCHEMA, slice_size
    )


@dataclass(frozen=True)
class _Evidence:
    """Likelihoods (language by word), word weights and text offsets for a batch of texts."""

    likelihoods: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1], axis=-1)

    def only(self, texts: np.ndarray, languages: np.ndarray) -> "_Evidence":
        """Select the given texts, restricting each to its own column of `languages`."""
        counts = np.diff(self.bounds)[texts]
        word_indices = concat_ranges(self.bounds[texts], counts)
        likelihoods = self.likelihoods[
            np.repeat(languages, counts, axis=1), word_indices
        ]
        return _Evidence(
            likelihoods, self.weights[word_indices], lengths_to_offsets(counts)
        )

    def maximise(self) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return the shares (language by text) and each text's log likelihood."""
        counts = np.diff(self.bounds)
        total_weights = self.sums(self.weights)
        joint = self.likelihoods
        for _ in range(_EM_STEPS):
            shares = (
                self.sums(joint * (self.weights / joint.sum(axis=0))) / total_weights
            )
            joint = self.likelihoods * np.repeat(
                shares.clip(_WORD_FLOOR), counts, axis=1
            )
        return shares, self.sums(self.weights * np.log(joint.sum(axis=0)))


def _select_languages(
    evidence: _Evidence, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shares (language by text) over the selected languages and over all languages."""
    full_shares, upper_bounds = evidence.maximise()
    ranking = np.argsort(-full_shares, axis=0, kind="stable")
    texts = np.arange(ranking.shape[1])
    shares = np.zeros_like(full_shares)
    shares[ranking[0], texts] = 1
    (top_lang_likelihoods,) = evidence.only(texts, ranking[:1]).likelihoods
    best_loglik = evidence.sums(evidence.weights * np.log(top_lang_likelihoods))
    min_gain = penalty * np.log(2 + evidence.sums(evidence.weights))
    for size in range(2, len(ranking) + 1):
        # The full mixture's likelihood is an upper bound for any subset of languages.
        texts = texts[(upper_bounds - best_loglik > min_gain)[texts]]
        if not len(texts):
            break
        trial_shares, loglik = evidence.only(texts, ranking[:size, texts]).maximise()
        improved = loglik - best_loglik[texts] > min_gain[texts]
        texts = texts[improved]
        best_loglik[texts], shares[ranking[:size, texts], texts] = (
            loglik[improved],
            trial_shares[:, improved],
        )
    _prune_languages(evidence, shares, best_loglik, min_gain)
    return shares, full_shares


def _prune_languages(
    evidence: _Evidence,
    shares: np.ndarray,
    best_loglik: np.ndarray,
    min_gain: np.ndarray,
) -> None:
    """Drop languages from `shares` in place while each log likelihood loss is below `min_gain`."""
    sizes = np.count_nonzero(shares, axis=0)
    for size in range(sizes.max(), 1, -1):
        if not len(texts := np.flatnonzero(sizes == size)):
            continue
        selected = np.argsort(-shares[:, texts], axis=0, kind="stable")[:size]
        thresholds = (best_loglik - min_gain)[texts]
        for drop_index in reversed(range(size)):
            remaining = np.delete(selected, drop_index, axis=0)
            trial_shares, loglik = evidence.only(texts, remaining).maximise()
            improved = loglik > thresholds
            pruned_texts = texts[improved]
            shares[:, pruned_texts], sizes[pruned_texts] = 0, size - 1
            shares[remaining[:, improved], pruned_texts] = trial_shares[:, improved]
            best_loglik[pruned_texts] = thresholds[improved] = loglik[improved]


def _identify_languages(
    languages: list[str], table: Broadcast, penalty: float, texts: pa.Array
) -> list:
    labels = pa.array([*languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros((len(texts), len(labels)))
    has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    if languages and has_letters.any():
        ngrams = _Ngrams(texts.filter(has_letters), table.value.shape[1])
        log_probs = sum(
            np.add.reduceat(table.value[:, f], ngrams.firsts, axis=1)
            for f in ngrams.features
        )
        likelihoods = np.exp(
            (log_probs - log_probs.max(axis=0)) / len(_NGRAM_ORDERS)
        ).clip(_WORD_FLOOR)
        weights = ngrams.lengths[ngrams.words].astype(np.float32) / _WORD_BYTES
        evidence = _Evidence(
            likelihoods.take(ngrams.words, axis=1), weights, ngrams.bounds
        )
        selected_shares, full_shares = _select_languages(evidence, penalty)
        shares[has_letters, :-1], scores[has_letters, :-1] = (
            selected_shares.T,
            full_shares.T,
        )
    ranking = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, ranking, axis=1).round(4)
    is_present = shares > 0
    predictions = np.where(is_present[:, 0], ranking[:, 0], len(languages))
    mixture = pa.StructArray.from_arrays(
        [labels.take(ranking[is_present]), shares[is_present]], ["lang", "share"]
    )
    score = scores[np.arange(len(texts)), predictions].round(4).clip(0, 1)
    return [
        labels.take(predictions),
        score,
        lists(mixture, lengths_to_offsets(is_present.sum(axis=1))),
    ]


class _Ngrams:
    """Dictionary-encoded lowercase words of a text batch, and the n-grams of each distinct word.

    `features` holds one array per n-gram order, with a hashed n-gram for each position in a word,
    including its leading space. N-grams never extend past the word's trailing space.
    """

    def __init__(self, texts: pa.Array, feature_count: int):
        words = split_words(pc.utf8_lower(texts), LETTERS)
        encoded = words.strings().dictionary_encode()
        self.bounds = words.bounds
        self.words = encoded.indices.to_numpy()
        data, offsets = flatten_text_bytes(encoded.dictionary)
        self.firsts = offsets[:-1]
        self.lengths = np.diff(offsets)
        remaining = np.repeat(offsets[1:], self.lengths) - np.arange(len(data)) + 1
        ngrams = (
            sliding_uint64(b" " + data.tobytes())[:-1]
            & BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes = (
            mix64((ngrams & BYTE_MASKS[order]) << 8 | order) for order in _NGRAM_ORDERS
        )
        self.features = [(values % feature_count).view(np.int64) for values in hashes]


def _count_ngrams(
    feature_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(partial(np.zeros, feature_count))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language)).drop_null()
            for start, end in slice_by_size(
                pc.binary_length(texts).to_numpy(), 1 << 20
            ):
                ngrams = _Ngrams(texts[start:end], feature_count)
                occurrences = np.repeat(np.bincount(ngrams.words), ngrams.lengths)
                for features in ngrams.features:
                    counts[language.as_py()] += np.bincount(
                        features, occurrences, feature_count
                    )
    for language, frequencies in counts.items():
        features = np.flatnonzero(frequencies).astype(np.int32)
        columns = [pa.repeat(language, len(features)), features, frequencies[features]]
        yield pa.record_batch(columns, ["lang", "feature", "seen"])

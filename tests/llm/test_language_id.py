import math
import random
from collections import Counter
from itertools import combinations

import pytest

from podium.llm.language_id import fit_language_model, with_languages
from podium.sources.tables import literal_table
from tests.llm.corpora import create_documents_df, with_extra_columns

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka ti mo ru na se",
    "bb": "sch ein ber ü na se",
    "cc": "да ни ко ве ст",
}


def speak(chance, lang, words):
    syllables = SYLLABLES[lang].split()
    word_syllables = (
        chance.choices(syllables, k=chance.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def create_labelled_df(spark, rows):
    return literal_table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [(lang, speak(rng, lang, 80)) for lang in SYLLABLES for _ in range(30)]
    noisy_rows = [
        ("aa", speak(rng, "bb", 80)),
        (None, "zzz"),
        ("dd", None),
        ("dd", "12"),
        rows[0],
    ]
    return fit_language_model(
        with_extra_columns(
            create_labelled_df(spark, rows + noisy_rows), "feature", "seen"
        )
    )


def detect_languages(spark, model, texts):
    docs_df = with_extra_columns(
        create_documents_df(spark, list(enumerate(texts))), "score", "lang"
    )
    return with_languages(docs_df, model).orderBy("doc_id").collect()


def test_classifies_held_out_monolingual_texts(spark, model):
    rng = random.Random(7)
    labels = [*SYLLABLES] * 50
    rows = detect_languages(
        spark, model, [speak(rng, lang, 12).upper() for lang in labels]
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [list(map(tuple, row.languages)) for row in rows] == [
        [(lang, 1)] for lang in labels
    ]
    assert all(
        row.lang_pred == lang and 0.6 < row.score <= 1
        for row, lang in zip(rows, labels)
    )


@pytest.mark.parametrize(
    "words", [{"aa": 40, "bb": 200}, {"bb": 9000, "aa": 20_000, "cc": 200_000}]
)
def test_estimates_language_shares_over_full_multilingual_text(spark, model, words):
    parts = {
        lang: speak(random.Random(8), lang, count) + " "
        for lang, count in words.items()
    }
    text = "".join(parts.values())
    [row] = detect_languages(spark, model, [text])
    shares = {
        lang: len(part.encode()) / len(text.encode()) for lang, part in parts.items()
    }
    assert dict(row.languages) == pytest.approx(shares, abs=0.03)
    assert row.lang_pred == max(shares, key=shares.get)
    assert row.score == pytest.approx(max(shares.values()), abs=0.03)


def reference_language_shares(training: dict[str, str], text: str) -> dict[str, float]:
    """Search all language subsets and return the shares that maximise the penalised likelihood."""

    def extract_ngrams(word: str) -> list[tuple]:
        padded = f" {word} ".encode()
        return [
            (n, padded[i : i + n]) for n in (2, 3, 4) for i in range(len(padded) - 1)
        ]

    ngram_counts = {
        lang: Counter(g for w in training[lang].split() for g in extract_ngrams(w))
        for lang in training
    }
    totals = {lang: counts.total() for lang, counts in ngram_counts.items()}

    def compute_likelihoods(word: str) -> dict[str, float]:
        log_probs = dict.fromkeys(ngram_counts, 0.0)
        for ngram in extract_ngrams(word):
            lang_probs = {
                lang: ngram_counts[lang][ngram] / totals[lang] for lang in ngram_counts
            }
            background_prob = (sum(lang_probs.values()) + 2**-17) / (
                len(ngram_counts) + 1
            )
            for lang in ngram_counts:
                log_probs[lang] += (
                    math.log(0.99 * lang_probs[lang] + 0.01 * background_prob) / 3
                )
        return {
            lang: max(math.exp(log_p - max(log_probs.values())), 1e-6)
            for lang, log_p in log_probs.items()
        }

    words = [
        ((len(word.encode()) + 1) / 6, compute_likelihoods(word))
        for word in text.split()
    ]
    total_weight = sum(weight for weight, _ in words)
    fits = []
    for subset in (
        c
        for size in range(len(ngram_counts))
        for c in combinations(ngram_counts, size + 1)
    ):
        shares = dict.fromkeys(subset, 1 / len(subset))

        def mixture_likelihood(probs: dict[str, float]) -> float:
            return sum(shares[lang] * probs[lang] for lang in subset)

        for _ in range(100):
            gradients = {
                lang: sum(w * p[lang] / mixture_likelihood(p) for w, p in words)
                for lang in subset
            }
            shares = {
                lang: shares[lang] * gradients[lang] / total_weight for lang in subset
            }
        log_likelihood = sum(
            weight * math.log(mixture_likelihood(probs)) for weight, probs in words
        )
        fits.append(
            (log_likelihood - 2 * math.log(2 + total_weight) * len(subset), shares)
        )
    return max(fits, key=lambda fit: fit[0])[1]


def test_languages_and_shares_match_exhaustive_search(spark):
    rng = random.Random(11)
    training = {lang: speak(rng, lang, 600) for lang in SYLLABLES}
    word_counts = [[rng.choice([0, 0, 1, 4, 25]) for _ in SYLLABLES] for _ in range(40)]
    texts = [
        " ".join(map(speak, [rng] * 3, SYLLABLES, counts))
        for counts in word_counts
        if any(counts)
    ]
    rows = detect_languages(
        spark,
        fit_language_model(create_labelled_df(spark, list(training.items()))),
        texts,
    )
    for row, text in zip(rows, texts, strict=True):
        assert dict(row.languages) == pytest.approx(
            reference_language_shares(training, text), abs=0.002
        )
    assert {len(row.languages) for row in rows} == {1, 2, 3}


def test_model_size_is_bounded_with_hundreds_of_languages(spark):
    rows = [(f"l{n:03}", f"{chr(0x4E00 + n) * 3} " * 5) for n in range(250)]
    model = fit_language_model(create_labelled_df(spark, rows))
    assert model.log_probabilities.nbytes <= 64 << 20
    predictions = detect_languages(spark, model, [text for _, text in rows])
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in rows]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = detect_languages(
        spark, model, [None, "", " 12 !? 🙂 ½", "語", "x", "kati", "kati"]
    )
    assert [(row.lang_pred, row.score, row.languages) for row in rows[:3]] == [
        ("und", 0, [])
    ] * 3
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in rows[3:])
    assert rows[5][2:] == rows[6][2:] == detect_languages(spark, model, ["kati"])[0][2:]


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_labelled_df(spark, [("y", "same words"), ("x", "same words")])
    )
    assert [
        (r.lang_pred, r.score) for r in detect_languages(spark, tied_model, ["words"])
    ] == [("x", 0.5)]


def test_handles_empty_input_and_rejects_too_many_labels(spark, model):
    assert detect_languages(spark, model, []) == []
    [row] = detect_languages(
        spark, fit_language_model(create_labelled_df(spark, [])), ["kati"]
    )
    assert row.lang_pred == "und"
    with pytest.raises(ValueError):
        fit_language_model(
            create_labelled_df(spark, [("x", "a"), ("y", "b")]), model_bytes=2000
        )

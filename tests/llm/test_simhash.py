import random
from itertools import combinations, zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from podium.llm.revisions import compare_revisions
from podium.llm.simhash import (
    find_near_duplicate_pairs,
    count_neighbours,
    hamming_similarity,
    simhash,
)
from podium.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    uses_python_workers,
    sort_rows,
    with_extra_columns,
)

SPARK_HASH_SEED = 42


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words, bit_weights = (text or "").lower().encode().split(), np.zeros(64, int)
    for word, next_word in zip_longest(words, words[1:]):
        feature_hash = xxh64_intdigest(word, SPARK_HASH_SEED)
        feature_hash = (
            xxh64_intdigest(next_word, feature_hash) if next_word else feature_hash
        )
        weight = min(len(word), len(next_word or word), 16)
        bit_weights += [
            weight if feature_hash >> bit & 1 else -weight for bit in range(64)
        ]
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference(spark):
    rng = random.Random(11)
    rows = [(n, " ".join(generate_words(rng, n))) for n in (1, 2, 3, 40, 30_000)]
    rows += [*EDGE_CASE_ROWS, (900, None)]
    simhash_df = simhash(
        with_extra_columns(
            create_documents_df(spark, rows), "words", "hash", "fingerprint"
        )
    )
    assert not uses_python_workers(simhash_df)
    assert sort_rows(simhash_df.collect()) == sort_rows(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )


def test_edited_text_is_more_similar_than_unrelated_text(spark):
    rng = random.Random(12)
    base = generate_words(rng, 500)
    texts = map(
        " ".join, (base, apply_random_edits(rng, base, 3), generate_words(rng, 500))
    )
    simhash_df = simhash(create_documents_df(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    base_hash = F.lit(reference_simhash(" ".join(base)))
    identical, edited, unrelated = (
        row[0]
        for row in simhash_df.select(
            hamming_similarity(simhash_df.fingerprint, base_hash)
        ).collect()
    )
    assert identical == 1 and edited > 0.85 and unrelated < 0.7


@pytest.fixture(scope="module")
def clustered():
    rng = random.Random(13)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(240)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


def create_fingerprints_df(spark, values):
    return with_extra_columns(
        literal_table(spark, [(v,) for v in values], "fingerprint long"), "count"
    )


@pytest.mark.parametrize("radius, blocks", [(3, 6), (4, 5)])
def test_finds_each_near_duplicate_pair_once_with_split_buckets(
    spark, clustered, radius, blocks
):
    result_df = find_near_duplicate_pairs(
        create_fingerprints_df(spark, [*clustered, None]), radius, blocks, slice_size=8
    )
    pairs = ((a, b, distance(a, b)) for a, b in combinations(sorted(set(clustered)), 2))
    assert sort_rows(result_df.collect()) == sort_rows(
        pair for pair in pairs if pair[2] <= radius
    )


def test_neighbour_counts_include_exact_duplicates(spark, clustered):
    assert dict(
        count_neighbours(create_fingerprints_df(spark, [*clustered, None])).collect()
    ) == {
        fingerprint: sum(distance(fingerprint, other) <= 3 for other in clustered) - 1
        for fingerprint in clustered
    }


def test_empty_input(spark):
    assert find_near_duplicate_pairs(simhash(create_documents_df(spark, []))).isEmpty()


def test_compares_each_document_with_its_revision_and_next_document(spark):
    texts = [
        None,
        "",
        *(" ".join(generate_words(random.Random(n // 2), 80)) for n in range(6)),
    ]
    rows = list(zip([None, *range(7)], texts))
    result_df = compare_revisions(
        with_extra_columns(
            create_documents_df(spark, rows + rows[-1:]), "edited", "version"
        ),
        lambda docs, order: docs.selectExpr("*", "concat(text, ' the end') AS edited"),
    )
    all_texts = [*texts, *(f"{text or ''} the end" for text in texts)]
    fingerprints = dict(
        simhash(create_documents_df(spark, list(enumerate(all_texts)))).collect()
    )
    expected = [
        (
            doc_id,
            *(
                1 - distance(fingerprints[i], fingerprints[j]) / 64
                for j in (i + 8, (i + 1) % 8)
            ),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]
    actual = result_df.select("doc_id", "near_edited", "near_next").collect()
    assert sort_rows(actual) == sort_rows(
        expected + expected[-1:]
    ) and not uses_python_workers(result_df)

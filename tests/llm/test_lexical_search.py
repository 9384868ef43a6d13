import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from podium.llm.arrays import lengths_to_offsets
from podium.llm.frames import materialize
from podium.llm.lexical_index import build_index
from podium.llm.lexical_search import Segment, ranked_search, search
from podium.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    with_extra_columns,
)


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_top_k(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    total_terms = sum(terms.total() for _, terms in doc_terms)
    ranked = []
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    for item_id, text in set(queries):
        scores, query_terms = [], count_terms(text)
        for doc_id, terms in doc_terms:
            length_norm = 75 + 25 * terms.total() * len(doc_terms) // total_terms
            score = 0
            for term in query_terms.keys() & terms.keys():
                tf = terms[term]
                idf_ratio = (2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1)
                idf = math.floor(1000 * math.log(idf_ratio))
                score += (
                    query_terms[term]
                    * idf
                    * (10**9 * tf // (1000 * tf + 12 * length_norm))
                )
            scores.append((doc_id, score))
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        ranked += [
            (item_id, rank, *hit) for rank, hit in enumerate(scores[:k], 1) if hit[1]
        ]
    return ranked


def generate_skewed_text(rng: random.Random, num_words: int) -> str:
    return " ".join(f"w{int(2000 ** rng.random())}" for _ in range(num_words))


def create_queries_df(spark, rows):
    return literal_table(spark, rows, "item_id string, text string")


@pytest.mark.parametrize(
    "k, segment_bytes, block_bytes", [(20, 1 << 24, 1 << 20), (3, 2000, 4000)]
)
def test_ranking_matches_reference_across_segment_and_block_sizes(
    spark, k, segment_bytes, block_bytes
):
    rng = random.Random(9)
    docs = [
        (n, generate_skewed_text(rng, rng.randrange(1, 90)))
        for n in rng.sample(range(800), 400)
    ]
    docs += [(1500 - n, docs[0][1]) for n in range(200)] + [
        (2000, generate_skewed_text(rng, 50_000))
    ]
    docs += EDGE_CASE_ROWS
    queries = [
        (f"q{n}", generate_skewed_text(rng, n)) for n in [*range(1, 30), 200, 3000]
    ]
    queries += [("copy", docs[0][1].upper())] * 2 + [
        ("twice", "a,B"),
        ("twice", "Ünï 語_q ünï"),
    ]
    queries += [(None, "h h c"), ("null", None), ("empty", ""), ("unknown", "nowhere")]
    docs_df = with_extra_columns(create_documents_df(spark, docs), "id", "term")
    index_df = materialize(build_index(docs_df, segment_bytes=segment_bytes))
    queries_df = with_extra_columns(
        create_queries_df(spark, queries), "query", "score", "doc_id"
    )
    result_df = search(index_df, queries_df, k, block_bytes=block_bytes)
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_top_k(docs, queries, k)
    )


def test_incremental_index_matches_reference_and_rejects_duplicate_segments(
    spark, target
):
    rng = random.Random(3)
    docs = [(n, generate_skewed_text(rng, 40)) for n in range(120)]
    queries = [(f"q{n}", generate_skewed_text(rng, n)) for n in range(1, 9)]
    for batch in (docs[:70], docs[70:]):
        build_index(create_documents_df(spark, batch)).write.parquet(
            target, mode="append"
        )
    index_df = spark.read.parquet(target)
    queries_df = create_queries_df(spark, queries)
    assert sort_rows(search(index_df, queries_df).collect()) == sort_rows(
        reference_top_k(docs, queries, 20)
    )
    with pytest.raises(ValueError, match="segment twice"):
        search(index_df.union(index_df), queries_df)


def test_term_in_every_document_scores_zero_and_doc_positions_do_not_overflow(spark):
    docs_df = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "IF(id IN (5, 69000), 'all rare', 'all') AS text"
    )
    result_df = ranked_search(
        docs_df, create_queries_df(spark, [("common", "all"), ("both", "all rare")])
    )
    assert sort_rows(result_df.drop("score").collect()) == [
        ("both", 1, 5),
        ("both", 2, 69_000),
    ]


def test_groups_documents_by_term_mask_and_prunes_most_groups():
    rng = np.random.default_rng(2)
    has_term = rng.random((70, 3000)) < np.geomspace(0.6, 0.001, 70)[:, None]
    impacts = has_term * rng.integers(400, 600, has_term.shape)
    terms = np.arange(70)
    weights = np.arange(1, 71) ** 2
    postings = (
        lengths_to_offsets(has_term.sum(axis=1)),
        has_term.nonzero()[1],
        impacts[has_term],
    )
    segment = Segment(*postings, np.arange(3000))
    scores = weights @ impacts

    groups, upper_bounds = segment.mask_groups(terms, weights)
    masks = list(map(bytes, has_term.T))
    assert len(set(zip(masks, groups))) == len(set(masks)) == len(upper_bounds)
    assert np.array_equal(
        upper_bounds[groups], weights * impacts.max(axis=1) @ has_term
    )

    top_positions, top_scores = segment.best(terms, weights, 10)
    assert np.array_equal(top_positions, np.argsort(-scores, kind="stable")[:10])
    assert np.array_equal(top_scores, scores[top_positions]) and segment.scored < 150


def test_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "b")])
    queries_df = create_queries_df(spark, [("q", "a")])
    assert ranked_search(docs_df.limit(0), queries_df).isEmpty()
    assert ranked_search(docs_df, queries_df.limit(0)).isEmpty()

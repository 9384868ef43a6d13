import math
import random

import pytest

from podium.llm.substring_dedup import remove_repeated_passages
from podium.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_overlapping_documents,
    generate_words,
    sort_rows,
    with_extra_columns,
    with_duplicate_rows,
)


def reference_substring_dedup(rows, window_size):
    min_rank_by_window, tokenized_docs = {}, []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        rank = math.inf if doc_id is None else doc_id
        tokenized_docs.append((doc_id, rank, words, windows))
        for window in windows:
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for doc_id, rank, words, windows in tokenized_docs:
        duplicate_starts = [
            i for i, window in enumerate(windows) if min_rank_by_window[window] < rank
        ]
        removed = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def run_substring_dedup(spark, rows, window_size, **options):
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window_size, **options
    ).collect()
    return sort_rows(
        (r.doc_id, r.n_words, r.n_removed, (r.kept or "").encode().split())
        for r in result
    )


@pytest.mark.parametrize("width", [1, 7])
def test_matches_reference_with_skewed_minimisers_and_edge_cases(spark, width):
    rows = generate_overlapping_documents(3, 150) + EDGE_CASE_ROWS
    assert run_substring_dedup(spark, rows, width, pack_bytes=6000) == sort_rows(
        reference_substring_dedup(rows, width)
    )


def test_matches_reference_with_relayed_requests(spark, relays):
    rows = generate_overlapping_documents(18, 150) + EDGE_CASE_ROWS
    assert run_substring_dedup(spark, rows, 6, pack_bytes=700) == sort_rows(
        reference_substring_dedup(rows, 6)
    )


@pytest.mark.parametrize("relayed", [False, True])
def test_matches_reference_with_exchange_reuse_disabled(spark, request, relayed):
    if relayed:
        request.getfixturevalue("relays")
    rows = generate_overlapping_documents(16, 60)
    with temporary_settings(spark, {"spark.sql.exchange.reuse": "false"}):
        assert run_substring_dedup(spark, rows, 6, pack_bytes=1500) == sort_rows(
            reference_substring_dedup(rows, 6)
        )


def test_matches_reference_with_heavily_duplicated_rows(spark):
    rows = with_duplicate_rows(generate_overlapping_documents(17, 40)) + EDGE_CASE_ROWS
    assert run_substring_dedup(spark, rows, 6, pack_bytes=6000) == sort_rows(
        reference_substring_dedup(rows, 6)
    )


def test_long_and_periodic_texts(spark):
    long_doc_words = generate_words(random.Random(4), 70_000)
    rows = [
        (1, " ".join(long_doc_words[32_740:32_800] + ["x"] * 50)),
        (2, " ".join(long_doc_words + long_doc_words[:80])),
        (3, " ".join(long_doc_words[-50:] + ["y"] + long_doc_words[100:149])),
        (4, "x " * 40_000),
    ]
    assert run_substring_dedup(spark, rows, 50) == sort_rows(
        reference_substring_dedup(rows, 50)
    )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, " a b\nc "),
        (2, "Dear\tall,\n\na  b c\nbye \n"),
        (3, "a b c"),
        (4, None),
    ]
    docs_df = with_extra_columns(create_documents_df(spark, rows), "bucket", "n_words")
    result = remove_repeated_passages(docs_df, 3).orderBy("doc_id").collect()
    assert [
        (r.bucket, r.n_words, list(map(tuple, r.spans)), r.kept) for r in result
    ] == [
        ("bucket", 3, [], " a b\nc "),
        ("bucket", 6, [(2, 5)], "Dear\tall,\n\nbye \n"),
        ("bucket", 3, [(0, 3)], ""),
        ("bucket", 0, [], None),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, rows):
    assert run_substring_dedup(spark, rows, 50) == sort_rows(
        reference_substring_dedup(rows, 50)
    )

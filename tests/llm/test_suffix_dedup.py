import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.llm import minimisers
from podium.llm.packs import Packs
from podium.llm.suffix_dedup import bucket_pointers, remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_overlapping_documents,
    generate_words,
    sort_rows,
    with_extra_columns,
    with_duplicate_rows,
)


def reference_suffix_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if ngram_counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def run_suffix_dedup(spark, rows, width, **options):
    result = remove_repeated_bytes(
        create_documents_df(spark, rows), width, **options
    ).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), r.kept) for r in result
    )


@settings(deadline=None)
@given(
    st.text("ab\x00é", min_size=1, max_size=40), st.integers(1, 5), st.integers(1, 70)
)
def test_bucket_pointers_order_suffixes_by_prefix(pattern, repetitions, depth):
    text = (pattern * repetitions + "b" * depth).encode()
    suffixes = np.arange(0, len(text) - depth + 1, 1 + repetitions % 2)
    prefixes = [text[offset : offset + depth] for offset in suffixes]
    pointers = bucket_pointers(np.frombuffer(text, np.uint8), suffixes, depth)[suffixes]
    ranks = np.unique(pointers, return_inverse=True)[1]
    assert ranks.tolist() == [
        sorted(set(prefixes)).index(prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize("width", [3, 37])
def test_matches_reference_with_skewed_minimisers_and_edge_cases(spark, width):
    rows = generate_overlapping_documents(1, 150) + EDGE_CASE_ROWS
    assert run_suffix_dedup(spark, rows, width, pack_bytes=6000) == sort_rows(
        reference_suffix_dedup(rows, width)
    )


def test_packs_contain_at_most_two_copies_of_duplicate_rows(spark, monkeypatch):
    max_duplicate_counts = []

    def packs_spy(df, *args):
        max_duplicate_counts.append(
            df.groupBy("id", "text").count().agg({"count": "max"}).first()[0]
        )
        return Packs(df, *args)

    monkeypatch.setattr(minimisers, "Packs", packs_spy)
    rows = with_duplicate_rows(generate_overlapping_documents(18, 40)) + EDGE_CASE_ROWS
    assert run_suffix_dedup(spark, rows, 20, pack_bytes=6000) == sort_rows(
        reference_suffix_dedup(rows, 20)
    )
    assert max_duplicate_counts == [2]


def test_duplicate_rows_preserve_their_extra_columns(spark):
    docs = spark.range(50).selectExpr(
        "1L doc_id", "'abcd' text", "id heap", "map(1, id) deal"
    )
    result = remove_repeated_bytes(docs, 3, pack_bytes=1000).collect()
    assert sorted((r.heap, r.deal, r.kept) for r in result) == [
        (n, {1: n}, b"") for n in range(50)
    ]


def test_removes_repeats_within_long_and_periodic_documents(spark):
    long_text = " ".join(generate_words(random.Random(2), 40_000))
    rows = [
        (1, long_text + long_text[65_400:65_700]),
        (2, "a" * 100_000),
        (3, "c" * 200),
        (4, "d" * 201),
        (5, "x" + "éf" * 70),
    ]
    assert run_suffix_dedup(spark, rows, 200) == sort_rows(
        reference_suffix_dedup(rows, 200)
    )


def test_respects_document_boundaries_and_preserves_extra_columns(spark):
    docs = create_documents_df(spark, [(1, "aaab"), (2, "abcd"), (3, "xxbabxx")])
    docs = with_extra_columns(docs, "pack", "id", "others", "a.b", "kept", "SPANS")
    result = remove_repeated_bytes(docs, 3)
    assert result.columns == [
        "doc_id",
        "pack",
        "id",
        "others",
        "a.b",
        "n_bytes",
        "spans",
        "kept",
    ]
    assert {(r.pack, r["a.b"], len(r.spans)) for r in result.collect()} == {
        ("pack", "a.b", 0)
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert run_suffix_dedup(spark, rows, 200) == sort_rows(
        reference_suffix_dedup(rows, 200)
    )


def test_matches_reference_with_relayed_lookups_from_many_packs(spark, relays):
    rows = generate_overlapping_documents(19, 150) + EDGE_CASE_ROWS
    assert run_suffix_dedup(spark, rows, 20, pack_bytes=700) == sort_rows(
        reference_suffix_dedup(rows, 20)
    )

import random
import re

import pytest
from pyspark import Broadcast

from podium.llm.decontamination import with_contamination
from podium.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    sort_rows,
    with_extra_columns,
)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(rows, items, ngram_size):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(matched_positions), sorted_ids, bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def run_decontamination(spark, rows, items, ngram_size=13, **options):
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "row", "items", "digest"
    )
    benchmark_df = with_extra_columns(
        literal_table(spark, items, "item_id long, text string"), "doc_id"
    )
    result_df = with_contamination(docs_df, benchmark_df, ngram_size, **options).filter(
        "row = 'row'"
    )
    return sort_rows(
        result_df.select(
            "doc_id", "n_words", "n_hit", "items", "contaminated"
        ).collect()
    )


@pytest.mark.parametrize(
    "window, block_bytes", [(13, 1 << 20), (13, 1200), (13, 250), (2, 1 << 20)]
)
def test_matches_brute_force_reference(spark, window, block_bytes):
    rng = random.Random(14)
    items = [
        (n, " ".join(generate_words(rng, n, 4 if n > 4 else 40))) for n in range(35)
    ]
    items += [
        items[20],
        (None, "b, C; d"),
        (100, items[30][1]),
        (101, None),
        (102, "ÜNï 語"),
    ]
    rows = []
    for doc_id in range(120):
        leaked_words = rng.choice(items[:35])[1].upper().split()[rng.randrange(4) :]
        words = (
            generate_words(rng, doc_id % 3 * 150, 40)
            + leaked_words
            + generate_words(rng, doc_id % 2 * 60, 4)
        )
        rows.append((doc_id, rng.choice([" ", ", ", "_\n"]).join(words)))
    rows += [(200, " ".join(generate_words(rng, 40_000, 4))), *EDGE_CASE_ROWS]
    expected = sort_rows(reference_contamination(rows, items, window))
    assert (
        run_decontamination(spark, rows, items, window, block_bytes=block_bytes)
        == expected
    )


def test_flags_five_percent_overlap_and_does_not_match_across_documents(spark):
    rows = [(1, "x y" + " z" * 38), (2, "x y" + " z" * 39), (3, "z x"), (4, "y z")]
    assert run_decontamination(spark, rows, [(7, "X-y")]) == [
        (1, 40, 2, ["7"], True),
        (2, 41, 2, ["7"], False),
        (3, 2, 0, [], False),
        (4, 2, 0, [], False),
    ]


def test_broadcast_blocks_share_scans_and_are_destroyed_after_matches_are_materialized(
    spark, monkeypatch
):
    destroy_calls = []
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: destroy_calls.append(original_destroy(broadcast)),
    )
    # Produces six 10-byte blocks, several of which contain texts from both benchmark items.
    items = [(n % 2, f"w{n:02}") for n in range(12)]
    rows = [
        (1, " ".join(text for _, text in items)),
        (2, "w03 x"),
        (2, "w03 x"),
        (3, None),
    ]
    for blocks_per_scan, expected_destroy_count in [(6, 0), (4, 4)]:
        result = run_decontamination(
            spark, rows, items, block_bytes=10, blocks_per_scan=blocks_per_scan
        )
        assert result == sort_rows(reference_contamination(rows, items, 13))
        assert len(destroy_calls) == expected_destroy_count


def test_empty_tables(spark):
    assert run_decontamination(spark, [], [(1, "a")]) == []
    assert run_decontamination(spark, [(1, "a")], []) == [(1, 1, 0, [], False)]

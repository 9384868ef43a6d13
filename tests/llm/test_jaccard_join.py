import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.llm.jaccard_join import drop_near_duplicates, with_jaccard_groups
from podium.llm.occurrences import divide_skip
from podium.llm.parity_sketches import SketchTable, parity_sketch
from tests.helpers import track_shuffled_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    sort_rows,
    with_extra_columns,
)


def reference_jaccard_clusters(rows, threshold_percent, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    clusters, degrees = list(range(len(rows))), Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            degrees.update([i, j])
            clusters = [
                clusters[i] if cluster == clusters[j] else cluster
                for cluster in clusters
            ]
    for idx, (doc_id, _) in enumerate(rows):
        member_ids = [
            row[0]
            for row, c in zip(rows, clusters)
            if c == clusters[idx] and row[0] is not None
        ]
        yield doc_id, len(shingle_sets[idx]), min(member_ids, default=None), degrees[
            idx
        ]


def generate_near_duplicates(seed):
    """Generate edit chains, a large cluster near the threshold, exact duplicates and templated texts."""
    rng = random.Random(seed)
    base = generate_words(rng, 90)
    template = generate_words(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(130)]
    for _ in range(8):
        texts.append(generate_words(rng, rng.randrange(30, 120)))
        for _ in range(10):
            texts.append(apply_random_edits(rng, texts[-1], rng.randrange(3)))
    for _ in range(25):
        texts.append(template + generate_words(rng, rng.randrange(25)))
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [generate_words(rng, rng.randrange(1, 9), vocabulary=2) for _ in range(60)]
    return (
        list(zip(rng.sample(range(800), len(texts)), map(" ".join, texts)))
        + EDGE_CASE_ROWS
    )


def generate_templated_documents(num_docs, values):
    """Yield 120-word documents that differ only in 12 slots, each with `values` possible values."""
    rng = random.Random(num_docs)
    words = generate_words(random.Random(1), 120)
    for doc_id in range(num_docs):
        words[5::10] = (f"slot{slot}is{rng.randrange(values)}" for slot in range(12))
        yield doc_id, " ".join(words)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 999), max_size=150), min_size=1, max_size=6),
    st.data(),
)
def test_parity_sketch_distance_is_lower_bound_on_symmetric_difference(sets, data):
    *candidates, probe = sets = sorted(sets, key=len)
    sketches = [
        parity_sketch(np.array(list(members), np.uint64), 4 * len(members))
        for members in sets
    ]
    start, stop = sorted(data.draw(st.integers(0, len(candidates))) for _ in range(2))
    lower_bounds = SketchTable(pa.array(sketches)).least_differences(
        sketches[-1], start, stop
    )
    for i, lower_bound in zip(range(start, stop), lower_bounds, strict=True):
        flips = Counter(
            member % (8 * len(sketches[i])) for member in probe ^ candidates[i]
        )
        assert (
            lower_bound
            == sum(count % 2 for count in flips.values())
            <= len(probe ^ candidates[i])
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 15), min_size=1), st.integers(1, 4)),
        max_size=12,
    ),
    st.integers(1, 20),
    st.sets(st.integers(0, 15)),
)
def test_divide_skip_matches_brute_force_counts(posting_lists, min_count, excluded):
    eligible = [record for record in range(16) if record not in excluded]
    counts = [
        (r, sum(weight for records, weight in posting_lists if r in records))
        for r in eligible
    ]
    actual = divide_skip(
        [(sorted(records), weight) for records, weight in posting_lists],
        min_count,
        lambda start: next((record for record in eligible if record >= start), None),
    )
    assert list(actual) == [
        (record, count) for record, count in counts if count >= min_count
    ]


@pytest.mark.parametrize(
    "percent, width, shard_size, count_links",
    [(80, 5, 8, False), (80, 5, 8, True), (55, 2, 3, False)],
)
def test_matches_reference_with_small_shards(
    spark, percent, width, shard_size, count_links
):
    rows = generate_near_duplicates(percent)
    options = {
        "shard_size": shard_size,
        "count_links": count_links,
        "pack_bytes": 40_000,
    }
    result_df = with_jaccard_groups(
        create_documents_df(spark, rows), percent / 100, width, **options
    )
    expected = (
        row[: 3 + count_links]
        for row in reference_jaccard_clusters(rows, percent, width)
    )
    assert sort_rows(result_df.drop("text").collect()) == sort_rows(expected)


def test_matches_reference_with_relayed_requests(spark, relays):
    rows = generate_near_duplicates(80)
    result_df = with_jaccard_groups(
        create_documents_df(spark, rows), pack_bytes=2000
    ).drop("text")
    assert sort_rows(result_df.collect()) == sort_rows(
        row[:3] for row in reference_jaccard_clusters(rows, 80, 5)
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_matches_reference_for_templated_documents_with_few_similar_pairs(
    spark, count_links
):
    # Suffixes of up to 19 words make the set sizes span a boundary where the sketch width doubles.
    suffix = generate_words(random.Random(2), 20)
    rows = [
        (n, " ".join([text, *suffix[: n % 20]]))
        for n, text in generate_templated_documents(900, values=3)
    ]
    expected = list(reference_jaccard_clusters(rows, 80, 5))
    assert 50 < sum(degree > 0 for *_, degree in expected) < 800
    result_df = with_jaccard_groups(
        create_documents_df(spark, rows), shard_size=2, count_links=count_links
    )
    assert sort_rows(result_df.drop("text").collect()) == sort_rows(
        row[: 3 + count_links] for row in expected
    )


def test_shuffled_rows_scale_linearly_for_templated_documents(spark):
    def count_shuffled_rows(num_docs):
        with track_shuffled_rows(spark) as get_row_count:
            docs_df = create_documents_df(
                spark, list(generate_templated_documents(num_docs, values=8))
            )
            with_jaccard_groups(docs_df, shard_size=64).collect()
            return get_row_count()

    assert count_shuffled_rows(3600) < 4.6 * count_shuffled_rows(900)


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    long_doc_words = generate_words(random.Random(9), 150_000)
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A B\nC d e f g h"),
        (3, "a b c d e f g"),
        (4, "É b"),
        (5, "é b"),
        (5, "é b"),
        (7, " ".join(long_doc_words)),
        (6, " ".join(long_doc_words[20_000:])),
        (8, " ".join(long_doc_words[:100_000])),
        (None, "x"),
        (None, "x"),
        (9, None),
        (10, ""),
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "size", "digest", "row", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(
        deduplicated_df.select("doc_id", "component_id").collect()
    ) == sort_rows(
        (doc_id, "component_id") for doc_id in (1, 3, 4, 5, 6, 8, None, 9, 10)
    )


def test_empty_input(spark):
    assert with_jaccard_groups(create_documents_df(spark, [])).isEmpty()

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm.arrays import mix64
from podium.llm.packs import Frequencies, Packs
from tests.llm.corpora import create_documents_df, get_query_plan

# Each text lists numbers: one common to all rows, some shared with nearby rows, and one unique.
ROWS = [
    (n, " ".join(map(str, [1, *range(10 * n, 10 * n + 90), 10**6 + n])))
    for n in range(150)
]
NUM_PACKS = 47


@pytest.fixture
def counting():
    def hash_words(rows, _):
        return [mix64(np.array(" ".join(rows["text"].to_pylist()).split(), np.uint64))]

    def lookup_counts(rows, replies):
        counts = Frequencies.from_reply(replies[0], NUM_PACKS).of(*hash_words(rows, []))
        return [" ".join(rows["text"].to_pylist()).split(), counts]

    return hash_words, lookup_counts


def create_packs(spark, pack_bytes):
    docs_df = create_documents_df(spark, ROWS).toDF("id", "text")
    return Packs(docs_df, F.col("id"), NUM_PACKS * pack_bytes, pack_bytes)


@pytest.mark.parametrize("pack_bytes, relayed", [(50_000, False), (500, True)])
def test_every_pack_receives_global_counts(spark, counting, pack_bytes, relayed):
    (hash_words, lookup_counts), packs = counting, create_packs(spark, pack_bytes)
    assert (packs.count, packs.relayed) == (NUM_PACKS, relayed)
    actual = packs.apply(
        lookup_counts, "word string, seen int", [packs.census(hash_words)]
    ).collect()
    expected = Counter(word for _, text in ROWS for word in text.split())
    assert set(map(tuple, actual)) == set(expected.items())


def test_relays_reduce_fan_in_to_square_root_of_pack_count(spark, counting):
    def get_max_fan_in(pack_bytes):
        replies_df = create_packs(spark, pack_bytes).census(counting[0])
        return replies_df.groupBy("pack").count().agg(F.max("count")).first()[0]

    assert (get_max_fan_in(50_000), get_max_fan_in(500)) == (NUM_PACKS, 7)


def test_relay_reuses_shuffle_exchange_for_requests(spark, counting):
    replies_df = create_packs(spark, 500).census(counting[0])
    replies_df.collect()
    assert "ReusedExchange" in get_query_plan(replies_df)

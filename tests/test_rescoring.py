"""Test rescoring stored speeches with another lexicon. The lexicons used here are synthetic."""

import pytest

from podium.operators.joins import broadcast_if_small
from podium.plans.rescoring import rescore
from podium.plans.variants import get_stored_variant
from podium.reports.leaderboards import highest_joy
from podium.sources.store import TableStore
from podium.sources.tables import literal_table
from tests.datasets import write_tables
from tests.helpers import assert_rows_equal

ZERO_SCORES = (0.0,) * 5


def test_rescore_computes_lexicon_match_proportions_for_every_speech(
    spark, tmp_path, target
):
    texts = [
        "RAGE, rage2rage; мир!",
        "outrage and trust",
        None,
        "мир " * 50_000 + "Rage",
    ]
    speeches = [
        (n, 1 if n else 404, None, text, n or None) for n, text in enumerate(texts)
    ]
    source = write_tables(
        tmp_path / "source", speech=speeches, politician=[(1, "Ada", None)]
    )

    def run_rescore(*entries: tuple, output_path: str = target):
        lexicon_df = literal_table(spark, entries, "word string, emotion string")
        return rescore(spark, source, lexicon_df, output_path).drop(
            "speech_day", "party_name"
        )

    assert run_rescore(("trust", "fear")).filter("hit_count > 0").count() == 1
    entries = [("rage", "anger"), ("Rage", "anger"), ("МИР", "joy"), ("trust", "trust")]
    entries.append((None, "joy"))
    assert_rows_equal(
        run_rescore(*entries).selectExpr(
            "* EXCEPT (anger, joy)", "anger > 0", "joy > 0"
        ),
        [
            (0, 4, 4, None, *ZERO_SCORES[2:], True, True),
            (1, 3, 0, "Ada", *ZERO_SCORES[2:], False, False),
            (2, 0, 0, "Ada", *ZERO_SCORES[2:], False, False),
            (3, 50_001, 50_001, "Ada", *ZERO_SCORES[2:], True, True),
        ],
    )
    store = TableStore(spark, target)
    assert_rows_equal(store.read("speech"), [(*row[:-1], row[0]) for row in speeches])
    scores_df = store.read("speech_score").filter("id < 2")
    assert_rows_equal(scores_df, [(0, 0.75, 0.0, 0.0, 0.25, 0.0), (1, *ZERO_SCORES)])
    assert highest_joy(spark, target).first().average_joy == pytest.approx(
        1 / 3, abs=1e-4
    )
    assert get_stored_variant(store).shares
    with pytest.raises(ValueError, match="of its own"):
        run_rescore(*entries, output_path=f"{source}/")


def test_broadcasts_only_tables_within_size_limit(spark):
    words_df = spark.range(100).selectExpr("repeat('x', 1000) AS word")
    assert broadcast_if_small(words_df, max_bytes=100_000) is words_df
    assert broadcast_if_small(words_df, max_bytes=200_000) is not words_df

"""Test that appends enforce key and NOT NULL constraints at a cost that scales with batch size."""

from datetime import date
from math import nan

import pytest

from podium.operators.bloom import MAX_FILTER_BYTES, apply_bloom_filter
from podium.plans.append import append, append_rows
from podium.plans.dimensions import DimensionLoader
from podium.plans.enforcement import BatchValidationError, get_violations_table_name
from podium.plans.load import read_stored_speeches
from podium.quality.batches import check_batch
from podium.schema import TABLES
from podium.sources.store import TableStore
from podium.sources.tables import literal_table
from podium.warehouse import Warehouse, copy_warehouse
from tests.datasets import calendar_row, make_delivery_row, delivery
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    track_scanned_rows,
    track_shuffled_rows,
)

SCORES = (0.5, 0.0, 0.0, 0.0, 0.0)
DAY = date(2020, 3, 1)

# The existing duplicate (name, party) pair and orphaned foreign key must not fail later batches.
EXISTING_ROWS = {
    "party": [(1, "Red")],
    "date_dim": [calendar_row(1, DAY)],
    "politician": [(1, "Ada", 1), (2, "Twice", 1), (3, "Twice", 1), (4, "Free", None)],
    "speech_score": [(1, *SCORES)],
    "speech": [(1, 1, 1, "old", 1), (2, 77, None, None, None)],
}


def create_tables(spark, rows_by_table: dict[str, list]) -> dict:
    return {
        name: literal_table(spark, rows_by_table.get(name, []), TABLES[name].schema)
        for name in TABLES
    }


@pytest.fixture
def store(spark, target):
    return TableStore(
        spark,
        copy_warehouse(
            spark, Warehouse(create_tables(spark, EXISTING_ROWS).get), target
        ),
    )


def test_rejects_invalid_batch_atomically_and_commits_valid_batch_once(spark, store):
    valid_batch = {
        "party": [(2, "red")],
        "date_dim": [calendar_row(2, date(2020, 3, 2))],
        "politician": [(5, "Ada", 2), (6, "Free", None)],
        "speech_score": [(2, nan, *SCORES[1:])],
        "speech": [
            (3, 5, 2, "new", 2),
            (4, 2, 1, "shares a score", 1),
            (5, *[None] * 4),
        ],
    }
    violations = {
        "party": [(1, "Blue", ["primary_key (id)"]), (3, "Red", ["unique (name)"])],
        "date_dim": [(3, DAY, 1, 3, None, ["unique (date)", "not_null (year)"])],
        "politician": [
            (
                None,
                None,
                9,
                ["primary_key (id)", "not_null (name)", "foreign_key (party)"],
            ),
            (7, "Ada", 1, ["unique (name,party)"]),
            *[(8, "Ben", 2, ["primary_key (id)", "unique (name,party)"])] * 2,
        ],
        "speech_score": [
            (3, None, None, *SCORES[2:], ["not_null (anger)", "not_null (disgust)"])
        ],
        "speech": [
            (1, 8, 3, "parents at fault still count", 3, ["primary_key (id)"]),
            (6, 77, 1, "lost", 99, ["foreign_key (speaker)", "foreign_key (score_id)"]),
        ],
    }
    invalid_batch = {
        name: valid_batch[name] + [row[:-1] for row in violations[name]]
        for name in TABLES
    }
    with pytest.raises(
        BatchValidationError, match="3 rows of politician break a unique rule"
    ) as exc_info:
        append_rows(create_tables(spark, invalid_batch), store, "bad")
    assert list(exc_info.value.counts["politician"].values()) == [6, 3, 1, 3, 1]
    assert list(exc_info.value.counts["speech"].values()) == [5, 1, 0, 0, 1]
    reader = TableStore(spark, store.root)
    for name in TABLES:
        assert_rows_equal(reader.read(name), EXISTING_ROWS[name])
        assert_rows_equal(
            reader.read(get_violations_table_name(name, "bad")), violations[name]
        )

    for _ in range(2):
        assert (
            append_rows(create_tables(spark, valid_batch), store)["speech"][
                "rows_offered"
            ]
            == 3
        )
    for name in TABLES:
        assert_rows_equal(
            TableStore(spark, store.root).read(name),
            EXISTING_ROWS[name] + valid_batch[name],
        )


def test_rejection_does_not_trigger_redundant_scans(spark, store):
    def create_speeches_df(*range_args: int):
        return spark.range(*range_args).selectExpr(
            "id", "1L AS speaker", "1L AS speech_date", "'' AS text", "1L AS score_id"
        )

    append_rows({"speech": create_speeches_df(10, 20_010, 2)}, store)
    batch = create_tables(spark, {"party": EXISTING_ROWS["party"]}) | {
        "speech": create_speeches_df(10, 20_010)
    }
    with track_scanned_rows(spark) as scanned_rows, pytest.raises(
        BatchValidationError
    ) as exc_info:
        append_rows(batch, store, "overlap")
    assert list(exc_info.value.counts["speech"].values()) == [20_000, 10_000, 0, 0, 0]
    assert store.read(get_violations_table_name("speech", "overlap")).count() == 10_000
    # The batch is scanned five times: to write it, size the Bloom filter, populate it, count keys
    # and select violating rows. The existing ids and the violating ids are scanned once each.
    assert scanned_rows() == pytest.approx(5 * 20_000 + 2 * 10_000, abs=100)


@pytest.mark.parametrize(
    ("rows", "counts", "rule"),
    [
        ([(None,) * 5] * 2, [2, 2, 0, 0, 0], "primary_key (id)"),
        ([(7, 1, 1, None, 1)] * 3, [3, 3, 0, 0, 0], "primary_key (id)"),
        (
            [(7, None, 9, "", 1), (8, 1, 9, None, 1)],
            [2, 0, 0, 0, 2],
            "foreign_key (speech_date)",
        ),
    ],
)
def test_writes_violations_only_for_invalid_tables(spark, store, rows, counts, rule):
    with pytest.raises(BatchValidationError) as exc_info:
        append_rows(
            create_tables(spark, {"party": [(2, "")], "speech": rows}), store, "odd"
        )
    actual_counts = {
        name: list(table_counts.values())
        for name, table_counts in exc_info.value.counts.items()
    }
    assert actual_counts == dict.fromkeys(TABLES, [0] * 5) | {
        "party": [1, 0, 0, 0, 0],
        "speech": counts,
    }
    reader = TableStore(spark, store.root)
    violations_table = get_violations_table_name("speech", "odd")
    assert reader.tables == sorted([*TABLES, violations_table])
    assert_rows_equal(reader.read(violations_table), [(*row, [rule]) for row in rows])
    assert_rows_equal(reader.read("party"), EXISTING_ROWS["party"])


def test_batch_name_is_bound_to_contents_only_after_commit(spark, store):
    def append_parties(batch_name: str, *rows: tuple):
        return append_rows(
            {"party": create_tables(spark, {"party": rows})["party"]}, store, batch_name
        )

    with pytest.raises(ValueError, match="is reserved"):
        append_parties("load", (1, "Red"))
    with pytest.raises(BatchValidationError):
        append_parties("march", (1, "Red"))
    assert append_parties("march", (2, "Blue")) == append_parties("march", (2, "Blue"))
    with pytest.raises(ValueError, match="other rows"):
        append_parties("march", (3, "Green"))
    assert not any(append_parties("empty")["party"].values())
    assert_rows_equal(
        TableStore(spark, store.root).read("party"), [(1, "Red"), (2, "Blue")]
    )


def test_delivery_append_enforces_same_constraints(spark, store, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(DimensionLoader, "last_speech_id", lambda self: 1)
        with pytest.raises(
            BatchValidationError, match="1 rows of speech break a primary_key rule"
        ):
            append(delivery(spark, make_delivery_row(1)), store)
    assert read_stored_speeches(spark, store.root).count() == 2
    assert (
        append(delivery(spark, make_delivery_row(1)), store).checked["speech"][
            "rows_offered"
        ]
        == 1
    )


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 0])
def test_validation_shuffles_stored_speeches_only_without_bloom_filter(
    spark, filter_bytes
):
    def create_speeches_df(*range_args: int):
        null_exprs = (
            f"CAST(NULL AS {data_type}) {name}"
            for name, data_type in TABLES["speech"].columns.items()
        )
        return spark.range(*range_args).selectExpr("id", *list(null_exprs)[1:])

    empty_warehouse = Warehouse(create_tables(spark, {}).get)
    stored = empty_warehouse.replacing(speech=create_speeches_df(0, 600_000, 2))
    batch = empty_warehouse.replacing(
        speech=create_speeches_df(1, 600_000, 600).union(
            create_speeches_df(4000, 4005, 2)
        )
    )
    with track_shuffled_rows(spark) as shuffled_rows:
        counts, violations = check_batch(batch, stored, filter_bytes)
    assert list(counts["speech"].values()) == [1003, 3, 0, 0, 0]
    assert_rows_equal(violations["speech"].select("id"), [(4000,), (4002,), (4004,)])
    assert shuffled_rows() < 10_000 if filter_bytes else shuffled_rows() > 300_000


def test_bloom_filter_has_no_false_negatives_and_skips_oversized_broadcast(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 50)
    filtered_df = apply_bloom_filter(df, keys_df, 4000)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 50 = 0)", "count_if(id % 50 != 0)"
    ).first()
    assert true_positives == 4000 and false_positives < 600
    assert "Broadcast" not in get_executed_plan(
        apply_bloom_filter(spark.range(9), keys_df, 10**9)
    )

"""Test table publishing, scratch space and exports."""

from types import SimpleNamespace

import duckdb
import pytest

from podium.operators.execution import new_scratch_path
from podium.plans.addresses import reload_at_fixed_address
from podium.plans.append import append
from podium.plans.compaction import compact
from podium.plans.load import load, read_stored_speeches
from podium.plans.recovery import Stopped, FaultInjectingStore
from podium.plans.screening import MissingColumnsError
from podium.plans.variants import AS_IS
from podium.schema import TABLES
from podium.session import temporary_settings
from podium.sources.store import TableStore
from tests.datasets import make_delivery_row, delivery, write_tables
from tests.helpers import assert_rows_equal, collect_rows


def test_publish_makes_writes_visible_atomically(spark, target):
    writer = TableStore(spark, target)
    writer.append("numbers", spark.range(2))
    writer.append("numbers", spark.range(2, 3))
    writer.marks["batch"] = 4
    assert TableStore(spark, target).tables == []

    writer.publish()
    reader = TableStore(spark, target)
    writer.replace("numbers", spark.range(9, 10))
    writer.publish()
    assert reader.marks == {"batch": 4}
    assert_rows_equal(reader.read("numbers"), [(0,), (1,), (2,)])
    assert_rows_equal(TableStore(spark, target).read("numbers"), [(9,)])


def test_superseded_paths_exclude_current_and_pending_writes(spark, target):
    writer = TableStore(spark, target)
    writer.replace("numbers", spark.range(1))
    writer.publish()
    old_paths = writer.paths("numbers")
    writer.replace("numbers", spark.range(2))
    assert TableStore(spark, target).superseded_paths() == []
    writer.publish()
    assert TableStore(spark, target).superseded_paths() == old_paths


def test_publish_fails_on_concurrent_write_conflict(spark, target):
    first_writer = TableStore(spark, target)
    second_writer = TableStore(spark, target)
    first_writer.publish()
    with pytest.raises(RuntimeError, match="Another job"):
        second_writer.publish()


def test_rejects_invalid_names_schema_mismatches_and_unknown_tables(spark, target):
    store = TableStore(spark, target)
    store.append("numbers", spark.range(1))
    with pytest.raises(ValueError):
        store.append("numbers", spark.range(1).toDF("other"))
    with pytest.raises(ValueError):
        store.append("../outside", spark.range(1))
    with pytest.raises(LookupError):
        store.read("absent")


def test_compaction_preserves_rows_partitions_and_metadata(spark, target):
    store = TableStore(spark, target)
    for start in (0, 2):
        store.append("plain", spark.range(start, start + 2))
        store.append("parted", spark.range(start, start + 2), part="id % 2")
    store.marks["batch"] = 1
    store.publish()
    compact(store)

    compacted = TableStore(spark, target)
    assert len(compacted.paths("plain")) == len(compacted.paths("parted", [1])) == 1
    assert compacted.marks == {"batch": 1} and compacted.read("plain").count() == 4
    assert_rows_equal(compacted.read("parted", parts=[1]), [(1,), (3,)])


def test_compaction_recovers_from_failure_and_keeps_appends_idempotent(spark, target):
    deliveries = [
        delivery(spark, make_delivery_row(1, speaker=name)) for name in ("Ada", "Ben")
    ]
    for delivery_df in deliveries:
        append(delivery_df, TableStore(spark, target), AS_IS)
    expected = collect_rows(read_stored_speeches(spark, target))
    with pytest.raises(Stopped):
        compact(FaultInjectingStore(spark, target, before="speech"))
    file_counts = {
        row[0]: row[1:3] for row in collect_rows(compact(TableStore(spark, target)))
    }
    assert (
        file_counts["speech"]
        == file_counts["speech_score"]
        == file_counts["politician"]
        == (2, 1)
    )
    append(deliveries[0], TableStore(spark, target), AS_IS)
    assert_rows_equal(read_stored_speeches(spark, target), expected)


def test_compacted_files_are_near_target_size(spark, target):
    store = TableStore(spark, target)
    store.replace(
        "noise",
        spark.range(40_000).selectExpr("xxhash64(id) n"),
        maxRecordsPerFile=1000,
    )
    store.publish()
    assert_rows_equal(
        compact(store, file_bytes=100_000).drop("bytes_after"), [("noise", 40, 4)]
    )


def test_compaction_can_write_more_files_than_input_partitions(spark, target):
    store = TableStore(spark, target)
    store.replace(
        "noise", spark.range(80_000).selectExpr("xxhash64(id) n"), maxRecordsPerFile=500
    )
    store.publish()
    with temporary_settings(spark, {"spark.sql.files.openCostInBytes": 1}):
        [(_, _, file_count, total_bytes)] = compact(store, file_bytes=30_000).collect()
    assert 15_000 < total_bytes / file_count <= 30_000


def test_views_reflect_reloads_and_appends_but_not_failed_loads(
    spark, tmp_path, target
):
    source = write_tables(
        tmp_path / "source",
        party=[(1, "Old"), (2, "Unused")],
        politician=[(1, "Olga", 1)],
        speech=[
            (1, 1, None, "old", None),
            (2, 9, None, None, None),
            (3, None, None, None, None),
        ],
        scored_speeches=[
            make_delivery_row(1),
            make_delivery_row(2, "2020-03-03"),
            make_delivery_row(3, None, "Ben"),
        ],
    )
    expected = {"party": (2, 1, 1), "politician": (1, 1, 2), "speech": (3, 3, 2)}
    expected |= {"date_dim": (0, 0, 3), "speech_score": (0, 0, 2)}
    assert_rows_equal(
        reload_at_fixed_address(spark, source, target, "fixed"),
        [
            ("before", name, f"fixed.{name}", *counts[:2])
            for name, counts in expected.items()
        ]
        + [
            ("after", name, f"fixed.{name}", counts[2], 2)
            for name, counts in expected.items()
        ],
    )
    with pytest.raises(MissingColumnsError):
        load(spark.range(1), TableStore(spark, target), AS_IS)
    append(
        delivery(spark, make_delivery_row(1, text="new")),
        TableStore(spark, target),
        AS_IS,
    )
    speech_df = spark.newSession().table("fixed.speech")
    assert speech_df.columns == list(TABLES["speech"].columns)
    assert_rows_equal(speech_df.select("text"), [("Order!",), ("Order!",), ("new",)])


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")

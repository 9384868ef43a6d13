"""End-to-end CLI tests, from file ingestion to reports."""

import gzip
import json
from datetime import datetime

from podium.cli import main
from podium.reports.questions import ad_hoc_questions
from podium.schema import DELIVERY_SCHEMA, SPEECH
from podium.sources.store import TableStore
from tests.datasets import HEADER, RECORD, make_delivery_row, write_files, write_table
from tests.helpers import assert_rows_equal


def test_load_append_and_report(spark, tmp_path, target, capsys):
    input_dir = write_files(tmp_path, first=HEADER + RECORD * 2 + b"undated,Ben,Red\n")
    append_path = tmp_path / "extra.parquet"
    output_path = str(tmp_path / "output")
    write_table(append_path, [make_delivery_row(1, speaker="Cy")], DELIVERY_SCHEMA)

    assert main(["load", input_dir, target, "--format", "csv"]) == 0
    assert json.loads(capsys.readouterr().out)["rows_skipped"] == 1
    assert main(["append", str(append_path), target, "extra"]) == 0
    assert (
        main(
            [
                "report",
                target,
                "top_speakers",
                '--options={"k": 5}',
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path), [("Ada", "Red", 2), ("Cy", "Red", 1)]
    )

    assert main(["sql", target, "SELECT max(name) FROM politician"]) == 0
    assert "Cy" in capsys.readouterr().out
    query = "SELECT count(*) FROM politician WHERE name < :name"
    assert_rows_equal(ad_hoc_questions(spark, target, query, {"name": "C"}), [(2,)])


def test_rejected_input_prints_error_and_exits_nonzero(spark, tmp_path, target, capsys):
    input_dir = write_files(tmp_path, first=HEADER + b"undated,Ben,Red\n")
    assert main(["load", input_dir, target, "--format", "csv", "--strict"]) == 1
    assert "cannot be read" in capsys.readouterr().err
    assert (
        main(
            ["load", write_files(tmp_path, first=b"Date\n"), target, "--format", "csv"]
        )
        == 1
    )
    assert "refused first: missing_columns" in capsys.readouterr().err
    assert main(["report", target]) == 1


def test_quality_gate_period_filter_withdrawal_and_rollback(
    spark, tmp_path, target, capsys
):
    def run_cli(*command: str, exit_code: int = 0) -> str:
        assert main(command) == exit_code, command
        return "".join(capsys.readouterr())

    us_date_csv = HEADER + RECORD.replace(b"2020-03-01", b"03/04/2020")
    input_dir = write_files(
        tmp_path, **{"a.csv": HEADER + RECORD, "b.csv.gz": gzip.compress(us_date_csv)}
    )
    assert "b.csv.gz may be dated" in run_cli(
        "load", input_dir, target, "--format", "csv"
    )
    counts_path = tmp_path / "counts.parquet"
    lexicon_path = tmp_path / "words.parquet"
    write_table(
        counts_path, [make_delivery_row(1, scores=(9.0,) * 5, ref=1)], DELIVERY_SCHEMA
    )
    assert "joy distance 1.000" in run_cli(
        "load", str(counts_path), target, "--gated", exit_code=1
    )

    run_cli("arrange", target)
    assert "2020-03-01" not in run_cli("period", target, "2020-03-02", "2020-03-31")
    assert " 1|" in run_cli(
        "report", target, "total_speeches", "--period", "2020-03-04", "2020-03-04"
    )
    assert json.loads(run_cli("withdraw", target, "b.csv.gz")) == {
        "speeches_withdrawn": 1
    }
    run_cli("restore", target, "2")
    assert "as_is" in run_cli("loads", target) and " 2|" in run_cli(
        "report", target, "total_speeches"
    )

    write_table(
        tmp_path / "rows" / "speech.parquet", [(-1, 404, None, "", None)], SPEECH.schema
    )
    assert "foreign_key" in run_cli(
        "append-rows", f"{tmp_path}/rows", target, exit_code=1
    )
    write_table(lexicon_path, [("order", "fear")], "word string, emotion string")
    run_cli("rescore", target, str(lexicon_path), f"{tmp_path}/fearful")
    assert "1.0" in run_cli("report", f"{tmp_path}/fearful", "highest_fear")
    run_cli("upsert", str(counts_path), target, "--summarize")
    assert "9.0" in run_cli("summary", target)


def test_stream_processes_input_directory(spark, tmp_path, target, capsys):
    write_table(
        tmp_path / "arrivals" / "first.parquet", [make_delivery_row(1)], DELIVERY_SCHEMA
    )
    assert main(["stream", str(tmp_path / "arrivals"), target, "arrivals"]) == 0
    assert main(["tables", target]) == 0
    table_paths = json.loads(capsys.readouterr().out)["arrivals"]
    assert table_paths == TableStore(spark, target).paths("arrivals")
    assert_rows_equal(spark.read.parquet(*table_paths), [(None, 1, 1, 0, 0, None)])


def test_inbox_and_pair_streams(spark, tmp_path, target, capsys):
    inbox_dir = write_files(tmp_path, first=HEADER + RECORD, blank=b"")
    arrivals_dir = tmp_path / "arrivals"
    row = make_delivery_row(1, ref=9, received=datetime(2020, 3, 2))
    write_table(arrivals_dir / "first.parquet", [row], DELIVERY_SCHEMA)

    assert main(["check-files", inbox_dir]) == 0
    assert "empty" in capsys.readouterr().out
    assert main(["stream-inbox", inbox_dir, target]) == 0
    assert main(["stream-pairs", str(arrivals_dir), str(arrivals_dir), target]) == 0
    assert main(["upsert", str(arrivals_dir), target]) == 0

    store = TableStore(spark, target)
    assert [
        store.read(name).count() for name in ("speech", "pairs", "speech_versions")
    ] == [1] * 3

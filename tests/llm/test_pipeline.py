import random
from hashlib import sha256

import pytest

import corpus_pipeline
from podium.sources.tables import literal_table
from tests.datasets import write_table
from tests.llm.corpora import sort_rows, with_extra_columns
from tests.llm.test_language_id import speak

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus covering every stage; return its path and the expected output texts."""
    rng = random.Random(15)
    clean_text, passage, prefix, suffix, benchmark_text = (
        speak(rng, "aa", n) for n in (300, 60, 40, 45, 20)
    )
    long_text = speak(rng, "aa", 50_000)
    german_text = speak(rng, "bb", 50).replace(" ", "\n")
    rows = [
        (1, clean_text, "aa"),
        (2, "12 34 !!", "aa"),
        (3, None, "aa"),
        (4, "", None),
        (5, clean_text, "aa"),
        (6, f"{clean_text} kati", "aa"),
        (7, f"{prefix} {passage}", "aa"),
        (8, f"{passage}\n{suffix}", "aa"),
        (9, passage, "aa"),
        (10, f"mo {benchmark_text.upper()}?", "aa"),
        (11, german_text, "bb"),
        (11, german_text, "bb"),
        (None, long_text, None),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    write_table(
        data_dir / "documents.parquet",
        [(*row, None, None) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    write_table(
        data_dir / "benchmark.parquet",
        [(1, benchmark_text)],
        "item_id bigint, text string",
    )
    return str(data_dir), {
        1: clean_text,
        7: f"{prefix} {passage}",
        8: suffix,
        11: german_text,
        None: long_text,
    }


def test_each_stage_drops_expected_rows_and_ignores_extra_columns(spark, planted):
    data_dir, expected_texts = planted
    rows, ids_per_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet").collect(),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = with_extra_columns(
            literal_table(spark, rows, DOCUMENTS_SCHEMA),
            "score",
            "kept",
            "contaminated",
        )
        result_df = stage(spark, docs_df, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == DOCUMENTS_SCHEMA
        rows = result_df.collect()
        ids_per_stage.append(sorted(row.doc_id or 0 for row in rows))
    assert ids_per_stage == [
        [0, 1, 5, 6, 7, 8, 9, 10, 11, 11],
        [0, 1, 7, 8, 9, 10, 11],
        [0, 1, 7, 8, 10, 11],
        [0, 1, 7, 8, 11],
    ]
    assert {row.doc_id: row.n_chars for row in rows if row.n_chars} == {
        8: len(expected_texts[8])
    }


def test_end_to_end_run_encodes_retained_documents(spark, planted):
    data_dir, expected_texts = planted
    actual = (
        corpus_pipeline.run(spark, data_dir)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    expected = (
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, literal_table(spark, [], DOCUMENTS_SCHEMA), planted[0]
        ).isEmpty()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "kati mo"),
    (3, "kati mo"),
    (None, "ruse " * 30_000),
    (None, None),
]


@pytest.mark.parametrize(
    "stage, label, kept",
    [
        ("language_id", "aa", EDGE_CASE_ROWS[2:5]),
        ("language_id", None, EDGE_CASE_ROWS),
        ("jaccard_join", None, EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[4:]),
        ("substring_dedup", None, EDGE_CASE_ROWS),
        ("decontamination", None, EDGE_CASE_ROWS),
        ("bpe_encoding", None, EDGE_CASE_ROWS),
    ],
    ids=[
        "labelled",
        "unlabelled",
        "near duplicates",
        "passages",
        "benchmark",
        "tokens",
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, planted, stage, label, kept):
    docs_df = literal_table(
        spark, [(*row, label, None, None) for row in EDGE_CASE_ROWS], DOCUMENTS_SCHEMA
    )
    docs_df = with_extra_columns(
        docs_df, "languages", "kept", "n_words", "token_ids", "decoded"
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, planted[0])
    digest_expr = (
        "sha2(nvl(text, ''), 256)" if "text" in result_df.columns else "decoded_sha256"
    )
    expected = (
        (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in kept
    )
    assert sort_rows(
        result_df.selectExpr("doc_id", digest_expr).collect()
    ) == sort_rows(expected)


def test_keeps_language_with_two_labels_and_drops_evenly_mixed_text(spark, planted):
    rng = random.Random(16)
    labels = ["aa", "aa-GB", "bb"] * 100
    rows = [(n, speak(rng, label[:2], 150), label) for n, label in enumerate(labels)]
    rows.append((-1, f"{speak(rng, 'aa', 100)} {speak(rng, 'bb', 85)}", None))
    docs_df = literal_table(
        spark, [(*row, None, None) for row in rows], DOCUMENTS_SCHEMA
    )
    result_df = corpus_pipeline.keep_identified_languages(spark, docs_df, planted[0])
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(300))

"""Test the queries on the sample tables against brute-force reference implementations."""

import html
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from podium.llm import duckdb_sql, queries
from podium.llm.html_extraction import main_text
from podium.llm.merkle import LEAF_FIELDS
from podium.sources.tables import read_table
from tests.datasets import write_table
from tests.helpers import (
    query_rows,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
)
from tests.llm import (
    test_bpe,
    test_decontamination,
    test_jaccard_join,
    test_merkle,
    test_substring_dedup,
    test_suffix_dedup,
    test_token_counts,
)


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


@pytest.fixture(scope="module")
def docs(sample):
    return read(sample, "documents", "doc_id", "text")


def test_token_round_trip(spark, sample, docs):
    encoded = (
        (doc_id, test_bpe.reference_token_ids(text), text) for doc_id, text in docs
    )
    assert_rows_equal(
        queries.token_round_trip(spark, sample),
        [
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
            for doc_id, ids, text in encoded
        ],
    )


def test_archive_round_trip(spark, sample, tmp_path):
    pages = read(sample, "pages", "page_id", "html", "url")
    pages += [((-1) ** n * (9000 + n), pages[n % 7][1], "copy") for n in range(20)]
    pages += [(8000 + n, [None, "é" * 49, "é" * 50][n % 3], "small") for n in range(6)]
    write_table(
        tmp_path / "pages.parquet", pages, "page_id bigint, html string, url string"
    )
    first_id_by_payload, expected = {}, []
    for page_id, page, url in sorted(pages):
        payload = (page or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append((page_id, len(payload), digest(payload), *record, url))
    assert_rows_equal(queries.archive_round_trip(spark, str(tmp_path)), expected)


def test_held_out_languages(spark, sample):
    labels = dict(read(sample, "documents", "doc_id", "lang"))
    rows = queries.held_out_languages(spark, sample).collect()
    held_out = {doc_id: crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels}
    assert {row.doc_id: row.held_out for row in rows} == held_out
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.9 * len(is_correct)


def test_near_duplicate_groups(spark, sample, docs):
    expected = [
        row[:3] for row in test_jaccard_join.reference_jaccard_clusters(docs, 80, 5)
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, sample), expected)


def test_main_texts(spark, sample):
    expected = []
    for page_id, url, page in read(sample, "pages", "page_id", "url", "html"):
        article = re.sub(
            "<[^>]*>", " ", page[page.index("<article>") : page.index("</article>")]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.main_texts(spark, sample), expected)


def test_main_text_is_unchanged_without_semantic_tags_and_classes(sample):
    for (page,) in read(sample, "pages", "html"):
        stripped_page = re.sub(
            ' class="[^"]*"', "", re.sub("<(/?)(nav|article|footer)>", r"<\1div>", page)
        )
        assert main_text(stripped_page) == main_text(page) != ""


def test_chat_digests(spark, sample):
    conversations, expected = defaultdict(list), []
    turns_sql = (
        "SELECT conv_id, role, ifnull(text, '') FROM conversations ORDER BY turn"
    )
    for conv_id, *turn in query_rows(sample, turns_sql):
        conversations[conv_id].append(turn)
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    digests_df = queries.chat_digests(read_table(spark, sample, "conversations"))
    assert_rows_equal(digests_df.drop("formatted_chars", "n_examples"), expected)


def test_benchmark_overlap(spark, sample, docs):
    reference = test_decontamination.reference_contamination(
        docs, read(sample, "benchmark", "item_id", "text"), 13
    )
    assert_rows_equal(
        queries.benchmark_overlap(spark, sample),
        [
            (*counts, len(items), digest(",".join(items)), contaminated)
            for *counts, items, contaminated in reference
        ],
    )


def test_repeated_bytes(spark, sample, docs):
    reference = test_suffix_dedup.reference_suffix_dedup(docs, 200)
    assert_rows_equal(
        queries.repeated_bytes(spark, sample),
        [
            (doc_id, size, size - len(retained), len(spans), digest(retained))
            for doc_id, size, spans, retained in reference
        ],
    )


def test_repeated_passages(spark, sample, docs):
    reference = test_substring_dedup.reference_substring_dedup(docs, 50)
    expected = [
        (*counts, digest(b" ".join(retained))) for *counts, retained in reference
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample), expected)


def test_token_counts_of_documents(spark, sample, docs):
    count_tokens = test_token_counts.library_count("word_bpe_49k.json")
    counts = ((doc_id, len(text.encode()), count_tokens(text)) for doc_id, text in docs)
    assert_rows_equal(
        queries.token_counts(spark, sample), [(*row, row[2] > 2048) for row in counts]
    )


def test_verify_corpus_copy(spark, sample):
    root, entries = test_merkle.reference_root_and_proofs(
        read(sample, "documents", *LEAF_FIELDS), 16
    )
    docs_df = read_table(spark, sample, "documents")
    assert_rows_equal(
        queries.verify_corpus_copy(docs_df, docs_df),
        [
            (
                row[0],
                leaf,
                subroot,
                root,
                digest("".join(map("".join, proof))),
                root,
                True,
            )
            for row, _, leaf, subroot, proof in entries
        ],
    )


def test_best_matches(spark, sample):
    assert_matches_sql(
        queries.best_matches(spark, sample), sample, duckdb_sql.BEST_MATCHES_SQL
    )

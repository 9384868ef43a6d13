"""Queries that run the corpus operators on a directory of tables and hash large outputs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import bpe, merkle, warc
from podium.llm.chat import masked_text, parse_turns, build_prefix_examples
from podium.llm.decontamination import with_contamination
from podium.llm.html_extraction import with_main_text
from podium.llm.jaccard_join import with_jaccard_groups
from podium.llm.language_id import fit_language_model, with_languages
from podium.llm.lexical_search import ranked_search
from podium.llm.substring_dedup import remove_repeated_passages
from podium.llm.suffix_dedup import remove_repeated_bytes
from podium.llm.token_counts import TokenizerFile, with_token_counts
from podium.operators.execution import new_scratch_path
from podium.operators.totals import aggregate
from podium.sources.tables import read_table

_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_WORD_TOKENIZER = "word_bpe_49k.json"


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's `token_ids`, with SHA-256 digests of the IDs and the decoded bytes.

    The multilingual vocabulary is read from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
    """
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabulary = bpe.Vocabulary.from_rank_file(vocab_dir / _RANK_FILE)
    return bpe.encode(docs, vocabulary, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document."""
    return tokenize_documents(
        read_table(spark, source, "documents"), tokenizer_dir
    ).drop("token_ids")


def archive_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files (in scratch space by default), then re-read and index them."""
    target = target or new_scratch_path(spark, "archives")
    written = warc.write_warc(read_table(spark, source, "pages"), target)
    return warc.build_payload_index(warc.read_warc(spark, target), expected=written)


def held_out_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train a language ID model on two thirds of the documents and run it on all of them."""
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    docs = read_table(spark, source, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_languages(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "array_join(languages.lang, ',') AS languages",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents, using five-word shingles and a Jaccard threshold of 0.8."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return with_jaccard_groups(docs).select("doc_id", "n_shingles", "component_id")


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_table(spark, source, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation's turns (parsed from its last example) and all its loss-span text."""
    examples = build_prefix_examples(turns)
    return _digest_examples(examples.filter("NOT spread")).union(
        _digest_examples(examples.filter("spread"))
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and report per-document statistics."""
    return remove_repeated_bytes(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 50-word passages, keeping each in its first document, and report statistics."""
    kept_text = F.coalesce("kept", F.lit(""))
    normalized_text = F.trim(F.regexp_replace(kept_text, r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and word-level tokens, and flag those over the token limit."""
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    docs = read_table(spark, source, "documents")
    counts = with_token_counts(docs, TokenizerFile.read(vocab_dir / _WORD_TOKENIZER))
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} AS over_limit"
    )


def verify_corpus_copy(docs: DataFrame, copied_docs: DataFrame) -> DataFrame:
    """Build the Merkle manifest of a corpus and verify every row of a copy against it."""
    siblings_expr = (
        "array_join(transform(proof, step -> concat(step.before, step.after)), '')"
    )
    return merkle.verify(copied_docs, merkle.build_manifest(docs)).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def best_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    return ranked_search(
        *(read_table(spark, source, name) for name in ("documents", "benchmark"))
    )


def _digest_examples(examples: DataFrame) -> DataFrame:
    parsed = examples.select(
        "conv_id",
        "example",
        F.length("text").alias("chars"),
        masked_text(examples.text, examples.loss_start, examples.loss_end).alias(
            "reply"
        ),
        F.when(examples.complete, parse_turns(examples.text)).alias("turns"),
    )
    transcript_expr = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return aggregate(
        parsed,
        ["conv_id"],
        "bigint(max(array_size(turns))) AS n_turns",
        f"max(sha2({transcript_expr}, 256)) AS turns_sha256",
        "array_join(sort_array(collect_list(struct(example, reply))).reply, '') AS loss",
        "sum(chars) AS formatted_chars",
        "count(*) AS n_examples",
    ).selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )

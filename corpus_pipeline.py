"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes the previous stage's output and the directory containing the other tables.
It reads the five document columns and ignores any others. `lang`, `source` and `n_chars` are
nullable and are passed through. Empty input produces empty output. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.decontamination import with_contamination
from podium.llm.frames import materialize
from podium.llm.jaccard_join import drop_near_duplicates
from podium.llm.language_id import fit_language_model, with_languages
from podium.llm.queries import tokenize_documents
from podium.llm.substring_dedup import remove_repeated_passages
from podium.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Minimum share of a document that must be in its primary language. This allows quotations in
# another language but filters out evenly mixed texts.
MIN_LANGUAGE_SHARE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or are not mostly in one known language.

    Shares are computed over the languages selected for the document, so near-identical languages
    do not split the share. The model is trained on the labelled documents. If there are none,
    all documents are kept. Duplicate rows are kept or dropped together.
    """
    docs = docs.select(COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    primary_share = F.get("languages", 0).share
    return (
        with_languages(docs, model)
        .filter(primary_share >= MIN_LANGUAGE_SHARE)
        .select(COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Null ids sort last. Documents without words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id.

    Documents with every word removed are dropped, and `n_chars` is recomputed for shortened ones.
    The rest, including null and empty texts, are unchanged. Null ids sort last, and rows with the
    same id are not deduplicated against each other.
    """
    deduped_df = remove_repeated_passages(docs.select(COLUMNS))
    n_chars = F.expr("IF(n_removed = 0, n_chars, length(kept))")
    remaining_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return remaining_df.withColumns({"text": F.col("kept"), "n_chars": n_chars}).select(
        COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    flagged_df = with_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded bytes.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    return tokenize_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

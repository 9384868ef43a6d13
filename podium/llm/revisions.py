"""Measure how much a revision changes a document's SimHash, relative to an unrelated document.

The next document in ID order is the unrelated baseline. Only built-in Spark functions are used.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import materialize
from podium.llm.simhash import count_neighbours, hamming_similarity, simhash
from podium.operators.joins import lookup_join
from podium.operators.ordering import running_total
from podium.operators.totals import aggregate

# `version` is a hash of the text, used to distinguish and order rows with the same ID.
KEY = ["doc_id", "version"]
NEXT_KEY = ["next_id", "next_version"]


def compare_revisions(
    docs: DataFrame, revise: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Return each document's fingerprints before and after a revision, with similarity scores.

    `revise` adds an `edited` column to the documents. It also receives their ordering: each `KEY`
    with its `NEXT_KEY` (wrapping around at the end) and its `n_chars`. `n_near` counts the other
    documents within Hamming distance 3 of the original.

    Null text is treated as empty, and null IDs sort first. Duplicate rows appear once in the
    ordering but are preserved in the output. Other columns are ignored. Empty input produces
    empty output.
    """
    docs = docs.selectExpr("doc_id", "nvl(text, '') AS text")
    docs = docs.withColumn("version", F.xxhash64("text"))
    ordering = _with_next_key(
        materialize(docs.selectExpr(*KEY, "bigint(length(text)) AS n_chars").distinct())
    )
    edited_docs = revise(docs, ordering)
    texts = edited_docs.selectExpr(
        *KEY, "stack(2, false, text, true, edited) AS (is_edited, text)"
    )
    fingerprints = aggregate(
        simhash(texts, [*KEY, "is_edited"]),
        KEY,
        "max(fingerprint) FILTER (WHERE NOT is_edited) AS fingerprint",
        "max(fingerprint) FILTER (WHERE is_edited) AS edited",
    )
    digests = edited_docs.selectExpr(*KEY, "sha2(edited, 256) AS edited_sha256")
    doc_hashes = materialize(lookup_join(digests, fingerprints, KEY))
    next_fingerprints = (
        doc_hashes.select(*KEY, "fingerprint").distinct().toDF(*NEXT_KEY, "next")
    )
    comparisons = lookup_join(
        lookup_join(doc_hashes, ordering, KEY), next_fingerprints, NEXT_KEY
    )
    return lookup_join(
        comparisons, count_neighbours(doc_hashes), ["fingerprint"]
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.format_string("%016x", "edited").alias("edited_fingerprint"),
        hamming_similarity(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        hamming_similarity(F.col("fingerprint"), F.col("next")).alias("near_next"),
        "n_near",
    )


def _with_next_key(sizes: DataFrame) -> DataFrame:
    ranked = materialize(
        running_total(sizes.withColumn("corpus", F.lit(0)), ["corpus"], KEY, "1")
    )
    next_keys = ranked.selectExpr(*KEY, "pmod(earlier - 1, total)").toDF(
        *NEXT_KEY, "earlier"
    )
    return materialize(
        ranked.join(next_keys, "earlier").select(*KEY, *NEXT_KEY, "n_chars")
    )

"""Retrieve the top-k documents for a batch of queries using BM25 with integer arithmetic.

Within each index segment, documents are grouped by presence mask: a bitmap of the query terms they
contain. The sum of those terms' maximum scores is an upper bound on a document's score. Masks are
scored in descending order of that bound, and the search terminates early once the bound falls
below the current k-th best score. The result is exact.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import lengths_to_offsets, run_offsets, flatten_text_bytes
from podium.llm.frames import named, materialize, sanitize_utf8
from podium.llm.lexical_index import (
    DOCUMENT_LIST_TERM,
    FREQUENCY,
    PLACE,
    build_index,
    extract_terms,
)
from podium.operators.ranking import top_k
from podium.operators.totals import aggregate

_MASK_BITS = 64
_LOOKUP_BATCH_SIZE = 1 << 20
_SEARCHES_PER_TASK = 8


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = 20, **search_options
) -> DataFrame:
    """Build a temporary index of `docs` with `build_index` and run `search` against it."""
    return search(materialize(build_index(docs)), items, k, **search_options)


def search(
    index: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_column: str = "item_id",
    text_column: str = "text",
    saturation_tenths: int = 12,
    length_percent: int = 25,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return each item's top `k` hits in a persisted index: `item_id`, `rank`, `doc_id`, `score`.

    Given N indexed documents with L terms in total, a term with document frequency df has the IDF
    weight floor(1000 ln((2N + 2) / (2df + 1))). With b = `length_percent` and
    s = `saturation_tenths`, a document of n terms has the length norm m = 100 - b + bnN div L. Each
    query term, including repeats, with term frequency tf in the document adds
    weight * (10^9 tf div (1000 tf + sm)) to its score.

    Only positive scores are returned. Ties are broken by ascending `doc_id`, nulls last. Items with
    null text or no matches produce no rows. Duplicate items are searched once, and different texts
    with the same id are ranked separately. Other columns are ignored. Either input may be empty.
    Items of any length and number are processed in blocks of `block_bytes`, and are never
    truncated or collected to the driver.
    """
    if (
        k < 1
        or block_bytes < 1
        or saturation_tenths < 0
        or not 0 <= length_percent <= 100
    ):
        raise ValueError(
            "k and the block size are positive, and the score's settings in range"
        )
    spark = index.sparkSession
    sum_exprs = (f"coalesce(sum({name}), 0)" for name in ("documents", "occurrences"))
    doc_lists = index.filter(index.term == DOCUMENT_LIST_TERM)
    count_args = ("*", "DISTINCT segment")
    index_stats = doc_lists.selectExpr(
        *sum_exprs, *(f"count({arg})" for arg in count_args)
    )
    num_docs, num_tokens, num_segments, num_distinct_segments = index_stats.first()
    if num_distinct_segments < num_segments:
        raise ValueError(
            "The index holds a segment twice; append each part of it only once"
        )
    queries = items.select(named(id_column), sanitize_utf8(text_column)).toDF(
        "item_id", "text"
    )
    queries = materialize(
        queries.distinct().withColumn("query", F.monotonically_increasing_id())
    )
    (query_bytes,) = queries.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    num_blocks = query_bytes // block_bytes + 1

    query_terms = materialize(
        _query_terms_by_block(index, queries, num_docs, num_blocks)
    )
    num_searches = num_segments * num_blocks
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        ceil(num_searches / _SEARCHES_PER_TASK),
    )
    postings = index.join(query_terms, "term").repartition(
        num_partitions, "segment", "block"
    )

    def compute_damping(doc_length: int) -> int:
        relative_length = length_percent * doc_length * num_docs // num_tokens
        return saturation_tenths * (100 - length_percent + relative_length)

    search_segment = partial(_search_segment, k, compute_damping)
    segment_hits = postings.groupBy("segment", "block").applyInArrow(
        lambda rows: search_segment(rows), "query long, doc_id long, score long"
    )
    top_hits = top_k(segment_hits, ["query"], ["score DESC", "doc_id NULLS LAST"], k)
    return top_hits.join(queries, "query").selectExpr(
        "item_id", "place AS rank", "doc_id", "score"
    )


class Segment:
    """Per-term posting lists of ascending document ordinals (`places`) and their impact scores.

    The postings of term t span `offsets[t]` to `offsets[t + 1]`. Score ties go to the document
    with the lower `precedence`. `scored` counts the documents that have been evaluated.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        places: np.ndarray,
        impacts: np.ndarray,
        precedence: np.ndarray,
    ):
        self._offsets = offsets
        self._places = places
        self._impacts = impacts
        self._precedence = precedence
        self._size = len(precedence)
        self.scored = 0
        self._highest = np.maximum.reduceat(impacts, offsets[:-1])
        self._keys = (
            np.repeat(np.arange(len(offsets) - 1) * self._size, np.diff(offsets))
            + places
        )

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ordinals and scores of the top `k` documents for the weighted terms."""
        groups, bounds = self.mask_groups(terms, weights)
        order = np.argsort(-bounds)
        queue = np.argsort(order.argsort()[groups])
        starts = lengths_to_offsets(np.bincount(groups)[order])
        bounds = bounds[order]
        ordinals = queue[:0]
        scores = bounds[:0]
        next_group = 0
        min_score = 1
        # A mask whose bound equals the k-th score is still evaluated, as it may win the tie-break.
        while next_group < (
            num_candidate_groups := np.count_nonzero(bounds >= min_score)
        ):
            end_group = min(num_candidate_groups, 2 * next_group + k)
            candidates = np.sort(queue[starts[next_group] : starts[end_group]])
            ordinals = np.append(ordinals, candidates)
            scores = np.append(scores, self._scores(candidates, terms, weights))
            top_indices = np.lexsort((self._precedence[ordinals], -scores))[
                : np.count_nonzero(scores)
            ][:k]
            ordinals = ordinals[top_indices]
            scores = scores[top_indices]
            next_group = end_group
            min_score = scores[-1] if len(scores) == k else 1
        return ordinals, scores

    def mask_groups(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's mask group id and each group's score upper bound.

        Groups are refined one machine word of terms at a time, so masks can be of any length.
        """
        groups = np.zeros(self._size, np.int64)
        bounds = np.zeros(1, np.int64)
        max_scores = weights * self._highest[terms]
        for start in range(0, len(terms), _MASK_BITS):
            chunk = slice(start, start + _MASK_BITS)
            masks = np.zeros(self._size, "<u8")
            for bit, term in enumerate(terms[chunk].tolist()):
                masks[self._places[self._offsets[term] : self._offsets[term + 1]]] |= (
                    1 << bit
                )
            unique_masks, mask_ids = np.unique(masks, return_inverse=True)
            bits = np.unpackbits(
                unique_masks[:, None].view(np.uint8),
                1,
                len(max_scores[chunk]),
                "little",
            )
            group_keys, groups = np.unique(
                groups * len(unique_masks) + mask_ids, return_inverse=True
            )
            parent_groups, group_mask_ids = np.divmod(group_keys, len(unique_masks))
            bounds = bounds[parent_groups] + (bits @ max_scores[chunk])[group_mask_ids]
        return groups, bounds

    def _scores(
        self, places: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(places), np.int64)
        step = _LOOKUP_BATCH_SIZE // len(places) + 1
        for start in range(0, len(terms), step):
            keys = terms[start : start + step, None] * self._size + places
            indices = np.searchsorted(self._keys, keys) % len(self._keys)
            scores += weights[start : start + step] @ (
                self._impacts[indices] * (self._keys[indices] == keys)
            )
        self.scored += len(places)
        return scores


def _query_terms_by_block(
    index: DataFrame, queries: DataFrame, num_docs: int, num_blocks: int
) -> DataFrame:
    """Group queries and their weights by block and term, adding a document list row per block."""
    query_terms = queries.select(
        "query", F.explode(extract_terms(F.col("text"))).alias("term")
    )
    query_terms = materialize(
        aggregate(query_terms, ["query", "term"], "count(*) AS repeats")
    )
    idf_expr = (
        f"floor(1000 * ln({2 * num_docs + 2}D / (2 * sum(documents) + 1))) AS weight"
    )
    weights = aggregate(
        index.join(query_terms.select("term").distinct(), "term"), ["term"], idf_expr
    )
    weighted_terms = query_terms.join(materialize(weights.filter("weight > 0")), "term")
    block_terms = weighted_terms.selectExpr(
        "*", f"pmod(xxhash64(query), {num_blocks}) AS block"
    )
    queries_expr = "collect_list(struct(query, weight * repeats AS weight)) AS users"
    doc_list_rows = queries.sparkSession.range(num_blocks, numPartitions=1)
    doc_list_rows = doc_list_rows.select(
        F.col("id").alias("block"), F.lit(DOCUMENT_LIST_TERM).alias("term")
    )
    return aggregate(block_terms, ["block", "term"], queries_expr).unionByName(
        doc_list_rows, allowMissingColumns=True
    )


def _search_segment(k: int, damping: Callable[[int], int], rows: pa.Table) -> pa.Table:
    """Return the top `k` documents in one segment for each query in one block."""
    is_doc_list = pc.equal(rows["term"], DOCUMENT_LIST_TERM)
    doc_list = rows.filter(is_doc_list)
    postings = rows.filter(pc.invert(is_doc_list))
    ids = doc_list["ids"][0].values
    lengths = doc_list["lengths"][0].as_py()
    ordinals = flatten_text_bytes(postings["places"])[0].view(PLACE).astype(np.int64)
    frequencies = (
        flatten_text_bytes(postings["frequencies"])[0].view(FREQUENCY).astype(np.int64)
    )
    dampings = np.array([damping(length) for length in lengths])
    impacts = 10**9 * frequencies // (1000 * frequencies + dampings[ordinals])
    precedence = pc.rank(ids, tiebreaker="first").to_numpy()
    segment = Segment(
        lengths_to_offsets(postings["documents"].to_numpy()),
        ordinals,
        impacts,
        precedence,
    )

    term_queries = postings["users"].combine_chunks()
    queries, weights = (field.to_numpy() for field in term_queries.flatten().flatten())
    term_ids = term_queries.value_parent_indices().to_numpy()
    order = np.argsort(queries, kind="stable")
    hits = [np.zeros((3, 0), np.int64)]
    for start, end in pairwise(run_offsets(queries[order]).tolist()):
        indices = order[start:end]
        top_ordinals, scores = segment.best(term_ids[indices], weights[indices], k)
        hits.append(
            [np.full(len(top_ordinals), queries[indices[0]]), top_ordinals, scores]
        )
    queries, top_ordinals, scores = np.concatenate(hits, axis=1)
    return pa.table(
        {"query": queries, "doc_id": ids.take(top_ordinals), "score": scores}
    )

"""Benchmark contamination detection using Wu-Manber multi-pattern search.

See "A Fast Algorithm for Multi-Pattern Searching" (1994). Matching is on words, not characters.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import (
    SPANS,
    lists,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    group_spans_by_text,
)
from podium.llm.frames import named, materialize, unpack_struct, with_computed_columns
from podium.llm.packs import total_text_bytes
from podium.llm.words import NO_PUNCTUATION, Words, split_words
from podium.operators.joins import lookup_join

_BLOCK_WORDS = 3

# Words scanned per cursor. The search is vectorized, so all cursors advance together.
_LANE_WORDS = 256

_COMPARISON_BATCH_SIZE = 1 << 16

_MATCH_SCHEMA = f"n_words long, spans {SPANS}, items array<string>"


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    text_column: str = "text",
    block_bytes: int = 8 << 20,
    blocks_per_scan: int = 4,
) -> DataFrame:
    """Add columns describing each document's overlap with `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A pattern is an n-gram of `window` words from an item, or the whole item if it is shorter.
    Adds `n_words`; the matched word `spans` (zero-based, end-exclusive) and their total length
    `n_hit`; the matched `items`, as sorted string IDs; and a `contaminated` flag, which is true
    when the document has matches covering at least `min_percent` percent of its words.

    The benchmark is broadcast in blocks of about `block_bytes` of text. Documents are read and
    tokenized once per `blocks_per_scan` blocks; budget ten times their total size in task memory.

    Null text has no words. Duplicate items count once, and items with a null ID match words but
    are omitted from `items`. Each row is evaluated independently and in full, even if it is long
    or duplicated. Other columns are preserved unless they share a name with an output column.
    An empty benchmark produces no matches, and empty input produces empty output.
    """
    if window < 1 or blocks_per_scan < 1:
        raise ValueError(
            "A window holds at least one word, and a scan at least one block"
        )
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    num_blocks = max(
        1,
        ceil(
            total_text_bytes(items_df, F.concat_ws(" ", "item_id", "text"))
            / block_bytes
        ),
    )
    text = named(text_column).cast("string")

    def broadcast_block(block_id: int) -> Broadcast:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).distinct()
        return docs.sparkSession.sparkContext.broadcast(
            compile_patterns(block_df.toArrow(), window)
        )

    *earlier_scans, last_scan = batched(range(num_blocks), blocks_per_scan)
    texts = docs.select(text.alias("text"))
    stored_hits = [
        _materialize_hits(texts, list(map(broadcast_block, scan)))
        for scan in earlier_scans
    ]
    search = partial(_search_texts, list(map(broadcast_block, last_scan)))
    row_text = F.col("row").getField(text_column).cast("string")
    matches_df = with_computed_columns(
        docs.select(F.struct("*").alias("row")), row_text, search, _MATCH_SCHEMA
    )
    if stored_hits:
        matches_df = _merge_stored_hits(matches_df, row_text, stored_hits)
    hit_word_count = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    output_columns = ["n_words", "n_hit", "spans", "items", "contaminated"]
    flagged_df = matches_df.withColumn("n_hit", hit_word_count).withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )
    return flagged_df.select(
        *unpack_struct("row", docs.drop(*output_columns).columns), *output_columns
    )


def _materialize_hits(texts: DataFrame, blocks: Sequence[Broadcast]) -> DataFrame:
    """Materialize the hits for `blocks`, keyed by text `digest`, then destroy the broadcasts."""
    matches_df = with_computed_columns(
        texts, F.col("text"), partial(_search_texts, blocks), _MATCH_SCHEMA
    )
    hits_df = matches_df.filter("size(spans) > 0").selectExpr(
        "sha2(text, 256) AS digest", "spans", "items"
    )
    hits_df = materialize(hits_df)
    for block in blocks:
        block.destroy()
    return hits_df


def _merge_stored_hits(
    matches_df: DataFrame, text: Column, stored_hits: Iterable[DataFrame]
) -> DataFrame:
    """Merge the spans and items from earlier scans into `matches_df`, joining on text digest."""
    merge_columns = ("spans", "items")
    earlier_hits_df = (
        reduce(DataFrame.union, stored_hits)
        .groupBy("digest")
        .agg(
            *(
                F.flatten(F.collect_set(name)).alias(f"more_{name}")
                for name in merge_columns
            )
        )
    )
    joined_df = lookup_join(
        matches_df.withColumn("digest", F.sha2(text, 256)),
        earlier_hits_df,
        ["digest"],
        "left",
    )
    spans, items = (
        F.expr(f"concat({name}, nvl(more_{name}, array()))") for name in merge_columns
    )
    joined_df = joined_df.withColumn("items", F.array_sort(F.array_distinct(items)))
    return with_computed_columns(joined_df, spans, _merge_span_lists, f"spans {SPANS}")


def _merge_span_lists(spans: pa.ListArray) -> list[pa.ListArray]:
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    bounds = np.arange(len(spans) + 1) * (ends.max(initial=0) + 1)
    row_offsets = np.repeat(bounds[:-1], spans.value_lengths().to_numpy())
    return [
        group_spans_by_text(
            *merge_spans(row_offsets + starts, row_offsets + ends, bounds), bounds
        )
    ]


def compile_patterns(items: pa.Table, window: int) -> tuple[pa.Array, list[dict]]:
    """Return the sorted item IDs and a dict of `_Patterns` fields per pattern length range.

    A table's shortest pattern limits its maximum shift, so short items go in separate tables.
    """
    item_ids = items["item_id"].drop_null().unique().sort()
    item_indices = pc.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy()
    words = split_words(items["text"], NO_PUNCTUATION)
    word_counts = np.diff(words.bounds)
    hashes = words.hashes()
    lengths = np.minimum(word_counts, window)
    length_bounds = sorted(
        {min(length, window) for length in (1, _BLOCK_WORDS + 1, window)}
    )
    tables = []
    for lower, upper in pairwise([*length_bounds, window + 1]):
        rows = np.flatnonzero((lengths >= lower) & (lengths < upper))
        if len(rows):
            ngram_counts = (word_counts - lengths + 1)[rows]
            starts = concat_ranges(words.bounds[rows], ngram_counts)
            item_rows = np.repeat(rows, ngram_counts)
            patterns = _Patterns.of(
                words, hashes, starts, lengths[item_rows], item_indices[item_rows]
            )
            tables.append(vars(patterns))
    return item_ids, tables


@dataclass(frozen=True)
class _Patterns:
    """Deduplicated patterns, sorted by the hash of the last block of their first `reach` words.

    `shifts` maps the hash of the block before a cursor to the distance it can advance without
    missing a match. For a zero shift, `buckets` gives the candidate patterns. Pattern p is
    `joined[firsts[p] : ends[p]]`, and belongs to `items[owners[p] : owners[p + 1]]`.
    """

    reach: int
    shifts: np.ndarray
    buckets: np.ndarray
    prefixes: np.ndarray
    joined: bytes
    firsts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, words: Words, hashes: np.ndarray, starts, lengths, items
    ) -> "_Patterns":
        min_length = int(lengths.min())
        block_size = min(min_length, _BLOCK_WORDS)
        num_slots = max(1 << 16, 1 << (4 * len(starts)).bit_length())
        shifts = np.full(
            num_slots, min_length - block_size + 1, np.min_scalar_type(min_length)
        )
        for offset in range(min_length - block_size + 1):
            suffixes = _block_hashes(hashes, starts + offset, block_size) % num_slots
            shifts[suffixes] = min_length - block_size - offset

        order = np.argsort(suffixes)
        starts, lengths, items, suffixes = (
            v[order] for v in (starts, lengths, items, suffixes)
        )
        byte_starts = words.offsets[starts]
        byte_ends = words.offsets[starts + lengths]
        pattern_bytes = (
            words.joined[start:end] for start, end in zip(byte_starts, byte_ends)
        )
        pattern_ids = (
            pa.array(pattern_bytes, pa.large_binary(), size=len(starts))
            .dictionary_encode()
            .indices
        )
        _, unique_indices, counts = np.unique(
            pattern_ids, return_index=True, return_counts=True
        )
        return cls(
            min_length,
            shifts,
            lengths_to_offsets(
                np.bincount(suffixes[unique_indices], minlength=num_slots)
            ).astype(np.int32),
            _block_hashes(hashes, starts[unique_indices], block_size),
            words.joined,
            *(
                values[unique_indices].astype(np.int32)
                for values in (byte_starts, byte_ends, lengths)
            ),
            lengths_to_offsets(counts).astype(np.int32),
            items[np.argsort(pattern_ids.to_numpy())],
        )

    def occurrences(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and pattern ID of every match."""
        block_size = min(self.reach, _BLOCK_WORDS)
        positions, slots = self._stops(hashes, block_size)
        bucket_sizes = self.buckets[slots + 1] - self.buckets[slots]
        matches = [np.zeros((2, 0), np.int64)]
        for low, high in slice_by_size(bucket_sizes, _COMPARISON_BATCH_SIZE):
            starts = np.repeat(positions[low:high] - self.reach, bucket_sizes[low:high])
            candidates = concat_ranges(
                self.buckets[slots[low:high]], bucket_sizes[low:high]
            )
            mask = self.prefixes[candidates] == _block_hashes(
                hashes, starts, block_size
            )
            text_ends = words.bounds[words.bounds.searchsorted(starts, "right")]
            mask &= starts + self.lengths[candidates] <= text_ends
            starts = starts[mask]
            candidates = candidates[mask]
            text_ranges = (
                words.offsets[starts],
                words.offsets[starts + self.lengths[candidates]],
            )
            byte_ranges = np.column_stack(
                [*text_ranges, self.firsts[candidates], self.ends[candidates]]
            ).tolist()
            is_match = np.array(
                [words.joined[a:b] == self.joined[c:d] for a, b, c, d in byte_ranges],
                bool,
            )
            matches.append([starts[is_match], candidates[is_match]])
        return np.concatenate(matches, axis=1)

    def _stops(self, hashes: np.ndarray, block_size: int) -> np.ndarray:
        """Return the cursor positions with a zero shift and the hash slot at each position."""
        cursors = np.arange(self.reach, len(hashes) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(hashes) + 1)
        candidates = [np.zeros((2, 0), np.int64)]
        while len(cursors):
            slots = _block_hashes(hashes, cursors - block_size, block_size) % len(
                self.shifts
            )
            shifts = self.shifts[slots]
            candidates.append([cursors[shifts == 0], slots[shifts == 0]])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates, axis=1)


def _block_hashes(
    hashes: np.ndarray, starts: np.ndarray, block_size: int
) -> np.ndarray:
    combined = reduce(
        lambda acc, offset: mix64(acc + hashes[starts + offset]), range(block_size), 0
    )
    return combined.astype(np.uint32)


def _search_texts(blocks: Sequence[Broadcast], texts: pa.Array) -> list:
    words = split_words(texts, NO_PUNCTUATION)
    hashes = words.hashes()
    spans = [np.zeros((2, 0), np.int64)]
    matched_rows = [np.zeros(0, np.int64)]
    matched_ids = [pa.array([], pa.string())]
    for item_ids, tables in (block.value for block in blocks):
        for patterns in (_Patterns(**fields) for fields in tables):
            starts, pattern_ids = patterns.occurrences(words, hashes)
            spans.append([starts, starts + patterns.lengths[pattern_ids]])
            text_rows, pattern_ids = _distinct_pairs(
                words.bounds.searchsorted(starts, "right") - 1, pattern_ids
            )
            item_counts = (
                patterns.owners[pattern_ids + 1] - patterns.owners[pattern_ids]
            )
            items = patterns.items[
                concat_ranges(patterns.owners[pattern_ids], item_counts)
            ]
            text_rows, items = _distinct_pairs(
                text_rows.repeat(item_counts)[items >= 0], items[items >= 0]
            )
            matched_rows.append(text_rows)
            matched_ids.append(item_ids.take(items).cast(pa.string()))
    matched_ids = pa.concat_arrays(matched_ids)
    item_ids = matched_ids.unique().sort()
    item_indices = pc.index_in(matched_ids, item_ids).to_numpy()
    text_rows, items = _distinct_pairs(np.concatenate(matched_rows), item_indices)
    merged_spans = merge_spans(*np.concatenate(spans, axis=1), words.bounds)
    items_by_text = lists(
        item_ids.take(items), text_rows.searchsorted(np.arange(len(texts) + 1))
    )
    return [
        np.diff(words.bounds),
        group_spans_by_text(*merged_spans, words.bounds),
        items_by_text,
    ]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return divmod(np.unique(left << 32 | right), 1 << 32)

"""Remove all long byte strings that occur more than once in a corpus, using suffix sorting.

The deduplication rule follows Lee et al., "Deduplicating Training Data Makes Language Models
Better" (2022). Sorting uses the bucket-pointer refinement of Schürmann and Stoye, "An
Incomplex Algorithm for Fast Suffix Array Construction" (2007), limited to the minimum match length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from podium.llm.arrays import (
    BYTE_MASKS,
    SPANS,
    sliding_uint64,
    ngram_hashes,
    concat_ranges,
    run_offsets,
    group_spans_by_text,
    flatten_text_bytes,
    remove_spans,
)
from podium.llm.minimisers import remove_windows
from podium.llm.packs import PACK_BYTES

_Q = 8


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    All occurrences are removed, including the first, even if they overlap or are in the same text.
    Matches are found in the original input and never cross document boundaries. Suffixes are
    partitioned by the minimiser of their first `min_bytes` bytes, so each task sorts its own part
    of the suffix array.

    Returns every row with its text replaced by `n_bytes`, the maximal removed `spans` (zero-based
    UTF-8 offsets, end-exclusive) and the `kept` bytes. A span may split a multi-byte character.
    Other columns pass through unless their names collide with these. Null text is treated as
    empty. IDs do not affect matching and may be null or non-unique; duplicate rows count as
    repeated text. Empty input produces empty output. Each text is searched in full, using about
    10 times its size in memory.
    """
    schema = f"n_bytes long, spans {SPANS}, kept binary"
    return remove_windows(
        docs, _ByteSymbols, min_bytes, schema, id_column, text_column, pack_bytes
    )


def bucket_pointers(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort `suffixes` (ascending offsets into `data`) into buckets by their first `depth` bytes.

    Entry s of the result is the start index of suffix s's bucket, in an array that also includes
    the later suffixes used during refinement. Comparing pointers is therefore equivalent to
    comparing suffixes. The initial buckets are q-grams. A bucket sorted to half the depth is
    refined using the pointers of the suffixes offset by the remaining depth. The pointers are
    updated in place and become the sort keys for the next refinement step.
    """
    if depth <= _Q:
        qgrams = (sliding_uint64(data)[suffixes] & BYTE_MASKS[depth]).byteswap()
        order = np.argsort(qgrams)
        pointers = np.zeros(len(data), np.int64)
        pointers[suffixes[order]] = _bucket_starts(qgrams[order])
        return pointers

    sorted_depth = _Q * -(-depth // (2 * _Q))
    offset = depth - sorted_depth
    suffix_mask = np.zeros(len(data), bool)
    suffix_mask[suffixes] = suffix_mask[suffixes + offset] = True
    pointers = bucket_pointers(data, np.flatnonzero(suffix_mask), sorted_depth)

    buckets = pointers[suffixes]
    unsorted = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
    suffixes = suffixes[unsorted]
    buckets = buckets[unsorted]
    keys = buckets * len(data) + pointers[suffixes + offset]
    order = np.argsort(keys)
    pointers[suffixes[order]] += _bucket_starts(keys[order]) - _bucket_starts(
        buckets[order]
    )
    return pointers


def _bucket_starts(sorted_keys: np.ndarray) -> np.ndarray:
    offsets = run_offsets(sorted_keys)
    return np.repeat(offsets[:-1], np.diff(offsets))


class _ByteSymbols:
    """Byte-level `Symbols`. A window's mark is its occurrence count."""

    combine = np.add

    def __init__(self, rows: pa.Table):
        self._data, self.bounds = flatten_text_bytes(rows["text"])
        self._bytes = self._data.tobytes()
        self.marks = np.ones(len(rows), np.int64)

    def grams(self, start: int, end: int, length: int) -> np.ndarray:
        qgram_size = min(length, _Q)
        qgrams = sliding_uint64(self._bytes[start:end])[: end - start - qgram_size + 1]
        return ngram_hashes(qgrams & BYTE_MASKS[qgram_size], length, qgram_size)

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return (
            self._bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> list:
        deduped_texts = remove_spans(self._data, self.bounds, starts, ends)
        return [
            np.diff(self.bounds),
            group_spans_by_text(starts, ends, self.bounds),
            deduped_texts,
        ]

    @staticmethod
    def classes(segments: pa.Array, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_text_bytes(segments)
        window_counts = np.diff(offsets) - window_size + 1
        suffixes = concat_ranges(offsets[:-1], window_counts)
        return bucket_pointers(data, suffixes, window_size)[suffixes], window_counts

    @staticmethod
    def removes(total_counts: np.ndarray, own_counts: np.ndarray) -> np.ndarray:
        return total_counts > own_counts

"""Deduplicate passages using super-k-mer partitioning, keeping each only in its first document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from podium.llm.arrays import (
    SPANS,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    group_spans_by_text,
    flatten_text_bytes,
    remove_spans,
)
from podium.llm.minimisers import remove_windows
from podium.llm.packs import PACK_BYTES
from podium.llm.words import CASE_SENSITIVE, split_words


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs in a row with a lower integer ID.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the
    original input. Consecutive windows that share a minimiser are shuffled to its bucket as one
    packed string. Each bucket sorts its windows by their words to find their exact minimum IDs.

    Returns every row with its text replaced by `n_words`, `n_removed`, the removed `spans`
    (zero-based word indices, end-exclusive) and the `kept` text. A span's trailing whitespace is
    removed with it; formatting is otherwise preserved. Other columns pass through unless their
    names collide with these. Null text has no words and stays null. Null IDs sort last. Rows with
    the same ID, such as duplicate rows, are not deduplicated against each other. Empty input
    produces empty output. Each text is searched in full, using about 20 times its size in memory.
    """
    schema = f"n_words long, n_removed long, spans {SPANS}, kept string"
    return remove_windows(
        docs, _WordSymbols, min_words, schema, id_column, text_column, pack_bytes
    )


class _WordSymbols:
    """Word-level `Symbols`. A window's mark is the minimum ID of the documents containing it."""

    combine = np.minimum

    def __init__(self, rows: pa.Table):
        self._texts = rows["text"]
        self._words = split_words(self._texts, CASE_SENSITIVE)
        self._hashes = self._words.hashes()
        self.bounds = self._words.bounds
        self.marks = (
            rows["id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        )

    def grams(self, start: int, end: int, length: int) -> np.ndarray:
        return ngram_hashes(self._hashes[start:end], length)

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        joined = self._words.joined
        offsets = self._words.offsets
        return (
            joined[a:b]
            for a, b in zip(offsets[starts].tolist(), offsets[ends].tolist())
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> list:
        data, text_offsets = flatten_text_bytes(self._texts)
        word_offsets = np.append(self._words.origins, len(data))
        text_ends = text_offsets[self.bounds.searchsorted(starts, "right")]
        span_ends = np.minimum(word_offsets[ends], text_ends)
        deduped_texts = remove_spans(
            data, text_offsets, word_offsets[starts], span_ends
        )
        row_indices = pa.array(
            np.arange(len(deduped_texts)), mask=self._texts.is_null().to_numpy()
        )
        removed_counts = np.diff(
            lengths_to_offsets(ends - starts)[starts.searchsorted(self.bounds)]
        )
        spans = group_spans_by_text(starts, ends, self.bounds)
        return [
            np.diff(self.bounds),
            removed_counts,
            spans,
            deduped_texts.take(row_indices),
        ]

    @staticmethod
    def classes(segments: pa.Array, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(segments, CASE_SENSITIVE)
        word_ids = words.strings().dictionary_encode().indices.to_numpy()
        word_ids = word_ids.astype(np.min_scalar_type(word_ids.max()))
        counts = np.diff(words.bounds) - window_size + 1
        windows = sliding_window_view(word_ids, window_size)[
            concat_ranges(words.bounds[:-1], counts)
        ]
        window_keys = windows.view(f"V{window_size * word_ids.itemsize}").ravel()
        return np.unique(window_keys, return_inverse=True)[1], counts

    @staticmethod
    def removes(min_doc_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return min_doc_ids < doc_ids

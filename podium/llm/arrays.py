"""Ragged array and hashing utilities for vectorized processing of text batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Mask n selects the first n bytes of a value from `sliding_uint64`.
BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)

# Spark DDL type of the `group_spans_by_text` result.
SPANS = "array<struct<start: long, end: long>>"


def flatten_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans over concatenated texts into one list per text, relative to its start."""
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return lists(spans, offsets)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges that exceed `target_size` by at most one item."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist())


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans without crossing text boundaries."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        np.diff(text_offsets.searchsorted(starts, "right")) > 0
    )
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by sorted, non-overlapping spans."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def remove_spans(
    data: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each text with the given sorted, non-overlapping spans removed."""
    removed_bytes = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, text_offsets)
    ]
    return to_binary_array(
        data[~span_mask(len(data), starts, ends)], text_offsets - removed_bytes
    )


def sliding_uint64(data: bytes | np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", bytes(data) + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def ngram_hashes(
    hashes: np.ndarray, ngram_size: int, window_size: int = 1
) -> np.ndarray:
    """Combine per-position hashes of `window_size` symbols into hashes of `ngram_size` symbols."""
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        window_size += step
    return mix64(hashes)

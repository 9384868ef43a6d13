"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from podium.llm.arrays import (
    BYTE_MASKS,
    to_binary_array,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    flatten_text_bytes,
)

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]

# Translation tables for `bytes.translate` that map every delimiter byte to a space.
CASE_SENSITIVE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWER_CASE = CASE_SENSITIVE.lower()
NO_PUNCTUATION = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)
LETTERS = NO_PUNCTUATION.translate(bytes.maketrans(b"0123456789", b" " * 10))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. `joined` concatenates all words, each followed by one space.

    Word i spans `offsets[i]` to `offsets[i + 1]` in `joined`, and starts at byte `origins[i]` in
    the concatenated input texts. Text t contains words `bounds[t]` to `bounds[t + 1]`.
    """

    joined: bytes
    offsets: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        return to_binary_array(self.joined, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        lengths = np.diff(self.offsets)
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = lengths_to_offsets(chunk_counts)
        word_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        byte_offsets = 8 * (np.arange(len(word_indices)) - chunk_offsets[word_indices])
        chunks = sliding_uint64(self.joined)[self.offsets[word_indices] + byte_offsets]
        chunks &= BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        prefix_sums = lengths_to_offsets(
            mix64(mix64(chunks) + byte_offsets.view(np.uint64)).view(np.int64)
        )
        return np.diff(prefix_sums[chunk_offsets]).view(np.uint64)


def split_words(texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Words:
    """Split texts on the bytes that `translation_table` maps to spaces. Nulls yield no words."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
    data, text_offsets = flatten_text_bytes(padded)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    prev_in_word = np.roll(in_word, 1)
    starts = np.flatnonzero(in_word & ~prev_in_word)
    ends = np.flatnonzero(prev_in_word & ~in_word)
    bounds = np.searchsorted(starts, text_offsets)
    padding_counts = np.repeat(np.arange(len(texts)), np.diff(bounds))
    joined = data[in_word | prev_in_word].tobytes()
    return Words(
        joined, lengths_to_offsets(ends - starts + 1), starts - padding_counts, bounds
    )

"""Parity sketches that lower-bound the distance between sets, using two to four bits per element.

Each element flips one bit. Shared elements cancel out, so the Hamming distance between two sketches
never exceeds the size of their sets' symmetric difference. See Sandes, Teodoro and Melo, "Bitmap
Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2020). Widths are powers of
two, and a wider sketch is XOR-folded to the width of a narrower one for comparison.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from podium.llm.arrays import run_offsets, flatten_text_bytes


def parity_sketch(hashes: np.ndarray, set_size: int) -> bytes:
    """Build a sketch from distinct unsigned hashes, sized for a set of `set_size` elements."""
    width = max(64, 1 << (2 * set_size - 1).bit_length())
    flip_counts = np.bincount(
        (hashes % np.uint64(width)).view(np.int64), minlength=width
    )
    return np.packbits(flip_counts % 2).tobytes()


class SketchTable:
    """Sketches indexed by position.

    Comparisons are vectorized over adjacent sketches of equal width, so sort the input by size.
    """

    def __init__(self, sketches: pa.Array | pa.ChunkedArray):
        data, offsets = flatten_text_bytes(sketches)
        self._blocks = []
        for block_start, block_end in pairwise(run_offsets(np.diff(offsets)).tolist()):
            words = (
                data[offsets[block_start] : offsets[block_end]]
                .view(np.uint64)
                .reshape(block_end - block_start, -1)
            )
            self._blocks.append((block_start, block_end, words.T.copy()))

    def least_differences(self, sketch: bytes, start: int, stop: int) -> np.ndarray:
        """Return a lower bound on the symmetric difference size for each set in `[start, stop)`.

        No sketch in that range may be wider than the query `sketch`.
        """
        query_words = np.frombuffer(sketch, np.uint64)
        distances = [np.zeros(0, np.int32)]
        for block_start, block_end, words in self._blocks:
            if max(block_start, start) < min(block_end, stop):
                folded = np.bitwise_xor.reduce(query_words.reshape(-1, len(words), 1))
                diff_bits = (
                    words[:, max(start - block_start, 0) : stop - block_start] ^ folded
                )
                distances.append(
                    np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int32)
                )
        return np.concatenate(distances)

"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary."""

import base64
import struct
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import (
    to_binary_array,
    lists,
    lengths_to_offsets,
    flatten_text_bytes,
)
from podium.llm.frames import (
    named,
    replicate_rows,
    sanitize_utf8,
    with_computed_columns,
)
from podium.llm.split_patterns import SplitPattern, compile_split_pattern

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of trailing pieces in a chunk that may change depending on the text that follows.
_UNSTABLE_PIECES = 2

_MAX_CACHED_CHARS = 1 << 22
_MAX_VOCABULARY_BYTES = 64 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which are also the token ids, and the regex that splits text into pieces.

    The pattern must match at every position and contain no capture groups or lookbehinds.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a local file with a base64 token and its rank on each line."""
        if Path(path).stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every task")
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte")
        return cls(ranks, pattern)

    def tokens(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unassigned ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 32_768,
    overlap: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Return the id and `token_ids` of each row. Special tokens are encoded as ordinary text.

    Texts are split into chunks that overlap by `overlap` characters. The chunks are distributed
    across the cluster, pre-tokenized, stitched where their piece boundaries align, and encoded.
    The result is independent of chunk size, even if a piece is longer than the overlap.
    Single-chunk texts need no stitching and skip the shuffle. `round_trip` also adds the
    `decoded` column (see `with_decoded`) without a second Python worker per task.

    Null texts are treated as empty and produce no tokens. Ids may be null or non-unique, and
    duplicate rows are preserved. Other columns are dropped. Empty input produces empty output.
    """
    if chunk_chars < 1 or overlap < 0:
        raise ValueError("Chunks have at least one character and no negative overlap")
    encoder = _Encoder(
        vocabulary, compile_split_pattern(vocabulary.pattern), round_trip
    )
    token_schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    text = F.coalesce(named(text_column).cast("string"), F.lit(""))
    df = docs.select(named(id_column).alias("id"), text.alias("text"))
    is_single_chunk = F.octet_length("text") <= chunk_chars + overlap
    short_df = with_computed_columns(
        df.filter(is_single_chunk),
        sanitize_utf8("text"),
        encoder.encode_texts,
        token_schema,
    )

    split_fn = partial(_split_into_chunks, chunk_chars, overlap)
    chunk_schema = "chunks array<struct<start int, chunk string>>"
    long_df = df.filter(~is_single_chunk).withColumn("digest", F.sha2("text", 256))
    long_df = with_computed_columns(
        long_df, sanitize_utf8("text"), split_fn, chunk_schema
    )
    chunks_df = long_df.select("id", "digest", F.inline("chunks"))
    chunks_df = chunks_df.groupBy(chunks_df.columns).count()
    chunks_df = with_computed_columns(
        chunks_df, F.col("chunk"), encoder.piece_lengths, "lengths array<int>"
    )
    chunks_agg = F.collect_list(F.struct("start", "chunk", "lengths")).alias("chunks")
    long_df = chunks_df.groupBy("id", "digest", "count").agg(chunks_agg)
    long_df = with_computed_columns(
        long_df, F.col("chunks"), encoder.encode_chunks, token_schema, slice_size=32
    )

    long_df = replicate_rows(long_df.drop("digest", "chunks"), "count")
    return short_df.drop("text").unionByName(long_df).withColumnRenamed("id", id_column)


def with_decoded(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the concatenated raw bytes of each row's tokens.

    The result may be invalid UTF-8, since a token can hold part of a character. Null lists and
    null elements decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    decode = partial(_decode, vocabulary.tokens())
    return with_computed_columns(df, named(ids_column), decode, "decoded binary")


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one piece by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # The segment starting at byte i ends at ends[i], and its predecessor starts at prev_starts[i].
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (r, i, i + 2)
        for i in range(size - 1)
        if (r := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]


def merge_chunk_boundaries(
    text: str, chunk_bounds: Iterable[list[int]], pattern: "regex.Pattern"
) -> list[int]:
    """Merge the piece boundaries found independently per chunk into boundaries for the full text.

    A chunk may start mid-piece, so its boundaries are valid from the first one it shares with the
    preceding text. Until they align, the text is re-split from the last confirmed boundary.
    """
    confirmed = [0]
    for bounds in chunk_bounds:
        while (idx := bisect_left(bounds, confirmed[-1])) < len(bounds):
            if bounds[idx] == confirmed[-1]:
                confirmed += bounds[idx + 1 :]
                break
            confirmed.append(pattern.match(text, confirmed[-1]).end())
    return confirmed + [piece.end() for piece in pattern.finditer(text, confirmed[-1])]


class _Encoder:
    """Per-task encoder with a bounded cache of each piece's token ids as packed integers."""

    def __init__(self, vocabulary: Vocabulary, pattern: SplitPattern, round_trip: bool):
        self._ranks = vocabulary.ranks
        self._tokens = vocabulary.tokens() if round_trip else None
        self._pattern = pattern
        self._cache, self._cached_chars = {}, 0

    def piece_lengths(self, chunks: pa.Array) -> list:
        return [
            [
                list(map(len, self._pattern.pieces(chunk)))
                for chunk in chunks.to_pylist()
            ]
        ]

    def encode_texts(self, texts: pa.Array) -> list:
        return self._encode(map(self._pattern.pieces, texts.to_pylist()))

    def encode_chunks(self, texts: pa.ListArray) -> list:
        return self._encode(
            self._stitched(chunks.values.sort(by="start")) for chunks in texts
        )

    def _stitched(self, chunks: pa.StructArray) -> Iterable[str]:
        starts = chunks.field("start").to_pylist()
        parts = chunks.field("chunk").to_pylist()
        text = (
            "".join(part[: b - a] for part, (a, b) in zip(parts, pairwise(starts)))
            + parts[-1]
        )
        lengths_per_chunk = (
            scalar.values.to_numpy().tolist() for scalar in chunks.field("lengths")
        )
        bounds = (
            list(accumulate(lengths[:-_UNSTABLE_PIECES], initial=start))
            for start, lengths in zip(starts, lengths_per_chunk)
        )
        return (
            text[a:b]
            for a, b in pairwise(
                merge_chunk_boundaries(text, bounds, self._pattern.for_text(text))
            )
        )

    def _encode(self, texts: Iterable[Iterable[str]]) -> list[pa.Array]:
        get_cached, merge = self._cache.get, self._merge
        packed = [
            b"".join([get_cached(piece) or merge(piece) for piece in text])
            for text in texts
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        id_lists = lists(
            ids, lengths_to_offsets(list(map(len, packed))) // ids.itemsize
        )
        return [
            id_lists,
            *(() if self._tokens is None else _decode(self._tokens, id_lists)),
        ]

    def _merge(self, piece: str) -> bytes:
        if self._cached_chars > _MAX_CACHED_CHARS:
            self._cache.clear()
            self._cached_chars = 0
        self._cached_chars += len(piece)
        ids = merge_pairs(piece.encode(), self._ranks)
        return self._cache.setdefault(piece, struct.pack(f"{len(ids)}i", *ids))


def _decode(tokens: pa.Array, id_lists: pa.ListArray) -> list[pa.Array]:
    ids = id_lists.flatten()
    token_bytes = tokens.take(ids)
    if token_bytes.null_count > ids.null_count:
        raise IndexError("A token id is not in the vocabulary")
    data, offsets = flatten_text_bytes(token_bytes)
    token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
    return [to_binary_array(data, offsets[lengths_to_offsets(token_counts)])]


def _split_into_chunks(chunk_chars: int, overlap: int, texts: pa.Array) -> list:
    def split_text(text: str) -> list[tuple[int, str]]:
        starts = range(0, max(1, len(text) - overlap), chunk_chars)
        return [
            (start, text[start : start + chunk_chars + overlap]) for start in starts
        ]

    return [list(map(split_text, texts.to_pylist()))]

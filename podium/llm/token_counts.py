"""Count tokens with a pretrained tokenizer, without storing the tokens.

Texts are split into chunks at safe boundaries: spaces that no token can span, according to the
tokenizer's definition. Chunks are encoded in batches of equal byte size regardless of row length,
and only their token counts are returned. Each task caches counts to avoid re-encoding a chunk.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame

from podium.llm.arrays import to_binary_array, lengths_to_offsets, flatten_text_bytes
from podium.llm.frames import sanitize_utf8, with_computed_columns

_MAX_DEFINITION_BYTES = 64 << 20
_MAX_CACHED_BYTES = 64 << 20
_BYTES_PER_CACHE_ENTRY = 120

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

# UTF-8 lead bytes of the non-ASCII characters that some tokenizers treat as whitespace.
_TWO_BYTE_LEAD = 0xC2
_THREE_BYTE_LEADS = (0xE1, 0xE2, 0xE3, 0xEF)

# `tokenizers` pipeline steps that process the text on each side of a space independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "ByteLevel", "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` `.json` file or a `sentencepiece` `.model` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        """Read a local file. Its contents are broadcast, so executors need no access to `path`."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        if path.stat().st_size > _MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        return cls(path.suffix, path.read_bytes())

    def load(self) -> "_JsonTokenizer | _PieceTokenizer":
        return (_JsonTokenizer if self.suffix == ".json" else _SentencePieceTokenizer)(
            self.content
        )


def with_token_counts(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    text_column: str = "text",
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, matching the tokenizer library's count for each full text.

    No BOS, EOS or padding tokens are added and nothing is truncated. Special token strings in a
    text follow the library's default handling. The result does not depend on `batch_bytes`. A span
    with no safe boundary is encoded as a single chunk regardless of length, as is every text if
    the tokenizer type is not known to have safe boundaries.

    Null text is treated as empty and has no tokens. Invalid UTF-8 bytes count as U+FFFD. Rows are
    counted independently, with no shuffle, so duplicate rows get the same counts. Other columns
    pass through unless their names collide with an output column. Empty input produces empty
    output.
    """
    if batch_bytes < 1:
        raise ValueError("A batch holds at least one byte")
    broadcast_content = docs.sparkSession.sparkContext.broadcast(tokenizer.content)
    counter = _TokenCounter(tokenizer.suffix, broadcast_content, batch_bytes)
    schema = "n_bytes long, n_tokens long"
    return with_computed_columns(
        docs, sanitize_utf8(text_column), counter.count, schema, 16 * batch_bytes
    )


def find_safe_boundaries(
    data: np.ndarray, bounds: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Return offsets in `[start, end)` of spaces between two visible characters of one text."""
    spaces = start + np.flatnonzero(data[start:end] == ord(" "))
    spaces = spaces[~np.isin(spaces, np.concatenate([bounds, bounds - 1]))]
    prev3, prev2, prev1, next1 = (
        data.take(spaces + n, mode="clip") for n in (-3, -2, -1, 1)
    )
    is_unsafe = (prev2 == _TWO_BYTE_LEAD) | np.isin(prev3, _THREE_BYTE_LEADS)
    is_unsafe |= np.isin(next1, (_TWO_BYTE_LEAD, *_THREE_BYTE_LEADS))
    for neighbour in (prev1, next1):
        is_unsafe |= (neighbour <= ord(" ")) | (neighbour == 0x7F)
    return spaces[~is_unsafe]


def balanced_batches(
    data: np.ndarray, bounds: np.ndarray, batch_bytes: int, split: bool
) -> Iterator[np.ndarray]:
    """Yield the chunk offsets of each batch. Batches are contiguous.

    A batch ends at the last boundary before a multiple of `batch_bytes`, so it may contain many
    short texts or part of a long one.
    """
    batch_start = 0
    for start, end in pairwise([*range(0, len(data), batch_bytes), len(data)]):
        offsets = [[batch_start], bounds[(bounds > start) & (bounds <= end)]]
        if split:
            offsets.append(find_safe_boundaries(data, bounds, start, end))
        offsets = np.sort(np.concatenate(offsets))
        if offsets[-1] > batch_start:
            yield offsets[np.append(True, np.diff(offsets) > 0)]
            batch_start = offsets[-1]


class _TokenCounter:
    """A per-task token counter with a bounded cache of token counts by chunk."""

    def __init__(self, suffix: str, content: Broadcast, batch_bytes: int):
        self._suffix = suffix
        self._content = content
        self._batch_bytes = batch_bytes
        self._known, self._known_bytes = {}, 0

    @cached_property
    def _tokenizer(self) -> "_JsonTokenizer | _PieceTokenizer":
        return TokenizerFile(self._suffix, self._content.value).load()

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        data, bounds = flatten_text_bytes(texts)
        counts = np.zeros(len(texts), np.int64)
        for offsets in balanced_batches(
            data, bounds, self._batch_bytes, self._tokenizer.splits
        ):
            first_chunk_indices = np.searchsorted(offsets[:-1], bounds)
            chunks = (
                self._pieces(data, offsets, bounds)
                .cast(pa.large_string())
                .dictionary_encode()
            )
            lengths = self._lengths(chunks.dictionary)[chunks.indices.to_numpy()]
            counts += np.diff(lengths_to_offsets(lengths)[first_chunk_indices])
        return [np.diff(bounds), counts]

    def _pieces(
        self, data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        """Split into chunks, keeping each leading separator space unless the tokenizer adds one."""
        if not self._tokenizer.supplies_space:
            return to_binary_array(data, offsets)
        at_space = ~np.isin(offsets[:-1], bounds)
        stripped = np.delete(
            data[offsets[0] : offsets[-1]], offsets[:-1][at_space] - offsets[0]
        )
        return to_binary_array(
            stripped, offsets - offsets[0] - lengths_to_offsets(at_space)
        )

    def _lengths(self, chunks: pa.Array) -> np.ndarray:
        if self._known_bytes > _MAX_CACHED_BYTES:
            self._known, self._known_bytes = {}, 0
        strings = chunks.to_numpy(zero_copy_only=False)
        lengths = np.array([self._known.get(chunk, -1) for chunk in strings], np.int64)
        uncached = strings[lengths < 0].tolist()
        lengths[lengths < 0] = new_lengths = self._tokenizer.lengths(uncached)
        self._known.update(zip(uncached, new_lengths))
        self._known_bytes += sum(map(len, uncached)) + _BYTES_PER_CACHE_ENTRY * len(
            uncached
        )
        return lengths


class _JsonTokenizer:
    """A `tokenizers` wrapper. `splits` is true if all steps are known to allow safe splitting."""

    supplies_space = False

    # The library holds about 1 KB of memory for each text in a call.
    _TEXTS_PER_CALL = 4096

    def __init__(self, content: bytes):
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        definition = json.loads(content)
        normalizers = _unwrap_sequence(definition["normalizer"], "normalizers")
        first_pre_tokenizer = _unwrap_sequence(
            definition["pre_tokenizer"], "pretokenizers"
        )[:1]
        added_tokens = definition["added_tokens"]
        self.splits = (
            all(_matches_any(step, _LOCAL_NORMALIZERS) for step in normalizers)
            and any(
                _matches_any(step, _WHITESPACE_PRE_TOKENIZERS)
                for step in first_pre_tokenizer
            )
            and not any(
                token["rstrip"] or _has_space(token["content"])
                for token in added_tokens
            )
        )

    def lengths(self, texts: list[str]) -> list[int]:
        lengths = []
        for start in range(0, len(texts), self._TEXTS_PER_CALL):
            batch = texts[start : start + self._TEXTS_PER_CALL]
            lengths += map(
                len, self._library.encode_batch_fast(batch, add_special_tokens=False)
            )
        return lengths


class _SentencePieceTokenizer:
    """A SentencePiece wrapper.

    `splits` is true if the model prefixes texts with a space marker and no token spans two words.
    """

    supplies_space = True

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        tokens = self._library.id_to_piece(list(range(self._library.get_piece_size())))
        adds_prefix = self._library.normalize("a b") == f"{_SPACE_MARK}a{_SPACE_MARK}b"
        self.splits = adds_prefix and not any(
            _SPACE_MARK in t.lstrip(_SPACE_MARK) for t in tokens
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return (
            list(map(len, self._library.encode(texts, num_threads=1))) if texts else []
        )


def _unwrap_sequence(step: dict | None, steps_key: str) -> list[dict]:
    if step is None:
        return []
    return step[steps_key] if step["type"] == "Sequence" else [step]


def _matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )


def _has_space(token: str) -> bool:
    return any(map(str.isspace, token))

import json
import os
import random
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from podium.llm.arrays import flatten_text_bytes
from podium.llm.token_counts import TokenizerFile, balanced_batches, with_token_counts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_query_plan,
    sort_rows,
    with_extra_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *" " * 12,
    "the",
    "It",
    "'s",
    "<|endoftext|>",
    "<s>",
    "e\u0301",
    "ΟΣ",
    "42",
]
TEXT_FRAGMENTS += "\n\t\x00\x1c\x7f\x85\xa0\u2003\u3000\u0301▁İ語🙂.'"


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library_count(name: str):
    path = str(get_tokenizer_path(name))
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def assert_token_counts(spark, rows, tokenizer, count_tokens, **options):
    docs = with_extra_columns(create_documents_df(spark, rows), "n_tokens", "n_bytes")
    assert sort_rows(
        with_token_counts(docs, tokenizer, **options).collect()
    ) == sort_rows(
        (doc_id, text, len((text or "").encode()), count_tokens(text or ""))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("batch_bytes", [1 << 20, 37])
@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_library_for_any_batch_size(spark, name, batch_bytes):
    rng = random.Random(3)
    tokenizer = TokenizerFile.read(get_tokenizer_path(name))
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 25))) for n in range(1500)
    ] + EDGE_CASE_ROWS
    rows += [
        (-1, "".join(rng.choices(TEXT_FRAGMENTS, k=40_000))),
        (-2, "unbroken" * 2000),
    ]
    assert tokenizer.load().splits
    assert_token_counts(
        spark, rows, tokenizer, library_count(name), batch_bytes=batch_bytes
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_next_to_any_character_preserves_counts(spark, name):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(f"a {chr(code_point)} " for code_point in code_points[n::64])
        for n in range(64)
    ]
    tokenizer = TokenizerFile.read(get_tokenizer_path(name))
    assert_token_counts(spark, list(enumerate(texts)), tokenizer, library_count(name))


def test_multiword_tokenizer_does_not_split_or_truncate_text(spark):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.add_tokens(["point of order"])
    config = json.loads(tokenizer.to_str())
    config["truncation"] = {"max_length": 4, "stride": 0, "strategy": "LongestFirst"}
    tokenizer_file = TokenizerFile(".json", json.dumps(config).encode())
    rows = [(1, "a point of order " * 50)]
    assert not tokenizer_file.load().splits
    assert_token_counts(
        spark,
        rows,
        tokenizer_file,
        lambda text: len(tokenizer.encode(text)),
        batch_bytes=16,
    )


def test_batches_are_balanced_by_bytes_regardless_of_row_length():
    data, bounds = flatten_text_bytes(
        pa.array(["word " * 3000, *["a b"] * 2000, "", "more " * 900])
    )
    batches = list(balanced_batches(data, bounds, 1000, split=True))
    batch_bounds = [0, *(offsets[-1] for offsets in batches)]
    assert [offsets[0] for offsets in batches] == batch_bounds[:-1] and batch_bounds[
        -1
    ] == len(data)
    assert np.all(abs(np.diff(batch_bounds)[:-1] - 1000) <= 6)


def test_handles_empty_input_avoids_shuffle_and_rejects_unknown_format(spark):
    tokenizer = TokenizerFile.read(get_tokenizer_path(TOKENIZER_FILES[0]))
    assert with_token_counts(create_documents_df(spark, []), tokenizer).isEmpty()
    assert "Exchange" not in get_query_plan(
        with_token_counts(create_documents_df(spark, EDGE_CASE_ROWS), tokenizer)
    )
    with pytest.raises(ValueError):
        TokenizerFile.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))

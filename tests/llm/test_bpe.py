import os
import random
import sys
from functools import cache
from itertools import batched
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from podium.llm.bpe import SPLIT_PATTERN, Vocabulary, encode, merge_pairs, with_decoded
from podium.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    with_extra_columns,
)

TEXT_FRAGMENTS = ["re", "ll", "the", "  ", *"'s \n\x1c\x85\xa0é語🙂1!"]


@cache
def tokenizers() -> tuple[Vocabulary, tiktoken.Encoding]:
    folder = Path(os.environ["TOKENIZER_DIR"])
    vocab = Vocabulary.from_rank_file(folder / "byte_bpe_multi_50k.tiktoken")
    encoding_config = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": vocab.ranks,
        "special_tokens": {},
    }
    return vocab, tiktoken.Encoding("same", **encoding_config)


def reference_token_ids(text: str) -> list[int]:
    return tokenizers()[1].encode_ordinary(text)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizers()[0]


@settings(deadline=None)
@given(piece=st.text("aeéthn語", min_size=1, max_size=300))
def test_merge_pairs_matches_tiktoken(vocabulary, piece):
    assert merge_pairs(piece.encode(), vocabulary.ranks) == reference_token_ids(piece)


@pytest.mark.parametrize("chunk_chars, overlap", [(32_768, 256), (40, 12), (3, 0)])
def test_encode_matches_tiktoken_and_round_trips_for_any_chunk_size(
    spark, vocabulary, chunk_chars, overlap
):
    rng = random.Random(5)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=n))) for n in [*range(60), 30_000]
    ]
    rows += [(70, "a" * 3000 + " " * 500 + "b<|endoftext|>")] * 2 + EDGE_CASE_ROWS
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "id", "token_ids", "count", "chunks"
    )
    encoded_df = encode(docs_df, vocabulary, chunk_chars=chunk_chars, overlap=overlap)
    assert sort_rows(with_decoded(encoded_df, vocabulary).collect()) == sort_rows(
        (doc_id, reference_token_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_encode_matches_tiktoken_for_all_code_points_next_to_letters_digits_and_contractions(
    spark, vocabulary
):
    chars = map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
    texts = [
        "".join(f"a{char}'s 1{char}2" for char in batch)
        for batch in batched(chars, 2400)
    ]
    encoded_df = encode(
        create_documents_df(spark, list(enumerate(texts))).repartition(8), vocabulary
    )
    id_lists = encoded_df.toArrow().sort_by("doc_id")["token_ids"]
    for text, ids in zip(texts, id_lists, strict=True):
        assert ids.values.to_numpy().tolist() == reference_token_ids(text)


def test_decode_returns_raw_bytes_and_rejects_unknown_token_ids(spark, vocabulary):
    def decode(*id_lists):
        df = literal_table(spark, [(ids,) for ids in id_lists], "token_ids array<int>")
        return [row.decoded for row in with_decoded(df, vocabulary).collect()]

    lead_byte_id = vocabulary.ranks[b"\xc3"]
    assert decode([lead_byte_id, None], None, []) == [b"\xc3", b"", b""]
    with pytest.raises(PythonException, match="IndexError"):
        decode([99_999])


def test_empty_input(spark, vocabulary):
    assert with_decoded(
        encode(create_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()

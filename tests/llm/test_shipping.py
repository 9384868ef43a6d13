"""Test that task functions are pickled by value, so executors do not need this package installed."""

import os
import pickle
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from podium.llm import bpe, html_extraction, lexical_index, lexical_search, token_counts
from podium.llm.split_patterns import compile_split_pattern
from tests.llm.corpora import create_documents_df


def unpickle_in_isolated_worker(pickled: bytes) -> None:
    worker_script = "import pickle, sys; sys.modules['podium'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", worker_script], input=pickled, check=True)


def get_worker_callable(name: str):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    if name == "encoder":
        vocabulary = bpe.Vocabulary.from_rank_file(
            tokenizer_dir / "byte_bpe_50k.tiktoken"
        )
        return bpe._Encoder(
            vocabulary, compile_split_pattern(vocabulary.pattern), round_trip=True
        )
    return {
        "tokenizer": token_counts._TokenCounter,
        "extraction": html_extraction.main_text,
        "index": lexical_index._index_partition,
        "search": lexical_search._search_segment,
    }[name]


@pytest.mark.parametrize(
    "name", ["encoder", "tokenizer", "extraction", "index", "search"]
)
def test_callable_unpickles_on_worker_without_package(name):
    unpickle_in_isolated_worker(cloudpickle.dumps(get_worker_callable(name)))


def test_tokenizer_is_broadcast_as_plain_data(spark, monkeypatch):
    broadcast_spy = Mock(wraps=spark.sparkContext.broadcast)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_counts.with_token_counts(
        create_documents_df(spark, []), token_counts.TokenizerFile.read(path)
    )
    unpickle_in_isolated_worker(pickle.dumps(broadcast_spy.call_args.args))

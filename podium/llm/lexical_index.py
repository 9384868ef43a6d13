"""Build a segmented inverted index of a corpus, one partition at a time.

A segment covers a bounded range of consecutive documents. It has one posting list row per term,
holding segment-local document ordinals and term frequencies, plus one row of document ids and
lengths. A term found in every document therefore spans many small rows, and no text is shuffled.
"""

import secrets
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from podium.llm.arrays import to_binary_array, lists, run_offsets, slice_by_size
from podium.llm.frames import as_arrow, named, sanitize_utf8
from podium.llm.words import NO_PUNCTUATION, split_words

# Sentinel `term` for the row that lists a segment's documents. Real terms are never empty.
DOCUMENT_LIST_TERM = ""

# Binary encodings of segment-local document ordinals and term frequencies.
PLACE = np.dtype("<u2")
FREQUENCY = np.dtype("<u4")

_MAX_SEGMENT_DOCUMENTS = np.iinfo(PLACE).max + 1
_SLICE_BYTES = 1 << 20
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "documents": pa.int64(),
        "occurrences": pa.int64(),
        "places": pa.binary(),
        "frequencies": pa.binary(),
        "ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


def extract_terms(text: Column) -> Column:
    """Tokenize text exactly as the index does, keeping duplicate terms."""
    lowered = F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


def build_index(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_bytes: int = 16 << 20,
) -> DataFrame:
    """Build a full-text index of documents with integer ids. Write it to a table before searching.

    Text is split on non-alphanumeric ASCII characters, with A-Z lowercased. Texts that are null or
    have no terms are skipped. Ids may be null or non-unique, and duplicate rows are indexed as
    separate documents. Other columns are ignored. Empty input returns no rows.

    Index rows for new documents can be appended to the same table, giving the same rankings as a
    full rebuild. Each call starts its segment ids at a random offset to avoid collisions.
    """
    if segment_bytes < 1:
        raise ValueError("A segment holds at least one byte")
    texts = docs.select(named(id_column).cast("long"), sanitize_utf8(text_column)).toDF(
        "id", "text"
    )
    index_partition = partial(_index_partition, secrets.randbits(62), segment_bytes)
    return texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))


def _index_partition(
    start: int, segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for i, chunks in enumerate(_split_into_segments(batches, segment_bytes)):
        yield from _invert_segment(
            start + (TaskContext.get().partitionId() << 32 | i), chunks
        )
    pa.default_memory_pool().release_unused()


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield each segment's batch slices, starting a new segment at the byte or document limit."""
    chunks, total_bytes, doc_count = [], 0, 0
    for batch in batches:
        for sub_batch in pa.table(batch).to_batches(_MAX_SEGMENT_DOCUMENTS):
            sizes = pc.binary_length(sub_batch["text"]).fill_null(0).to_numpy()
            for start, end in slice_by_size(sizes, min(segment_bytes, _SLICE_BYTES)):
                if (
                    total_bytes >= segment_bytes
                    or doc_count + end - start > _MAX_SEGMENT_DOCUMENTS
                ):
                    yield chunks
                    chunks, total_bytes, doc_count = [], 0, 0
                chunks.append(sub_batch[start:end])
                total_bytes = total_bytes + int(sizes[start:end].sum())
                doc_count = doc_count + end - start
    if chunks:
        yield chunks


def _invert_segment(
    segment: int, chunks: list[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens, lengths = [], []
    for chunk in chunks:
        words = split_words(chunk["text"], NO_PUNCTUATION)
        tokens.append(words.strings())
        lengths.append(np.diff(words.bounds))
    lengths = np.concatenate(lengths)
    ids = pa.concat_arrays([chunk["id"] for chunk in chunks]).filter(lengths > 0)
    if not (doc_count := len(ids)):
        return
    lengths = lengths[lengths > 0]
    list_offsets = np.array([0, doc_count])
    totals = {
        "term": [DOCUMENT_LIST_TERM],
        "documents": [doc_count],
        "occurrences": [lengths.sum()],
    }
    yield _rows(
        segment,
        **totals,
        ids=lists(ids, list_offsets),
        lengths=lists(lengths, list_offsets),
    )

    encoded = pa.chunked_array(tokens).dictionary_encode().combine_chunks()
    tokens.clear()
    term_doc_keys = encoded.indices.to_numpy() * np.int64(doc_count) + np.repeat(
        np.arange(doc_count), lengths
    )
    term_doc_keys.sort()
    runs = run_offsets(term_doc_keys)
    term_ids, ordinals = np.divmod(term_doc_keys[runs[:-1]], doc_count)
    offsets = run_offsets(term_ids)
    yield _rows(
        segment,
        term=pc.binary_slice(encoded.dictionary, 0, -1),
        documents=np.diff(offsets),
        occurrences=np.diff(runs[offsets]),
        places=to_binary_array(ordinals.astype(PLACE), offsets * PLACE.itemsize),
        frequencies=to_binary_array(
            np.diff(runs).astype(FREQUENCY), offsets * FREQUENCY.itemsize
        ),
    )


def _rows(segment: int, **columns) -> pa.RecordBatch:
    row_count = len(columns["term"])
    columns["segment"] = np.full(row_count, segment)
    arrays = [
        as_arrow(columns.get(field.name, pa.nulls(row_count)), field.type)
        for field in _INDEX_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_INDEX_SCHEMA)

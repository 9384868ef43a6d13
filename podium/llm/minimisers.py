"""Minimiser-based partitioning that co-locates a corpus's identical windows in one task.

A window's minimiser is the minimum hash of its half-length n-grams. Identical windows have the same
minimiser, and adjacent windows usually share one, so each such run of windows is shuffled as one
string, a *piece* or super-k-mer, to that minimiser's bucket (Deorowicz et al., "KMC 2", 2015).
The bucket compares the actual windows: hashes are only used for partitioning.

Minimisers are counted first. A piece whose minimiser occurs once has no duplicates and is not
shuffled. To avoid skew, pieces with a hot minimiser are split into single windows, which are
counted and routed by their own hashes. Duplicate texts within a pack are split only once.

Hash partitioning cannot split an *oversized duplicate group*: rows with the same id and text that
exceed the pack size. Two representatives are searched instead, and their result is joined back to
every row in the group.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.llm.arrays import (
    span_mask,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_size,
)
from podium.llm.frames import named, replicate_rows, materialize
from podium.llm.packs import Frequencies, Packs, decode_messages, to_bucketed_keys
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate

# Batch sizes for splitting (in windows) and for sorting pieces (in bytes). Both fit in CPU cache.
_TILE_WINDOWS = 1 << 15
_SORTED_BYTES = 1 << 16

# A minimiser is a hot key if it has more than one piece per this many bytes of a pack.
_PACK_BYTES_PER_PIECE = 256
_NEVER_CROWDED = 16

# Per-row overhead in a pack, excluding the text.
_ROW_BYTES = 32

# With a single representative, a duplicate group's text would not be detected as repeated.
_STAND_INS = 2


class Symbols(Protocol):
    """A pack's texts as one sequence of symbols, with the rule for removing their windows.

    Every window inherits the mark of its text. The marks of identical windows are aggregated across
    the corpus with `combine`, and `removes` compares the result with the window's own mark.
    """

    combine: np.ufunc
    bounds: np.ndarray
    marks: np.ndarray

    def __init__(self, rows: pa.Table): ...

    def grams(self, start: int, end: int, length: int) -> np.ndarray:
        """Hash each n-gram of `length` symbols between `start` and `end`."""

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Serialize each range of symbols as a packed byte string."""

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Sequence:
        """Return the result columns after removing the given sorted symbol ranges."""

    @staticmethod
    def classes(pieces: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a small equivalence class id per window, and the window count per piece."""

    @staticmethod
    def removes(combined_marks: np.ndarray, own_marks: np.ndarray) -> np.ndarray: ...


def remove_windows(
    docs: DataFrame,
    symbols: type[Symbols],
    window: int,
    fields: str,
    id_column: str,
    text_column: str,
    pack_bytes: int,
) -> DataFrame:
    """Replace each row's text column with the `fields` produced by `symbols.without`."""
    if window < 1:
        raise ValueError("A window holds at least one symbol")
    result_schema = StructType.fromDDL(fields)
    text = named(text_column).cast("string")
    passthrough = F.struct(
        *map(named, docs.drop(text_column, *result_schema.names).columns)
    )
    rows = docs.select(
        named(id_column).alias("id"), text.alias("text"), passthrough.alias("others")
    )
    rows = rows.withColumn("deal", F.xxhash64("id", "text"))
    size_expr = f"sum(nvl(octet_length(text), 0L) + {_ROW_BYTES})"
    is_oversized = f"count(*) > {_STAND_INS} AND {size_expr} > {pack_bytes}"
    group_sizes = aggregate(
        rows, ["deal"], f"{size_expr} AS load", f"{is_oversized} AS heaped"
    )
    total_bytes, num_oversized = group_sizes.selectExpr(
        "nvl(sum(load), 0)", "count_if(heaped)"
    ).first()
    search = partial(_search, symbols, window, result_schema, total_bytes, pack_bytes)
    results = (
        _search_with_representatives(rows, group_sizes, search)
        if num_oversized
        else search(rows)
    )
    return results.select("others.*", *result_schema.names)


def _search_with_representatives(
    rows: DataFrame, group_sizes: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `search` with oversized groups reduced to representatives, then join the results back."""
    oversized_groups = materialize(
        group_sizes.filter("heaped").select("deal", "heaped")
    )
    group_key = F.expr("IF(heaped, struct(id, sha2(text, 256) AS digest), NULL)")
    rows = lookup_join(rows, oversized_groups, ["deal"], "left").withColumn(
        "heap", group_key
    )
    regular_rows = rows.filter("heaped IS NULL")
    skewed_rows = rows.filter("heaped")
    representatives = skewed_rows.select("id", "text", "deal", "heap").distinct()
    representatives = replicate_rows(
        representatives.withColumn("copies", F.lit(_STAND_INS)), "copies"
    )
    search_input = regular_rows.unionByName(representatives, True)
    results = search(
        search_input.selectExpr("id", "text", "deal", "struct(others, heap) AS others")
    )
    results = results.withColumns(
        {"heap": F.col("others.heap"), "others": F.col("others.others")}
    )
    group_results = results.filter("heap IS NOT NULL").drop("others").distinct()
    skewed_results = lookup_join(
        skewed_rows.select("others", "heap"), group_results, ["heap"]
    )
    return results.filter("heap IS NULL").unionByName(skewed_results)


def _search(
    symbols: type[Symbols],
    window: int,
    result: StructType,
    size: int,
    pack_bytes: int,
    rows: DataFrame,
) -> DataFrame:
    """Find and remove matching windows. Return each row's `others` column and `result` fields."""
    packs = Packs(rows, F.col("deal"), size, pack_bytes)
    hot_key_threshold = max(_NEVER_CROWDED, packs.mean_bytes // _PACK_BYTES_PER_PIECE)
    router = _Router(symbols, window, packs.count, hot_key_threshold)

    minimiser_counts = packs.census(router.uncounted)
    hash_counts = [minimiser_counts, packs.census(router.uncounted, [minimiser_counts])]
    runs = packs.enquire(router.send, _ComparisonLookup(symbols, window), hash_counts)
    schema = StructType([rows.schema["others"], *result]).toNullable()
    return packs.apply(router.remove, schema, [*hash_counts, runs])


@dataclass(frozen=True)
class _Router:
    """Per-pack processing steps. Each step recomputes the same split into pieces."""

    symbols: type[Symbols]
    window: int
    buckets: int
    crowd: int

    def uncounted(
        self, rows: pa.Table, hash_counts: list[pa.Table]
    ) -> Iterator[np.ndarray]:
        """Yield the hashes to count next: first minimisers, then windows with hot minimisers."""
        for level, _, _, hashes in _Pack(self, rows, hash_counts).pieces():
            if level == len(hash_counts):
                yield hashes

    def send(self, rows: pa.Table, hash_counts: list[pa.Table]) -> list:
        """Build one lookup request per distinct piece, combining the marks of its occurrences."""
        pack = _Pack(self, rows, hash_counts)
        combine = self.symbols.combine
        batches = [np.zeros((3, 0), np.int64)]
        for starts, piece_ids, hashes in pack.numbered_pieces():
            keys = to_bucketed_keys(hashes, self.buckets)
            batches.append(
                _combine_marks(combine, piece_ids, keys, pack.marks_at(starts))
            )
        _, keys, marks = _combine_marks(combine, *np.concatenate(batches, axis=1))
        order = np.argsort(keys)
        pieces = pa.array(list(pack.numbering), pa.binary())
        return [keys[order], order, pieces.take(order), marks[order]]

    def remove(self, rows: pa.Table, replies: list[pa.Table]) -> list:
        """Remove windows by applying each distinct piece's lookup result to all its occurrences."""
        *hash_counts, runs = replies
        offsets, run_starts, lengths, marks = _runs_by_piece(runs)
        pack = _Pack(self, rows, hash_counts)
        bounds = pack.symbols.bounds
        spans = [pack.lost_to_copies]
        for starts, piece_ids, _ in pack.numbered_pieces():
            counts = offsets[piece_ids + 1] - offsets[piece_ids]
            run_indices = concat_ranges(offsets[piece_ids], counts)
            starts = np.repeat(starts, counts) + run_starts[run_indices]
            ends = starts + lengths[run_indices] + self.window - 1
            is_removed = self.symbols.removes(marks[run_indices], pack.marks_at(starts))
            spans.append(merge_spans(starts[is_removed], ends[is_removed], bounds))
        removed_spans = merge_spans(*np.concatenate(spans, axis=1), bounds)
        return [rows["others"], *pack.symbols.without(*removed_spans)]


class _Pack:
    """One pack's texts, split into pieces according to the hash counts computed so far."""

    def __init__(self, router: _Router, rows: pa.Table, hash_counts: list[pa.Table]):
        self.symbols = symbols = router.symbols(rows)
        self.numbering: dict[bytes, int] = {}
        self._window = router.window
        self._crowd = router.crowd
        self._counted = [
            Frequencies.from_reply(reply, router.buckets) for reply in hash_counts
        ]

        starts = symbols.bounds[:-1]
        ends = symbols.bounds[1:]
        window_counts = np.maximum(ends - starts - self._window + 1, 0)
        group_offsets = run_offsets(
            pc.rank(rows["text"], tiebreaker="dense").to_numpy()
        )
        group_marks = np.repeat(
            symbols.combine.reduceat(symbols.marks, group_offsets[:-1]),
            np.diff(group_offsets),
        )
        is_removed = symbols.removes(group_marks, symbols.marks) & (window_counts > 0)
        self.lost_to_copies = starts[is_removed], ends[is_removed]
        # Always search the first copy, because other texts may share windows with it.
        is_removed[group_offsets[:-1]] = False
        search_mask = span_mask(ends[-1], starts, starts + window_counts * ~is_removed)
        self._searched = search_mask[: max(0, len(search_mask) - self._window + 1)]

    def marks_at(self, positions: np.ndarray) -> np.ndarray:
        return self.symbols.marks[
            self.symbols.bounds.searchsorted(positions, "right") - 1
        ]

    def numbered_pieces(self) -> Iterator[tuple]:
        """Yield starts, ids and hashes of the pieces to shuffle. Identical pieces share an id."""
        id_by_piece = self.numbering
        for _, starts, lengths, hashes in self.pieces():
            serialized = self.symbols.spell(starts, starts + lengths + self._window - 1)
            piece_ids = [
                id_by_piece.setdefault(piece, len(id_by_piece)) for piece in serialized
            ]
            yield starts, np.array(piece_ids, np.int64), hashes

    def pieces(self) -> Iterator[tuple]:
        """Yield the level, starts, window counts and hashes of pieces to shuffle or count next."""
        for tile_start in range(0, len(self._searched), _TILE_WINDOWS):
            mask = self._searched[tile_start : tile_start + _TILE_WINDOWS]
            end = tile_start + len(mask) + self._window - 1
            for level, gram_length in enumerate(
                ((self._window + 1) // 2, self._window)
            ):
                if not mask.any():
                    break
                starts, lengths, hashes = super_kmers(
                    self.symbols.grams(tile_start, end, gram_length), mask
                )
                if level == len(self._counted):
                    yield level, tile_start + starts, lengths, hashes
                    break
                counts = self._counted[level].of(hashes)
                is_hot = (counts > self._crowd) & (level == 0)
                needs_shuffle = (counts > 1) & ~is_hot
                yield level, tile_start + starts[needs_shuffle], lengths[
                    needs_shuffle
                ], hashes[needs_shuffle]
                mask = span_mask(len(mask), starts[is_hot], (starts + lengths)[is_hot])


def super_kmers(gram_hashes: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start, length and minimiser of each run of windows selected by `mask`.

    The windows in a run share the same leftmost minimum n-gram. It is at a different offset in each
    of them, so no two windows in a run are identical.
    """
    width = len(gram_hashes) - len(mask) + 1
    minima, covered = gram_hashes, 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    minimum_expired = gram_hashes[: len(mask) - 1] == minima[:-1]
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = (
        (minima[1:] != minima[:-1]) | minimum_expired | (mask[1:] != mask[:-1])
    )
    offsets = np.flatnonzero(is_boundary)
    selected = mask[offsets[:-1]]
    starts = offsets[:-1][selected]
    return starts, np.diff(offsets)[selected], minima[starts]


@dataclass(frozen=True)
class _ComparisonLookup:
    """A `Lookup` that returns each piece's runs of windows with the same combined mark."""

    symbols: type[Symbols]
    window: int

    items = "numbers array<int>, pieces array<binary>, marks array<long>"
    answers = (
        "numbers array<int>, firsts array<int>, lengths array<int>, marks array<long>"
    )

    def answer(self, requests: pa.Table) -> list:
        combine = self.symbols.combine
        distinct = _DistinctPieces(requests, combine)
        group_offsets = run_offsets(distinct.keys)
        group_bytes = np.add.reduceat(
            pc.binary_length(distinct.pieces).to_numpy(), group_offsets[:-1]
        )
        results = []
        for start, end in slice_by_size(group_bytes, _SORTED_BYTES):
            batch = slice(group_offsets[start], group_offsets[end])
            classes, window_counts = self.symbols.classes(
                distinct.pieces[batch], self.window
            )
            results.append(
                _find_marked_runs(
                    combine, classes, window_counts, distinct.marks[batch]
                )
            )
        return distinct.to_copies(*map(np.concatenate, zip(*results)))

    def merge(self, requests: pa.Table) -> list:
        distinct = _DistinctPieces(requests, self.symbols.combine)
        return [
            distinct.keys,
            np.arange(len(distinct.keys)),
            distinct.pieces,
            distinct.marks,
        ]

    def spread(self, requests: pa.Table, replies: pa.Table) -> list:
        offsets, *runs = _runs_by_piece(replies)
        return _DistinctPieces(requests, self.symbols.combine).to_copies(
            np.diff(offsets), *runs
        )


class _DistinctPieces:
    """Requested `pieces`, deduplicated across packs and sorted by `keys`, with combined `marks`."""

    def __init__(self, requests: pa.Table, combine: np.ufunc):
        columns = decode_messages(
            requests, "pack", "numbers", "keys", "pieces", "marks"
        )
        self._packs, self._numbers, keys, pieces, marks = columns
        encoded = pieces.dictionary_encode()
        piece_ids = encoded.indices.to_numpy()
        _, keys, marks = _combine_marks(combine, piece_ids, keys, marks)
        order = np.argsort(keys, kind="stable")
        self.keys, self.marks = keys[order], marks[order]
        self.pieces = encoded.dictionary.take(order)
        self._copy_of = order.argsort()[piece_ids]

    def to_copies(self, counts: np.ndarray, *runs: np.ndarray) -> list:
        """Fan out each piece's runs to every requesting pack. `counts` is the runs per piece."""
        runs_per_request = counts[self._copy_of]
        run_indices = concat_ranges(
            lengths_to_offsets(counts)[self._copy_of], runs_per_request
        )
        request_columns = (
            np.repeat(column, runs_per_request)
            for column in (self._packs, self._numbers)
        )
        return [*request_columns, *(column[run_indices] for column in runs)]


def _runs_by_piece(replies: pa.Table) -> list[np.ndarray]:
    """Group runs by piece. Return group offsets and each run's first window, length and mark."""
    _, piece_ids, *runs = decode_messages(
        replies, "bucket", "numbers", "firsts", "lengths", "marks"
    )
    order = np.argsort(piece_ids)
    return [run_offsets(piece_ids[order]), *(column[order] for column in runs)]


def _find_marked_runs(
    combine: np.ufunc, classes: np.ndarray, window_counts: np.ndarray, marks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the run count per piece, and each run's first window, length and combined mark."""
    own_marks = np.repeat(marks, window_counts)
    identity = own_marks.max() if combine.identity is None else combine.identity
    class_marks = np.full(classes.max() + 1, identity, np.int64)
    combine.at(class_marks, classes, own_marks)
    combined_marks = class_marks[classes]
    piece_offsets = lengths_to_offsets(window_counts)
    bounds = np.union1d(run_offsets(combined_marks), piece_offsets)
    counts = np.diff(bounds.searchsorted(piece_offsets))
    return (
        counts,
        bounds[:-1] - np.repeat(piece_offsets[:-1], counts),
        np.diff(bounds),
        combined_marks[bounds[:-1]],
    )


def _combine_marks(
    combine: np.ufunc, piece_ids: np.ndarray, keys: np.ndarray, marks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate marks by piece id. Return sorted distinct ids, their keys and combined marks."""
    order = np.argsort(piece_ids)
    group_starts = run_offsets(piece_ids[order])[:-1]
    return (
        piece_ids[order[group_starts]],
        keys[order[group_starts]],
        combine.reduceat(marks[order], group_starts),
    )

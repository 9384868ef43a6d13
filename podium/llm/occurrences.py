"""T-occurrence search: find the records that appear in at least T of a query's posting lists.

The algorithms are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). Adjacent shingles often have identical posting lists, so lists
are deduplicated, and each is weighted by the number of query shingles that share it.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate
from math import log2

import numpy as np

from podium.llm.arrays import mix64, run_offsets

# Cost of a probe relative to a merge step, taken from the paper.
_PROBE_COST = 0.0085

# Record ids in ascending order, and the number of occurrences that each entry represents.
WeightedList = tuple[list[int], int]

# Returns the smallest candidate record id at or after the given one, or None if none remain.
NextCandidate = Callable[[int], int | None]


class InvertedIndex:
    """Maps each shingle to the records that contain it. `records` must be sorted ascending."""

    def __init__(self, shingles: np.ndarray, records: np.ndarray):
        order = np.argsort(shingles, kind="stable")
        shingles, records = shingles[order], records[order]
        offsets = run_offsets(shingles)
        signatures = np.add.reduceat(
            mix64(mix64(records.astype(np.uint64) + 1)), offsets[:-1]
        )
        _, first_indices, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._shingles = shingles[offsets[:-1]]
        self._lists = [
            records[offsets[i] : offsets[i + 1]].tolist() for i in first_indices
        ]

    def lists(self, shingles: np.ndarray) -> list[WeightedList]:
        indices = self._shingles.searchsorted(shingles) % len(self._shingles)
        matched_ids = self._list_of[indices[self._shingles[indices] == shingles]]
        list_ids, weights = np.unique(matched_ids, return_counts=True)
        return [
            (self._lists[i], weight)
            for i, weight in zip(list_ids.tolist(), weights.tolist())
        ]


def divide_skip(
    postings: list[WeightedList], min_count: int, next_candidate: NextCandidate
) -> Iterator[tuple[int, int]]:
    """Yield each candidate record with at least `min_count` occurrences, and its exact count.

    The longest lists, whose combined weight is below `min_count`, are never scanned. They are
    probed by binary search, only for records that appear in enough of the short lists.
    """
    postings = sorted(postings, key=lambda weighted: -len(weighted[0]))
    cumulative_weights = [0, *accumulate(weight for _, weight in postings)]
    if cumulative_weights[-1] < min_count:
        return
    max_long_weight = min(
        min_count - 1, min_count / (_PROBE_COST * log2(len(postings[0][0])) + 1)
    )
    num_long = bisect_right(cumulative_weights, max_long_weight) - 1
    for record, count in merge_skip(
        postings[num_long:], min_count - cumulative_weights[num_long], next_candidate
    ):
        for records, weight in postings[:num_long]:
            if records[bisect_right(records, record) - 1] == record:
                count += weight
        if count >= min_count:
            yield record, count


def merge_skip(
    postings: list[WeightedList], min_count: int, next_candidate: NextCandidate
) -> Iterator[tuple[int, int]]:
    """Merge posting lists with a heap, skipping records that cannot occur `min_count` times."""
    heap = [(records[0], list_id) for list_id, (records, _) in enumerate(postings)]
    heapify(heap)
    while heap:
        min_record = frontier = heap[0][0]
        popped, count = [], 0
        while heap and (count < min_count or heap[0][0] == frontier):
            frontier, list_id = heappop(heap)
            popped.append(list_id)
            count += postings[list_id][1]
        target = next_candidate(frontier) if count >= min_count else None
        if target == min_record:
            yield min_record, count
            target = next_candidate(min_record + 1)
        if target is None:
            return
        for list_id in popped:
            records = postings[list_id][0]
            if records[-1] >= target:
                heappush(heap, (records[bisect_left(records, target)], list_id))

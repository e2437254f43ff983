"""T-occurrence search over the inverted lists of one block of sets.

DivideSkip and MergeSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from tallytide.llm import batches

# Cost of probing a long posting list, relative to merging it.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each shingle in a block to the sorted indices of the sets that contain it."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        self._offsets = offsets
        set_ids = batches.offsets_to_parent_indices(offsets)
        _, self._list_of, self._lengths = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        self._starts = batches.lengths_to_offsets(self._lengths)
        self._postings = np.sort(self._list_of * len(self.sizes) + set_ids)
        self.n_shared = np.bincount(
            set_ids[self._lengths[self._list_of] > 1], minlength=len(self.sizes)
        )

    def search(
        self, query: int, eligible: np.ndarray, min_overlap: np.ndarray
    ) -> Iterator[int]:
        """Yield other `eligible` sets that share at least their `min_overlap` with the query."""
        if not eligible.any():
            return
        list_ids = self._list_of[self._offsets[query] : self._offsets[query + 1]]
        list_ids = list_ids[self._lengths[list_ids] > 1]
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        min_count = int(min_overlap[eligible].min())
        if min_count > len(list_ids):
            return
        n_long = int(
            min_count / (_PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1)
        )
        short, long = np.split(list_ids, [len(list_ids) - n_long])

        entries = self._postings[
            batches.concat_ranges(self._starts[short], self._lengths[short])
        ]
        entries %= len(self.sizes)
        bounds = batches.lengths_to_offsets(eligible[entries])[
            batches.lengths_to_offsets(self._lengths[short])
        ]
        merged = merge_skip(
            entries[eligible[entries]].tolist(), bounds.tolist(), min_count - n_long
        )
        long = np.sort(long) * len(self.sizes)
        for candidate, count in merged:
            probes = long + candidate
            nearest = self._postings.take(
                self._postings.searchsorted(probes), mode="clip"
            )
            if count + np.count_nonzero(nearest == probes) >= min_overlap[candidate]:
                yield candidate


def merge_skip(
    entries: list[int], bounds: list[int], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield `(value, count)` for values in at least `min_count` sorted lists, split at `bounds`."""
    heap = [
        (entries[pos], pos, end) for pos, end in zip(bounds, bounds[1:]) if pos < end
    ]
    heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            skip_to = value + 1
        else:
            # After popping `min_count - 1` lists, no value below the heap top is in enough lists.
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            skip_to = heap[0][0]
        for _, pos, end in popped:
            pos = bisect_left(entries, skip_to, pos, end)
            if pos < end:
                heappush(heap, (entries[pos], pos, end))


def unite_similar(
    index: InvertedIndex, classes: np.ndarray, guests: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the clusters of sets with Jaccard similarity of at least `threshold`.

    `classes` holds the cluster labels; a merged cluster keeps the smallest. The `guests` mask marks
    the query sets, which are compared with the unmarked sets. If none are marked, each set is
    compared with those before it. Members of the query's own cluster are skipped, so a group of
    near-duplicates costs about one comparison per member instead of one per pair.
    """
    classes, set_ids = classes.copy(), np.arange(len(classes))
    for query in set_ids[guests] if guests.any() else set_ids:
        min_overlap, eligible = _find_candidates(index, query, threshold)
        eligible &= ~guests if guests[query] else set_ids < query
        while True:
            eligible &= classes != classes[query]
            match = next(index.search(query, eligible, min_overlap), None)
            if match is None:
                break
            min_label, max_label = sorted(classes[[query, match]])
            classes[classes == max_label] = min_label
            eligible[:match] = False
    return classes


def count_similar(
    index: InvertedIndex, copies: np.ndarray, guests: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Sum `copies` over the other sets that are similar to each query set.

    The `guests` mask marks the query sets, which are compared with the unmarked sets. If none are
    marked, every set is a query.
    """
    counts = np.zeros(len(copies), np.int64)
    set_ids = np.arange(len(copies))
    for query in set_ids[guests] if guests.any() else set_ids:
        min_overlap, eligible = _find_candidates(index, query, threshold)
        matches = index.search(
            query, eligible & ~guests & (set_ids != query), min_overlap
        )
        counts[query] = copies[list(matches)].sum()
    return counts


def _find_candidates(
    index: InvertedIndex, query: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's required overlap with the query and a mask of sets that could reach it."""
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    min_overlap = -(-numerator * (index.sizes + index.sizes[query]) // denominator)
    return min_overlap, min_overlap <= np.minimum(index.n_shared, index.n_shared[query])

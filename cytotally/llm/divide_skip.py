"""T-occurrence search over the inverted index of one block of sets, using DivideSkip (Li, Lu and Lu, 2008).

A set shares T elements with a query if it appears in T of the query's posting lists. The short lists are
merged with a heap, skipping entries that cannot reach the required count. Only the resulting candidates
are looked up in the long lists, using binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from cytotally.llm.batches import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
)
from cytotally.llm.words import random_at_index

# Cost of a binary search probe relative to a merge step, taken from the paper.
_PROBE_COST = 0.0085
# Above this length, a posting list that covers most of the block is replaced by its complement.
_LONG_LIST_THRESHOLD = 32

# A posting list: `start` and `stop` offsets into the entries, and a weight (the number of elements it represents).
Posting = tuple[int, int, int]


def merge_skip(
    entries: Sequence[int], posting_lists: Sequence[Posting], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield `(entry, count)` in order for entries that occur at least `min_count` times in the sorted lists."""
    heap = [
        (entries[start], start, stop, weight)
        for start, stop, weight in posting_lists
        if start < stop
    ]
    heapq.heapify(heap)
    while heap:
        entry, count, popped = heap[0][0], 0, []
        while heap and heap[0][0] == entry:
            popped.append(heapq.heappop(heap))
            count += popped[-1][3]
        if count >= min_count:
            yield entry, count
            skip_to = entry + 1
        else:
            # Entries below the next heap top can only be in the popped lists, so they cannot reach `min_count`.
            while heap and count + heap[0][3] < min_count:
                popped.append(heapq.heappop(heap))
                count += popped[-1][3]
            if not heap:
                return
            skip_to = heap[0][0]
        for _, pos, stop, weight in popped:
            if (pos := bisect_left(entries, skip_to, pos, stop)) < stop:
                heapq.heappush(heap, (entries[pos], pos, stop, weight))


def divide_skip(
    entries: Sequence[int], posting_lists: Sequence[Posting], required: dict[int, int]
) -> Iterator[int]:
    """Yield, in order, each entry that occurs at least `required[entry]` times. Required counts must be positive.

    The caller may remove entries from `required` while iterating. The search stops once it is empty.
    """
    short_lists = sorted(posting_lists, key=lambda posting: posting[1] - posting[0])
    long_lists = []
    long_weight = 0
    if not short_lists or not required:
        return
    min_count = min(required.values())
    max_length = short_lists[-1][1] - short_lists[-1][0]
    while short_lists and long_weight + short_lists[-1][2] < min_count / (
        _PROBE_COST * math.log2(max_length + 1) + 1
    ):
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][2]
    for entry, count in merge_skip(entries, short_lists, min_count - long_weight):
        if entry not in required:
            continue
        slack = count + long_weight - required[entry]
        for start, stop, weight in reversed(long_lists):
            if slack < 0:
                break
            pos = bisect_left(entries, entry, start, stop)
            if pos == stop or entries[pos] != entry:
                slack -= weight
        if slack >= 0:
            yield entry
            if not required:
                return


@dataclass(frozen=True)
class InvertedIndex:
    """Maps each element to the sorted IDs of its sets, stored in `entries`. Identical lists are deduplicated.

    An element found in most sets of a large block is complemented: it is indexed under the sets that lack it.
    This preserves the symmetric difference of any two sets and keeps the lists of near-duplicates short.
    `sizes` holds the set sizes after complementing. `postings[bounds[i]:bounds[i + 1]]` are the posting lists
    of set i, each truncated to the sets before i.
    """

    entries: list[int]
    postings: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, elements: np.ndarray, sizes: np.ndarray) -> InvertedIndex:
        n_sets = len(sizes)
        set_ids = counts_to_row_indices(sizes)
        _, element_ids, lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        pairs = element_ids * n_sets + set_ids
        frequent_ids = np.flatnonzero(lengths > max(n_sets // 2, _LONG_LIST_THRESHOLD))
        element_ids, set_ids = np.divmod(
            np.setxor1d(
                pairs,
                (frequent_ids[:, None] * n_sets + np.arange(n_sets)).ravel(),
                True,
            ),
            n_sets,
        )
        lengths = np.bincount(element_ids)
        list_hashes = row_sums(random_at_index(set_ids.view(np.uint64), 0), lengths)
        shared_ids = np.flatnonzero(lengths > 1)
        _, first_idx, weights = np.unique(
            list_hashes[shared_ids], return_index=True, return_counts=True
        )
        deduped_lengths = lengths[shared_ids[first_idx]]
        entries = set_ids[
            concat_ranges(
                counts_to_offsets(lengths)[shared_ids[first_idx]], deduped_lengths
            )
        ]
        list_ids = counts_to_row_indices(deduped_lengths)
        postings = np.column_stack(
            [
                counts_to_offsets(deduped_lengths)[list_ids],
                np.arange(len(entries)),
                weights[list_ids],
            ]
        )
        return cls(
            entries.tolist(),
            postings[np.argsort(entries, kind="stable")],
            counts_to_offsets(np.bincount(entries, minlength=n_sets)),
            np.bincount(set_ids, minlength=n_sets),
        )


class _BlockSearcher:
    """Searches one block for earlier sets whose Jaccard similarity to a query set is at least `threshold`."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        self.lists = index = InvertedIndex.of(elements, sizes)
        # Two sets meet threshold t if their symmetric difference is at most (1 - t) / (1 + t) of their summed sizes.
        self.scale = threshold.denominator + threshold.numerator
        self.excess = index.sizes * self.scale - sizes * (
            threshold.denominator - threshold.numerator
        )
        self.shared = row_sums(index.postings[:, 2], np.diff(index.bounds))

    def overlaps(self, query: int) -> np.ndarray:
        """Return the overlap each earlier set needs with the query. A value of 0 or less guarantees a match."""
        return -((self.excess[:query] + self.excess[query]) // (-2 * self.scale))

    def required(
        self, query: int, overlaps: np.ndarray, is_candidate: np.ndarray
    ) -> dict[int, int]:
        """Map candidates to their required `overlaps`, pruning those that share too few elements with the block."""
        candidates = np.flatnonzero(
            is_candidate
            & (overlaps <= np.minimum(self.shared[:query], self.shared[query]))
        )
        return dict(zip(candidates.tolist(), overlaps[candidates].tolist()))

    def search(self, query: int, required: dict[int, int]) -> Iterator[int]:
        if required:
            start, stop = self.lists.bounds[query : query + 2]
            yield from divide_skip(
                self.lists.entries, self.lists.postings[start:stop].tolist(), required
            )


def link_similar_sets(
    roots: np.ndarray, elements: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Link all pairs with Jaccard similarity of at least `threshold` and return each set's minimum root.

    Each set is queried against the earlier ones. A candidate is skipped if it already has the same root, or if
    its size or its number of unshared elements rules out the required overlap.
    """
    searcher, roots = _BlockSearcher(elements, sizes, threshold), roots.copy()

    def merge_components(set_ids: list[int]) -> list[int]:
        merged_ids = np.flatnonzero(np.isin(roots, roots[set_ids]))
        roots[merged_ids] = roots[set_ids].min()
        return merged_ids.tolist()

    for query in range(1, len(sizes)):
        overlaps = searcher.overlaps(query)
        if guaranteed_matches := np.flatnonzero(overlaps <= 0).tolist():
            merge_components([query, *guaranteed_matches])
        required = searcher.required(query, overlaps, roots[:query] != roots[query])
        for match in searcher.search(query, required):
            for merged_id in merge_components([query, match]):
                required.pop(merged_id, None)
    return roots


def count_similar_sets(
    sides: np.ndarray,
    weights: np.ndarray,
    elements: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """For each set, sum the `weights` of the sets on other join `sides` with similarity of at least `threshold`."""
    searcher = _BlockSearcher(elements, sizes, threshold)
    counts = np.zeros(len(sizes), np.int64)
    for query in range(1, len(sizes)):
        overlaps = searcher.overlaps(query)
        is_other_side = sides[:query] != sides[query]
        is_linked = is_other_side & (overlaps <= 0)
        is_linked[
            list(
                searcher.search(
                    query,
                    searcher.required(query, overlaps, is_other_side & ~is_linked),
                )
            )
        ] = True
        counts[:query] += is_linked * weights[query]
        counts[query] += is_linked @ weights[:query]
    return counts

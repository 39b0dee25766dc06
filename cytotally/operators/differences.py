"""Count pairwise differences between two sorted blocks of values without materializing them.

This is the task-local step of `shift`. All differences are computed as y - x in double precision.
"""

from __future__ import annotations

from copy import copy
from typing import NamedTuple

import numpy as np

# Number of values processed per chunk during a search. Bounds the size of temporary arrays.
_VALUES_PER_PART = 1 << 14


class ValueBlock(NamedTuple):
    """Sorted distinct values with their counts."""

    values: np.ndarray
    weights: np.ndarray


class ProbeResult(NamedTuple):
    """The number of differences at or below a threshold, and the nearest difference on each side."""

    count: int
    below: float
    above: float


class PairwiseDifferences:
    """Pairwise differences of two blocks. Probes get cheaper as the search range narrows."""

    def __init__(self, x: ValueBlock, y: ValueBlock):
        self._x = np.concatenate([[-np.inf], x.values, [np.inf]])
        fits_int64 = int(x.weights.sum()) * int(y.weights.sum()) < 2**63
        suffix_weights = np.zeros(len(x.values) + 1, np.int64)
        np.cumsum(x.weights[::-1], out=suffix_weights[-2::-1])
        self._weight_from = (
            suffix_weights if fits_int64 else suffix_weights.astype(object)
        )

        # The active search range for each y is x[start:end]. Pruned y values are counted in `_settled`.
        self._y, self._weights = y
        self._starts, self._ends = (
            np.broadcast_to(bound, len(y.values)) for bound in (0, len(x.values))
        )
        self._settled = 0

    def parts(self, chunk_size: int) -> list[PairwiseDifferences]:
        """Split into chunks of `chunk_size` y values. The chunks share this object's arrays."""
        chunks = []
        for start in range(0, len(self._y), chunk_size):
            chunk = copy(self)
            span = slice(start, start + chunk_size)
            chunk._y, chunk._weights = self._y[span], self._weights[span]
            chunk._starts, chunk._ends = self._starts[span], self._ends[span]
            chunk._settled = 0 if chunks else self._settled
            chunks.append(chunk)
        return chunks

    def cuts(self, threshold: float) -> np.ndarray:
        """For each y, return the index of the first x with ``y - x <= threshold``."""
        indices = np.searchsorted(self._x[1:-1], self._y - threshold)
        # Floating-point rounding can make the binary search disagree with the exact comparison.
        while True:
            too_low = self._y - self._x[indices + 1] > threshold
            too_high = self._y - self._x[indices] <= threshold
            if not (too_low.any() or too_high.any()):
                return indices
            indices = indices + too_low - too_high

    def cuts_below(self, threshold: float) -> np.ndarray:
        """For each y, return the index of the first x with ``y - x < threshold``."""
        return self.cuts(np.nextafter(threshold, -np.inf))

    def probe(self, split_indices: np.ndarray) -> ProbeResult:
        return ProbeResult(
            count=self._settled
            + int(np.dot(self._weight_from[split_indices], self._weights)),
            below=(self._y - self._x[split_indices + 1]).max(initial=-np.inf),
            above=(self._y - self._x[split_indices]).min(initial=np.inf),
        )

    def keep(self, split_indices: np.ndarray, smaller: bool) -> None:
        """Narrow the search range to the differences on one side of `split_indices`."""
        starts, ends = (
            (split_indices, self._ends) if smaller else (self._starts, split_indices)
        )
        active = starts < ends
        self._settled += int(
            np.dot(self._weight_from[ends[~active]], self._weights[~active])
        )
        self._y, self._weights = self._y[active], self._weights[active]
        self._starts, self._ends = starts[active], ends[active]


def evenly_spaced_thresholds(low: float, high: float, max_count: int) -> np.ndarray:
    """Return up to `max_count` evenly spaced thresholds in ``[low, high)``."""
    return np.unique(
        np.linspace(low, high, max_count + 2)[1:-1].clip(low, np.nextafter(high, low))
    )


def select(x: ValueBlock, y: ValueBlock, rank: int) -> float:
    """Return the `rank`-th smallest difference (1-based), using extra memory for one copy of x."""
    low = y.values[0] - x.values[-1]
    high = y.values[-1] - x.values[0]
    chunks = PairwiseDifferences(x, y).parts(_VALUES_PER_PART)
    while low < high:
        (threshold,) = evenly_spaced_thresholds(low, high, 1)
        counts, nearest_below, nearest_above = zip(
            *[chunk.probe(chunk.cuts(threshold)) for chunk in chunks]
        )
        low, high = (
            (low, max(nearest_below))
            if sum(counts) >= rank
            else (min(nearest_above), high)
        )
    return float(low)

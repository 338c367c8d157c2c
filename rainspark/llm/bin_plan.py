"""Plan sequence packing from a histogram of piece lengths.

A plan refers to lengths and counts rather than individual pieces, so its size and the time to
compute it depend on the sequence capacity, not on the size of the corpus.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_FILL_PIECES = 3


class PackingPattern(NamedTuple):
    """A layout of (length, piece count) `runs` and the number of `sequences` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


class _SubsetSumIndex:
    """Counts of unplaced pieces, with a subset-sum index over their lengths.

    `_ways[k][total]` counts the multisets of k available lengths that sum to `total`. Sums are
    small integers, so they index the array directly. The index is updated as lengths run out.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = +Counter(counts)
        self._ways = np.zeros((_MAX_FILL_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in self.counts:
            for k in range(1, _MAX_FILL_PIECES + 1):
                self._ways[k, length:] += self._ways[k - 1, :-length]

    def fill(self, anchor: int, gap: int) -> PackingPattern | None:
        """Pack `anchor` with the fewest pieces that sum to `gap`, as many times as counts allow."""
        for num_fillers in range(_MAX_FILL_PIECES + 1):
            for lengths in self._summing_to(gap, num_fillers, 1):
                required = Counter((anchor, *reversed(lengths)))
                if repeats := min(
                    self.counts[length] // n for length, n in required.items()
                ):
                    for length, n in required.items():
                        self._take(length, n * repeats)
                    return PackingPattern(tuple(required.items()), repeats)
        return None

    def _summing_to(
        self, total: int, k: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield sorted k-tuples summing to `total`, even splits first to conserve short pieces."""
        if not self._ways[k, total]:
            return
        if k <= 1:
            yield (total,) * k
            return
        candidates = np.arange(total // k, min_length - 1, -1)
        feasible = (self._ways[1, candidates] > 0) & (
            self._ways[k - 1, total - candidates] > 0
        )
        for length in candidates[feasible].tolist():
            yield from (
                (length, *rest)
                for rest in self._summing_to(total - length, k - 1, length)
            )

    def _take(self, length: int, num_pieces: int) -> None:
        self.counts[length] -= num_pieces
        if not self.counts[length]:
            for k in range(_MAX_FILL_PIECES, 0, -1):
                self._ways[k, length:] -= self._ways[k - 1, :-length]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack `counts[length]` pieces of each length into few sequences of at most `capacity`.

    Starting from the longest, each piece is combined with up to three others to fill a sequence
    exactly. Pieces with no exact complement left fall back to `best_fit_decreasing`.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    index = _SubsetSumIndex(counts, capacity)
    patterns = []
    for anchor in sorted(counts, reverse=True):
        while index.counts[anchor] and (
            pattern := index.fill(anchor, capacity - anchor)
        ):
            patterns.append(pattern)
    return patterns + best_fit_decreasing(index.counts, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, processing identical sequences in bulk."""
    by_gap: defaultdict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gaps = (
                gap for gap, patterns in by_gap.items() if gap >= length and patterns
            )
            gap = min(gaps, default=capacity)
            runs, available = by_gap[gap].pop() if gap < capacity else ((), remaining)
            per_sequence = min(gap // length, remaining)
            used = min(available, remaining // per_sequence)
            by_gap[gap - per_sequence * length].append(
                PackingPattern((*runs, (length, per_sequence)), used)
            )
            if runs and used < available:
                by_gap[gap].append(PackingPattern(runs, available - used))
            remaining -= used * per_sequence
    return [pattern for patterns in by_gap.values() for pattern in patterns]

"""Bin completion (Korf, 2002): branch and bound over whole bins, used to pack the items of one shard.

Each search level fills one bin containing the largest remaining item. Only undominated completions are
tried, fullest first, and a branch is pruned once its waste rules out using fewer bins than the incumbent.
Best-fit decreasing supplies the initial incumbent and completes the deepest partial packing if the step
budget is exhausted, so all items are always packed and the result is never worse than best fit.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        free_space, bin_index = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return list(map(tuple, bins))


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return the Martello-Toth wasted-space lower bound on the number of bins.

    ``counts[length]`` is the number of items of that length, and the last index is the bin capacity.
    Items over half the capacity need one bin each. Smaller items of at least a given length can only use
    gaps of at least that length, and any overflow needs additional bins.
    """
    capacity = len(counts) - 1
    small_lengths = np.arange(capacity // 2 + 1)
    gaps = (
        small_lengths
        * counts[capacity - small_lengths]
        * (2 * small_lengths < capacity)
    )
    overflow = np.cumsum((small_lengths * counts[small_lengths] - gaps)[::-1]).max()
    return int(counts[len(small_lengths) :].sum() + max(0, -(-overflow // capacity)))


def complete_bins(lengths: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of length 1 to ``capacity``. The packing is optimal if the search finishes within ``steps``."""
    return _BinCompletionSearch(lengths, capacity, steps).run()


class _BinCompletionSearch:
    """Backtracking search over unpacked item counts. Generators remove items before yielding and restore them after."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self._lengths = lengths
        self._capacity = capacity
        self._steps = steps
        self._counts = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)

    def run(self) -> list[Bin]:
        all_counts = self._counts.copy()
        total = sum(self._lengths)
        lower_bound = bin_count_lower_bound(self._counts)
        incumbent = best_fit_decreasing(self._lengths, self._capacity)
        while len(incumbent) > lower_bound:
            self._counts = all_counts.copy()
            deepest_path = self._descend((len(incumbent) - 1) * self._capacity - total)
            packed = np.array(
                [length for completion in deepest_path for length in completion],
                np.int64,
            )
            unpacked = np.repeat(
                np.arange(len(all_counts)),
                all_counts - np.bincount(packed, minlength=len(all_counts)),
            )
            candidate = deepest_path + best_fit_decreasing(
                unpacked.tolist(), self._capacity
            )
            if len(candidate) >= len(incumbent):
                break
            incumbent = candidate
        return incumbent

    def _descend(self, allowed_waste: int) -> list[Bin]:
        """Search depth-first for a full packing within ``allowed_waste``, or return the deepest partial packing."""
        path: list[Bin] = []
        deepest_path: list[Bin] = []
        stack = [self._fillings(allowed_waste)]
        while stack:
            completion = next(stack[-1], None)
            if completion is not None:
                path.append(completion)
                allowed_waste -= self._capacity - sum(completion)
                if not self._counts.any():
                    return path
                stack.append(self._fillings(allowed_waste))
                continue
            if len(path) > len(deepest_path):
                deepest_path = path.copy()
            stack.pop()
            if self._steps <= 0 or not path:
                break
            allowed_waste += self._capacity - sum(path.pop())
        return deepest_path

    def _fillings(self, allowed_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, by ascending waste and then item count."""
        available_lengths = self._counts.nonzero()[0]
        min_length = int(available_lengths[0])
        max_length = int(available_lengths[-1])
        free_space = self._capacity - max_length
        self._counts[max_length] -= 1
        for total in self._totals(free_space, allowed_waste):
            for num_items in range(-(-total // max_length), total // min_length + 1):
                for items in self._subsets(total, num_items, min_length, max_length):
                    if not self._is_dominated(items, free_space - total):
                        yield max_length, *items
        self._counts[max_length] += 1

    def _totals(self, free_space: int, allowed_waste: int) -> Iterator[int]:
        """Yield ``free_space`` first, as an exact fit usually exists, then smaller subset sums in descending order."""
        yield free_space
        sum_bitset, mask = 1, (1 << free_space) - 1
        for length in self._counts[:free_space].nonzero()[0].tolist():
            for _ in range(min(self._counts[length], free_space // length)):
                sum_bitset |= sum_bitset << length & mask
        self._steps -= 1 + free_space // 64
        while (
            sum_bitset
            and self._steps > 0
            and free_space - (total := sum_bitset.bit_length() - 1) <= allowed_waste
        ):
            yield total
            sum_bitset ^= 1 << total

    def _subsets(
        self, total: int, num_items: int, min_length: int, max_length: int
    ) -> Iterator[Bin]:
        """Yield descending tuples of ``num_items`` unpacked items within the length bounds that sum to ``total``."""
        self._steps -= 1
        if num_items == 0:
            yield ()
            return
        counts = self._counts
        candidates = np.arange(
            -(-total // num_items),
            min(max_length, total - (num_items - 1) * min_length) + 1,
        )[::-1]
        if num_items == 2:
            # Try the most frequent pair first to leave the most options for later bins.
            pair_counts = counts[candidates] * counts[total - candidates]
            candidates = candidates[
                np.argsort(-pair_counts, kind="stable")[: np.count_nonzero(pair_counts)]
            ]
        for length in candidates[counts[candidates] > 0].tolist():
            for copies in range(min(counts[length], num_items, total // length), 0, -1):
                remaining_sum = total - copies * length
                remaining_count = num_items - copies
                if (
                    self._steps > 0
                    and remaining_count * min_length
                    <= remaining_sum
                    <= remaining_count * (length - 1)
                ):
                    counts[length] -= copies
                    for rest in self._subsets(
                        remaining_sum, remaining_count, min_length, length - 1
                    ):
                        yield (length,) * copies + rest
                    counts[length] += copies

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Check whether one unpacked item can replace a possibly empty subset of ``items`` without adding waste."""
        single_sums, multi_sums = {0}, set()
        for item in items:
            multi_sums |= {
                item + subset_sum
                for subset_sum in single_sums | multi_sums
                if subset_sum
            }
            single_sums.add(item)
        ranges = [(low + 1, low + waste) for low in single_sums if waste] + [
            (low, low + waste) for low in multi_sums
        ]
        self._steps -= len(ranges) // 8
        return any(self._counts[low : high + 1].any() for low, high in ranges)

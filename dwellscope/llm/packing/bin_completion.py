"""Bin completion (Korf, 2002): branch and bound over the ways to fill one bin at a time."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bins = list[list[int]]

# The wasted-space bound scans all distinct unpacked sizes, so recompute it only when few remain.
_MAX_SIZES_FOR_BOUND = 64


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Place each item, in decreasing size order, into the fullest bin that can hold it."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(open_bins, (size, 0))
        if idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(idx)
        else:
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        bins[bin_idx].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    return bins


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Return the best packing found within ``max_steps``, never worse than best-fit decreasing.

    The result is optimal if it meets the wasted-space bound or the search ends before the step limit.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).improve(
        best_fit_decreasing(sizes, capacity)
    )


class _BinCompletionSearch:
    """Depth-first branch-and-bound search. ``stock`` holds the distinct sizes of unpacked items."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.total = sum(sizes)
        self.steps_left = max_steps
        self.counts = Counter(sizes)
        self.stock = sorted(self.counts)
        # The remaining space that a packing can waste and still beat the incumbent.
        self.slack = 0

    def improve(self, incumbent: Bins) -> Bins:
        self.slack = (len(incumbent) - 1) * self.capacity - self.total
        if self.slack < self._unavoidable_waste():
            return incumbent
        stack, path = [self._completions()], []
        while stack and self.steps_left > 0:
            del path[len(stack) - 1 :]
            completed_bin = next(stack[-1], None)
            if completed_bin is None:
                stack.pop()
                continue
            path.append(completed_bin)
            if not self.stock:
                self.slack -= (len(incumbent) - len(path)) * self.capacity
                incumbent = list(path)
            elif (
                len(self.stock) > _MAX_SIZES_FOR_BOUND
                or self.slack >= self._unavoidable_waste()
            ):
                stack.append(self._completions())
        return incumbent

    def _completions(self) -> Iterator[list[int]]:
        """Yield undominated bins containing the largest item, fullest first, within the slack.

        While a bin is yielded, its items are removed from ``stock`` and its waste from ``slack``.
        """
        largest = self.stock[-1]
        self._take(largest)
        free_space = self.capacity - largest
        for waste in range(free_space + 1):
            if waste > self.slack:
                break
            self.steps_left -= 1
            for completion in self._subsets(free_space - waste, free_space):
                if waste <= self.slack and not self._is_dominated(completion, waste):
                    self.slack -= waste
                    yield [largest, *completion]
                    self.slack += waste
        self._put_back(largest)

    def _subsets(self, target: int, max_size: int) -> Iterator[list[int]]:
        """Yield each subset of unpacked items up to ``max_size`` that sums to ``target``.

        While a subset is yielded, its items are removed from ``stock``.
        """
        if not target:
            yield []
            return
        for idx in reversed(range(bisect_right(self.stock, min(target, max_size)))):
            size, smallest = self.stock[idx], self.stock[0]
            if self.steps_left <= 0 or -(-target // size) * smallest > target:
                return
            if 0 < target - size < smallest:
                continue
            self.steps_left -= 1
            self._take(size)
            for rest in self._subsets(target - size, size):
                yield [size, *rest]
            self._put_back(size)

    def _is_dominated(self, completion: list[int], waste: int) -> bool:
        """Return whether an unpacked item could be added, or replace several items or a smaller one."""
        item_sizes, subset_sums = set(), set()
        for size in completion:
            subset_sums |= {size + other for other in subset_sums | item_sizes}
            item_sizes.add(size)
        size_ranges = [(1, waste), *((size + 1, size + waste) for size in item_sizes)]
        size_ranges += [(total, total + waste) for total in subset_sums]
        return any(
            bisect_left(self.stock, lo) < bisect_right(self.stock, hi)
            for lo, hi in size_ranges
        )

    def _unavoidable_waste(self) -> int:
        """Return a lower bound on waste: space that smaller items can't fill beside those over half a bin."""
        waste = carry = idx = 0
        for size in reversed(self.stock):
            free_space = self.capacity - size
            if free_space >= size:
                break
            while self.stock[idx] <= free_space:
                carry += self.stock[idx] * self.counts[self.stock[idx]]
                idx += 1
            carry -= free_space * self.counts[size]
            waste = waste + max(-carry, 0)
            carry = max(carry, 0)
        return waste

    def _take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            del self.stock[bisect_left(self.stock, size)]

    def _put_back(self, size: int) -> None:
        if not self.counts[size]:
            insort(self.stock, size)
        self.counts[size] += 1

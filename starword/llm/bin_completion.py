"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", AAAI 2002).

The search branches on whole bins: it takes the largest remaining item and tries the undominated
completions of its bin, fullest first. Using one bin fewer than the incumbent limits the total
wasted capacity, so any branch whose actual or unavoidable waste exceeds that budget is pruned.

Sets of subset sums are stored as integer bitsets.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

BinContents = tuple[int, ...]

# Approximate number of search depths at which the partial packing is finished with best fit.
BEST_FIT_TRIALS = 16


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[BinContents]:
    """Place each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    free_space_by_bin: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(free_space_by_bin, (size, 0))
        if best_fit_index == len(free_space_by_bin):
            free_space_by_bin.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = free_space_by_bin.pop(best_fit_index)
        bins[bin_index].append(size)
        insort(free_space_by_bin, (free_space - size, bin_index))
    return [tuple(items) for items in bins]


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[BinContents]:
    """Pack sizes from 1 to ``capacity`` into the fewest bins found within ``max_steps`` steps.

    Best-fit decreasing provides the initial incumbent and finishes partial packings during the
    search, so the result is never worse than that heuristic. The result is optimal if the search
    completes within the step budget.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(sizes)
        self.incumbent = best_fit_decreasing(sizes, capacity)
        self.items = sorted(sizes)
        self.counts = np.bincount(np.array(sizes, int), minlength=capacity + 1)
        self.closed: list[BinContents] = []
        self.waste = 0

    def run(self) -> list[BinContents]:
        lower_bound = -(-(self.total + self._waste_to_come()) // self.capacity)
        branches = [self._fillings()]
        next_trial_depth = trial_interval = len(self.incumbent) // BEST_FIT_TRIALS + 1
        while branches and len(self.incumbent) > lower_bound and self.steps_left > 0:
            completion = next(branches[-1], None)
            if completion is None:
                branches.pop()
                if self.closed:
                    self._reopen()
                continue
            self._close(completion)
            if not self.items or len(self.closed) == next_trial_depth:
                candidate = self.closed + best_fit_decreasing(self.items, self.capacity)
                self.incumbent = min(self.incumbent, candidate, key=len)
                next_trial_depth += trial_interval
            if self.items and self._waste_to_come() <= self._spare():
                branches.append(self._fillings())
            else:
                self._reopen()
        return self.incumbent

    def _spare(self) -> int:
        """Return the remaining waste budget for a packing that improves on the incumbent."""
        return (len(self.incumbent) - 1) * self.capacity - self.total - self.waste

    def _waste_to_come(self) -> int:
        """Return a lower bound on the waste from packing the remaining items.

        The bound is the free space next to items larger than half a bin, minus the total size of
        the items that fit into it.
        """
        if not self.items or 2 * self.items[-1] <= self.capacity:
            return 0
        half = (self.capacity + 1) // 2
        unfilled = self.counts[::-1][:half] - self.counts[:half]
        return int(np.cumsum(unfilled * np.arange(half)).max())

    def _close(self, completion: BinContents) -> None:
        for size in completion:
            del self.items[bisect_right(self.items, size) - 1]
            self.counts[size] -= 1
        self.closed.append(completion)
        self.waste += self.capacity - sum(completion)

    def _reopen(self) -> None:
        completion = self.closed.pop()
        for size in completion:
            insort(self.items, size)
            self.counts[size] += 1
        self.waste -= self.capacity - sum(completion)

    def _fillings(self) -> Iterator[BinContents]:
        """Yield the undominated completions of the largest item's bin within the waste budget."""
        largest = self.items[-1]
        free_space = self.capacity - largest
        sums = self._subset_sums(free_space)
        untried_sums = sums[-1]
        while untried_sums:
            total = untried_sums.bit_length() - 1
            untried_sums ^= 1 << total
            for subset in self._subsets(total, sums):
                if free_space - total > self._spare() or self.steps_left <= 0:
                    return
                if not self._is_dominated((largest, *subset), free_space - total):
                    # Free the table while suspended: a deep search has too many open branches
                    # to keep one in memory for each.
                    sums.clear()
                    yield (largest, *subset)
                    sums += self._subset_sums(free_space)

    def _subset_sums(self, max_sum: int) -> list[int]:
        """Return a table whose entry ``i`` is the subset-sum bitset of the ``i`` smallest items.

        The table may end early, in which case the last entry also applies to all larger ``i``.
        """
        mask = (2 << max_sum) - 1
        sums = [1]
        for index in range(len(self.items) - 1):
            size, reachable = self.items[index], sums[-1]
            if reachable >> size == mask >> size:
                break
            extended = (reachable | reachable << size) & mask
            sums.append(reachable if extended == reachable else extended)
        self.steps_left -= len(sums)
        return sums

    def _subsets(self, total: int, sums: list[int]) -> Iterator[BinContents]:
        """Yield subsets that sum to ``total``, excluding the largest item, larger items first."""
        items, last_index = self.items, len(sums) - 1
        stack: list[tuple[BinContents, int, int]] = [((), total, len(items) - 1)]
        while stack:
            subset, remaining, end = stack.pop()
            self.steps_left -= 1
            if remaining == 0:
                yield subset
            elif sums[min(end, last_index)] >> remaining & 1:
                index = bisect_right(items, remaining, 0, end) - 1
                size = items[index]
                stack.append((subset, remaining, bisect_left(items, size, 0, index)))
                stack.append(((*subset, size), remaining - size, index))

    def _is_dominated(self, completion: BinContents, free_space: int) -> bool:
        """Return whether an unpacked item can be added, or replace a smaller item or several items.

        Such a swap leaves the bin at least as full and the remaining items easier to place.
        """
        zero_or_one_item_sums, multi_item_sums = 1, 0
        for size in completion[1:]:
            multi_item_sums |= (multi_item_sums | zero_or_one_item_sums & ~1) << size
            zero_or_one_item_sums |= 1 << size
        bin_counts = Counter(completion)
        for sums, min_gain in ((multi_item_sums, 0), (zero_or_one_item_sums, 1)):
            while sums:
                total = sums.bit_length() - 1
                sums ^= 1 << total
                self.steps_left -= 1
                index = bisect_left(self.items, total + min_gain)
                while (
                    index < len(self.items)
                    and (size := self.items[index]) <= total + free_space
                ):
                    if self.counts[size] > bin_counts[size]:
                        return True
                    index += bin_counts[size]
        return False

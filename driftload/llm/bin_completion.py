"""Bin packing by bin completion: a branch-and-bound search that fills one whole bin at a time.

See Korf, "A new algorithm for optimal bin packing", 2002. Each bin is a list of item sizes.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence


def pack(sizes: Sequence[int], capacity: int, effort: int) -> list[list[int]]:
    """Pack items into as few bins as possible, trying at most ``effort`` bin completions.

    The search starts from the best-fit decreasing solution and improves on it, so every item is
    packed regardless of the budget. The result is optimal if the search ends within the budget.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    total_size = sum(sizes)
    unpacked = _UnpackedItems(sizes, capacity, effort)
    current_bins, waste = [], 0

    def get_waste_budget() -> int:
        """Return how much more capacity can be wasted while using one bin fewer than ``best``."""
        return (len(best) - 1) * capacity - total_size - waste

    branches = [unpacked.fillings(get_waste_budget())]
    while branches and len(best) > min_bins and unpacked.effort > 0:
        completion = next(branches[-1], None)
        if completion is None or capacity - sum(completion) > get_waste_budget():
            branches.pop()
            if current_bins:
                waste -= capacity - sum(current_bins[-1])
                unpacked.put_back(current_bins.pop())
            continue
        unpacked.take(completion)
        current_bins.append(completion)
        waste += capacity - sum(completion)
        if not unpacked.sizes:
            best = list(current_bins)
        branches.append(unpacked.fillings(get_waste_budget()))
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(index)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total size plus unavoidable waste.

    Each item larger than half the capacity needs its own bin. Any space left in those bins counts
    as waste if the items that fit there could not fill it even when split arbitrarily.
    """
    sorted_sizes = sorted(sizes)
    waste = carryover = num_consumed = 0
    for large_size in reversed(
        sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]
    ):
        free_space = capacity - large_size
        num_fitting = bisect_right(sorted_sizes, free_space)
        carryover = carryover + sum(sorted_sizes[num_consumed:num_fitting])
        num_consumed = num_fitting
        waste = waste + max(free_space - carryover, 0)
        carryover = max(carryover - free_space, 0)
    return -(-(sum(sorted_sizes) + waste) // capacity)


class _UnpackedItems:
    """The items not yet assigned to a bin. Subset sums are stored as integer bitsets."""

    def __init__(self, sizes: Sequence[int], capacity: int, effort: int):
        self._capacity = capacity
        self._counts = Counter(sizes)
        self.sizes = sorted(self._counts)
        self.effort = effort

    def take(self, completion: list[int]) -> None:
        for size in completion:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, completion: list[int]) -> None:
        for size in completion:
            if not self._counts[size]:
                insort(self.sizes, size)
            self._counts[size] += 1

    def fillings(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bin completions that contain the largest item.

        The fullest come first, with ties broken in favor of larger items.
        """
        if not self.sizes:
            return
        largest = self.sizes[-1]
        free_space = self._capacity - largest
        if self._counts[free_space] > (free_space == largest):
            self.effort -= 1
            yield [
                largest,
                free_space,
            ]  # An item that fits exactly dominates other completions.
            return
        candidate_sizes = self.sizes[: bisect_right(self.sizes, free_space)]
        counts = [self._counts[size] - (size == largest) for size in candidate_sizes]
        sums = _prefix_subset_sums(candidate_sizes, counts, free_space)
        for waste in range(min(max_waste, free_space) + 1):
            for subset in _iter_subsets_with_sum(
                free_space - waste, candidate_sizes, counts, sums, len(candidate_sizes)
            ):
                self.effort -= 1
                if self.effort < 0:
                    return
                if not self._is_dominated(largest, subset, waste):
                    yield [largest, *subset]

    def _is_dominated(self, largest: int, subset: list[int], waste: int) -> bool:
        """Check whether an excluded item fits, or could replace items of no greater total size."""
        single_item_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        dominating_sizes = multi_item_sums
        all_sums = 1 | single_item_sums | multi_item_sums
        for gain in range(1, waste + 1):
            dominating_sizes |= all_sums << gain
        used_counts = Counter([largest, *subset])
        while dominating_sizes:
            size = dominating_sizes.bit_length() - 1
            if self._counts[size] > used_counts[size]:
                return True
            dominating_sizes ^= 1 << size
        return False


def _prefix_subset_sums(sizes: list[int], counts: list[int], max_sum: int) -> list[int]:
    """Return a bitset of reachable subset sums up to ``max_sum`` for each prefix of ``sizes``."""
    sums, reachable, mask = [1], 1, (2 << max_sum) - 1
    for size, count in zip(sizes, counts):
        if reachable >> size == mask >> size:
            break
        for _ in range(min(count, max_sum // size)):
            reachable = (reachable | reachable << size) & mask
        sums.append(reachable)
    return sums + [reachable] * (len(sizes) + 1 - len(sums))


def _iter_subsets_with_sum(
    target: int, sizes: list[int], counts: list[int], sums: list[int], prefix_len: int
) -> Iterator[list[int]]:
    """Yield each multiset from ``sizes[:prefix_len]`` that sums to ``target``.

    The bitsets in ``sums`` are used to prune branches that cannot reach the target.
    """
    if not target:
        yield []
        return
    for index in reversed(range(min(prefix_len, bisect_right(sizes, target)))):
        if not sums[index + 1] >> target & 1:
            return
        size = sizes[index]
        for copies in range(min(counts[index], target // size), 0, -1):
            remainder = target - copies * size
            if sums[index] >> remainder & 1:
                for subset in _iter_subsets_with_sum(
                    remainder, sizes, counts, sums, index
                ):
                    yield [size] * copies + subset

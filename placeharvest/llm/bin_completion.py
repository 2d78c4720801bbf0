"""Bin completion, based on Korf, "An Improved Algorithm for Optimal Bin Packing" (2003).

The branch-and-bound search fills one bin at a time. It takes the longest remaining item and
branches over the undominated completions of its bin, fullest first. A branch is pruned once its
wasted space exceeds the total waste allowed for a packing with fewer bins than the incumbent.

A bin is a list of item lengths, each between 1 and the capacity.
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Callable, Iterator, Sequence

Packing = list[list[int]]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Packing:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins: Packing = []
    residuals: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(residuals, (length, 0))
        if best_fit == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(best_fit)
        bins[bin_index].append(length)
        insort(residuals, (residual - length, bin_index))
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total item length plus unavoidable waste.

    Waste is unavoidable where short items can't fill the residual capacity left by long ones.
    """
    remaining = deque(sorted(lengths))
    waste = 0
    carry = 0
    while remaining:
        residual = capacity - remaining.pop()
        while remaining and remaining[0] <= residual:
            carry += remaining.popleft()
        waste = waste + max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(lengths) + waste) // capacity)


def improve_packing(incumbent: Packing, capacity: int, max_steps: int) -> Packing:
    """Return the best repacking found within ``max_steps``; optimal if the search completes."""
    lengths = [length for bin_items in incumbent for length in bin_items]
    lower_bound = bin_count_lower_bound(lengths, capacity)
    while len(incumbent) > lower_bound:
        items = Items(lengths, max_steps)
        improved = _search_packing(items, capacity, len(incumbent) - 1)
        if improved is None:
            break
        incumbent, max_steps = improved, items.steps_left
    return incumbent


def _search_packing(items: "Items", capacity: int, n_bins: int) -> Packing | None:
    """Search depth-first for a packing into at most ``n_bins``; return None if none is found."""
    waste_budget = n_bins * capacity - sum(items.left)
    bins: Packing = []
    branches: list[Iterator[list[int]]] = []
    while items.left:
        branches.append(
            items.completions(
                capacity, waste_budget, waste_budget // (n_bins - len(bins))
            )
        )
        while (completion := next(branches[-1], None)) is None:
            branches.pop()
            if not bins or items.steps_left <= 0:
                return None
            items.put_back(bins[-1])
            waste_budget += capacity - sum(bins.pop())
        items.take(completion)
        bins.append(completion)
        waste_budget -= capacity - sum(completion)
    return bins


class Items:
    """Search state: the unpacked lengths in ascending order (``left``) and the step budget.

    Items taken after a completion is yielded must be put back before requesting the next one.
    """

    def __init__(self, lengths: Sequence[int], max_steps: int) -> None:
        self.left = sorted(lengths)
        self.steps_left = max_steps

    def take(self, lengths: list[int]) -> None:
        for length in lengths:
            del self.left[bisect_left(self.left, length)]

    def put_back(self, lengths: list[int]) -> None:
        for length in lengths:
            insort(self.left, length)

    def completions(
        self, capacity: int, max_waste: int, fair_waste: int
    ) -> Iterator[list[int]]:
        """Yield undominated bins containing the longest item, fullest first, while steps remain.

        The greedy completion (the longest items that fit) is yielded first if its waste is within
        ``fair_waste``, because it saves the short items for filling gaps later.
        """
        longest, *greedy = self._longest_that_fit(capacity)
        residual = capacity - longest
        greedy_first = residual - sum(greedy) <= fair_waste
        if greedy_first:
            yield [longest, *greedy]
        sums_before = self._subset_sums(residual)
        totals = sums_before(len(self.left))
        while (total := totals.bit_length() - 1) >= max(residual - max_waste, 0):
            totals ^= 1 << total
            for subset in self._fillings(total, sums_before):
                already_yielded = greedy_first and subset == greedy
                if not already_yielded and not self._is_dominated(
                    subset[::-1], residual - total
                ):
                    yield [longest, *subset]

    def _longest_that_fit(self, residual: int) -> Iterator[int]:
        index = len(self.left)
        while (index := bisect_right(self.left, residual, hi=index) - 1) >= 0:
            self.steps_left -= 1
            residual -= self.left[index]
            yield self.left[index]

    def _subset_sums(self, max_sum: int) -> Callable[[int], int]:
        """Return a lookup from an index to the bitset of subset sums of the items before it.

        Only sums up to ``max_sum`` are tracked.
        """
        remaining, mask = self.left, (2 << max_sum) - 1
        indexes, sums, index = [0], [1], 0
        while index < len(remaining) - 1 and (mask ^ sums[-1]) >> remaining[index]:
            self.steps_left -= 1
            next_sums = (sums[-1] | sums[-1] << remaining[index]) & mask
            if next_sums == sums[-1]:
                index = bisect_right(remaining, remaining[index])
            else:
                index += 1
                indexes.append(index)
                sums.append(next_sums)
        return lambda end: sums[bisect_right(indexes, end) - 1]

    def _fillings(
        self, target: int, sums_before: Callable[[int], int]
    ) -> Iterator[list[int]]:
        """Yield subsets that sum to ``target``, long items first, excluding the longest item."""
        remaining, chosen = self.left, []
        index = bisect_right(remaining, target, hi=len(remaining) - 1) - 1
        while self.steps_left > 0:
            self.steps_left -= 1
            if target == 0:
                yield [remaining[i] for i in chosen]
            if index < 0 or not sums_before(index + 1) >> target & 1:
                if not chosen:
                    return
                index = chosen.pop()
                target += remaining[index]
            elif sums_before(index) >> (target - remaining[index]) & 1:
                chosen.append(index)
                target -= remaining[index]
                index = bisect_right(remaining, target, hi=index) - 1
                continue
            index = bisect_left(remaining, remaining[index]) - 1

    def _is_dominated(self, subset: list[int], slack: int) -> bool:
        """Return whether an unused item could be added to ``subset`` or replace part of it.

        An item may replace a single shorter item, or several whose total does not exceed its
        length. ``subset`` must be in ascending order.
        """

        def count_in_range(lengths: list[int], end: int, low: int, high: int) -> int:
            return bisect_right(lengths, high, hi=end) - bisect_left(
                lengths, low, hi=end
            )

        def has_unused(low: int, high: int) -> bool:
            n_used = count_in_range(subset, len(subset), low, high)
            return count_in_range(self.left, len(self.left) - 1, low, high) > n_used

        if any(has_unused(length + 1, length + slack) for length in {0, *subset}):
            return True
        sums: set[int] = set()
        for length in subset:
            new_sums = {length + subtotal for subtotal in sums}
            self.steps_left -= len(new_sums)
            if self.steps_left <= 0 or any(
                has_unused(total, total + slack) for total in new_sums
            ):
                return True
            sums |= {length, *new_sums}
        return False

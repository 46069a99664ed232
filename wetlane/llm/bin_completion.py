"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

Best fit decreasing provides the initial incumbent. The branch-and-bound search then completes one bin
at a time around the largest remaining item, trying only undominated completions, fullest first. A
packing with fewer bins than the incumbent has a waste budget, and branches that exceed it are pruned.

Items of equal length are interchangeable, so the search tracks counts per length, and stores sets of
lengths and subset sums as integer bitsets.
"""

from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin that has enough free space."""
    bins_by_residual: list[list[Bin]] = [[] for _ in range(capacity + 1)]
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        residual, items = capacity, ()
        if fit_mask := residual_mask >> length:
            residual = length + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        bins_by_residual[residual - length].append((*items, length))
        residual_mask |= 1 << (residual - length)
    return [items for bins in bins_by_residual for items in bins]


def bin_count_lower_bound(counts: Sequence[int], capacity: int) -> int:
    """Compute a lower bound from the total length plus the space beside long items that short ones cannot fill."""
    waste = carry = 0
    for residual in range((capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(
        -(sum(length * count for length, count in enumerate(counts)) + waste)
        // capacity
    )


class BinCompletion:
    """Solver for items of length 1 to `capacity`. The packing is optimal unless the search stops early.

    It stops after `steps` steps in total, or after `max_stall_steps` steps without a new depth or a better packing.
    """

    def __init__(
        self,
        lengths: Sequence[int],
        capacity: int,
        steps: int,
        max_stall_steps: int = 100_000,
    ):
        self._lengths = lengths
        self._capacity = capacity
        self._steps = steps
        self._patience = max_stall_steps
        self._note_progress()
        self._counts = [0] * (capacity + 1)
        self._left = 0
        self._put_back(lengths)

    def solve(self) -> list[Bin]:
        best = best_fit_decreasing(self._lengths, self._capacity)
        lower_bound = bin_count_lower_bound(self._counts, self._capacity)
        total_length = sum(self._lengths)
        if len(best) == lower_bound:
            return best
        # One stack frame per search level: its candidate completions and the cumulative waste of earlier bins.
        stack = [(self._fillings(self._capacity), 0)]
        path = []
        max_depth = 0
        while stack and len(best) > lower_bound and self._steps > self._give_up_at:
            completions, waste = stack[-1]
            waste_budget = (len(best) - 1) * self._capacity - total_length
            if len(path) == len(stack):
                self._put_back(path.pop())
            completion = next(completions, None)
            if (
                completion is None
                or (waste := waste + self._capacity - sum(completion)) > waste_budget
            ):
                stack.pop()
                continue
            self._take(completion)
            path.append(completion)
            if len(path) > max_depth or not self._left:
                max_depth = len(path)
                self._note_progress()
            if self._left:
                stack.append((self._fillings(waste_budget - waste), waste))
            else:
                best = list(path)
        return best

    def _note_progress(self) -> None:
        self._give_up_at = max(self._steps - self._patience, 0)

    def _take(self, items: Sequence[int]) -> None:
        for length in items:
            self._counts[length] -= 1
            if not self._counts[length]:
                self._left ^= 1 << length

    def _put_back(self, items: Sequence[int]) -> None:
        for length in items:
            self._counts[length] += 1
            self._left |= 1 << length

    def _fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated completions of the largest item's bin, by ascending waste, then longest items first."""
        largest = self._left.bit_length() - 1
        residual = self._capacity - largest
        if residual == 0 or self._counts[residual] > (residual == largest):
            yield (largest, residual) if residual else (largest,)
            return
        subset_sums = self._reachable_sums(residual)
        for waste in range(min(max_waste, residual) + 1):
            if subset_sums[-1][1] >> (residual - waste) & 1:
                for completion in self._subsets(
                    (largest,), residual - waste, subset_sums
                ):
                    if not self._dominated(completion, waste):
                        yield completion

    def _reachable_sums(self, residual: int) -> list[tuple[int, int]]:
        """Pair 0 and each remaining length that fits with the subset sums up to `residual` of items no longer than it."""
        fit_mask = (2 << residual) - 1
        subset_sums = [(0, 1)]
        reachable = 1
        length_mask = self._left & fit_mask
        while length_mask:
            length = (length_mask & -length_mask).bit_length() - 1
            length_mask &= length_mask - 1
            for _ in range(min(self._counts[length], residual // length)):
                reachable |= (reachable << length) & fit_mask
            subset_sums.append((length, reachable))
        self._steps -= len(subset_sums)
        return subset_sums

    def _subsets(
        self, prefix: Bin, target: int, subset_sums: list[tuple[int, int]]
    ) -> Iterator[Bin]:
        """Yield `prefix` extended with each multiset of the other remaining items that sums to `target`."""
        stack = [(prefix, target, len(subset_sums) - 1)]
        while stack and self._steps > self._give_up_at:
            self._steps -= 1
            selected, remainder, index = stack.pop()
            length, reachable = subset_sums[index]
            if remainder == 0:
                yield selected
            elif reachable >> remainder & 1:
                stack.append((selected, remainder, index - 1))
                if (
                    length <= remainder
                    and selected.count(length) < self._counts[length]
                ):
                    stack.append(((*selected, length), remainder - length, index))

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an unpacked item could be added to the bin, or replace several items or one shorter item."""
        single_item_sums = multi_item_sums = 0
        for length in completion[1:]:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        improving_lengths = (
            (multi_item_sums | single_item_sums | 1) << 1 if waste else 0
        )
        shift = 1
        while shift < waste:
            improving_lengths |= improving_lengths << min(shift, waste - shift)
            shift *= 2
        self._take(completion)
        is_dominated = bool((improving_lengths | multi_item_sums) & self._left)
        self._put_back(completion)
        return is_dominated

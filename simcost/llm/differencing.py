"""Multiway number partitioning using the Karmarkar-Karp largest differencing method."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

# A subset's total size and item indices.
Subset = tuple[int, list[int]]


def partition(sizes: Sequence[int], num_subsets: int) -> list[Subset]:
    """Partition items with positive `sizes` into at most `num_subsets` subsets with similar sums.

    Each item starts as its own partial partition. The two with the greatest difference between
    their largest and smallest subset sums are merged so their imbalances cancel, until one remains.
    A partial partition is stored as a heap of its non-empty subsets, so the cost of a merge scales
    with the smaller heap.
    """
    queue = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tiebreaker, max_sum, subsets = heapq.heappop(queue)
        _, _, other_max_sum, other_subsets = queue[0]
        if len(subsets) < len(other_subsets):
            subsets, other_subsets = other_subsets, subsets
        max_sum = max(
            max_sum, other_max_sum, _merge(subsets, other_subsets, num_subsets)
        )
        min_sum = subsets[0][0] if len(subsets) == num_subsets else 0
        heapq.heapreplace(queue, (min_sum - max_sum, tiebreaker, max_sum, subsets))
    return queue[0][3] if queue else []


def _merge(subsets: list[Subset], other_subsets: list[Subset], num_subsets: int) -> int:
    """Merge `other_subsets` into `subsets` in place and return the largest newly combined sum.

    Subsets are paired largest with smallest. Those paired with an empty subset are unchanged.
    """
    num_pairs = max(len(subsets) + len(other_subsets) - num_subsets, 0)
    left = [heapq.heappop(subsets) for _ in range(num_pairs)]
    right = [heapq.heappop(other_subsets) for _ in range(num_pairs)]
    merged = [
        (a + b, a_items + b_items)
        for (a, a_items), (b, b_items) in zip(left, reversed(right))
    ]
    for subset in (*merged, *other_subsets):
        heapq.heappush(subsets, subset)
    return max(merged)[0] if merged else 0


def partition_into_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced windows of at most `capacity` and return each window's item indices.

    The window count starts at a lower bound and grows by exponential search until every window
    fits. A binary search over the last step then reduces it.
    """
    if not sizes:
        return []
    if max(sizes) > capacity:
        raise ValueError("An item is larger than a window")

    def try_partition(num_windows: int) -> list[list[int]] | None:
        subsets = partition(sizes, num_windows)
        return [items for _, items in subsets] if max(subsets)[0] <= capacity else None

    infeasible_count = (
        max(-(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)) - 1
    )
    step = 1
    while (windows := try_partition(infeasible_count + step)) is None:
        infeasible_count += step
        step *= 2
    while step := step // 2:
        if (candidate := try_partition(infeasible_count + step)) is None:
            infeasible_count += step
        else:
            windows = candidate
    return windows

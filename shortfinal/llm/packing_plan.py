"""Plan a bin packing from a length histogram using linear grouping.

The algorithm follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + e in
linear time" (1981):

1. Sort the large items into groups of equal cardinality, and round lengths up within each group.
2. Solve a linear program (LP) for how often to use each configuration of those few sizes.
3. Replace the rounded sizes with the actual lengths, which frees some capacity.
4. Place the small items, and the few left over from rounding the LP solution, by best fit.

The small-item threshold is a trade-off. A low threshold lets the LP place more items; a high one
leaves more small items to fill the space wasted by rounding, and makes finer groups affordable.
The algorithm runs with both and keeps the plan with fewer bins.

Bins with identical contents are processed together, so the running time and plan size depend on
the capacity rather than the number of items.
"""

from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

NUM_SIZE_GROUPS = 200
# Pairs of (maximum small-item length as a fraction of capacity, group count multiplier).
SMALL_ITEM_THRESHOLDS = ((1 / 8, 1), (1 / 4, 2))
# The LP solver stops once no configuration could save more than this fraction of the bins.
TOLERANCE = 1e-4


class Bins(NamedTuple):
    """``count`` bins that each hold ``contents[length]`` items of each length."""

    count: int
    contents: Counter


def plan_bins(
    histogram: Mapping[int, int], capacity: int, num_groups: int = NUM_SIZE_GROUPS
) -> list[Bins]:
    """Return bins holding exactly the items in ``histogram``, a mapping from length to count."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plans = (
        _build_plan(histogram, capacity, threshold, factor * num_groups)
        for threshold, factor in SMALL_ITEM_THRESHOLDS
    )
    return min(plans, key=lambda plan: sum(bins.count for bins in plan))


def _build_plan(
    histogram: Mapping[int, int], capacity: int, small_threshold: float, num_groups: int
) -> list[Bins]:
    large_items = {
        n: count
        for n, count in histogram.items()
        if small_threshold * capacity < n < capacity
    }
    queues = _round_up_lengths(large_items, num_groups)
    demands = {size: sum(count for _, count in queue) for size, queue in queues.items()}
    rounded_plan = _solve_configuration_lp(demands, capacity)
    planned_bins = [
        bins
        for rounded_bins in rounded_plan
        for bins in _assign_actual_lengths(rounded_bins, queues)
    ]
    unassigned_items = Counter(histogram)
    for bins in planned_bins:
        unassigned_items.subtract(
            {length: bins.count * n for length, n in bins.contents.items()}
        )
    return _best_fit_decreasing(planned_bins, +unassigned_items, capacity)


def _round_up_lengths(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to a queue of the ``[length, count]`` pairs it covers, longest first."""
    items_per_group = -(-sum(histogram.values()) // num_groups)
    queues: dict[int, deque[list[int]]] = {}
    rounded_size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, items_per_group
            num_assigned = min(count, free_slots)
            queues.setdefault(rounded_size, deque()).append([length, num_assigned])
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return queues


def _solve_configuration_lp(demands: Mapping[int, int], capacity: int) -> list[Bins]:
    """Solve the configuration LP by column generation, rounding bin counts down."""
    if not demands:
        return []
    sizes = np.array(list(demands))
    # Equal demands cause ties in the simplex ratio test; perturb them to prevent cycling.
    perturbed_demands = (
        np.array(list(demands.values()))
        + np.random.default_rng(0).random(len(sizes)) / 100
    )
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / np.diag(basis))
    while True:
        dual_prices = basis_inv.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + TOLERANCE:
            break
        direction = basis_inv @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[
            np.argmin(
                (basis_inv @ perturbed_demands)[candidates] / direction[candidates]
            )
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        basis_inv[leaving], basis[:, leaving] = pivot_row, entering
    return [
        Bins(int(count), +Counter(dict(zip(sizes.tolist(), column.tolist()))))
        for count, column in zip(basis_inv @ perturbed_demands, basis.T)
        if count >= 1
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack and return the item count per size of the highest-value bin."""
    # ``max_value[capacity + c]`` is the best value for capacity ``c``; negative ``c`` is infeasible.
    max_value = np.concatenate([np.full(capacity, -np.inf), np.zeros(2 * capacity + 1)])
    step = sizes.min()
    windows = np.lib.stride_tricks.sliding_window_view(max_value, step)
    for start in range(capacity + step, 2 * capacity + 1, step):
        max_value[start : start + step] = (
            windows[start - sizes] + prices[:, None]
        ).max(0, initial=0)
    item_counts = np.zeros(len(sizes), int)
    index = 2 * capacity
    while max_value[index] > 0:
        best_item = np.argmax(max_value[index - sizes] + prices)
        item_counts[best_item] += 1
        index -= sizes[best_item]
    return item_counts


def _assign_actual_lengths(
    rounded_bins: Bins, queues: Mapping[int, deque[list[int]]]
) -> list[Bins]:
    """Fill the bins of one configuration with actual lengths, consuming them from ``queues``."""
    bin_limits = (
        sum(n for _, n in queues[size]) // slots
        for size, slots in rounded_bins.contents.items()
    )
    filled_bins = [Bins(min(rounded_bins.count, *bin_limits), Counter())]
    for size in rounded_bins.contents.elements():
        queue = queues[size]
        pending_bins = filled_bins
        filled_bins = []
        for count, contents in pending_bins:
            while count:
                length, num_available = queue[0]
                num_assigned = min(count, num_available)
                filled_bins.append(Bins(num_assigned, contents + Counter([length])))
                count -= num_assigned
                queue[0][1] -= num_assigned
                if num_assigned == num_available:
                    queue.popleft()
    return filled_bins


def _best_fit_decreasing(
    planned_bins: list[Bins], unassigned_items: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Place each item, longest first, in the fullest bin it fits, opening a new bin if needed."""
    bins_by_free_space: list[list[Bins]] = [[] for _ in range(capacity + 1)]

    def add_bins(count: int, contents: Counter) -> None:
        if count:
            used_space = sum(length * n for length, n in contents.items())
            bins_by_free_space[capacity - used_space].append(Bins(count, contents))

    for bins in [*planned_bins, Bins(sum(unassigned_items.values()), Counter())]:
        add_bins(*bins)
    for length, remaining in sorted(unassigned_items.items(), reverse=True):
        while remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if bins_by_free_space[free_space]
            )
            count, contents = bins_by_free_space[free_space].pop()
            # Adding an item makes a bin fuller, so it remains the best fit until it runs out of space.
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(count, remaining // items_per_bin)
            add_bins(bins_used, contents + Counter({length: items_per_bin}))
            add_bins(count - bins_used, contents)
            remaining -= bins_used * items_per_bin
    return [bins for bucket in bins_by_free_space[:capacity] for bins in bucket]

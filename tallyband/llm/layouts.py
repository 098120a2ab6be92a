"""Bin packing of pieces into sequences, planned from a histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved within 1 + ε in
Linear Time" (1981). Identical sequences are stored as counts, so the cost depends on capacity rather than corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

GROUPS = 128

# A piece is large if its length exceeds this fraction of the sequence capacity.
LARGE_SHARE = 1 / 32

# Column generation stops once the sequence count is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-3
MAX_PRICING_ROUNDS = 200


class Layout(NamedTuple):
    """A packing pattern: the piece ``lengths`` in a sequence and the number of ``sequences`` that use it."""

    sequences: int
    lengths: tuple[int, ...]


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_groups: int = GROUPS
) -> list[Layout]:
    """Return layouts with exactly one slot per piece in ``histogram``, which maps lengths to counts."""
    large = {
        length: count
        for length, count in histogram.items()
        if capacity * LARGE_SHARE < length < capacity
    }
    queues = _round_up_lengths(large, n_groups)
    demands = [sum(count for _, count in queue) for queue in queues.values()]
    layouts = []
    for n_sequences, sizes in _solve_configuration_lp(
        np.array(list(queues), int), np.array(demands, float), capacity
    ):
        layouts += _fill_configuration(n_sequences, sizes, queues)
    return _repack_underfilled(
        best_fit(layouts, Counter(histogram) - _count_pieces(layouts), capacity),
        capacity,
    )


def _count_pieces(layouts: list[Layout]) -> Counter:
    counts = Counter()
    for n_sequences, lengths in layouts:
        for length in lengths:
            counts[length] += n_sequences
    return counts


def _repack_underfilled(layouts: list[Layout], capacity: int) -> list[Layout]:
    """Reclaim capacity that was lost to rounding and not filled by small pieces.

    Repacks the emptiest sequences with best fit at several free-space thresholds, and keeps the smallest packing.
    """
    candidates = [layouts]
    for power in reversed(range(capacity.bit_length())):
        well_filled = [
            layout for layout in layouts if capacity - sum(layout.lengths) < 1 << power
        ]
        candidates.append(
            best_fit(
                well_filled,
                _count_pieces(layouts) - _count_pieces(well_filled),
                capacity,
            )
        )
    return min(
        candidates, key=lambda candidate: sum(layout.sequences for layout in candidate)
    )


def _round_up_lengths(histogram: Mapping[int, int], n_groups: int) -> dict[int, deque]:
    """Split pieces, longest first, into equal-count groups. Return a ``(length, count)`` queue per rounded size."""
    per_group = -(-sum(histogram.values()) // n_groups)
    free_slots = 0
    queues = {}
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                queue = queues.setdefault(length, deque())
                free_slots = per_group
            n_assigned = min(count, free_slots)
            queue.append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return queues


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[int, list[int]]]:
    """Solve the configuration LP and yield each configuration's sequence count, rounded down, and its sizes.

    The simplex method starts from one size per sequence and generates columns by solving a knapsack problem at the
    current dual prices (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands, since equal values would cause many ties when pivoting.
    solution = (demands + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))) / (
        capacity // sizes
    )
    for _ in range(MAX_PRICING_ROUNDS):
        candidates = _solve_pricing_knapsack(sizes, inverse.sum(axis=0), capacity)
        for n_pivots in range(len(sizes) + 1):
            # Use einsum: these products are too small to justify the threading overhead of matmul.
            values = np.einsum("ij,j->i", candidates, inverse.sum(axis=0))
            if values.max() <= 1 + OPTIMALITY_GAP:
                break
            entering = candidates[values.argmax()]
            direction = np.einsum("ij,j->i", inverse, entering)
            leaving = np.where(
                direction > 1e-7, solution / np.maximum(direction, 1e-7), np.inf
            ).argmin()
            step = solution[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            solution = np.maximum(solution - step * direction, 0)
            inverse = inverse - np.outer(direction, pivot_row)
            solution[leaving], inverse[leaving], basis[:, leaving] = (
                step,
                pivot_row,
                entering,
            )
        if not n_pivots:
            break
    for n_sequences, configuration in zip(solution.astype(int).tolist(), basis.T):
        if n_sequences:
            yield n_sequences, np.repeat(sizes, configuration).tolist()


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the piece counts of the highest-value configuration that contains it."""
    values = np.zeros(capacity + 1)
    configurations = np.zeros((capacity + 1, len(sizes)), np.int8)
    for limit in range(sizes.min(), capacity - sizes.min() + 1):
        candidate_values = np.where(sizes <= limit, prices + values[limit - sizes], 0)
        best = candidate_values.argmax()
        if candidate_values[best] > 0:
            values[limit], configurations[limit] = (
                candidate_values[best],
                configurations[limit - sizes[best]],
            )
            configurations[limit, best] += 1
    return configurations[capacity - sizes] + np.eye(len(sizes))


def _fill_configuration(
    n_sequences: int, sizes: list[int], queues: dict[int, deque]
) -> list[Layout]:
    """Fill a configuration's slots with pieces consumed from ``queues``, each no longer than its rounded size.

    The longest pieces go to the fullest sequences, which consolidates the free space.
    """
    layouts = [Layout(n_sequences, ())]
    for size in sizes:
        queue, filled = queues[size], []
        for n_remaining, lengths in layouts:
            while n_remaining and queue:
                length, count = queue.popleft()
                if count > n_remaining:
                    queue.appendleft((length, count - n_remaining))
                filled.append(Layout(min(count, n_remaining), (*lengths, length)))
                n_remaining -= filled[-1].sequences
            if n_remaining and lengths:
                filled.append(Layout(n_remaining, lengths))
        layouts = filled
    return layouts


def best_fit(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Add pieces using best-fit decreasing: each goes to the fullest sequence it fits in, or else to a new one."""

    def free_space(layout: Layout) -> int:
        return capacity - sum(layout.lengths)

    layouts = sorted(layouts, key=free_space)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_index = bisect_left(layouts, length, key=free_space)
            target = (
                layouts.pop(best_index)
                if best_index < len(layouts)
                else Layout(count, ())
            )
            per_sequence = min(free_space(target) // length, count)
            n_filled = min(target.sequences, count // per_sequence)
            insort(
                layouts,
                Layout(n_filled, target.lengths + (length,) * per_sequence),
                key=free_space,
            )
            if target.lengths and n_filled < target.sequences:
                insort(
                    layouts,
                    Layout(target.sequences - n_filled, target.lengths),
                    key=free_space,
                )
            count -= n_filled * per_sequence
    return layouts

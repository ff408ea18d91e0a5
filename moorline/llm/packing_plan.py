"""Compute a bin-packing plan for training sequences from the histogram of piece lengths alone.

The configuration linear program (Gilmore and Gomory, 1961) has one variable for each way to fill a
sequence, and covers every length's count with as few sequences as possible. It is solved approximately by
multiplicative weights (Plotkin, Shmoys and Tardos, 1995). Runtime depends on the capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from math import ceil

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The piece lengths packed into one sequence, in descending order.
Configuration = tuple[int, ...]

# Pieces shorter than this fraction of the capacity are excluded from the LP and fill the gaps left by rounding.
_FILLER_FRACTION = 1 / 32

# (premium, rate) pairs. The first suits lengths that can fill sequences almost exactly. The later ones let
# prices deviate further from the lengths, and are tried only while the plan is outside the optimality tolerance.
_SOLVER_SCHEDULE = ((0.1, 0.03), (0.5, 0.1), (2.0, 0.3))
_OPTIMALITY_TOLERANCE = 1.001


def plan_sequences(
    histogram: dict[int, int], capacity: int, passes: int = 8
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, giving every piece in ``histogram`` exactly one slot."""
    demand = {
        length: count
        for length, count in histogram.items()
        if count and length >= _FILLER_FRACTION * capacity
    }
    lower_bound = ceil(
        sum(length * count for length, count in histogram.items()) / capacity
    )
    plans = []
    for premium, rate in _SOLVER_SCHEDULE:
        plans.append(
            _round_solution(
                solve_relaxation(demand, capacity, passes, premium, rate),
                histogram,
                capacity,
            )
        )
        if plans[-1].total() <= _OPTIMALITY_TOLERANCE * lower_bound + 1:
            break
    return min(plans, key=Counter.total)


def solve_relaxation(
    demand: dict[int, int], capacity: int, passes: int, premium: float, rate: float
) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation, returning fractional sequence counts that cover ``demand``.

    Each length's initial price is the length itself, marked up by at most ``premium`` because long pieces are
    harder to pack. Each step selects the highest-priced configuration, and a price decays by ``rate`` each time
    its demand is covered. The result is the average over ``passes`` such covers.
    """
    prices = np.full(capacity + 1, -np.inf)
    for length in demand:
        prices[length] = length * (1 + premium * length / capacity)
    coverage = defaultdict(float)
    solution = defaultdict(float)
    while prices.max() > 0:
        configuration = solve_knapsack(prices)
        length_counts = Counter(configuration)
        step = min(demand[length] / copies for length, copies in length_counts.items())
        solution[configuration] += step / passes
        for length, copies in length_counts.items():
            gain = step * copies / demand[length]
            coverage[length] += gain
            prices[length] = (
                prices[length] * (1 - rate) ** gain
                if coverage[length] < passes - 1e-9
                else -np.inf
            )
    return solution


def solve_knapsack(prices: np.ndarray) -> Configuration:
    """Solve the unbounded knapsack where length ``n`` has value ``prices[n]``, or ``-inf`` if unavailable."""
    capacity = len(prices) - 1
    min_length = int(np.argmax(prices > 0))
    padded = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    best_values = padded[capacity:]
    windows = sliding_window_view(padded, capacity + 1)
    reversed_prices = prices[::-1].copy()
    # Capacities that differ by less than the minimum length are independent, so each block can be vectorized.
    for low in range(min_length, capacity + 1, min_length):
        high = min(low + min_length, capacity + 1)
        best_values[low:high] = (
            windows[low:high, -high:] + reversed_prices[-high:]
        ).max(axis=1)
    selected, free_space = [], capacity
    while free_space >= min_length:
        selected.append(
            int(np.argmax(prices[: free_space + 1] + best_values[free_space::-1]))
        )
        free_space -= selected[-1]
    return tuple(sorted(selected, reverse=True))


def _round_solution(
    solution: dict[Configuration, float], histogram: dict[int, int], capacity: int
) -> Counter[Configuration]:
    """Round the fractional counts down, prioritizing long pieces and full sequences, then pack the remainder."""
    plan, remaining = Counter(), Counter(histogram)
    for configuration in sorted(
        solution, key=lambda lengths: (-lengths[0], -sum(lengths), -solution[lengths])
    ):
        length_counts = Counter(configuration)
        count = min(
            int(solution[configuration]),
            *(remaining[length] // copies for length, copies in length_counts.items())
        )
        plan[configuration] = count
        remaining.subtract(
            {length: count * copies for length, copies in length_counts.items()}
        )
    return _add_by_best_fit(+plan, +remaining, capacity)


def _add_by_best_fit(
    plan: Counter[Configuration], remaining: Counter[int], capacity: int
) -> Counter[Configuration]:
    """Pack the remaining pieces using best-fit decreasing, opening new sequences only as needed."""
    by_free_space: dict[int, Counter[Configuration]] = {}
    free_spaces: list[int] = []

    def add_sequences(configuration: Configuration, count: int) -> None:
        free_space = capacity - sum(configuration)
        if count:
            if free_space not in by_free_space:
                insort(free_spaces, free_space)
            by_free_space.setdefault(free_space, Counter())[
                tuple(sorted(configuration, reverse=True))
            ] += count

    for configuration, count in [*plan.items(), ((), remaining.total())]:
        add_sequences(configuration, count)
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            configuration, count = by_free_space[free_space].popitem()
            if not by_free_space[free_space]:
                del by_free_space[free_space]
                free_spaces.remove(free_space)
            per_sequence = min(free_space // length, n_pieces)
            n_filled = min(count, n_pieces // per_sequence)
            add_sequences(configuration + (length,) * per_sequence, n_filled)
            add_sequences(configuration, count - n_filled)
            n_pieces -= n_filled * per_sequence
    return Counter(
        {
            lengths: count
            for group in by_free_space.values()
            for lengths, count in group.items()
            if lengths
        }
    )

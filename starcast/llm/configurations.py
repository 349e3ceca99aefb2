"""Plan sequence packing using only the histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The cutting-stock linear program
of Gilmore and Gomory (1961) minimises the number of sequences needed to cover the demand for every
length, allowing fractional configurations. Its size depends only on the sequence capacity, not on
the number of documents.

The LP is solved with multiplicative weights: a length's price increases while it is under-covered,
and each configuration's amount is scaled by the value of its pieces. Column generation extends a
greedy initial solution by solving an unbounded knapsack over the prices. The amounts are then
rounded down, and the few remaining pieces are packed with best-fit decreasing.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np

from starcast.llm.arrays import lengths_to_segment_ids

# (length, piece count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

PRICING_PASSES = 40
UPDATES_PER_PASS = 150

# A small step generates many nearly full configurations instead of a few extreme ones.
PRICE_STEP = 0.01

_EPSILON = 1e-7


def solve_unbounded_knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the unbounded knapsack problem for every capacity up to ``len(prices) - 1``.

    Returns the maximum total price for each capacity, and the length of one piece in an optimal
    solution for backtracking (0 if no piece with a positive price fits).
    """
    best_values = np.zeros(len(prices))
    last_lengths = np.zeros(len(prices), np.int64)
    masked_prices = np.where(prices > 0, prices, -np.inf)
    for capacity in range(1, len(prices)):
        candidates = masked_prices[capacity:0:-1] + best_values[:capacity]
        remainder = candidates.argmax()
        if candidates[remainder] > 0:
            best_values[capacity], last_lengths[capacity] = (
                candidates[remainder],
                capacity - remainder,
            )
    return best_values, last_lengths


def _find_improving_configurations(prices: np.ndarray) -> set[Configuration]:
    """Return each length's best configuration if its value exceeds the cost of one sequence."""
    best_values, last_lengths = solve_unbounded_knapsack(prices)
    configurations = set()
    for length in np.flatnonzero(
        (prices > 0) & (prices + best_values[::-1] > 1)
    ).tolist():
        pieces = [length]
        free_space = len(prices) - 1 - length
        while last_lengths[free_space]:
            pieces.append(int(last_lengths[free_space]))
            free_space -= pieces[-1]
        configurations.add(tuple(sorted(Counter(pieces).items(), reverse=True)))
    return configurations


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional sequence counts per configuration; ``demand`` is indexed by length."""
    capacity, has_demand = len(demand) - 1, demand > 0
    prices = np.arange(capacity + 1) / capacity * has_demand
    amounts = dict(round_relaxed_solution({}, demand))

    def get_max_copies(configuration: Configuration) -> float:
        return min(demand[length] / count for length, count in configuration)

    for remaining_passes in reversed(range(PRICING_PASSES if amounts else 0)):
        config_ids = lengths_to_segment_ids(
            [len(configuration) for configuration in amounts]
        )
        lengths, counts = np.array(list(chain.from_iterable(amounts))).T
        weights = np.fromiter(amounts.values(), float)
        for _ in range(UPDATES_PER_PASS * (1 if remaining_passes else 10)):
            coverage = np.bincount(lengths, weights[config_ids] * counts, capacity + 1)
            demand_ratio = demand / np.maximum(coverage, _EPSILON)
            weights *= np.bincount(
                config_ids, (prices * demand_ratio)[lengths] * counts
            )
            weights = np.maximum(weights, _EPSILON**2)
            prices = (
                np.clip(prices * demand_ratio**PRICE_STEP, _EPSILON, 2) * has_demand
            )
        amounts = {
            c: x
            for c, x in zip(amounts, weights.tolist())
            if x > 1e-3 * get_max_copies(c)
        }
        for configuration in (
            sorted(_find_improving_configurations(prices)) if remaining_passes else ()
        ):
            amounts.setdefault(configuration, 5e-3 * get_max_copies(configuration))
    return amounts


def _add_pieces(configuration: Configuration, length: int, count: int) -> Configuration:
    pieces = Counter(dict(configuration)) + Counter({length: count})
    return tuple(sorted(pieces.items(), reverse=True))


def round_relaxed_solution(
    amounts: dict[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round amounts down, capped by demand, and pack the remainder with best-fit decreasing."""
    capacity = len(demand) - 1
    remaining = demand.tolist()
    by_free_space: list[Counter[Configuration]] = [
        Counter() for _ in range(capacity + 1)
    ]
    for configuration, amount in amounts.items():
        if copies := min(
            int(amount + 1e-3), *(remaining[size] // n for size, n in configuration)
        ):
            by_free_space[capacity - sum(size * n for size, n in configuration)][
                configuration
            ] = copies
            for size, n in configuration:
                remaining[size] -= copies * n
    by_free_space[capacity][()] = sum(remaining)
    for length in range(capacity, 0, -1):
        free_space = length
        while remaining[length]:
            while not by_free_space[free_space]:
                free_space += 1
            configuration, available = by_free_space[free_space].popitem()
            count = min(free_space // length, remaining[length])
            copies = min(available, remaining[length] // count)
            if copies < available:
                by_free_space[free_space][configuration] = available - copies
            by_free_space[free_space - count * length][
                _add_pieces(configuration, length, count)
            ] += copies
            remaining[length] -= copies * count
    return Counter(
        dict(chain.from_iterable(group.items() for group in by_free_space[:capacity]))
    )


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to meet the demand exactly."""
    return round_relaxed_solution(solve_relaxation(demand), demand)

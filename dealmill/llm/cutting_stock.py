"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so the cost depends on bin capacity rather than corpus size.
A *pattern* specifies how many items of each size go into one bin.
"""

from collections import Counter
from collections.abc import Iterable
from itertools import repeat

import numpy as np

_EPSILON = 1e-7
# Stop once the bin count is proven to be within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-3
_MAX_PRICING_ROUNDS = 200
_SMALL_PATTERN_ITEMS = 3
_PIVOTS_PER_ROUND = 48
_ROUNDING_PASSES = 2

Pattern = tuple[tuple[int, int], ...]


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value patterns containing each size, using knapsack dynamic programming.

    The knapsack is solved for up to one, two and three additional items, and with no item limit.
    The unbounded case alone proves optimality, but its patterns all rely on the most overpriced
    size, so they all stop improving the objective as soon as one of them enters the basis.
    """
    capacities = np.arange(capacity + 1)
    residuals = capacities[:, None] - sizes
    best_values = np.zeros(capacity + 1)
    choice_tables = []
    for _ in range(_SMALL_PATTERN_ITEMS):
        values = np.where(residuals >= 0, prices + best_values[residuals], 0)
        best_values = np.maximum(values.max(axis=1), 0)
        choice_tables.append(np.where(best_values > 0, values.argmax(axis=1), -1))
    unbounded_choices = np.full(capacity + 1, -1)
    for remaining in capacities[sizes[0] :]:
        num_feasible = np.searchsorted(sizes, remaining, "right")
        values = (
            prices[:num_feasible] + best_values[residuals[remaining, :num_feasible]]
        )
        if values[best := values.argmax()] > 0:
            best_values[remaining], unbounded_choices[remaining] = values[best], best

    def reconstruct_patterns(tables: Iterable[np.ndarray]) -> np.ndarray:
        patterns = np.eye(len(sizes))
        remaining = capacity - sizes
        for choices in tables:
            if not len(unfinished := np.flatnonzero(choices[remaining] >= 0)):
                break
            items = choices[remaining[unfinished]]
            patterns[unfinished, items] += 1
            remaining[unfinished] -= sizes[items]
        return patterns

    bounded_patterns = [
        reconstruct_patterns(choice_tables[depth::-1])
        for depth in range(_SMALL_PATTERN_ITEMS)
    ]
    return np.vstack(
        [*bounded_patterns, reconstruct_patterns(repeat(unbounded_choices))]
    )


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional usage counts that meet ``demand`` with the fewest bins.

    Solves the LP relaxation with the revised simplex method; ``sizes`` must be ascending. The basis
    starts with one pattern per size, and the knapsack subproblem uses its dual prices to find
    patterns that reduce the bin count.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    # Perturb the demand slightly to avoid stalling on degenerate bases.
    usage = inverse @ (demand + 1e-4 * np.random.default_rng(0).random(len(sizes)))
    prices = inverse.sum(axis=0)
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = find_best_patterns(sizes, prices, capacity)
        pattern_idx, item_idx = np.nonzero(candidates)
        item_counts = candidates[pattern_idx, item_idx]
        max_usage = 1 / (candidates / demand).max(axis=1)
        lower_bound = max(lower_bound, usage.sum() / (candidates @ prices).max())
        if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in range(_PIVOTS_PER_ROUND):
            gains = np.bincount(pattern_idx, item_counts * prices[item_idx]) - 1
            best = (gains * max_usage).argmax()
            entering, gain = candidates[best], gains[best]
            if gain < _EPSILON:
                break
            items = np.flatnonzero(entering)
            direction = inverse[:, items] @ entering[items]
            eligible = np.flatnonzero(direction > _EPSILON)
            leaving = eligible[(usage[eligible] / direction[eligible]).argmin()]
            pivot_row = inverse[leaving] / direction[leaving]
            step = usage[leaving] / direction[leaving]
            affected = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            inverse[affected] -= np.outer(direction[affected], pivot_row)
            usage = np.maximum(usage - step * direction, 0)
            prices = prices - gain * pivot_row
            basis[leaving], inverse[leaving], usage[leaving] = entering, pivot_row, step
    return basis.astype(np.int64), usage


def plan_bins(
    histogram: dict[int, int], capacity: int, min_fill: float
) -> dict[Pattern, int]:
    """Return the number of bins for each pattern of (size, count) pairs, given a size histogram.

    Fractional usage is rounded down, then up where enough items remain, and the residual demand is
    solved again. Patterns with a fill ratio below ``min_fill`` are skipped, so some items may be
    left unassigned.
    """
    sizes = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[size] for size in sizes], np.int64)
    plan: Counter[Pattern] = Counter()
    for _ in range(_ROUNDING_PASSES):
        sizes, demand = sizes[demand > 0], demand[demand > 0]
        if not len(sizes):
            break
        patterns, usage = solve_relaxation(sizes, demand, capacity)
        eligible = np.flatnonzero(patterns @ sizes >= min_fill * capacity)
        by_remainder = eligible[np.argsort(-(usage[eligible] % 1), kind="stable")]
        allocations = [
            *((row, int(usage[row])) for row in eligible),
            *((row, 1) for row in by_remainder),
        ]
        for row, requested in allocations:
            items = np.flatnonzero(patterns[row])
            if num_bins := min(
                requested, int((demand[items] // patterns[row, items]).min())
            ):
                demand -= num_bins * patterns[row]
                plan[
                    tuple(zip(sizes[items].tolist(), patterns[row, items].tolist()))
                ] += num_bins
    return dict(plan)

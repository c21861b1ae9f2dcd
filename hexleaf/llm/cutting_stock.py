"""Solve the cutting-stock problem for a size histogram by column generation (Gilmore and Gomory 1961).

A pattern specifies how many items of each size go into one bin. The linear program minimizes the number of bins
needed to cover the histogram. It is solved by the revised simplex method over the patterns generated so far, and a
knapsack subproblem over its dual prices generates improving patterns. The runtime depends on the number of distinct
sizes, not on the number of items.
"""

from itertools import cycle, islice

import numpy as np

_TOLERANCE = 1e-9
_RELATIVE_GAP = 1e-4
_MAX_PRICING_ROUNDS = 400
# Dual prices oscillate, so most pricing rounds smooth them towards the prices of the best bound so far (Wentges 1997).
_DUAL_PRICE_WEIGHTS = (0.001, 0.01, 0.03, 0.001, 0.01, 0.1, 0.3, 1.0)


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that pack exactly `demands[i]` items of `sizes[i]`. `sizes` must be ascending.

    The LP amounts are rounded down, then those with a fractional part above 0.5 are rounded up while enough items
    remain. The residual demand, less than one bin per size, is packed greedily, largest first.
    """
    if not len(sizes):
        return []
    patterns, amounts = solve_relaxation(sizes, demands, capacity)
    remaining, plan = demands.copy(), []
    floored = np.floor(amounts + 1e-6)
    for target_counts in (floored, np.round(amounts - floored)):
        for index in np.argsort(floored - amounts, kind="stable"):
            pattern = patterns[index]
            if (
                n_bins := min(
                    int(target_counts[index]), _max_pattern_repeats(pattern, remaining)
                )
            ) > 0:
                plan.append((pattern, n_bins))
                remaining -= n_bins * pattern
    while remaining.any():
        pattern = _build_greedy_pattern(sizes, remaining, capacity)
        plan.append((pattern, n_bins := _max_pattern_repeats(pattern, remaining)))
        remaining -= n_bins * pattern
    return plan


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to within 0.01% or one bin of the optimum.

    Returns as many patterns as there are sizes, and their fractional amounts. If pricing does not converge within
    `_MAX_PRICING_ROUNDS`, or numerical error grows too large, returns the best solution so far, which still covers
    the demands.
    """
    patterns, amounts, basis_inverse = _build_initial_basis(sizes, demands, capacity)
    # These prices are dual feasible (no pattern's value exceeds one bin), so they give a lower bound on the optimum.
    feasible_prices = sizes / capacity
    for weight in islice(cycle(_DUAL_PRICE_WEIGHTS), _MAX_PRICING_ROUNDS):
        smoothed_prices = (
            weight * basis_inverse.sum(axis=0) + (1 - weight) * feasible_prices
        )
        columns = find_best_patterns(sizes, smoothed_prices, capacity).astype(float)
        feasible_prices = max(
            feasible_prices,
            smoothed_prices / max((columns @ smoothed_prices).max(), 1),
            key=demands.dot,
        )
        new_patterns, new_amounts = _pivot(patterns, amounts, basis_inverse, columns)
        if not np.allclose(new_amounts @ new_patterns, demands, atol=1e-3):
            break
        patterns, amounts = new_patterns, new_amounts
        if amounts.sum() - feasible_prices @ demands <= max(
            _RELATIVE_GAP * amounts.sum(), 1
        ):
            break
    return patterns.astype(np.int64), amounts


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single knapsack DP table for all sizes."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    for subcapacity, n_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    ):
        if n_fitting:
            candidates = (
                best_values[subcapacity - sizes[:n_fitting]] + prices[:n_fitting]
            )
            best = n_fitting - 1 - candidates[::-1].argmax()
            if candidates[best] > 0:
                best_values[subcapacity], best_patterns[subcapacity] = (
                    candidates[best],
                    best_patterns[subcapacity - sizes[best]],
                )
                best_patterns[subcapacity, best] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def _pivot(
    patterns: np.ndarray,
    amounts: np.ndarray,
    basis_inverse: np.ndarray,
    columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot columns into the basis while any has a negative reduced cost. `basis_inverse` is updated in place."""
    patterns = patterns.copy()
    prices = basis_inverse.sum(axis=0)
    for _ in columns:
        column_values = columns @ prices
        entering = columns[column_values.argmax()]
        direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
        candidate_rows = np.flatnonzero(direction > 1e-7)
        if column_values.max() <= 1 + _TOLERANCE or not len(candidate_rows):
            break
        # Many amounts are zero. The epsilon breaks ratio-test ties towards the largest pivot, for numerical stability.
        leaving = candidate_rows[
            ((amounts[candidate_rows] + 1e-7) / direction[candidate_rows]).argmin()
        ]
        step = amounts[leaving] / direction[leaving]
        amounts = np.maximum(amounts - step * direction, 0)
        patterns[leaving], amounts[leaving] = entering, step
        _update_basis_inverse(basis_inverse, direction, leaving)
        prices = prices - (column_values.max() - 1) * basis_inverse[leaving]
    return patterns, amounts


def _update_basis_inverse(
    basis_inverse: np.ndarray, direction: np.ndarray, leaving: int
) -> None:
    """Update the basis inverse in place. `direction` is the entering pattern expressed in the current basis."""
    pivot_row = basis_inverse[leaving] / direction[leaving]
    nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    basis_inverse[leaving] = pivot_row


def _build_initial_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an initial basis of greedy patterns, their amounts and the basis inverse.

    Each pattern is used until it exhausts the demand for one size, and is stored in that size's row.
    """
    patterns = np.eye(len(sizes))
    basis_inverse = np.eye(len(sizes))
    amounts = np.zeros(len(sizes))
    remaining = demands.astype(float)
    while (available := np.ceil(remaining - 1e-6).astype(np.int64)).any():
        pattern = _build_greedy_pattern(sizes, available, capacity)
        used = np.flatnonzero(pattern)
        exhausted = used[(remaining[used] / pattern[used]).argmin()]
        patterns[exhausted], amounts[exhausted] = (
            pattern,
            remaining[exhausted] / pattern[exhausted],
        )
        remaining = np.maximum(remaining - amounts[exhausted] * pattern, 0)
        remaining[exhausted] = 0
        _update_basis_inverse(basis_inverse, pattern, exhausted)
    return patterns, amounts, basis_inverse


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(available)
    free_capacity = capacity
    while len(
        candidates := np.flatnonzero((sizes <= free_capacity) & (available > pattern))
    ):
        largest = candidates[-1]
        pattern[largest] = min(available[largest], free_capacity // sizes[largest])
        free_capacity -= pattern[largest] * sizes[largest]
    return pattern


def _max_pattern_repeats(pattern: np.ndarray, remaining: np.ndarray) -> int:
    return int((remaining[pattern > 0] // pattern[pattern > 0]).min())

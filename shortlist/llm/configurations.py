"""The configuration linear program for bin packing, solved by column generation (Gilmore and Gomory, 1961)."""

from __future__ import annotations

import numpy as np

_EPSILON = 1e-7

# Stop once within this relative optimality gap. Every intermediate solution is feasible (packs all items).
_RELATIVE_GAP = 1e-4
_MAX_PRICING_ROUNDS = 2000


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin configurations (rows of counts per size) and bin counts that meet ``demand`` with the fewest bins.

    Bin counts are fractional, and there are about as many configurations as sizes. Two sizes that exactly fill a bin
    share bins in some optimal packing, so they are paired up front, which greatly reduces the size of the LP.
    """
    larger_idx, smaller_idx = np.nonzero(
        (sizes[:, None] + sizes == capacity) & (sizes[:, None] > sizes)
    )
    one_hot = np.eye(len(sizes), dtype=np.int64)
    pair_configs = one_hot[larger_idx] + one_hot[smaller_idx]
    pair_counts = np.minimum(demand[larger_idx], demand[smaller_idx])
    residual_demand = demand - pair_counts @ pair_configs
    if not len(residual_idx := np.flatnonzero(residual_demand)):
        return pair_configs, pair_counts
    basis, bin_counts = _run_simplex(
        sizes[residual_idx], residual_demand[residual_idx], capacity
    )
    residual_configs = np.zeros((len(residual_idx), len(sizes)), np.int64)
    residual_configs[:, residual_idx] = basis
    return np.vstack([pair_configs, residual_configs]), np.append(
        pair_counts, bin_counts
    )


def _run_simplex(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run revised simplex from a basis of single-size bins, pivoting in configurations with negative reduced cost."""
    basis = np.diag(capacity // sizes).astype(float)
    basis_inverse = np.diag(1 / basis.diagonal())
    bin_counts = basis_inverse @ demand
    dual_prices = basis_inverse.sum(axis=0)
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = _solve_knapsack(sizes, dual_prices, capacity)
        values = candidates @ dual_prices
        lower_bound = max(lower_bound, bin_counts.sum() / values.max())
        if bin_counts.sum() <= lower_bound * (1 + _RELATIVE_GAP) + 0.5:
            break
        for candidate in candidates[np.argsort(-values)]:
            gain = candidate @ dual_prices - 1
            if gain <= _EPSILON:
                continue
            nonzero_idx = np.flatnonzero(candidate)
            direction = basis_inverse[:, nonzero_idx] @ candidate[nonzero_idx]
            eligible_rows = np.flatnonzero(direction > _EPSILON)
            leaving = eligible_rows[
                np.argmin(
                    (bin_counts[eligible_rows] + _EPSILON**2) / direction[eligible_rows]
                )
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = bin_counts[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            basis_inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            basis[leaving], basis_inverse[leaving], bin_counts[leaving] = (
                candidate,
                pivot_row,
                step,
            )
            dual_prices -= gain * pivot_row
    return basis.astype(np.int64), bin_counts


def _solve_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem and return, for each size, the highest-value configuration containing it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for block_start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(block_start, min(block_start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        totals = np.where(remaining >= 0, best_value[remaining] + dual_prices, 0)
        best_value[capacities] = np.maximum(totals.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, totals.argmax(axis=1), -1
        )
    configs = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(best_item[capacities] >= 0)):
        next_items = best_item[capacities[active_rows]]
        configs[active_rows, next_items] += 1
        capacities[active_rows] -= sizes[next_items]
    return configs

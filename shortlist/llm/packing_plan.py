"""Plan a bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

A plan is a list of *runs*, each a tuple of item lengths and the number of bins with exactly those contents. Its size
and cost depend on the capacity and the number of groups, but not on the number of items.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Mapping

import numpy as np

from shortlist.llm.configurations import solve_configuration_lp

Run = tuple[tuple[int, ...], int]


def plan_bins(
    counts: Mapping[int, int], capacity: int, num_groups: int, small_item_ratio: float
) -> list[Run]:
    """Pack ``counts[length]`` items of each length, approximately minimizing the number of bins.

    Items longer than ``small_item_ratio * capacity`` are split, longest first, into ``num_groups`` groups of equal
    cardinality and rounded up to the maximum length in their group. The configuration LP is solved for these rounded
    sizes, its solution is rounded down to whole bins, and the actual lengths are substituted back. Small items and any
    large items left over by the rounding are then added using best-fit decreasing.
    """
    full_runs = [((capacity,), counts[capacity])] if counts.get(capacity) else []
    large_counts = {
        length: n
        for length, n in counts.items()
        if small_item_ratio * capacity < length < capacity
    }
    remaining = Counter(
        {
            length: n
            for length, n in counts.items()
            if length < capacity and length not in large_counts
        }
    )
    items_by_size = _round_up_lengths(large_counts, num_groups)
    runs = []
    if items_by_size:
        sizes = np.array(list(items_by_size))
        demand = np.array(
            [sum(n for _, n in group) for group in items_by_size.values()]
        )
        for configuration, num_bins in zip(
            *solve_configuration_lp(sizes, demand, capacity)
        ):
            runs += _fill_slots(
                np.repeat(sizes, configuration).tolist(),
                int(num_bins + 1e-6),
                items_by_size,
            )
    for group in items_by_size.values():
        for length, n in group:
            remaining[length] += n
    return full_runs + best_fit_decreasing(runs, remaining, capacity)


def best_fit_decreasing(
    runs: Iterable[Run], counts: Mapping[int, int], capacity: int
) -> list[Run]:
    """Add each item, longest first, to the fullest bin that can hold it. Identical bins are filled in bulk."""
    bins = sorted((capacity - sum(lengths), lengths, n) for lengths, n in runs)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, (length,))
            free_space, lengths, n = (
                bins.pop(idx) if idx < len(bins) else (capacity, (), remaining)
            )
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(n, remaining // items_per_bin)
            insort(
                bins,
                (
                    free_space - items_per_bin * length,
                    lengths + (length,) * items_per_bin,
                    num_filled,
                ),
            )
            if lengths and num_filled < n:
                insort(bins, (free_space, lengths, n - num_filled))
            remaining -= num_filled * items_per_bin
    return [(lengths, n) for _, lengths, n in bins]


def _round_up_lengths(
    counts: Mapping[int, int], num_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to the ``[length, count]`` pairs that round up to it."""
    cardinality = math.ceil(sum(counts.values()) / num_groups)
    items_by_size = defaultdict(deque)
    size = 0
    free_slots = 0
    for length, n in sorted(counts.items(), reverse=True):
        if num_added := min(n, free_slots):
            items_by_size[size].append([length, num_added])
        if n > num_added:
            size = length
            items_by_size[size].append([length, n - num_added])
        free_slots = (free_slots - n) % cardinality
    return items_by_size


def _fill_slots(
    slot_sizes: list[int], num_bins: int, items_by_size: dict[int, deque[list[int]]]
) -> list[Run]:
    """Fill the slots of ``num_bins`` identical bins with actual items, removing them from ``items_by_size``."""
    runs = [((), num_bins)] if num_bins else []
    for group in (items_by_size[size] for size in slot_sizes):
        extended_runs = []
        for lengths, n in runs:
            while n and group:
                num_assigned = min(n, group[0][1])
                extended_runs.append(((*lengths, group[0][0]), num_assigned))
                n -= num_assigned
                group[0][1] -= num_assigned
                if not group[0][1]:
                    group.popleft()
            if n:
                extended_runs.append((lengths, n))
        runs = extended_runs
    return [(lengths, n) for lengths, n in runs if lengths]

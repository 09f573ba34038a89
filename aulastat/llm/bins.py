"""Bin packing within one partition: best-fit decreasing and a lower bound on the bin count."""

import numpy as np

# Maximum number of steps in the staircase functions tried for the lower bound.
_MAX_STEPS = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the fullest bin that fits and return zero-based bin ids."""
    bin_ids = np.empty(len(sizes), np.int64)
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[item] = bin_id
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bin_ids


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function maps sizes so that any items that fit in one bin still do, so the
    mapped total bounds the bin count. This takes the best of Fekete and Schepers' functions: the
    identity or a staircase, after items below a threshold e are dropped and those above
    capacity - e are each assigned a whole bin.
    """
    size_range = np.arange(capacity + 1)
    counts = np.bincount(sizes, minlength=capacity + 1)
    thresholds = np.arange(1, max(1, capacity // 2) + 1)
    num_large_items = len(sizes) - np.cumsum(counts)[capacity - thresholds]
    size_mappings = [size_range]
    for num_steps in range(1, _MAX_STEPS + 1):
        step, remainder = np.divmod(size_range * (num_steps + 1), capacity)
        size_mappings.append(
            np.where(remainder == 0, size_range * num_steps, step * capacity)
        )
    lower_bound = 0
    for mapping in size_mappings:
        cumulative_sizes = np.cumsum(mapping * counts)
        medium_totals = (
            cumulative_sizes[capacity - thresholds] - cumulative_sizes[thresholds - 1]
        )
        lower_bound = max(
            lower_bound, (num_large_items - (-medium_totals // mapping[capacity])).max()
        )
    return int(lower_bound)

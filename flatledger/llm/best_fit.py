"""Best-fit decreasing bin packing for a bounded group of items, and lower bounds on the bin count."""

from collections import defaultdict

import numpy as np

from flatledger.llm.arrays import lengths_to_offsets, parent_indices, run_offsets

STAIR_STEPS = 12


class CapacityTree:
    """A max segment tree that indexes open bins by remaining capacity.

    The tree has one leaf per capacity rather than per bin, so a search is O(log(capacity))
    however many bins are open (Ding et al., "Fewer Truncations Improve Language Modeling").
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        """Register a bin with its ``remaining`` capacity."""
        self._bins[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` as (id, remaining capacity), or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based bin id of each item. Items of equal length are placed in input order."""
    tree = CapacityTree(capacity)
    bin_ids = np.empty(len(lengths), np.int64)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        bin_id, remaining = tree.take_tightest(length) or (num_bins, capacity)
        num_bins += bin_id == num_bins
        bin_ids[item_index] = bin_id
        if remaining > length:
            tree.add(bin_id, remaining - length)
    return bin_ids


def offsets_in_bins(lengths: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    """Return each item's start offset in its bin, with items packed contiguously, longest first."""
    order = np.lexsort((-lengths, bin_ids))
    global_offsets = lengths_to_offsets(lengths[order])
    bin_boundaries = run_offsets(bin_ids[order])
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = (
        global_offsets[:-1]
        - global_offsets[bin_boundaries][parent_indices(bin_boundaries)]
    )
    return offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual-feasible functions.

    Such a function rescales items so that any set that fitted into a bin still does, so the
    rescaled volume is also a bound. Two families from Fekete and Schepers are composed. The first
    discards items below a threshold and rounds up those that leave less free capacity than the
    threshold. The second rounds down with a staircase function. All arithmetic is in integers,
    so floating-point error cannot invalidate the bound.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.arange(capacity // 2 + 1)
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, side="right")
    cum_counts = lengths_to_offsets(counts)

    scalings = [(sizes, capacity)]
    for steps in range(1, STAIR_STEPS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        scalings.append(
            (
                np.where(remainder == 0, sizes * steps, quotient * capacity),
                capacity * steps,
            )
        )

    bounds = []
    for scaled_sizes, bin_size in scalings:
        cum_volume = lengths_to_offsets(scaled_sizes * counts)
        total = (
            cum_volume[large_start]
            - cum_volume[small_end]
            + bin_size * (cum_counts[-1] - cum_counts[large_start])
        )
        bounds.append(-(-int(total.max()) // bin_size))
    return max(bounds)

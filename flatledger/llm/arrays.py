"""Utilities for ragged arrays stored flat, where list ``i`` is ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, min_depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal half-open intervals covered by at least ``min_depth`` input intervals."""
    points, point_indices = np.unique(
        np.concatenate([starts, ends]), return_inverse=True
    )
    deltas = np.bincount(point_indices, np.repeat([1, -1], len(starts)), len(points))
    boundaries = points[np.diff(np.cumsum(deltas) >= min_depth, prepend=False)]
    return boundaries[::2], boundaries[1::2]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_FACTORS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_FACTORS[1]
    values ^= values >> np.uint64(31)
    return values


def draws(seeds: np.ndarray, indices: int | np.ndarray) -> np.ndarray:
    """Return the random 64-bit values at ``indices`` in the SplitMix64 streams for ``seeds``."""
    return mix64(seeds + (np.atleast_1d(indices) + 1).astype(np.uint64) * GOLDEN_GAMMA)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each range of unsigned 64-bit values."""
    factors = (GOLDEN_GAMMA, pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    powers, inverses = (
        np.cumprod(np.full(len(values), factor, np.uint64)) for factor in factors
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * powers))
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]

"""Probability Jaccard similarity of weighted shingle sets: signatures, bounds and exact values.

The measure is defined by Moulton and Jiang (ICDM 2018) and reduces to standard Jaccard similarity
when all weights are equal. Signatures use ProbMinHash (Ertl, IEEE TKDE 2020).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flatledger.llm.arrays import draws, parent_indices, run_offsets
from flatledger.llm.words import compute_shingle_hashes

SETS_PER_BATCH = 32
SHINGLES_PER_BATCH = 4096
HALF_WORD_BITS = np.uint64(32)


class WeightedSets(NamedTuple):
    """Each text's distinct shingles in ascending order, with weights that sum to one."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def part(self, start: int, stop: int) -> "WeightedSets":
        """Return the sets in the index range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        value_slice = slice(offsets[0], offsets[-1])
        return WeightedSets(
            self.shingles[value_slice], self.weights[value_slice], offsets - offsets[0]
        )


def build_weighted_shingles(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Build shingle sets weighted by ``1 + ln(count)`` so that repeated lines do not dominate."""
    shingles, offsets = compute_shingle_hashes(texts, shingle_words)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    set_idx = parent_indices(offsets)
    runs = run_offsets(set_idx, shingles)
    set_idx = set_idx[runs[:-1]]
    weights = 1 + np.log(np.diff(runs))
    weights /= np.bincount(set_idx, weights)[set_idx]
    return WeightedSets(shingles[runs[:-1]], weights, np.searchsorted(runs, offsets))


def compute_signatures(sets: WeightedSets, num_registers: int) -> np.ndarray:
    """Return one signature row per set. Registers collide with probability equal to similarity."""
    starts = range(0, len(sets.offsets) - 1, SETS_PER_BATCH)
    return np.vstack(
        [
            _fill_registers(sets.part(start, start + SETS_PER_BATCH), num_registers)
            for start in starts
        ]
    )


def similarity(left: WeightedSets, right: WeightedSets) -> float:
    """Compute the exact probability Jaccard similarity of two inputs holding one set each.

    This is the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over the shared shingles i. Sorting
    by ``x / y`` splits each inner sum into two cumulative sums.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    x = left.weights[left_idx][order]
    y = right.weights[right_idx][order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def similarity_upper_bounds(sets: WeightedSets) -> np.ndarray:
    """Compute pairwise similarity upper bounds. Intended for up to a few hundred sets.

    If the shared shingles make up fractions ``a`` and ``b`` of the two sets' weights, the bound is
    ``1 / (1 / a + 1 / b - 1)``. It is tight for uniform weights and is computed in
    single precision.
    """
    num_sets = len(sets.offsets) - 1
    order = np.argsort(sets.shingles)
    doc_freqs = np.diff(run_offsets(sets.shingles[order]))
    order = order[np.repeat(doc_freqs > 1, doc_freqs)]
    runs = run_offsets(sets.shingles[order])
    row_idx = parent_indices(sets.offsets)[order]
    col_idx = parent_indices(runs)
    weights = sets.weights[order]

    overlap = np.zeros((num_sets, num_sets), np.float32)
    for start in range(0, len(runs) - 1, SHINGLES_PER_BATCH):
        stop = min(start + SHINGLES_PER_BATCH, len(runs) - 1)
        batch = slice(runs[start], runs[stop])
        matrix = np.zeros((num_sets, stop - start), np.float32)
        matrix[row_idx[batch], col_idx[batch] - start] = weights[batch]
        overlap += matrix @ np.sign(matrix).T
    product = overlap * overlap.T
    return np.divide(
        product,
        overlap + overlap.T - product,
        out=np.zeros_like(product),
        where=product > 0,
    )


def _fill_registers(sets: WeightedSets, num_registers: int) -> np.ndarray:
    """Fill each register with the shingle that has the earliest arrival time.

    Each shingle seeds a Poisson process with rate equal to its weight, whose arrivals go to random
    registers. The process stops once its time reaches the maximum across its set's registers, as
    no later arrival can update one. For long texts, this happens after a single draw.
    """
    num_sets = len(sets.offsets) - 1
    min_times = np.full(num_sets * num_registers, np.inf)
    signatures = np.zeros(num_sets * num_registers, np.uint64)
    shingles = sets.shingles
    weights = sets.weights
    set_idx = parent_indices(sets.offsets)
    elapsed, num_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        num_arrivals = 1 + num_draws // 2
        random_bits = draws(
            shingles, np.arange(num_draws, num_draws + num_arrivals)[:, None]
        )
        uniform = ((random_bits >> HALF_WORD_BITS).view(np.int64) + 0.5) / 2**32
        arrival_times = elapsed - np.cumsum(np.log(uniform), axis=0) / weights
        slots = set_idx * num_registers + (
            random_bits.astype(np.uint32).astype(np.int64) * num_registers >> 32
        )
        np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
        min_idx = np.flatnonzero(arrival_times == min_times[slots])
        signatures[slots.ravel()[min_idx]] = shingles[min_idx % len(shingles)]

        stop_times = min_times.reshape(num_sets, num_registers).max(axis=1)
        active_idx = np.flatnonzero(arrival_times[-1] < stop_times[set_idx])
        shingles = shingles[active_idx]
        weights = weights[active_idx]
        set_idx = set_idx[active_idx]
        elapsed = arrival_times[-1][active_idx]
        num_draws = num_draws + num_arrivals
    return signatures.reshape(num_sets, num_registers)

"""Solve the normal equations of a least-squares fit with one fixed effect per calendar period.

Spark aggregates the sales into the normal equations. These have one row and column per calendar
month or quarter, regardless of the number of sales, so they are solved directly with NumPy.
"""

import numpy as np


def solve_period_effects(
    weights: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve ``sum(weights[i, j] * (effect[i] - effect[j]) for j) = rhs[i]`` for the effects.

    ``weights`` is symmetric and measures how strongly the data link each pair of periods. Only
    differences between connected periods are identifiable, so the first period of each connected
    component is its base period, with effect 0. Return the effects and each period's base period.
    """
    periods = np.arange(len(rhs))
    weights = weights - np.diag(np.diag(weights))
    reachable = (weights > 0) | np.eye(len(rhs), dtype=bool)
    for _ in range(len(rhs).bit_length()):
        reachable = reachable @ reachable
    base_periods = np.array([row.argmax() for row in reachable], dtype=int)

    free_periods = periods[base_periods != periods]
    laplacian = np.diag(weights.sum(axis=1)) - weights
    effects = np.zeros(len(rhs))
    effects[free_periods] = np.linalg.solve(
        laplacian[np.ix_(free_periods, free_periods)], rhs[free_periods]
    )
    return effects, base_periods

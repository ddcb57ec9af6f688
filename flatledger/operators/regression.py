"""Least-squares regression from sums of products, which allow map-side partial aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


class Term(NamedTuple):
    """A linear model term that contributes ``weight * (value - mean)`` to the prediction."""

    name: str
    mean: float
    weight: float


def fit_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
    ridge: float,
    weight: str = "1",
) -> list[Term]:
    """Fit a fixed-effects regression and return the slopes shared by all groups.

    Values must be non-null, and the row ``weight`` must be positive. A single pass builds the
    normal equations, with one row and column per feature. The ``ridge`` penalty keeps them
    solvable when a feature is constant or collinear with the others.
    """
    columns = [*feature_cols, label_col]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    group_sums_df = df.groupBy(*keys).agg(
        expr(f"sum({weight}) AS size"),
        *(expr(f"sum({weight} * {name}) AS sum_{i}") for i, name in enumerate(columns)),
        *(
            expr(f"sum({weight} * {columns[i]} * {columns[j]}) AS sum_{i}_{j}")
            for i, j in index_pairs
        ),
    )
    totals = group_sums_df.selectExpr(
        *(
            f"coalesce(sum(sum_{i}) / sum(size), 0) AS mean_{i}"
            for i in range(len(feature_cols))
        ),
        *(
            f"coalesce(sum(sum_{i}_{j} - sum_{i} * sum_{j} / size), 0) AS scatter_{i}_{j}"
            for i, j in index_pairs
        ),
    ).first()

    scatter = np.zeros((len(columns), len(columns)))
    for i, j in index_pairs:
        scatter[i, j] = scatter[j, i] = totals[f"scatter_{i}_{j}"]
    coefficients = np.linalg.solve(
        scatter[:-1, :-1] + ridge * np.eye(len(feature_cols)), scatter[:-1, -1]
    )
    return [
        Term(name, totals[f"mean_{i}"], float(coefficients[i]))
        for i, name in enumerate(feature_cols)
    ]

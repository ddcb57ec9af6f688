"""Compute each group's three-dimensional skyline (Pareto frontier) without a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    call_function,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    getbit,
    length,
    lit,
    sequence,
    struct,
    when,
)

from flatledger.operators.running import add_running_aggregates
from flatledger.sources.workspace import Measured, measured


def skyline(
    points_df: DataFrame,
    keys: Sequence[str],
    cost_col: str,
    size_col: str,
    term_col: str,
) -> DataFrame:
    """Return each group's non-dominated points, minimizing cost and maximizing size and term.

    ``points_df`` must be unique on keys, size and term, and terms must be non-negative integers.

    A running minimum of cost among points of equal size, then of equal term, prunes most points.
    A longer term shares a binary prefix with a shorter one, followed by a 1 where the shorter has
    a 0. So for each bit, points are grouped by prefix, and those with a 0 are compared with the
    running minimum cost of those with a 1. Each point is exploded over every bit position of its
    own term and the most significant bit positions of the other terms.
    """
    best_per_size = _filter_non_dominated(
        measured(points_df), [*keys, size_col], cost_col, term_col
    )
    candidates_df = _filter_non_dominated(
        best_per_size, [*keys, term_col], cost_col, size_col
    ).rows

    msb_position = length(F.bin(term_col)) - 1
    all_msb_positions = candidates_df.agg(collect_set(msb_position)).first()[0]
    bit_positions = array_union(sequence(lit(0), msb_position), lit(all_msb_positions))
    exploded_df = candidates_df.withColumn("bit", explode(bit_positions)).withColumns(
        {
            "leading_bits": call_function("shiftright", col(term_col), col("bit") + 1),
            "challenge": when(getbit(term_col, "bit") == 1, col(cost_col)),
        }
    )
    running_min_df = add_running_aggregates(
        exploded_df,
        [*keys, "bit", "leading_bits"],
        [desc(size_col)],
        {"best": (F.min, "challenge")},
    )
    is_dominated = col("challenge").isNull() & (col("best") <= col(cost_col))
    return (
        running_min_df.groupBy(*points_df.columns)
        .agg(count_if(is_dominated).alias("losses"))
        .filter("losses = 0")
        .drop("losses")
    )


def _filter_non_dominated(
    points: Measured, keys: Sequence[str], cost_col: str, benefit_col: str
) -> Measured:
    """Keep points that cost less than every point in their group with a higher ``benefit_col``."""
    scored_df = points.rows.withColumn("standing", struct(cost_col, -col(benefit_col)))
    running_min_df = add_running_aggregates(
        scored_df, keys, [desc(benefit_col)], {"best": (F.min, "standing")}
    )
    return measured(running_min_df.filter("best = standing").drop("best", "standing"))

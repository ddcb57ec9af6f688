"""Join two tables on overlapping ranges without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    when,
)

from flatledger.operators.joins import join_lookup

COARSEST_LEVEL = 63


def overlap_join(
    df: DataFrame,
    lookup_df: DataFrame,
    bounds: tuple[str, str],
    lookup_bounds: tuple[str, str],
) -> DataFrame:
    """Join rows whose closed ranges of non-negative integers overlap, using an equi-join.

    On a grid with cells longer than both ranges, each range spans at most two cells. A pair is
    matched exactly once: on the finest such grid, in the cell where the overlap begins. Ranges
    with null or reversed bounds never match.
    """
    low, high = map(col, bounds)
    lookup_low, lookup_high = map(col, lookup_bounds)
    # The longer range determines the grid level, so two short ranges never join on a coarse grid.
    cells_df = _explode_grid_cells(
        df, low, high, own_grid=["rows", "both"], coarser_grid=["lookup"]
    )
    lookup_cells_df = _explode_grid_cells(
        lookup_df,
        lookup_low,
        lookup_high,
        own_grid=["lookup", "both"],
        coarser_grid=["rows"],
    )
    join_keys = ["level", "cell", "set_by"]
    overlap_start = greatest(low, lookup_low)
    return (
        join_lookup(cells_df, lookup_cells_df, join_keys, "inner")
        .filter(
            (overlap_start <= least(high, lookup_high))
            & (col("cell") == _cell_index(overlap_start))
        )
        .drop(*join_keys)
    )


def _cell_index(value: Column) -> Column:
    return call_function("shiftright", value, col("level"))


def _explode_grid_cells(
    ranges_df: DataFrame,
    low: Column,
    high: Column,
    own_grid: list[str],
    coarser_grid: list[str],
) -> DataFrame:
    finest_level = length(F.bin(high - low))
    set_by = when(col("level") == finest_level, lit(own_grid)).otherwise(
        lit(coarser_grid)
    )
    return (
        ranges_df.filter(low <= high)
        .withColumn("level", explode(sequence(finest_level, lit(COARSEST_LEVEL))))
        .withColumn(
            "cell", explode(array_distinct(array(_cell_index(low), _cell_index(high))))
        )
        .withColumn("set_by", explode(set_by))
    )

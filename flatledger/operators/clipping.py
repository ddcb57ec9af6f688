"""Sigma clipping: iteratively remove outliers from each group until none remain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from flatledger.operators.copies import count_duplicates
from flatledger.operators.joins import join_lookup
from flatledger.operators.skew import build_hot_key_predicate
from flatledger.sources.workspace import checkpointed, measured

SIGMA_THRESHOLD = 3
# Retains values that lie exactly on a bound, regardless of floating-point rounding.
TOLERANCE = 1e-12

_INITIAL_STATE = """named_struct(
    'low', double('-inf'), 'high', double('inf'), 'size', 0L, 'kept', 0L, 'mean', 0D,
    'passes', 0L, 'settled', false)"""


def sigma_clip(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sigma-clip each group and return its summary statistics.

    The result has the original group ``size``, the number of values ``kept``, their ``mean``
    and the number of ``passes`` that removed at least one value.

    Each pass removes values more than three population standard deviations from the mean.
    Groups with few distinct values are collected into arrays and clipped within one task. Hot
    groups stay distributed and require one aggregation per pass.
    """
    values_df = df.select(*keys, col(value_col).cast("double").alias("value"))
    counts = measured(count_duplicates(values_df))
    is_hot = build_hot_key_predicate(counts.rows, keys)
    if is_hot is None:
        states_df = _clip_in_arrays(counts.rows, keys)
    else:
        hot_states_df = _clip_by_aggregation(
            checkpointed(values_df.filter(is_hot)), keys
        )
        states_df = _clip_in_arrays(counts.rows.filter(~is_hot), keys).unionByName(
            hot_states_df
        )
    return states_df.select(
        *keys, "state.size", "state.kept", "state.mean", "state.passes"
    )


def _next_state(state: Column, count: Column, mean: Column, variance: Column) -> Column:
    """Compute a group's next state from the moments of the values within its current bounds."""
    max_deviation = SIGMA_THRESHOLD * sqrt(variance) + TOLERANCE * F.abs(mean)
    return struct(
        greatest(state.low, mean - max_deviation).alias("low"),
        least(state.high, mean + max_deviation).alias("high"),
        greatest(state.size, count).alias("size"),
        count.alias("kept"),
        mean.alias("mean"),
        (state.passes + (count < state.kept).cast("bigint")).alias("passes"),
        (count == state.kept).alias("settled"),
    )


def _clip_in_arrays(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def clip_once(state: Column, _: Column) -> Column:
        updated_state = aggregate(
            F.filter(
                "entries", lambda entry: entry.value.between(state.low, state.high)
            ),
            expr("named_struct('n', 0L, 'mean', 0D, 'squares', 0D)"),
            _update_moments,
            lambda moments: _next_state(
                state, moments.n, moments.mean, moments.squares / moments.n
            ),
        )
        return when(state.settled, state).otherwise(updated_state)

    entries = sort_array(collect_list(struct("value", "copies")))
    # Every pass except the last removes a distinct value, so this many guarantee convergence.
    passes = sequence(lit(0), size("entries"))
    state = aggregate(passes, expr(_INITIAL_STATE), clip_once)
    return (
        counts_df.groupBy(*keys)
        .agg(entries.alias("entries"))
        .select(*keys, state.alias("state"))
    )


def _update_moments(moments: Column, entry: Column) -> Column:
    """Apply Welford's update, weighting the value by its duplicate count."""
    total = moments.n + entry.copies
    delta = entry.value - moments.mean
    weight = entry.copies / total
    return struct(
        total.alias("n"),
        (moments.mean + delta * weight).alias("mean"),
        (moments.squares + delta * delta * weight * moments.n).alias("squares"),
    )


def _clip_by_aggregation(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    updated_state = _next_state(
        col("state"), F.count("*"), avg("value"), var_pop("value")
    )
    remaining_df = values_df.withColumn("state", expr(_INITIAL_STATE))
    converged_df = remaining_df.select(*keys, "state").limit(0)
    while True:
        updated_df = remaining_df.groupBy(*keys, "state").agg(
            updated_state.alias("advanced")
        )
        states = measured(
            converged_df.unionByName(updated_df.selectExpr(*keys, "advanced AS state"))
        )
        converged_df = states.rows.filter("state.settled")
        active_df = states.rows.filter("!state.settled")
        if active_df.isEmpty():
            return converged_df
        joined_df = join_lookup(
            values_df, states.part(active_df), keys, "inner", nulls_match=True
        )
        remaining_df = joined_df.filter("value BETWEEN state.low AND state.high")

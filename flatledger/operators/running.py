"""Skew-aware running aggregates that split each hot key's rows across multiple tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from flatledger import settings
from flatledger.operators.skew import build_hot_key_predicate
from flatledger.sources.workspace import Measured, checkpointed

Aggregates = Mapping[str, tuple[Callable[[str], Column], str]]


def add_running_aggregates(
    data: DataFrame | Measured,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    running: Aggregates,
    totals: Aggregates | None = None,
) -> DataFrame:
    """Add running aggregates, ordered by ``order_by``, and totals for each group.

    ``running`` and ``totals`` map each output column to ``F.sum``, ``F.min`` or ``F.max`` and an
    input column; running aggregates must not share an input column. Rows tied on ``order_by`` are
    aggregated together in one partition, so ties should be rare. ``data`` is read more than once.

    Non-skewed groups use regular windows. Hot groups are range-partitioned into slices. Each
    slice is prefixed with an offset row that aggregates all preceding slices, so a window over
    that slice alone gives the exact result.
    """
    totals = totals or {}
    is_hot_key = build_hot_key_predicate(data, keys)
    df = data.rows if isinstance(data, Measured) else data
    if is_hot_key is None:
        return _add_window_aggregates(df, keys, order_by, running, totals)

    num_slices = settings.shuffle_partitions(df.sparkSession)
    # Range boundaries come from a random sample, so checkpoint to keep the slices stable.
    sliced_df = checkpointed(
        df.filter(is_hot_key)
        .repartitionByRange(num_slices, *keys, *order_by)
        .withColumn("slice", spark_partition_id())
    )
    with_offsets_df = sliced_df.unionByName(
        _build_slice_offsets(sliced_df, keys, running, totals), allowMissingColumns=True
    )
    skewed_df = _add_window_aggregates(
        with_offsets_df.repartitionById(num_slices, "slice"),
        [*keys, "slice"],
        [desc("leads"), *order_by],
        running,
        totals={name: (F.max, name) for name in totals},
    )
    non_skewed_df = _add_window_aggregates(
        df.filter(~is_hot_key), keys, order_by, running, totals
    )
    return non_skewed_df.unionByName(
        skewed_df.filter("leads IS NULL").drop("slice", "leads")
    )


def _add_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    running: Aggregates,
    totals: Aggregates,
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(*order_by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        _apply_window(running, running_window) | _apply_window(totals, group_window)
    )


def _apply_window(aggregates: Aggregates, window: WindowSpec) -> dict[str, Column]:
    return {
        name: agg_func(column).over(window)
        for name, (agg_func, column) in aggregates.items()
    }


def _build_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], running: Aggregates, totals: Aggregates
) -> DataFrame:
    """Return one row per group and slice with the preceding slices' aggregates and group totals."""
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals_df = sliced_df.groupBy(*keys, "slice").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in {**running, **totals}.items()
        )
    )
    return slice_totals_df.select(
        *keys,
        "slice",
        lit(True).alias("leads"),
        *(
            agg_func(name).over(preceding_window).alias(column)
            for name, (agg_func, column) in running.items()
        ),
        *(
            agg_func(name).over(group_window).alias(name)
            for name, (agg_func, _) in totals.items()
        ),
    )

"""Deduplicate wide rows without shuffling the rows whose key is unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct

from flatledger.operators.sparse_joins import split_by_keys
from flatledger.sources.workspace import Measured, measured


def deduplicate_by_key(
    df: DataFrame,
    key: str,
    order_by: Column,
    keys_from: DataFrame,
    without: Measured | None = None,
) -> DataFrame:
    """Return the first row by ``order_by`` for each ``key``, excluding the keys in ``without``.

    ``keys_from`` is a cheaper source of the same keys as ``df``; keys must be non-null. Each row
    is shuffled at most once. Map-side aggregation reduces each task's duplicates to one row, so
    heavily duplicated keys do not cause skew.
    """
    duplicate_keys = keys_from.groupBy(key).count().filter("count > 1").select(key)
    affected_keys = measured(
        duplicate_keys
        if without is None
        else duplicate_keys.union(without.rows.select(key))
    )
    if not affected_keys.count:
        return df
    candidates, unique_rows = split_by_keys(df, affected_keys, key)
    first_row = min_by(struct(*df.drop(key).columns), order_by).alias("first")
    deduplicated = candidates.groupBy(key).agg(first_row)
    if without is not None:
        deduplicated = deduplicated.join(without.for_join(), key, "left_anti")
    return unique_rows.unionByName(deduplicated.select(key, "first.*"))


def nulls_last(*columns: str) -> Column:
    """Build a sort key over ``columns`` that orders nulls last."""
    return struct(
        *(part for name in columns for part in (col(name).isNull(), col(name)))
    )

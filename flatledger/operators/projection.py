"""Projections that evaluate an expression once, however often it is referenced."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but prevent the optimizer from inlining expensive expressions.

    Catalyst inlines a column's expression into every filter and lambda that references it. It
    does not inline through a generator, and a single-row generator has negligible cost. Filters
    on other columns are still pushed down to the scan. A generator also starts a new method in
    the generated code, which keeps long expression chains small enough for the JIT compiler.
    """
    for name, column in columns.items():
        rows = rows.withColumn(name, explode(array(column)))
    return rows


def split_rows(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those where ``condition`` is true and those where it is false or null.

    The predicate is not pushed down, so its columns are computed once and both outputs reuse
    the same shuffle.
    """
    flagged_df = with_columns_no_inline(rows, chosen=condition.eqNullSafe(True))
    return flagged_df.filter("chosen").drop("chosen"), flagged_df.filter(
        "NOT chosen"
    ).drop("chosen")

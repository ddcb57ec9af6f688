"""Compute exact quantiles for groups of any size.

Spark's ``percentile`` buffers a group's values in a single task's memory. This module counts
distinct values before the shuffle, then ranks them with a skew-aware cumulative sum.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile, rint
from pyspark.sql.types import DecimalType

from flatledger.operators.running import Aggregates, add_running_aggregates
from flatledger.sources.workspace import measured

MEDIAN = {"median_price": 0.5}
QUARTILES = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's ``size``, ``lowest`` and ``highest`` value, and named quantiles.

    Null values are ignored. ``weight_col`` optionally gives each row's frequency weight.
    """
    ranked_df = rank_distinct_values(
        df.filter(col(value_col).isNotNull()), keys, [value_col], weight_col
    )
    is_near_quantile = " OR ".join(
        f"{_quantile_position(probability)} BETWEEN reached - copies - 1 AND reached"
        for probability in (0, *quantiles.values(), 1)
    )
    return (
        ranked_df.filter(is_near_quantile)
        .groupBy(*keys, "size")
        .agg(
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
            *(
                quantile(ranked_df, value_col, probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )


def grid_quantiles(
    value: Column, probabilities: Sequence[float], step: float
) -> Column:
    """Build an aggregate for the quantiles of values rounded to the nearest ``step``.

    It keeps one count per bin, so it suits values with a limited range, such as logarithms.
    Unlike a sketch, it does not depend on row order.
    """
    return percentile(rint(value / step) * step, list(probabilities))


def rank_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    weight_col: str | None = None,
    totals: Aggregates | None = None,
) -> DataFrame:
    """Return one row per group and distinct ``value_cols``, ranked in ascending order.

    ``copies`` is the row count for those values, ``reached`` the inclusive cumulative count, and
    ``size`` the group's row count. ``totals`` adds further group-level aggregates.
    """
    frequency = F.sum(weight_col) if weight_col else count("*")
    value_counts = measured(
        df.groupBy(*keys, *value_cols).agg(frequency.alias("copies"))
    )
    # The cast preserves the sort order, and doubles compare much faster than wide decimals.
    order_by = [col(value_cols[0]).cast("double"), *value_cols]
    frequency_sum = (F.sum, "copies")
    return add_running_aggregates(
        value_counts,
        keys,
        order_by,
        {"reached": frequency_sum},
        {"size": frequency_sum, **(totals or {})},
    )


def quantile(ranked_df: DataFrame, value_col: str, probability: float) -> Column:
    """Build a quantile aggregate over the first value column of :func:`rank_distinct_values`.

    The quantile is linearly interpolated at zero-based position probability * (size - 1).
    """
    position = _quantile_position(probability)
    lower = f"min(IF(reached > floor({position}), {value_col}, NULL))"
    upper = f"min(IF(reached > ceil({position}), {value_col}, NULL))"
    fraction = f"({position} - floor({position}))"
    interpolated = f"double({lower}) + {fraction} * (double({upper}) - double({lower}))"

    data_type = ranked_df.schema[value_col].dataType
    if isinstance(data_type, DecimalType):
        # Use exact decimal addition for midpoints so that equal medians yield identical doubles.
        narrower_type = f"decimal({data_type.precision - 1}, {data_type.scale})"
        exact_sum = f"try_cast({lower} AS {narrower_type}) + try_cast({upper} AS {narrower_type})"
        interpolated = f"coalesce(IF({fraction} = 0.5, double({exact_sum}) / 2, NULL), {interpolated})"
    return expr(f"IF({lower} = {upper}, double({lower}), {interpolated})")


def _quantile_position(probability: float) -> str:
    return f"({probability}D * (size - 1))"

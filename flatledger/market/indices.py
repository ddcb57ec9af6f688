"""Price indices and growth measures that control for changes in the mix of flats sold."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    lag,
    lit,
    log,
    map_from_arrays,
    trunc,
    when,
    year,
)

from flatledger.functions.measures import mean_price, price_total_aggs
from flatledger.functions.months import month_index
from flatledger.operators.period_effects import solve_period_effects
from flatledger.sales import filter_not_null, read_priced_sales
from flatledger.schemas import ADDRESS_COLUMNS
from flatledger.settings import CALENDAR_START
from flatledger.sources.workspace import checkpointed

# The source has no flat identifier; these columns are the closest proxy.
COMPARABLE_FLAT_KEYS = (*ADDRESS_COLUMNS, "flat_type", "storey_range", "floor_area_sqm")


def mix_adjusted_price_index(
    spark: SparkSession, data_dir: str, base_year: int = CALENDAR_START.year
) -> DataFrame:
    """Compute a quarterly price index with town and flat type weights fixed at the base year.

    Unlike a simple average, the index does not rise when more large flats are sold. 100 is the
    base-year level of the ``strata`` (town and flat type pairs) that have sales in the quarter.
    """
    stratum_window = Window.partitionBy("town", "flat_type")

    def sum_in_base_year(column: str) -> Column:
        return F.sum(when(year("quarter_start") == base_year, col(column))).over(
            stratum_window
        )

    price_index = 100 * F.sum(col("weight") * mean_price()) / F.sum("base_value")
    return (
        filter_not_null(read_priced_sales(spark, data_dir), "town", "flat_type")
        .groupBy("town", "flat_type", trunc("date", "quarter").alias("quarter_start"))
        .agg(*price_total_aggs())
        .withColumns(
            {
                "weight": sum_in_base_year("sales"),
                "base_value": sum_in_base_year("price_sum"),
            }
        )
        .filter("weight IS NOT NULL")
        .groupBy("quarter_start")
        .agg(
            count("*").alias("strata"),
            F.sum("sales").alias("sales"),
            price_index.alias("price_index"),
        )
    )


def compute_price_pairs(sales: DataFrame, period: str) -> DataFrame:
    """Pair comparable flats' mean price per ``month`` or ``quarter`` with their previous mean."""
    flat_window = Window.partitionBy(*COMPARABLE_FLAT_KEYS).orderBy("date")
    return (
        filter_not_null(sales, *COMPARABLE_FLAT_KEYS)
        .groupBy(*COMPARABLE_FLAT_KEYS, trunc("date", period).alias("date"))
        .agg(avg(col("resale_price").cast("double")).alias("avg_price"))
        .withColumns(
            {
                "previous_date": lag("date").over(flat_window),
                "previous_price": lag("avg_price").over(flat_window),
            }
        )
        .filter("previous_date IS NOT NULL")
    )


def like_for_like_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised price ratio between successive sale months of comparable flats.

    Flats are comparable if address, type, storey range and area match, the closest proxy for a
    resale in the register. Each group's first month has no previous price and is omitted.
    """
    months_between = (month_index("date") - month_index("previous_date")).cast("bigint")
    return (
        compute_price_pairs(read_priced_sales(spark, data_dir), "month")
        .withColumn("months_between", months_between)
        .withColumn(
            "yearly_factor",
            expr("pow(avg_price / previous_price, 12 / months_between)"),
        )
    )


def repeat_sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly constant-quality repeat-sales index (Bailey, Muth and Nourse, 1963).

    Quarters not connected to the first by a chain of resales cannot be estimated and are omitted.
    """
    quarter_pairs = checkpointed(
        compute_price_pairs(read_priced_sales(spark, data_dir), "quarter")
        .groupBy("previous_date", "date")
        .agg(
            count("*").alias("pairs"),
            F.sum(log(col("avg_price") / col("previous_price"))).alias("log_growth"),
        )
    )
    # Safe to collect: there is at most one row per pair of calendar quarters.
    pair_rows = quarter_pairs.collect()
    quarters = sorted(
        {quarter for row in pair_rows for quarter in (row.previous_date, row.date)}
    )
    pair_counts = np.zeros((len(quarters), len(quarters)))
    net_log_growth = np.zeros(len(quarters))
    for row in pair_rows:
        prev_idx = quarters.index(row.previous_date)
        curr_idx = quarters.index(row.date)
        pair_counts[prev_idx, curr_idx] = pair_counts[curr_idx, prev_idx] = row.pairs
        net_log_growth[curr_idx] += row.log_growth
        net_log_growth[prev_idx] -= row.log_growth
    effects, component_ids = solve_period_effects(pair_counts, net_log_growth)

    effect_by_quarter = map_from_arrays(lit(quarters).cast("array<date>"), lit(effects))
    connected_quarters = [
        quarter
        for quarter, component_id in zip(quarters, component_ids)
        if component_id == 0
    ]
    return (
        quarter_pairs.select(
            explode(array("previous_date", "date")).alias("quarter_start"), "pairs"
        )
        .filter(col("quarter_start").isin(connected_quarters))
        .groupBy("quarter_start")
        .agg(F.sum("pairs").alias("pairs"))
        .withColumn("price_index", 100 * exp(effect_by_quarter[col("quarter_start")]))
    )

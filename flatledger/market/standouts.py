"""Reports on the highest-priced and best-value individual sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, min_by, row_number

from flatledger.operators.copies import count_duplicates
from flatledger.operators.joins import join_lookup
from flatledger.operators.projection import with_columns_no_inline
from flatledger.operators.skyline import skyline
from flatledger.sales import (
    PEER_GROUP_KEYS,
    filter_not_null,
    read_priced_sales,
    read_unit_priced_sales,
)


def top_sales_per_town_year(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the highest-priced sales per town and year. Ties share a rank and are all included.

    Only distinct prices are ranked. The ranks are then joined back to the sales, so even a very
    large tie for first place does not skew the data into a single task.
    """
    sales = read_priced_sales(spark, data_dir)
    join_keys = ["year", "town", "resale_price"]
    price_desc_window = Window.partitionBy("year", "town").orderBy(desc("resale_price"))
    price_ranks = (
        count_duplicates(sales.select(*join_keys))
        .withColumn("place", row_number().over(price_desc_window))
        .filter(col("place") <= top)
        .select(
            *join_keys,
            (F.sum("copies").over(price_desc_window) - col("copies") + 1).alias("rank")
        )
        .filter(col("rank") <= top)
    )
    return join_lookup(
        sales, price_ranks, join_keys, "inner", nulls_match=True
    ).selectExpr(
        "year",
        "town",
        "rank",
        "date",
        "street_name",
        "block",
        "flat_type",
        "storey_range",
        "floor_area_sqm",
        "resale_price",
    )


def best_value_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skyline (Pareto frontier) of sales by price, floor area and remaining lease.

    Sales are compared within each year, town and flat type. Those tied on all three measures are
    aggregated into one row.
    """
    lease_months = expr(
        "try_add(try_multiply(remaining_lease_years, 12), remaining_lease_months)"
    )
    sales = with_columns_no_inline(
        read_unit_priced_sales(spark, data_dir), lease_months=lease_months
    )
    maximize_columns = ["floor_area_sqm", "lease_months"]
    candidates = filter_not_null(sales, *PEER_GROUP_KEYS, *maximize_columns).select(
        *PEER_GROUP_KEYS, *maximize_columns, "resale_price"
    )
    min_prices = (
        count_duplicates(candidates)
        .groupBy(*PEER_GROUP_KEYS, *maximize_columns)
        .agg(
            F.min("resale_price").alias("resale_price"),
            min_by("copies", "resale_price").alias("sales"),
        )
    )
    pareto_frontier = skyline(
        min_prices, PEER_GROUP_KEYS, "resale_price", *maximize_columns
    )
    return pareto_frontier.select(
        *PEER_GROUP_KEYS, "resale_price", *maximize_columns, "sales"
    )

"""Town-level prices and trends. All windows run over monthly or yearly aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, first, last, zeroifnull

from flatledger.functions.measures import mean_price, price_total_aggs
from flatledger.functions.months import month_start
from flatledger.operators.quantiles import MEDIAN, QUARTILES, exact_quantiles
from flatledger.sales import PEER_GROUP_KEYS, calendar_months, read_priced_sales
from flatledger.sources.inputs import read_town_lookup
from flatledger.warehouse.dimensions import get_distinct_towns


def price_quartiles_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range and exact quartiles for each year, town and flat type."""
    sales = read_priced_sales(spark, data_dir)
    return exact_quantiles(
        sales, PEER_GROUP_KEYS, "resale_price", QUARTILES
    ).selectExpr(
        *PEER_GROUP_KEYS,
        "size AS sales",
        "lowest AS min_price",
        *QUARTILES,
        "highest AS max_price",
    )


def monthly_town_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly price series for every town in the lookup.

    The 12-month rolling average weights all sales equally. ``last_known_price`` forward-fills the
    latest monthly average through months without sales.
    """
    months = calendar_months(spark)
    exploded_months = explode(
        expr(f"CAST(array({', '.join(map(str, months))}) AS array<int>)")
    )
    month_spine = get_distinct_towns(read_town_lookup(spark, data_dir)).withColumn(
        "sale_month", exploded_months
    )
    monthly_totals = (
        read_priced_sales(spark, data_dir)
        .groupBy("town", "sale_month")
        .agg(*price_total_aggs())
    )

    cumulative_window = Window.partitionBy("town").orderBy("sale_month")
    rolling_window = cumulative_window.rangeBetween(-11, 0)
    rolling_mean = F.sum("price_sum").over(rolling_window) / F.sum("sales").over(
        rolling_window
    )
    return month_spine.join(monthly_totals, ["town", "sale_month"], "left").select(
        "town",
        month_start(col("sale_month")).alias("date"),
        zeroifnull("sales").alias("sales"),
        mean_price().alias("avg_price"),
        rolling_mean.alias("rolling_avg_price"),
        last(mean_price(), ignorenulls=True)
        .over(cumulative_window)
        .alias("last_known_price"),
    )


def yearly_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year and cumulative growth in median price per town and flat type.

    ``growth_factor`` is null if the previous calendar year had no sales.
    """
    sales = read_priced_sales(spark, data_dir)
    medians = exact_quantiles(sales, PEER_GROUP_KEYS, "resale_price", MEDIAN)
    median = col("median_price")
    year_window = Window.partitionBy("town", "flat_type").orderBy("year")
    return medians.select(
        "town",
        "flat_type",
        "year",
        col("size").alias("sales"),
        median,
        (median / F.max(median).over(year_window.rangeBetween(-1, -1))).alias(
            "growth_factor"
        ),
        (median / first(median).over(year_window)).alias("since_first_factor"),
    )

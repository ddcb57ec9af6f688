"""Forecast each town's price per square metre from its recent level and trend."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, log, sequence, zeroifnull

from flatledger import settings
from flatledger.functions.measures import clamp, safe_exp
from flatledger.functions.months import date_to_month_index, month_start
from flatledger.operators.quantiles import exact_quantiles
from flatledger.sales import read_unit_priced_sales
from flatledger.sources.inputs import read_town_lookup
from flatledger.sources.workspace import checkpointed

HORIZON_MONTHS = 6
MONTHLY_DECAY = 0.95

# Standard deviations in log unit price for a single sale, monthly market growth, and a town's
# growth relative to the market. They control the amount of shrinkage applied to the trend slopes.
SALE_STDDEV = 0.25
MARKET_GROWTH_STDDEV = 0.01
TOWN_GROWTH_STDDEV = 0.001


def town_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual unit prices for the first half of the run date's year.

    For each town in the lookup with a sale in the previous year, fits a log-linear trend to the
    monthly medians of all prior years, weighted by sale count and recency. The slope is shrunk
    towards the market-wide slope, more strongly for towns with fewer sales.
    """
    year = settings.run_day(spark).year
    origin_month = date_to_month_index(date(year, 1, 1))
    sales = read_unit_priced_sales(spark, data_dir)
    medians = exact_quantiles(
        sales, ["town", "sale_month"], "unit_price", {"actual_unit_price": 0.5}
    )
    monthly_prices = checkpointed(
        medians.join(read_town_lookup(spark, data_dir), "town", "left_semi").withColumn(
            "ahead", col("sale_month") - origin_month
        )
    )
    log_forecast = expr("level + growth * (ahead - centre)")
    return (
        _fit_trend_lines(monthly_prices.filter("ahead < 0"))
        .withColumn("ahead", explode(sequence(lit(0), lit(HORIZON_MONTHS - 1))))
        .join(monthly_prices, ["town", "ahead"], "left")
        .select(
            "town",
            month_start(col("ahead") + origin_month).alias("date"),
            zeroifnull("size").alias("sales"),
            "actual_unit_price",
            safe_exp(log_forecast).alias("forecast_unit_price"),
        )
    )


def _fit_trend_lines(history: DataFrame) -> DataFrame:
    """Fit each town's log price ``level`` at month ``centre`` and its monthly slope ``growth``."""
    month = col("ahead")
    log_price = log(clamp(col("actual_unit_price"), 1e-300, 1e300))
    weight = col("size") * F.pow(lit(MONTHLY_DECAY), -month)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    town_stats = history.groupBy("town").agg(
        F.max(month).alias("last_sold"),
        weighted_mean(month).alias("centre"),
        weighted_mean(log_price).alias("level"),
        (
            F.sum(weight)
            * (
                weighted_mean(month * month)
                - weighted_mean(month) * weighted_mean(month)
            )
        ).alias("spread"),
        (
            F.sum(weight)
            * (
                weighted_mean(month * log_price)
                - weighted_mean(month) * weighted_mean(log_price)
            )
        ).alias("rise"),
    )
    market_prior_weight = (SALE_STDDEV / MARKET_GROWTH_STDDEV) ** 2
    town_prior_weight = (SALE_STDDEV / TOWN_GROWTH_STDDEV) ** 2
    market_growth = town_stats.select(
        F.sum("rise") / (F.sum("spread") + market_prior_weight)
    ).scalar()
    town_growth = (col("rise") + town_prior_weight * market_growth) / (
        col("spread") + town_prior_weight
    )
    return town_stats.filter("last_sold >= -12").select(
        "town", "centre", "level", town_growth.alias("growth")
    )

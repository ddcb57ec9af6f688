"""Street- and block-level price summaries, rankings and per-sale comparisons."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from flatledger.functions.measures import log_unit_price
from flatledger.operators.joins import join_lookup
from flatledger.operators.period_effects import solve_period_effects
from flatledger.operators.quantiles import (
    MEDIAN,
    exact_quantiles,
    quantile,
    rank_distinct_values,
)
from flatledger.operators.running import add_running_aggregates
from flatledger.sales import (
    PEER_GROUP_KEYS,
    calendar_months,
    filter_not_null,
    read_priced_sales,
    read_unit_priced_sales,
)
from flatledger.schemas import ADDRESS_COLUMNS
from flatledger.sources.workspace import checkpointed, measured

STREET = ("town", "street_name")


def street_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the streets of each town by ascending median price, per year and flat type.

    Equal medians share a rank. ``town_factor`` is the street median divided by the town median.
    """
    sales = filter_not_null(read_priced_sales(spark, data_dir), *STREET, "flat_type")
    # Duplicate each sale with a null street name to compute the town-level rollup.
    rollup_sales = sales.withColumn(
        "street_name", explode(array("street_name", lit(None)))
    )
    medians = checkpointed(
        exact_quantiles(
            rollup_sales, [*PEER_GROUP_KEYS, "street_name"], "resale_price", MEDIAN
        )
    )
    median_counts = medians.groupBy(*PEER_GROUP_KEYS, "median_price").agg(
        count("street_name").alias("tied"),
        F.max(when(isnull("street_name"), col("median_price"))).alias("of_town"),
    )
    cumulative_counts = add_running_aggregates(
        measured(median_counts),
        PEER_GROUP_KEYS,
        ["median_price"],
        running={"reached": (F.sum, "tied")},
        totals={"streets": (F.sum, "tied"), "town_median": (F.max, "of_town")},
    )
    street_medians = filter_not_null(medians, "street_name")
    return join_lookup(
        street_medians, cumulative_counts, [*PEER_GROUP_KEYS, "median_price"], "inner"
    ).selectExpr(
        *PEER_GROUP_KEYS,
        "street_name",
        "size AS sales",
        "median_price",
        "reached - tied + 1 AS rank",
        "streets",
        "median_price / town_median AS town_factor",
    )


def block_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's sale count, date range, flat types, median price and latest price."""
    ranked_prices = rank_distinct_values(
        filter_not_null(read_priced_sales(spark, data_dir), *ADDRESS_COLUMNS),
        ADDRESS_COLUMNS,
        ["resale_price", "date", "flat_type"],
        totals={"last_date": (F.max, "date")},
    )
    latest_sale_count = when(col("date") == col("last_date"), col("copies"))
    latest_price_sum = F.sum(latest_sale_count * col("resale_price").cast("double"))
    return (
        ranked_prices.groupBy(*ADDRESS_COLUMNS, "size")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            sort_array(collect_set("flat_type")).alias("flat_types"),
            quantile(ranked_prices, "resale_price", 0.5).alias("median_price"),
            (latest_price_sum / F.sum(latest_sale_count)).alias("latest_price"),
        )
        .withColumnRenamed("size", "sales")
    )


def sale_vs_recent_street_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's unit price with the prior 12-month mean for its street and flat type.

    The window runs over monthly aggregates, so high-volume streets do not skew its partitions.
    """
    sales = read_unit_priced_sales(spark, data_dir)
    peer_keys = [*STREET, "flat_type"]
    trailing_window = (
        Window.partitionBy(*peer_keys).orderBy("sale_month").rangeBetween(-12, -1)
    )
    peer_sale_count = F.sum("sales").over(trailing_window)
    trailing_stats = (
        filter_not_null(sales, *peer_keys)
        .groupBy(*peer_keys, "sale_month")
        .agg(count("*").alias("sales"), F.sum("unit_price").alias("unit_price_sum"))
        .select(
            *peer_keys,
            "sale_month",
            peer_sale_count.alias("peer_sales"),
            (F.sum("unit_price_sum").over(trailing_window) / peer_sale_count).alias(
                "peer_unit_price"
            ),
        )
    )
    return join_lookup(
        sales, filter_not_null(trailing_stats, "peer_sales"), [*peer_keys, "sale_month"]
    ).selectExpr(
        "date",
        *ADDRESS_COLUMNS,
        "flat_type",
        "floor_area_sqm",
        "resale_price",
        "unit_price",
        "coalesce(peer_sales, 0) AS peer_sales",
        "peer_unit_price",
        "try_divide(unit_price, peer_unit_price) AS price_factor",
    )


def time_adjusted_street_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each street's price per square metre, controlling for the month of sale.

    Street and month fixed effects are fitted jointly by least squares on log unit prices. A
    street's effect is its mean minus the mean month effect of its sales, so the street effects can
    be eliminated from the normal equations, giving an exact fit without iterating.
    """
    months = calendar_months(spark)
    sales_by_month = map_from_entries(collect_list(struct("sale_month", "sales")))
    monthly_shares = transform(
        sequence(lit(months.start), lit(months.stop - 1)),
        lambda month: zeroifnull(col("sales_by_month")[month]) / col("sales"),
    )
    street_stats = checkpointed(
        filter_not_null(read_unit_priced_sales(spark, data_dir), *STREET)
        .groupBy(*STREET, "sale_month")
        .agg(count("*").alias("sales"), F.sum(log_unit_price()).alias("log_sum"))
        .groupBy(*STREET)
        .agg(
            F.sum("sales").alias("sales"),
            (F.sum("log_sum") / F.sum("sales")).alias("log_mean"),
            collect_list(struct("sale_month", "sales", "log_sum")).alias("cells"),
            sales_by_month.alias("sales_by_month"),
        )
    )
    month_effects = lit(
        _estimate_month_effects(
            street_stats.withColumn("shares", array_to_vector(monthly_shares)), months
        )
    )
    effect_sum = aggregate(
        "cells",
        lit(0.0),
        lambda acc, month_stats: acc
        + month_stats.sales * month_effects[month_stats.sale_month - months.start],
    )
    street_effect = col("log_mean") - effect_sum / col("sales")
    return street_stats.select(
        *STREET, "sales", exp(street_effect).alias("adjusted_unit_price")
    )


def _estimate_month_effects(street_stats: DataFrame, months: range) -> np.ndarray:
    """Estimate month fixed effects, with a sales-weighted mean of zero per connected component."""
    normal_equations = (
        street_stats.select("log_mean", "shares", inline("cells"))
        .groupBy("sale_month")
        .agg(
            Summarizer.sum(col("shares"), col("sales").cast("double")).alias("ties"),
            F.sum(expr("log_sum - sales * log_mean")).alias("pull"),
            F.sum("sales").alias("sales"),
        )
    )
    edge_weights = np.zeros((len(months), len(months)))
    rhs = np.zeros(len(months))
    sale_counts = np.zeros(len(months))
    for row in normal_equations.collect():
        index = row.sale_month - months.start
        edge_weights[index], rhs[index], sale_counts[index] = (
            row.ties,
            row.pull,
            row.sales,
        )

    effects, component_ids = solve_period_effects(edge_weights, rhs)
    component_means = np.bincount(component_ids, sale_counts * effects) / np.bincount(
        component_ids, sale_counts
    ).clip(min=1)
    return effects - component_means[component_ids]

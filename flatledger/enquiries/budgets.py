"""Affordability metrics for a buyer's budget, in the requested town and across all towns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    size,
    sort_array,
    struct,
    when,
)

from flatledger.enquiries.recent import (
    read_dated_enquiries,
    read_recent_sales,
    expand_to_enquiry_months,
)
from flatledger.operators.copies import count_duplicates
from flatledger.operators.joins import join_lookup
from flatledger.operators.quantiles import MEDIAN, exact_quantiles
from flatledger.operators.running import add_running_aggregates
from flatledger.sales import filter_not_null
from flatledger.schemas import PRICE_TYPE
from flatledger.sources.inputs import read_town_lookup
from flatledger.sources.workspace import measured
from flatledger.warehouse.dimensions import get_distinct_towns

TOP_N_TOWNS = 3


def enquiry_budget_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and largest area of recent sales within budget in the requested town.

    Budgets are unioned with sale prices and sorted by amount, so the running aggregates at each
    budget row give that enquiry's result.
    """
    enquiries = filter_not_null(read_dated_enquiries(spark, data_dir), "budget")
    match_keys = ["town", "flat_type"]
    market_keys = [*match_keys, "asked_month"]
    area = col("floor_area_sqm")
    monthly_counts = (
        read_recent_sales(spark, data_dir, enquiries)
        .groupBy(*match_keys, "sale_month", "resale_price")
        .agg(count("*").alias("copies"), F.max(when(area > 0, area)).alias("area"))
    )
    price_counts = (
        expand_to_enquiry_months(monthly_counts, enquiries, match_keys)
        .groupBy(*market_keys, col("resale_price").alias("amount"))
        .agg(F.sum("copies").alias("copies"), F.max("area").alias("area"))
    )
    budgets = enquiries.selectExpr(
        *market_keys,
        "enquiry_id",
        f"CAST(budget AS {PRICE_TYPE}) AS amount",
        "0L AS copies",
    )
    running_totals = add_running_aggregates(
        measured(price_counts.unionByName(budgets, allowMissingColumns=True)),
        market_keys,
        ["amount", asc_nulls_first("enquiry_id")],
        running={"within_budget": (F.sum, "copies"), "largest_area": (F.max, "area")},
        totals={"sales": (F.sum, "copies")},
    )
    return filter_not_null(running_totals, "enquiry_id").selectExpr(
        "enquiry_id",
        "sales",
        "within_budget",
        "try_divide(within_budget, sales) AS share",
        "largest_area",
    )


def enquiry_affordable_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towns whose recent median price for the requested flat type is within budget.

    Only towns in the lookup table qualify. The requested town is ignored, as this is for buyers
    who can relocate. Returns the number of affordable towns and the three most expensive, in
    descending price order.
    """
    enquiries = filter_not_null(read_dated_enquiries(spark, data_dir), "budget")
    sales = read_recent_sales(spark, data_dir, enquiries)
    matched_sales = join_lookup(
        sales, get_distinct_towns(read_town_lookup(spark, data_dir)), ["town"], "inner"
    )
    price_counts = count_duplicates(
        matched_sales.select("town", "flat_type", "sale_month", "resale_price")
    )
    market_keys = ["flat_type", "asked_month"]
    recent_prices = expand_to_enquiry_months(price_counts, enquiries, ["flat_type"])
    medians = exact_quantiles(
        recent_prices, [*market_keys, "town"], "resale_price", MEDIAN, "copies"
    )

    # The collected array is bounded: at most one entry per town in the lookup table.
    entry = struct((-col("median_price")).alias("dearness"), "town", "median_price")
    ranked_towns = medians.groupBy(*market_keys).agg(
        sort_array(collect_list(entry)).alias("offers")
    )
    affordable_towns = F.filter(
        "offers", lambda town: town.median_price <= col("budget")
    )["town"]
    return (
        join_lookup(enquiries, ranked_towns, market_keys)
        .withColumn("towns", coalesce(affordable_towns, array()))
        .select(
            "enquiry_id",
            size("towns").cast("bigint").alias("affordable_towns"),
            F.slice("towns", 1, TOP_N_TOWNS).alias("top_towns"),
        )
    )

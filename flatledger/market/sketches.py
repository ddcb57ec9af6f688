"""Approximate aggregates from compact sketches that can be merged without rescanning sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

from flatledger.sales import filter_not_null, read_priced_sales, read_sales
from flatledger.schemas import ADDRESS_COLUMNS
from flatledger.sources.tables import Store

# Sketch sizes, chosen for errors of about 0.3% in rank (KLL), 0.8% in distinct count (HLL) and
# 0.1% of a town's sales (top-k).
KLL_SIZE = 1000
HLL_LOG_BUCKETS = 14
MAX_TRACKED_STREETS = 3000

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
HEAVY_HITTER_SHARE = 0.015


def estimate_percentiles(sketches: DataFrame, years: Sequence[int] = ()) -> DataFrame:
    """Estimate percentiles per town and flat type from sketches for ``years`` (default: all)."""
    selected_sketches = sketches.filter(col("year").isin(*years)) if years else sketches
    return _extract_percentiles(
        selected_sketches.groupBy("town", "flat_type").agg(
            F.sum("sales").alias("sales"),
            kll_merge_agg_double("prices", KLL_SIZE).alias("prices"),
        )
    )


def approx_price_percentiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a price sketch per town, flat type and year; return yearly and overall percentiles."""
    sketch = kll_sketch_agg_double(col("resale_price").cast("double"), KLL_SIZE)
    yearly_sketches = (
        read_priced_sales(spark, data_dir)
        .groupBy("town", "flat_type", "year")
        .agg(count("*").alias("sales"), sketch.alias("prices"))
    )
    stored_sketches = Store.at(spark, target).replace("price_sketches", yearly_sketches)
    return _extract_percentiles(stored_sketches).unionByName(
        estimate_percentiles(stored_sketches), allowMissingColumns=True
    )


def approx_active_blocks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an HLL sketch of blocks with sales per town and year; return distinct count estimates.

    The result is a cube over town and year, where a null marks the total across that dimension.
    """
    sketch = hll_sketch_agg(xxhash64(*ADDRESS_COLUMNS), HLL_LOG_BUCKETS)
    yearly_sketches = (
        filter_not_null(read_sales(spark, data_dir), *ADDRESS_COLUMNS)
        .groupBy("town", "year")
        .agg(count("*").alias("sales"), sketch.alias("addresses"))
    )
    stored_sketches = Store.at(spark, target).replace("block_sketches", yearly_sketches)
    return stored_sketches.cube("town", "year").agg(
        F.sum("sales").alias("sales"),
        hll_sketch_estimate(hll_union_agg("addresses")).alias("blocks"),
    )


def approx_busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets with about 1.5% or more of their town's sales, using a top-k sketch per town."""
    top_k = int(1 / HEAVY_HITTER_SHARE) * 2
    sketch = expr(f"approx_top_k(street_name, {top_k}, {MAX_TRACKED_STREETS})")
    return (
        filter_not_null(read_sales(spark, data_dir), "town", "street_name")
        .groupBy("town")
        .agg(sketch.alias("busiest"), count("*").alias("town_sales"))
        .selectExpr("town", "inline(busiest) AS (street_name, est_sales)", "town_sales")
        .filter(col("est_sales") >= HEAVY_HITTER_SHARE * col("town_sales"))
    )


def _extract_percentiles(sketches: DataFrame) -> DataFrame:
    estimates = {
        name: kll_sketch_get_quantile_double("prices", lit(probability))
        for name, probability in PERCENTILES.items()
    }
    return sketches.withColumns(estimates).drop("prices")

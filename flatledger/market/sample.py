"""Weighted stratified sampling for dashboards that cannot load the full sales dataset."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, xxhash64

from flatledger.operators.copies import count_duplicates, expand_counters
from flatledger.operators.joins import join_lookup
from flatledger.operators.quantiles import rank_distinct_values
from flatledger.sales import PEER_GROUP_KEYS, read_priced_sales
from flatledger.sources.tables import Store

OUTPUT_COLUMNS = ("date", "street_name", "block", "storey_range", "resale_price")


def stratified_sample(sales: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Sample up to ``per_stratum`` sales per year, town and flat type, adding a ``weight`` column.

    Uses systematic sampling over each stratum's sorted prices, with a random start and random
    tie-breaking among sales at the same price. Every sale in a stratum has the same inclusion
    probability, and estimated means are far more accurate than with simple random sampling. All
    randomness comes from hashing the seed and row values, so the sample does not depend on file
    layout or task retries.
    """
    price_keys = [*PEER_GROUP_KEYS, "resale_price"]
    start_offset = pmod(xxhash64(lit(seed), *PEER_GROUP_KEYS), col("size"))
    draw_counts = (
        rank_distinct_values(sales, PEER_GROUP_KEYS, ["resale_price"])
        .withColumns({"quota": least("size", lit(per_stratum)), "start": start_offset})
        .selectExpr(
            *price_keys,
            "size / quota AS weight",
            "(reached * quota + start) div size"
            " - ((reached - copies) * quota + start) div size AS draws",
        )
        .filter("draws > 0")
    )
    candidates = join_lookup(
        sales.select(*PEER_GROUP_KEYS, *OUTPUT_COLUMNS),
        draw_counts,
        price_keys,
        "inner",
        nulls_match=True,
    )
    numbered_candidates = expand_counters(
        count_duplicates(candidates).selectExpr(
            "*", "1 AS first_counter", "copies AS last_counter"
        )
    )
    tie_breaker = xxhash64(lit(seed), *PEER_GROUP_KEYS, *OUTPUT_COLUMNS, "row_counter")
    row_number = F.row_number().over(
        Window.partitionBy(*price_keys).orderBy(tie_breaker)
    )
    return (
        numbered_candidates.withColumn("place", row_number)
        # The constant bound lets Spark discard most candidate rows before the shuffle.
        .filter((col("place") <= per_stratum) & (col("place") <= col("draws"))).select(
            *PEER_GROUP_KEYS, "weight", *OUTPUT_COLUMNS
        )
    )


def stratified_sales_sample(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    per_stratum: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Write a weighted sample of priced sales, stratified by year, town and flat type.

    Each row represents ``weight`` sales. The sample is deterministic for a given input and seed.
    """
    sample = stratified_sample(read_priced_sales(spark, data_dir), per_stratum, seed)
    return Store.at(spark, target).replace("sales_sample", sample)

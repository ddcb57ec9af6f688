"""Detect price outliers, such as data entry errors, within each year, town and flat type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from flatledger.operators.clipping import sigma_clip
from flatledger.operators.joins import join_lookup
from flatledger.operators.quantiles import exact_quantiles
from flatledger.sales import PEER_GROUP_KEYS, read_priced_sales

IQR_MULTIPLIER = 1.5


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced more than 1.5 IQR below Q1 or above Q3 of their peer group.

    Peers share the year, town and flat type. ``side`` is ``low`` or ``high``.
    """
    sales = read_priced_sales(spark, data_dir)
    quartiles = exact_quantiles(
        sales, PEER_GROUP_KEYS, "resale_price", {"q1": 0.25, "q3": 0.75}
    )
    price = col("resale_price").cast("double")
    q1 = col("q1")
    q3 = col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    side = when(price < q1 - margin, "low").when(price > q3 + margin, "high")
    sale_cols = ["date", "town", "flat_type", "street_name", "block", "resale_price"]
    return (
        join_lookup(
            sales,
            quartiles.select(*PEER_GROUP_KEYS, q1, q3),
            PEER_GROUP_KEYS,
            nulls_match=True,
        )
        .select(*sale_cols, q1, q3, side.alias("side"))
        .filter("side IS NOT NULL")
    )


def clipped_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-resistant average prices using iterative sigma clipping.

    Within each year, town and flat type, prices more than three standard deviations from the mean
    are removed until convergence. ``rounds`` counts the iterations that removed at least one price.
    """
    return sigma_clip(
        read_priced_sales(spark, data_dir), PEER_GROUP_KEYS, "resale_price"
    ).selectExpr(
        *PEER_GROUP_KEYS,
        "size AS sales",
        "kept AS kept_sales",
        "passes AS rounds",
        "mean AS clipped_avg_price",
    )

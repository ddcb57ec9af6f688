"""Market price guide for the flat in each enquiry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatledger.enquiries.recent import (
    read_dated_enquiries,
    read_recent_sales,
    expand_to_enquiry_months,
)
from flatledger.operators.copies import count_duplicates
from flatledger.operators.levels import (
    expand_to_levels,
    join_narrowest_level,
    level_keys,
)
from flatledger.operators.quantiles import QUARTILES, exact_quantiles

MIN_SALES = 5
GUIDE_LEVELS = {
    "street": ("town", "street_name", "flat_type"),
    "town": ("town", "flat_type"),
    "market": ("flat_type",),
}


def enquiry_price_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent price quartiles per enquiry at the finest level with at least five sales.

    ``level`` is the location level used for the requested flat type: ``street``, ``town``, the
    whole ``market``, or ``none``.
    """
    enquiries = read_dated_enquiries(spark, data_dir)
    sales = expand_to_levels(
        read_recent_sales(spark, data_dir, enquiries), GUIDE_LEVELS
    )
    group_keys = level_keys(GUIDE_LEVELS)
    price_counts = count_duplicates(
        sales.selectExpr(*group_keys, "sale_month", "double(resale_price) AS price")
    )
    recent_prices = expand_to_enquiry_months(
        price_counts, expand_to_levels(enquiries, GUIDE_LEVELS), group_keys
    )
    quartiles = (
        exact_quantiles(
            recent_prices, [*group_keys, "asked_month"], "price", QUARTILES, "copies"
        )
        .filter(col("size") >= MIN_SALES)
        .drop("lowest", "highest")
    )
    monthly_levels = {
        name: (*keys, "asked_month") for name, keys in GUIDE_LEVELS.items()
    }
    return join_narrowest_level(enquiries, quartiles, monthly_levels).selectExpr(
        "enquiry_id", "level", "coalesce(size, 0) AS sales", *QUARTILES
    )

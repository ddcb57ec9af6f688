"""Nearest-neighbour search for recent sales comparable to the flat in each enquiry."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    sequence,
    when,
)

from flatledger.enquiries.recent import (
    read_dated_enquiries,
    read_recent_sales,
    expand_to_enquiry_months,
)
from flatledger.functions.measures import is_valid_area
from flatledger.operators.joins import join_lookup
from flatledger.operators.running import add_running_aggregates
from flatledger.sales import filter_positive, filter_not_null
from flatledger.sources.workspace import Measured, checkpointed, measured

ENQUIRY_MATCH_KEYS = ("town", "street_name", "flat_type")
MARKET_KEYS = (*ENQUIRY_MATCH_KEYS, "asked_month")
SALE_COLUMNS = ("date", "block", "storey_range", "floor_area_sqm", "resale_price")


def find_comparable_sales(
    sales: DataFrame, enquiries: DataFrame, count: int
) -> DataFrame:
    """Find the ``count`` recent sales nearest in area for each enquiry's street and flat type.

    Sales and enquiries are sorted together by area within each market. Each enquiry searches a
    small radius around its position, independent of market size. If a sale on the search boundary
    is at least as close as a selected sale, the search is repeated with a larger radius.
    """
    valid_enquiries = filter_not_null(enquiries, *MARKET_KEYS).filter(
        is_valid_area(col("floor_area_sqm"))
    )
    # Prune early: a sale outside the top N for its area and month cannot make the top N in any
    # twelve-month lookback window.
    monthly_top_sales = _select_top_sales_per_area(
        sales, [*ENQUIRY_MATCH_KEYS, "sale_month"], count
    )
    candidates = _select_top_sales_per_area(
        expand_to_enquiry_months(
            monthly_top_sales, valid_enquiries, ENQUIRY_MATCH_KEYS
        ),
        MARKET_KEYS,
        count,
    )
    candidates = candidates.select(
        *MARKET_KEYS, *SALE_COLUMNS, lit(1).alias("step"), "nth"
    )
    enquiry_rows = valid_enquiries.selectExpr(
        *MARKET_KEYS, "enquiry_id", "floor_area_sqm", "0 AS step"
    )
    indexed = measured(
        add_running_aggregates(
            measured(candidates.unionByName(enquiry_rows, allowMissingColumns=True)),
            MARKET_KEYS,
            ["floor_area_sqm", "enquiry_id", "nth"],
            {"place": (F.sum, "step")},
        )
    )

    enquiry_columns = [*MARKET_KEYS, "enquiry_id", "wanted_area", "wanted_place"]
    column_renames = {"floor_area_sqm": "wanted_area", "place": "wanted_place"}
    pending = filter_not_null(indexed.rows, "enquiry_id").withColumnsRenamed(
        column_renames
    )
    results, radius = [], 2 * count
    while not results or not pending.isEmpty():
        nearest = checkpointed(
            _find_nearest_sales(
                pending.select(*enquiry_columns), indexed, count, radius
            )
        )
        results.append(
            nearest.filter("is_settled").select("enquiry_id", "rank", *SALE_COLUMNS)
        )
        pending = nearest.filter("NOT is_settled AND rank = 1")
        radius *= 8
    return reduce(DataFrame.unionByName, results)


def enquiry_comparable_sales(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the recent sales closest in floor area for each enquiry's street and flat type.

    Returns up to ``count`` sales per enquiry. Ties are broken by latest date, then lowest price.
    """
    enquiries = read_dated_enquiries(spark, data_dir)
    sales = filter_positive(
        read_recent_sales(spark, data_dir, enquiries), "floor_area_sqm"
    )
    return find_comparable_sales(sales, enquiries, count)


def _tiebreak_order() -> list[Column | str]:
    """Return the sort order that breaks ties between sales equally close in area."""
    return [desc("date"), "resale_price", "floor_area_sqm", "block", "storey_range"]


def _select_top_sales_per_area(
    sales: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Keep the top ``count`` sales per ``keys`` and floor area.

    Sales with the same area are equidistant from any enquiry, so the rest can never be selected.
    """
    area_window = Window.partitionBy(*keys, "floor_area_sqm").orderBy(
        *_tiebreak_order()
    )
    return sales.withColumn("nth", row_number().over(area_window)).filter(
        col("nth") <= count
    )


def _find_nearest_sales(
    enquiries: DataFrame, indexed: Measured, count: int, radius: int
) -> DataFrame:
    """Return the ``count`` nearest sales within ``radius`` positions of each enquiry.

    ``is_settled`` indicates that the radius was large enough for the result to be final.
    """
    bucketed_sales = indexed.rows.filter("step = 1").selectExpr(
        *MARKET_KEYS, *SALE_COLUMNS, "place", f"place div {radius} AS shelf"
    )
    bucket = expr(f"wanted_place div {radius}")
    probes = enquiries.withColumn("shelf", explode(sequence(bucket - 1, bucket + 1)))

    offset = col("place") - col("wanted_place")
    distance = F.abs(col("floor_area_sqm") - col("wanted_area"))
    rank_window = Window.partitionBy("enquiry_id").orderBy(
        "distance", *_tiebreak_order()
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_distance = when(offset.isin(1 - radius, radius), col("distance"))
    is_final = isnull("edge") | (col("edge") > F.max("distance").over(full_window))
    return (
        join_lookup(
            probes, indexed.part(bucketed_sales), [*MARKET_KEYS, "shelf"], "inner"
        )
        .filter(offset.between(1 - radius, radius))
        .withColumn("distance", distance)
        .withColumns(
            {
                "rank": row_number().over(rank_window).cast("bigint"),
                "edge": F.min(boundary_distance).over(full_window),
            }
        )
        .filter(col("rank") <= count)
        .withColumn("is_settled", is_final)
    )

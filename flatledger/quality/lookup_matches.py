"""Join quality checks between the sales and the manually maintained lookup tables.

Sales are pre-aggregated by join key, so a high-volume town or storey band cannot skew the joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from flatledger import settings
from flatledger.functions.measures import null_as_zero
from flatledger.functions.parsing import (
    lower_storey,
    read_month,
    read_price,
    upper_storey,
)
from flatledger.operators.joins import join_lookup
from flatledger.operators.near_names import normalize_name, find_fuzzy_matches
from flatledger.operators.overlaps import overlap_join
from flatledger.sales import filter_not_null
from flatledger.sources.inputs import (
    read_snapshot,
    read_storey_lookup,
    read_town_lookup,
)
from flatledger.sources.workspace import checkpointed
from flatledger.warehouse.dimensions import (
    get_distinct_towns,
    storey_dimension,
    town_dimension,
)


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and price totals from the source to the fact table.

    ``outcome`` says why the calendar filter drops a row, or which lookups fail to match it. If
    ``fact_rows`` exceeds ``source_rows``, a duplicate lookup key is causing join fan-out.
    """
    date = col("date")
    drop_reason = (
        when(date.isNull(), "no_month")
        .when(date < settings.CALENDAR_START, "before_calendar")
        .when(date > settings.run_day(spark), "after_calendar")
    )
    totals = (
        read_snapshot(spark, data_dir)
        .withColumn("date", read_month(col("month")))
        .groupBy(
            drop_reason.alias("dropped_as"),
            "town",
            lower_storey(col("storey_range")).alias("storey_range_min"),
        )
        .agg(
            count("*").alias("rows"),
            F.sum(read_price(col("resale_price"))).alias("price"),
        )
    )
    towns = town_dimension(read_town_lookup(spark, data_dir))
    storeys = storey_dimension(read_storey_lookup(spark, data_dir))

    no_town = isnull("towns")
    no_storey = isnull("storeys")
    match_status = (
        when(no_town & no_storey, "no_town_no_storey")
        .when(no_town, "no_town")
        .when(no_storey, "no_storey")
        .otherwise("matched")
    )
    fact_rows = (
        "IF(dropped_as IS NULL, rows * coalesce(towns, 1) * coalesce(storeys, 1), 0)"
    )
    return (
        totals.join(_count_by_key(towns, "town", "towns"), "town", "left")
        .join(
            _count_by_key(storeys, "storey_range_min", "storeys"),
            "storey_range_min",
            "left",
        )
        .groupBy(coalesce("dropped_as", match_status).alias("outcome"))
        .agg(
            F.sum("rows").alias("source_rows"),
            F.sum(expr(fact_rows)).alias("fact_rows"),
            F.sum("price").alias("total_price"),
        )
    )


def lookup_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each lookup join key is unused or duplicated.

    ``extra_rows`` is the number of fact rows that a duplicate key would add through join fan-out.
    """
    town_key = struct(lit("town").alias("lookup"), col("town").alias("join_key"))
    storey = lower_storey(col("storey_range")).cast("string")
    storey_key = struct(lit("storey").alias("lookup"), storey.alias("join_key"))

    towns = town_dimension(read_town_lookup(spark, data_dir)).select(
        town_key.alias("key")
    )
    lookup_keys = towns.union(
        read_storey_lookup(spark, data_dir).select(storey_key)
    ).select("key.*")
    usage_counts = (
        read_snapshot(spark, data_dir)
        .groupBy("town", "storey_range")
        .count()
        .select(inline(array(town_key, storey_key)), "count")
        .groupBy("lookup", "join_key")
        .agg(F.sum("count").alias("matching_rows"))
    )
    status = (
        when(col("lookup_rows") > 1, "repeated")
        .when(col("matching_rows") == 0, "unused")
        .otherwise("ok")
    )
    return (
        filter_not_null(lookup_keys, "join_key")
        .groupBy("lookup", "join_key")
        .agg(count("*").alias("lookup_rows"))
        .join(usage_counts, ["lookup", "join_key"], "left")
        .withColumns(null_as_zero("matching_rows"))
        .withColumns(
            {"extra_rows": expr("matching_rows * (lookup_rows - 1)"), "status": status}
        )
    )


def unmatched_town_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return town names missing from the lookup, each with its closest fuzzy match, if any.

    ``distance`` is the edit distance (at most two), ignoring case and leading or trailing spaces.
    """
    return suggest_towns(
        read_snapshot(spark, data_dir), read_town_lookup(spark, data_dir)
    )


def suggest_towns(df: DataFrame, town_lookup: DataFrame) -> DataFrame:
    """Return each unmatched ``town`` in ``df`` with its ``suggested_town``, if any."""
    known_towns = get_distinct_towns(town_lookup)
    unmatched = _find_unmatched_values(df, known_towns, "town")
    name = normalize_name("town").alias("name")
    matches = find_fuzzy_matches(
        unmatched.select("town", name),
        known_towns.select(col("town").alias("suggested_town"), name),
    )
    best_matches = matches.groupBy("town").agg(
        F.min(struct("distance", "suggested_town")).alias("best")
    )
    return unmatched.join(best_matches, "town", "left").selectExpr(
        "town", "row_count", "best.suggested_town", "bigint(best.distance) AS distance"
    )


def storey_band_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storey ranges missing from the lookup, with the bands they join to and overlap.

    The fact table joins on the lower bound only, which gives ``joined_ids``. If these differ from
    ``overlapping_ids``, the range is unmatched or misclassified.
    """
    bands = storey_dimension(read_storey_lookup(spark, data_dir))
    storey_range = col("storey_range")
    bounds = {
        "storey_range_min": lower_storey(storey_range),
        "storey_range_max": upper_storey(storey_range),
    }
    ranges = _find_unmatched_values(
        read_snapshot(spark, data_dir), bands, "storey_range"
    ).withColumns(bounds)

    lower_bounds = bands.select("storey_id", "storey_range_min")
    joined = join_lookup(ranges, lower_bounds, ["storey_range_min"], "inner")
    intervals = bands.selectExpr(
        "storey_id", "storey_range_min AS low", "storey_range_max AS high"
    )
    overlapping = overlap_join(ranges, intervals, tuple(bounds), ("low", "high"))
    return (
        ranges.unionByName(joined.withColumnRenamed("storey_id", "joined_id"), True)
        .unionByName(overlapping.withColumnRenamed("storey_id", "overlapping_id"), True)
        .groupBy(*ranges.columns)
        .agg(_collect_sorted_ids("joined_id"), _collect_sorted_ids("overlapping_id"))
    )


def _count_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias(count_col))


def _find_unmatched_values(
    snapshot: DataFrame, lookup: DataFrame, column: str
) -> DataFrame:
    """Return the non-null values of ``column`` missing from the lookup, with ``row_count``."""
    value_counts = _count_by_key(filter_not_null(snapshot, column), column, "row_count")
    return checkpointed(value_counts.join(lookup, column, "left_anti"))


def _collect_sorted_ids(column: str) -> Column:
    return sort_array(collect_set(column)).alias(f"{column}s")

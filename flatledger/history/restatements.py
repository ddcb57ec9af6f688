"""Measure how changes to the source data affect previously reported metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, try_divide, when

from flatledger.functions.measures import (
    mean_price,
    price_total_aggs,
    sum_columns,
    weighted_price_sum,
    null_as_zero,
)
from flatledger.ingest.snapshots import Snapshots
from flatledger.operators.copies import build_counter_ranges
from flatledger.operators.projection import with_columns_no_inline
from flatledger.sales import parse_calendar_sales
from flatledger.sources.inputs import read_archive, read_snapshot


def monthly_figure_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose sales count or prices changed since the previous snapshot.

    This shows which previously reported metrics were restated. Formatting-only changes to a month
    or price are ignored.
    """
    archive = Snapshots.of(read_archive(spark, data_dir))
    monthly_metrics_df = (
        parse_calendar_sales(archive.rows)
        .groupBy("snapshot_date", "date")
        .agg(*price_total_aggs())
        .withColumn("avg_price", mean_price())
    )
    # Each snapshot's metrics are used twice: as 'after' for its own date and 'before' for the next.
    comparison_date = archive.day_at(archive.step_of(col("snapshot_date")) + col("age"))
    metrics = struct("sales", "priced_sales", "exact_sum", "avg_price")
    return (
        monthly_metrics_df.selectExpr("*", "explode(array(0, 1)) AS age")
        .withColumn("snapshot_date", comparison_date)
        .filter(col("snapshot_date") > archive.day_at(lit(0)))
        .groupBy("snapshot_date", "date")
        .agg(
            F.max(when(col("age") == 1, metrics)).alias("before"),
            F.max(when(col("age") == 0, metrics)).alias("after"),
        )
        .filter("""before.sales IS DISTINCT FROM after.sales
               OR before.priced_sales != after.priced_sales
               OR coalesce(before.exact_sum != after.exact_sum, before.avg_price != after.avg_price)
            """)
        .selectExpr(
            "snapshot_date",
            "date",
            "coalesce(before.sales, 0) AS sales_before",
            "coalesce(after.sales, 0) AS sales_after",
            "before.avg_price AS avg_price_before",
            "after.avg_price AS avg_price_after",
        )
    )


def stale_row_price_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much withdrawn and superseded rows in the main table bias average prices.

    ``bias_factor`` is the average over all rows ever published, divided by today's snapshot average.
    """
    snapshot_df = read_snapshot(spark, data_dir)
    snapshots = Snapshots.of(read_archive(spark, data_dir)).followed_by(snapshot_df)
    # Block pushdown of the month filter: pushing it into only one branch would double the shuffle.
    counter_ranges_df = with_columns_no_inline(
        build_counter_ranges(snapshots.histories(), snapshots.count), month=col("month")
    )
    stored_count = expr("last_counter - first_counter + 1")
    main_totals_df = (
        parse_calendar_sales(counter_ranges_df)
        .groupBy("year", "flat_type")
        .agg(
            F.sum(stored_count).alias("main_sales"),
            F.sum(when(col("resale_price").isNotNull(), stored_count)).alias(
                "main_priced"
            ),
            weighted_price_sum(stored_count).alias("main_sum"),
        )
    )
    current_totals_df = (
        parse_calendar_sales(snapshot_df)
        .groupBy("year", "flat_type")
        .agg(*price_total_aggs())
        .withColumn("current_mean", mean_price())
    )
    main_mean = try_divide("main_sum", "main_priced")
    current_mean = col("current_mean")
    return (
        main_totals_df.unionByName(current_totals_df, allowMissingColumns=True)
        .groupBy("year", "flat_type")
        .agg(
            *sum_columns(
                "main_sales", "main_priced", "main_sum", "sales", "current_mean"
            )
        )
        .withColumns(null_as_zero("main_sales", "sales"))
        .select(
            "year",
            "flat_type",
            "main_sales",
            col("sales").alias("current_sales"),
            main_mean.alias("main_avg_price"),
            current_mean.alias("current_avg_price"),
            try_divide(main_mean, current_mean).alias("bias_factor"),
        )
    )

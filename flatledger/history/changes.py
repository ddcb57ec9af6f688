"""Detect added, removed, corrected and late-arriving rows between consecutive snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from flatledger.functions.months import month_index
from flatledger.functions.parsing import read_month, read_price
from flatledger.ingest.snapshots import Snapshots
from flatledger.operators.copies import per_distinct_row
from flatledger.schemas import RAW_COLUMNS
from flatledger.sources.inputs import read_archive, read_snapshot


def compare_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the raw rows whose occurrence count changed, with both counts and the ``change`` type."""
    copies_before = col("copies_before")
    copies_after = col("copies_after")
    change_type = (
        when(copies_before == 0, "added")
        .when(copies_after == 0, "removed")
        .when(copies_after > copies_before, "more_copies")
        .otherwise("fewer_copies")
    )
    combined_df = before_df.selectExpr(*RAW_COLUMNS, "false AS is_after").unionByName(
        after_df.selectExpr(*RAW_COLUMNS, "true AS is_after")
    )
    counts_df = per_distinct_row(
        combined_df,
        count_if(~col("is_after")).alias("copies_before"),
        count_if("is_after").alias("copies_after"),
    )
    return counts_df.filter(copies_before != copies_after).withColumn(
        "change", change_type
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff today's snapshot against the latest archived snapshot.

    Rows are compared as exact strings, so a correction appears as one ``removed`` and one ``added``
    row. A row present in both snapshots can be marked ``more_copies`` or ``fewer_copies``.
    """
    archive_df = read_archive(spark, data_dir)
    latest_day = archive_df.agg(F.max("snapshot_date")).first()[0]
    before_df = archive_df.filter(col("snapshot_date") == lit(latest_day))
    return compare_snapshots(before_df, read_snapshot(spark, data_dir))


def corrected_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each withdrawn row to its replacement where only the price changed.

    Only unambiguous matches are reported: exactly one row removed and one added.
    """
    archive = Snapshots.of(read_archive(spark, data_dir))
    key_columns = [name for name in RAW_COLUMNS if name != "resale_price"]
    count_delta = col("copies") - col("previous_copies")
    old_price, new_price = (
        read_price(col(name)).cast("double") for name in ("old_price", "new_price")
    )

    def match_corrections(
        histories_df: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        return (
            archive.steps(histories_df)
            .filter((col("step") > 0) & (count_delta != 0))
            .groupBy("snapshot_date", *group_keys)
            .agg(
                F.max(when(count_delta < 0, col("resale_price"))).alias("old_price"),
                F.max(when(count_delta > 0, col("resale_price"))).alias("new_price"),
                ((F.sum(F.abs(count_delta)) == 2) & (F.sum(count_delta) == 0)).alias(
                    "is_one_for_one"
                ),
            )
            .filter("is_one_for_one")
        )

    return (
        archive.histories(key_columns, detail=["resale_price"], then=match_corrections)
        .select("snapshot_date", *key_columns, "old_price", "new_price")
        .withColumn(
            "price_ratio",
            when((old_price > 0) & (new_price > 0), new_price / old_price),
        )
    )


def late_published_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new rows by publication lag in months, to show how long metrics stay incomplete.

    A row is new when its count exceeds that in every earlier snapshot. ``cumulative_share`` is the
    fraction of a snapshot's new rows with at most this lag, among those with a parseable month.
    """
    archive = Snapshots.of(read_archive(spark, data_dir))
    lag_months = month_index("snapshot_date") - month_index(read_month(col("month")))
    snapshot_window = Window.partitionBy("snapshot_date")
    known_lag_count = F.sum(when(col("lag_months").isNotNull(), col("new_rows")))
    cumulative_share = known_lag_count.over(
        snapshot_window.orderBy("lag_months")
    ) / known_lag_count.over(snapshot_window)
    return (
        archive.steps(archive.histories())
        .filter("step > 0 AND new_copies > 0")
        .groupBy("snapshot_date", lag_months.cast("bigint").alias("lag_months"))
        .agg(F.sum("new_copies").alias("new_rows"))
        .withColumn("cumulative_share", cumulative_share)
    )

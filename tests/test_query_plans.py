"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from flatledger.dashboard.averages import (
    price_by_flat_type,
    price_by_town_for_selection,
)
from flatledger.history.restatements import stale_row_price_bias
from flatledger.ingest.merging import (
    get_main_table,
    merge,
    new_rows_since_last_load,
    unseen_rows,
)
from flatledger.ingest.staging import build_staging_rows
from flatledger.operators.joins import join_lookup
from flatledger.operators.running import add_running_aggregates
from flatledger.sources.counts import CountTable
from flatledger.sources.inputs import read_snapshot
from flatledger.sources.tables import sort_by_date
from flatledger.streaming.ingest import (
    HASH_AND_DAY_SCHEMA,
    find_missing_copies,
    stored_copies,
)
from flatledger.warehouse.clean import clean_transactions
from flatledger.warehouse.fact import DimensionKeys, fact_rows
from tests.samples import make_dataframe, make_sale


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a function that runs a query and returns its final adaptive (AQE) plan."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_chart_query_prunes_columns_and_shuffles_once(spark, small_data, final_plan):
    plan = final_plan(price_by_flat_type(spark, small_data))
    assert (
        "ReadSchema: struct<month:string,flat_type:string,resale_price:string>" in plan
    )
    assert plan.count("Exchange") == 1


def test_selection_filters_are_pushed_down_to_scan(spark, small_data, final_plan):
    plan = final_plan(price_by_town_for_selection(spark, small_data))
    assert "EqualTo(flat_type,4 ROOM)" in plan
    assert "GreaterThanOrEqual(month,2023)" in plan


@pytest.mark.parametrize("job", [new_rows_since_last_load, stale_row_price_bias])
def test_archive_is_scanned_once(spark, small_data, final_plan, job):
    plan = final_plan(job(spark, small_data))
    assert len(re.findall(r"FileScan.*resale_archive", plan)) == 1


def test_merge_does_not_shuffle_staged_rows(spark, store, final_plan):
    merge(
        get_main_table(store),
        build_staging_rows(make_dataframe(spark, [make_sale()])),
        date(2025, 6, 1),
    )
    staged_df = store.replace(
        "staging",
        build_staging_rows(make_dataframe(spark, [make_sale(), make_sale(block="2")])),
    )
    plan = final_plan(unseen_rows(staged_df, get_main_table(store)))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_fact_table_broadcasts_only_small_lookups(spark, huge, small_data, final_plan):
    def get_fact_plan(session):
        clean_df = clean_transactions(
            build_staging_rows(read_snapshot(session, small_data))
        )
        return final_plan(
            fact_rows(clean_df, DimensionKeys.read(session, small_data), date.max)
        )

    assert get_fact_plan(spark).count("BroadcastHashJoin") == 2
    assert "Broadcast" not in get_fact_plan(huge)


def test_staging_spreads_duplicate_rows_across_partitions(huge):
    assert (
        max_partition_share(
            build_staging_rows(make_dataframe(huge, [make_sale()] * 400))
        )
        < 0.4
    )


def test_join_and_running_sum_spread_hot_key_across_partitions(huge):
    huge.conf.set("spark.sql.shuffle.partitions", "16")
    huge.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = huge.range(8000, numPartitions=16).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    running_sum_df = add_running_aggregates(
        skewed_df, ["key"], ["id"], {"so_far": (F.sum, "id")}
    )
    assert (
        max_partition_share(
            join_lookup(skewed_df, skewed_df.select("key").distinct(), ["key"])
        )
        < 0.4
    )
    assert max_partition_share(running_sum_df.filter("so_far >= 0")) < 0.4


def test_streaming_merge_joins_count_tables_without_shuffle(spark, store, final_plan):
    merge(
        get_main_table(store),
        build_staging_rows(make_dataframe(spark, [make_sale()])),
        date(2025, 6, 1),
    )
    received_counts = CountTable(spark, store.path("arrived"), HASH_AND_DAY_SCHEMA)
    batch_df = (
        get_main_table(store).read().withColumn("snapshot_date", lit(date(2025, 6, 2)))
    )
    for label in "123":
        received_counts.add(batch_df, label)
    missing_df = find_missing_copies(
        received_counts.totals(), stored_copies(store).totals()
    )
    plan = final_plan(missing_df)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert missing_df.select("held", "stored").collect() == [(3, 1)]


def test_sort_by_date_splits_skewed_month_without_range_partitioning(huge, final_plan):
    huge.conf.set("spark.sql.shuffle.partitions", "8")
    date_expr = "make_date(2020, IF(id % 2 = 0, 6, 1 + id % 12), 1) AS date"
    sorted_df = sort_by_date(huge.range(8000).selectExpr("id", date_expr))
    assert "rangepartitioning" not in final_plan(sorted_df)
    assert max_partition_share(sorted_df) < 0.15
    dates = [row.date for row in sorted_df.collect()]
    assert len(dates) == 8000 and dates == sorted(dates)

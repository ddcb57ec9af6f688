"""Tests for writing and querying the side outputs of the history and quality jobs."""

import logging
from datetime import date

from flatledger.history.publication import register_as_of, upsert_publication_status
from flatledger.ingest.merging import backfill_snapshot_archive, get_main_table
from flatledger.market.sketches import approx_price_percentiles, estimate_percentiles
from flatledger.quality.quarantine import quarantine_invalid_rows
from flatledger.sources.inputs import read_snapshot
from flatledger.sql import prepend_common_ctes
from tests.comparison import assert_same_rows, connect
from tests.samples import make_sale, write_input_tables

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))
ARCHIVE = {MARCH: [make_sale()] * 2, APRIL: [make_sale()], MAY: [make_sale()] * 2}


def test_status_upsert_processes_each_snapshot_once_across_runs(spark, store, tmp_path):
    def upsert_status(*days):
        data_dir = write_input_tables(
            tmp_path / str(len(days)), archive={day: ARCHIVE[day] for day in days}
        )
        status_df = upsert_publication_status(spark, data_dir, store.folder)
        return status_df.orderBy("unique_id").drop("unique_id").collect()

    assert upsert_status(MARCH, APRIL) == [
        (MARCH, APRIL, 2, True),
        (MARCH, MARCH, 1, False),
    ]
    assert upsert_status(MARCH, APRIL, MAY) == [
        (MARCH, MAY, 3, True),
        (MARCH, MAY, 2, True),
    ]


def test_as_of_queries_read_only_stored_tables(spark, store, tmp_path):
    register_as_of(
        spark, write_input_tables(tmp_path / "data", archive=ARCHIVE), store.folder
    )
    expected_counts = {
        date(2025, 1, 1): 0,
        date(2025, 3, 31): 2,
        APRIL: 1,
        date(2030, 1, 1): 2,
    }
    assert {
        day: register_as_of(spark, "gone", store.folder, day).count()
        for day in expected_counts
    } == expected_counts


def test_backfill_overwrites_main_table_with_typed_archive(
    spark, odd_data, store, tmp_path
):
    initial_data_dir = write_input_tables(
        tmp_path / "data", archive={MARCH: [make_sale(town="ELSEWHERE")]}
    )
    for data_dir in (initial_data_dir, odd_data):
        backfill_snapshot_archive(spark, data_dir, store.folder)
    archive_query = prepend_common_ctes(
        "SELECT main_row.* FROM main_of_snapshots WHERE feed = 'archive'"
    )
    expected = connect(odd_data).sql(archive_query).to_arrow_table()
    assert_same_rows(get_main_table(store).read().toArrow(), expected)


def test_union_of_valid_and_quarantined_rows_equals_snapshot(
    spark, odd_data, store, caplog
):
    with caplog.at_level(logging.INFO, "flatledger"):
        quarantined_df = quarantine_invalid_rows(spark, odd_data, store.folder)
    combined_df = spark.read.parquet(store.current("sound_rows")).union(
        quarantined_df.drop("reasons")
    )
    assert_same_rows(combined_df.toArrow(), read_snapshot(spark, odd_data).toArrow())
    bad_price_count = quarantined_df.filter(
        "array_contains(reasons, 'bad_price')"
    ).count()
    assert f"'bad_price': {bad_price_count}" in caplog.text


def test_stored_sketches_estimate_percentiles_for_selected_years(
    spark, store, tmp_path
):
    rows = [
        make_sale(month=f"{year}-01", resale_price=str(year))
        for year in range(2017, 2026)
    ]
    approx_price_percentiles(
        spark, write_input_tables(tmp_path / "data", rows), store.folder
    )
    sketches_df = spark.read.parquet(store.current("price_sketches"))
    percentiles_df = estimate_percentiles(sketches_df, [2018, 2019, 2024])
    assert percentiles_df.collect() == [("ALDER", "4 ROOM", 3, 2018, 2019, 2024)]

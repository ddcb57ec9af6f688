"""Tests that a target reused across runs matches a fresh build and survives failed writes."""

from datetime import date
from pathlib import Path

import pytest

from flatledger.history.publication import register_as_of
from flatledger.ingest.merging import get_main_table
from flatledger.plans.refresh import full_refresh_warehouse
from flatledger.plans.replacement_drill import atomic_table_replacement
from flatledger.plans.rollback import roll_back_load
from flatledger.streaming import prices
from flatledger.streaming.enrichment import stream_enquiry_quotes
from flatledger.streaming.ingest import stream_land_csv_files, stream_merge_snapshots
from flatledger.warehouse.catalog import open_warehouse
from flatledger.warehouse.fact import FACT_TABLE, build_fact_transactions, fact_table
from tests.conftest import create_session_with_conf
from tests.samples import make_csv_text, make_sale, write_input_tables

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))
ARCHIVE = {
    MARCH: [make_sale(block="1")],
    APRIL: [make_sale(block="2"), make_sale(block="3")],
}


@pytest.fixture
def after_a_further_day(spark, store, tmp_path):
    """Return a helper that runs a job on March data, then March and April, with the same target."""

    def run_job(job, **options):
        for days in ([MARCH], [MARCH, APRIL]):
            enquiry = {"town": "ALDER", "flat_type": "4 ROOM", "floor_area_sqm": 100.0}
            data_dir = write_input_tables(
                tmp_path / f"data-{len(days)}",
                snapshot=[make_sale()],
                archive={day: ARCHIVE[day] for day in days},
                downloads=[(day, make_csv_text(ARCHIVE[day])) for day in days],
                enquiries=[enquiry | {"asked_on": day} for day in days],
            )
            result = job(spark, data_dir, store.folder, **options).collect()
        return sorted(result)

    return run_job


def get_file_mtimes(store, table):
    return {
        file: file.stat().st_mtime
        for file in Path(store.current(table)).rglob("*.parquet")
    }


def test_register_as_of_includes_new_snapshot(after_a_further_day):
    assert sorted(
        row.block for row in after_a_further_day(register_as_of, day=MAY)
    ) == ["2", "3"]


def test_landing_stream_processes_new_files(after_a_further_day):
    totals = after_a_further_day(stream_land_csv_files)
    assert totals == [(MARCH, 1, 0, 1, 450_000), (APRIL, 1, 0, 2, 900_000)]


def test_merge_stream_processes_new_rows(after_a_further_day):
    assert [row.row_counter for row in after_a_further_day(stream_merge_snapshots)] == [
        1,
        1,
        1,
    ]


def test_quote_stream_processes_new_enquiries(after_a_further_day):
    quotes = after_a_further_day(stream_enquiry_quotes)
    assert quotes == [(0, 1, 5_000, 500_000), (1, 0, None, None)]


def test_small_batch_does_not_rewrite_block_prices_until_compaction(
    spark, store, tmp_path, monkeypatch
):
    def run_stream(*rows):
        data_dir = write_input_tables(tmp_path / f"data-{len(rows)}", rows)
        result_df = prices.stream_block_latest_and_record_price(
            spark, data_dir, store.folder
        )
        return sorted(
            result_df.select("block", "latest_sales", "record_price").collect()
        )

    monkeypatch.setattr(prices, "LOADS_BEFORE_COMPACTING", 3)
    run_stream(make_sale())
    mtimes_before = get_file_mtimes(store, "block_prices")
    assert run_stream(make_sale(), make_sale(block="2")) == [
        ("1", 1, 450_000),
        ("2", 1, 450_000),
    ]
    assert mtimes_before.items() < get_file_mtimes(store, "block_prices").items()
    assert run_stream(make_sale(), make_sale(block="2"), make_sale()) == [
        ("1", 2, 450_000),
        ("2", 1, 450_000),
    ]
    assert len(prices.block_price_partials_table(store).loads()) == 1


def test_all_readers_see_fact_table_rebuilt_from_snapshot(spark, store, tmp_path):
    data_dir = write_input_tables(tmp_path / "data", [make_sale(block="9")], ARCHIVE)
    full_refresh_warehouse(spark, data_dir, store.folder)
    build_fact_transactions(spark, data_dir, store.folder)
    for fact_df in (
        fact_table(store).read(),
        open_warehouse(spark, store.folder)[FACT_TABLE],
    ):
        assert [row.block for row in fact_df.collect()] == ["9"]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_failed_write_preserves_existing_tables(spark, tmp_path, adaptive):
    session = create_session_with_conf(spark, {"spark.sql.adaptive.enabled": adaptive})
    report_df = atomic_table_replacement(
        session, write_input_tables(tmp_path, [make_sale(block="9")], ARCHIVE)
    )
    counts = {(row.table_name, row.phase): row.row_count for row in report_df.collect()}
    expected = {
        "staging": (2, 1),
        "main": (3, 4),
        "dim_date": (3102, 3103),
        FACT_TABLE: (3, 4),
    }
    for name, (old, new) in (
        expected | {"dim_storey": (2, 2), "dim_town": (2, 2)}
    ).items():
        assert [counts[name, phase] for phase in ("before", "failed", "after")] == [
            old,
            old,
            new,
        ]


def test_rollback_keeps_rows_published_on_other_days(spark, store, tmp_path):
    null_model = make_sale(block="2", flat_model=None)
    empty_model = make_sale(block="2", flat_model="")
    archive = {
        MARCH: [make_sale()],
        APRIL: [make_sale(), make_sale(), null_model],
        MAY: [make_sale(), empty_model],
    }
    data_dir = write_input_tables(tmp_path / "data", archive=archive)

    def run_rollback(day):
        return sorted(
            roll_back_load(spark, data_dir, store.folder, day)
            .drop("unique_id")
            .collect()
        )

    assert [row.outcome for row in run_rollback(date(2025, 1, 1))] == ["untouched"] * 3
    march_mtimes = {
        item
        for item in get_file_mtimes(store, "main").items()
        if str(MARCH) in str(item[0])
    }
    expected = [("reassigned", MAY, 1), ("removed", None, 0), ("untouched", MARCH, 1)]
    assert run_rollback(APRIL) == run_rollback(APRIL) == expected
    assert march_mtimes and march_mtimes < get_file_mtimes(store, "main").items()
    for table in (get_main_table(store), fact_table(store)):
        assert table.read().filter("block = '2'").first().flat_model == ""

"""Tests for daily ingestion into the main table: each step's output and failure recovery."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flatledger.ingest.landing import (
    inspected_downloads,
    land_csv_snapshots,
    land_snapshot,
    validate_csv_downloads,
)
from flatledger.ingest.merging import get_main_table, merge, merge_snapshot_into_main
from flatledger.ingest.snapshots import MAX_COUNTERS_PER_ROW, Snapshots
from flatledger.ingest.staging import stage_snapshot, build_staging_rows
from flatledger.plans.daily import MAX_RETRIES, DailyRun, daily_ingest, ingest_day
from flatledger.plans.restart_drill import (
    SimulatedInterrupt,
    RunInterruptedAfterStaging,
    RunInterruptedBeforeCommit,
)
from flatledger.schemas import ARCHIVE_SCHEMA, RAW_COLUMNS
from flatledger.sources.inputs import day_partition_path, read_download_pieces
from flatledger.sources.lock import RunInProgress, single_run
from tests.samples import (
    make_csv_text,
    make_dataframe,
    make_sale,
    write_input_tables,
    write_download_files,
)

MONDAY = date(2025, 6, 23)
TUESDAY = date(2025, 6, 24)
CORRECTED_SALE = make_sale(resale_price="455000")


@pytest.fixture
def data(tmp_path):
    downloads = [
        (MONDAY, make_csv_text([make_sale()])),
        (MONDAY, make_csv_text([make_sale()])),
        (MONDAY, "month,town\n"),
        (TUESDAY, make_csv_text([make_sale(), CORRECTED_SALE])),
    ]
    return write_input_tables(tmp_path / "data", downloads=downloads)


def stored(store):
    return sorted(
        get_main_table(store).read().select("resale_price", "row_counter").collect()
    )


def test_keeps_duplicates_and_appends_corrections(spark, data, store):
    inserted = [
        ingest_day(spark, data, store.folder, day) for day in (MONDAY, TUESDAY, MONDAY)
    ]
    assert inserted == [2, 1, 0]
    assert stored(store) == [(450_000, 1), (450_000, 2), (455_000, 1)]
    tables = {"landing", "unusable_files", "staging", "main"}
    assert set(os.listdir(store.folder)) == {*tables, "_runs"}
    assert not os.listdir(store.path("_runs"))


def test_landing_overwrites_snappy_snapshots_and_reports_bad_files(
    spark, data, store, caplog
):
    land_csv_snapshots(spark, data, store.folder)
    assert land_csv_snapshots(spark, data, store.folder).count() == 4
    footers = map(pq.read_metadata, Path(store.path("landing")).rglob("*.parquet"))
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"SNAPPY"}
    rejected_df = spark.read.parquet(
        store.current(day_partition_path("unusable_files", MONDAY))
    )
    assert rejected_df.select("status", "content").collect() == [
        ("missing_column", "month,town\n")
    ]
    assert f"{MONDAY}: 1 unusable files" in caplog.text


def test_validation_partitions_rejected_files_by_status(spark, data, store):
    validate_csv_downloads(spark, data, store.folder)
    rejected_df = spark.read.parquet(
        store.current("file_checks", "status=missing_column")
    )
    assert rejected_df.select("file_id", "content").collect() == [(2, "month,town\n")]


@pytest.mark.parametrize(
    "interrupted", [RunInterruptedAfterStaging, RunInterruptedBeforeCommit]
)
def test_interrupted_run_commits_nothing_and_resumes_without_source(
    data, store, interrupted
):
    with pytest.raises(SimulatedInterrupt):
        interrupted(data, store, MONDAY).run()
    assert stored(store) == []
    assert DailyRun(f"{data}/gone", store, MONDAY).run() == 2


@pytest.mark.parametrize("failures", [MAX_RETRIES, MAX_RETRIES + 1])
def test_step_is_retried_up_to_max_retries(data, store, failures):
    pending_errors = [OSError("storage is away")] * failures

    class FlakyRun(DailyRun):
        def stage(self):
            if pending_errors:
                raise pending_errors.pop()
            super().stage()

    run = FlakyRun(data, store, MONDAY, retry_wait_seconds=0)
    if failures > MAX_RETRIES:
        pytest.raises(OSError, run.run)
    else:
        assert run.run() == 2
    assert not pending_errors


def test_rejects_concurrent_run_on_same_target(spark, data, store):
    with single_run(spark, store.folder), pytest.raises(RunInProgress):
        ingest_day(spark, data, store.folder, MONDAY)


def test_csv_columns_are_matched_by_header_name(spark, store, tmp_path):
    row = make_sale(street_name='ELM "WAY",\nEAST', flat_model="NA", town=" CÈDRE ")
    write_download_files(
        tmp_path, MONDAY, [make_csv_text([row], ["remark", *reversed(RAW_COLUMNS)])]
    )
    main_df = daily_ingest(spark, str(tmp_path), store.folder)
    actual = main_df.select("street_name", "flat_model", "town").collect()
    assert actual == [('ELM "WAY",\nEAST', None, " CÈDRE ")]


def test_day_without_downloads_inserts_no_rows(spark, store, tmp_path):
    write_download_files(tmp_path, MONDAY, [make_csv_text([make_sale()])])
    assert DailyRun(str(tmp_path), store, TUESDAY, retry_wait_seconds=0).run() == 0


def test_landing_reads_downloads_once_for_all_days(spark, data, store):
    with inspected_downloads(read_download_pieces(spark, data)) as inspected_df:
        Path(data, "resale_downloads.parquet").write_bytes(b"")
        assert [
            land_snapshot(inspected_df, store, day) for day in (MONDAY, TUESDAY)
        ] == [2, 2]


def test_staging_fails_on_missing_column(spark, tmp_path):
    make_dataframe(spark, [make_sale()]).drop("block").write.parquet(
        str(tmp_path / "resale_snapshot.parquet")
    )
    with pytest.raises(ValueError, match="lacks the columns block"):
        stage_snapshot(spark, str(tmp_path))


def test_merge_does_not_rewrite_existing_files(spark, store, tmp_path):
    def get_file_mtimes():
        return {
            file: file.stat().st_mtime
            for file in Path(store.path("main")).rglob("*.parquet")
        }

    merge(
        get_main_table(store),
        build_staging_rows(make_dataframe(spark, [make_sale(flat_model=None)])),
        MONDAY,
    )
    mtimes_before = get_file_mtimes()
    data_dir = write_input_tables(
        tmp_path / "data", snapshot=[make_sale(flat_model="")] * 2
    )
    main_df = merge_snapshot_into_main(spark, data_dir, store.folder)
    assert mtimes_before.items() < get_file_mtimes().items()
    assert dict(main_df.select("row_counter", "flat_model").collect()) == {
        1: None,
        2: "",
    }


def test_histories_support_more_snapshots_than_counter_limit(spark):
    days = [
        date.fromordinal(739_000 + offset) for offset in range(MAX_COUNTERS_PER_ROW + 3)
    ]
    counts = [index % 3 for index in range(len(days))]
    rows = [
        make_sale() | {"snapshot_date": day}
        for day, n in zip(days, counts)
        for _ in range(n)
    ]
    assert (
        Snapshots(make_dataframe(spark, rows, **ARCHIVE_SCHEMA), days)
        .histories()
        .first()
        .history
        == counts
    )

"""End-to-end CLI tests, from CSV ingestion to query output."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from flatledger import settings
from flatledger.cli import main
from flatledger.ingest.merging import get_main_table
from flatledger.jobs import discover_all_jobs
from flatledger.streaming.ingest import landing_tally
from tests.samples import make_csv_text, make_sale, write_download_files

DAY_BEFORE = date(2026, 2, 2)
DAY = date(2026, 2, 3)


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture(autouse=True)
def shared_session(spark):
    """Unset the run day after each test, since CLI commands set it on the shared session."""
    yield
    spark.conf.unset(settings.RUN_DAY_KEY)


def test_ingest_refresh_and_query(tmp_path, capsys):
    def run_cli(*args, day=DAY):
        main([*args, "--data", str(tmp_path), "--run-day", str(day)])
        return capsys.readouterr().out.replace(" ", "")

    write_download_files(
        tmp_path, DAY_BEFORE, [make_csv_text([make_sale(), make_sale(block="2")])]
    )
    write_download_files(
        tmp_path,
        DAY,
        [
            make_csv_text(
                [make_sale(), make_sale(month="2026-01", resale_price="500000")]
            )
        ],
    )
    (tmp_path / "town_lookup.csv").write_text(
        "town_id,town,region,is_mature_estate\n1,ALDER,lakeside,TRUE\n"
    )
    (tmp_path / "storey_lookup.csv").write_text(
        "storey_id,storey_range,storey_category\n"
    )
    run_cli("ingest", day=DAY_BEFORE)
    run_cli("ingest")
    run_cli("refresh")

    assert "|lakeside|1|1|500000.0|" in run_cli(
        "prices", "--by", "region", "--years", "2026"
    )
    assert "|3|" in run_cli("sql", "SELECT count(*) FROM clean_transactions")
    assert "|lakeside|2|2|475000.0|" in run_cli("run", "price_by_region")
    diff_output = run_cli("run", "snapshot_diff")
    assert diff_output.count("|added|") == diff_output.count("|removed|") == 1


def test_watch_loads_each_file_once(store, tmp_path):
    watch_args = ["watch", "--data", str(tmp_path), "--target", store.folder]
    write_download_files(tmp_path, DAY, [make_csv_text([make_sale()])])
    main(watch_args)
    write_download_files(tmp_path, DAY, [make_csv_text([make_sale()]), "month\n"])
    main(watch_args)
    assert landing_tally(store).read().collect() == [(DAY, 3, 1, 2, 900_000)]
    assert get_main_table(store).read().count() == 2


def test_watch_runs_until_a_stream_is_stopped(spark, store, tmp_path):
    write_download_files(tmp_path, DAY, [])
    watch_args = [
        "watch",
        "--data",
        str(tmp_path),
        "--target",
        store.folder,
        "--every",
        "1 second",
    ]
    with ThreadPoolExecutor() as pool:
        watch_future = pool.submit(main, watch_args)
        try:
            wait_until(lambda: len(spark.streams.active) == 2 or watch_future.done())
            write_download_files(tmp_path, DAY, [make_csv_text([make_sale()])])
            wait_until(lambda: get_main_table(store).loads() or watch_future.done())
        finally:
            for stream in spark.streams.active[:1]:
                stream.stop()
        watch_future.result()
    assert get_main_table(store).read().count() == 1
    assert not spark.streams.active


def test_runs_job_by_name_with_filter(spark, small_data, store):
    job_args = ["run", "price_by_flat_type", "--data", small_data]
    main([*job_args, "--flat-types", "4 ROOM", "--output", store.folder])
    assert [row.flat_type for row in spark.read.parquet(store.folder).collect()] == [
        "4 ROOM"
    ]


def test_usage_errors_exit_with_message(small_data, store):
    with pytest.raises(SystemExit, match="price_by_region takes no strict"):
        main(["run", "price_by_region", "--data", small_data, "--strict"])
    with pytest.raises(SystemExit, match="there is no warehouse"):
        main(["prices", "--data", store.folder])
    with pytest.raises(SystemExit, match="holds no snapshots"):
        main(["run", "price_by_flat_type", "--data", store.folder])


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}: " in listing for name in discover_all_jobs())

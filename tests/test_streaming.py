"""Tests for streaming restarts and recovery from mid-batch failures."""

import pytest

from flatledger.ingest.merging import get_main_table, merge
from flatledger.ingest.staging import build_staging_rows
from flatledger.jobs import discover_jobs
from flatledger.schemas import ARCHIVE_SCHEMA
from flatledger.sources.counts import CountTable
from flatledger.sources.tables import LoadedTable, MutableTable
from flatledger.streaming.batches import read_parquet_stream
from flatledger.streaming.ingest import merge_arrivals, stored_copies
from tests.comparison import connect
from tests.samples import make_dataframe, make_sale
from tests.test_daily_run import MONDAY, TUESDAY

STREAMING_JOBS = discover_jobs("streaming")


@pytest.fixture
def power_cut(monkeypatch):
    """Inject a single failure after the first table write of the second micro-batch."""
    failed_tables = []

    def inject_failure(write):
        def write_then_fail(table, *args):
            result = write(table, *args)
            if args[-1] == f"{1:012d}" and not failed_tables:
                failed_tables.append(table)
                raise OSError("power cut")
            return result

        return write_then_fail

    monkeypatch.setattr(LoadedTable, "append", inject_failure(LoadedTable.append))
    monkeypatch.setattr(CountTable, "add", inject_failure(CountTable.add))
    monkeypatch.setattr(MutableTable, "update", inject_failure(MutableTable.update))
    monkeypatch.setattr(MutableTable, "upsert", inject_failure(MutableTable.upsert))


def test_duplicates_accumulate_within_but_not_across_snapshots(spark, store):
    def ingest_batch(*dated_rows):
        rows = [row | {"snapshot_date": day} for day, row in dated_rows]
        make_dataframe(spark, rows, **ARCHIVE_SCHEMA).write.mode("append").parquet(
            store.path("inbox")
        )
        writer = merge_arrivals(
            read_parquet_stream(spark, store.path("inbox"), ARCHIVE_SCHEMA), store
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return sorted(
            get_main_table(store).read().select("row_counter", "block").collect()
        )

    sale = make_sale(block="1|A")
    same_hash_sale = make_sale(street_name="A|OAK ROAD")
    assert ingest_batch((MONDAY, sale), (TUESDAY, sale)) == [(1, "1|A")]
    assert ingest_batch() == [(1, "1|A")]
    assert ingest_batch((MONDAY, same_hash_sale)) == [(1, "1|A"), (2, "1")]


def test_stored_copy_counts_track_appended_and_rolled_back_loads(spark, store):
    def get_copy_counts():
        return sorted(row.copies for row in stored_copies(store).totals().collect())

    main_table = get_main_table(store)
    assert get_copy_counts() == []
    merge(
        main_table,
        build_staging_rows(make_dataframe(spark, [make_sale(), make_sale()])),
        MONDAY,
    )
    assert get_copy_counts() == [2]
    merge(
        main_table,
        build_staging_rows(make_dataframe(spark, [make_sale(block="2")])),
        TUESDAY,
    )
    assert get_copy_counts() == get_copy_counts() == [1, 2]
    main_table.withdraw(main_table.loads()[0])
    assert get_copy_counts() == [1]
    main_table.withdraw(main_table.loads()[0])
    assert get_copy_counts() == []

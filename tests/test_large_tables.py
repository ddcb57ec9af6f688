"""Tests that jobs split large tables into bounded partitions without changing their results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flatledger import settings
from flatledger.jobs import discover_all_jobs
from flatledger.operators import copies, skew
from flatledger.sql import equivalent_sql
from tests.comparison import assert_same_rows, connect
from tests.conftest import MAX_CONCURRENT_JOBS, create_session_with_conf

JOBS = [
    "atomic_table_replacement",
    "stream_merge_snapshots",
    "roll_back_load",
    "register_as_of",
    "publish_repaired_sales",
    "incremental_fact_refresh",
    "backfill_snapshot_archive",
    "merge_snapshot_into_main",
    "full_refresh_warehouse",
    "correction_chains",
    "new_rows_since_last_load",
    "corrected_prices",
    "late_published_rows",
    "stale_row_price_bias",
    "respelt_duplicates",
    "upsert_publication_status",
]
# Treat the edge-case tables as large: their frequent values can be broadcast, but their IDs cannot.
LARGE_TABLE_CONF = {
    settings.LARGE_TABLE_ROWS_KEY: "900",
    settings.BROADCAST_BYTES_KEY: "40000",
}
RUNNING_JOB_KEY = "spark.flatledger.test.job"


@pytest.fixture(scope="module")
def large_runs(spark, odd_data, request):
    """Yield result futures by job name and the set of jobs that sized partitions by row count."""
    repartitioned_jobs = set()
    tests = (
        test for test in request.session.items if "large_runs" in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in tests]

    def spy_task_count(session, rows):
        repartitioned_jobs.add(session.conf.get(RUNNING_JOB_KEY, None))
        return skew.task_count(session, rows)

    def run_job(name):
        session = create_session_with_conf(
            spark, LARGE_TABLE_CONF | {RUNNING_JOB_KEY: name}
        )
        return discover_all_jobs()[name](session, odd_data).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS
    ) as pool:
        patch.setattr(copies, "task_count", spy_task_count)
        yield {
            name: pool.submit(run_job, name) for name in job_names
        }, repartitioned_jobs


@pytest.mark.parametrize("name", JOBS)
def test_large_table_is_repartitioned_without_changing_results(
    spark, large_runs, odd_data, name
):
    futures, repartitioned_jobs = large_runs
    if statement := equivalent_sql().get(name):
        expected = connect(odd_data).sql(statement).to_arrow_table()
    else:
        expected = discover_all_jobs()[name](spark, odd_data).toArrow()
    assert_same_rows(futures[name].result(), expected)
    assert name in repartitioned_jobs

"""Tests that jobs match their SQL on typical, edge-case, empty and simulated large tables."""

import pytest

from flatledger.jobs import discover_all_jobs
from flatledger.sql import equivalent_sql
from tests.cases import parametrize_cases
from tests.comparison import assert_same_rows, connect

STATEMENTS = equivalent_sql()


@parametrize_cases("small", "odd", "huge", "empty")
@pytest.mark.parametrize("job", sorted(STATEMENTS))
def test_job_matches_equivalent_sql(job, result, data_dir):
    assert_same_rows(result, connect(data_dir).sql(STATEMENTS[job]).to_arrow_table())


@parametrize_cases("empty")
@pytest.mark.parametrize("job", sorted(discover_all_jobs().keys() - STATEMENTS.keys()))
def test_job_without_sql_returns_no_rows_for_empty_input(result):
    assert result.num_rows == 0

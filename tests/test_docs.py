"""Tests that the job documentation stays in sync with the code."""

import re
from pathlib import Path

import pytest

from flatledger.jobs import discover_all_jobs
from tests.cases import parametrize_cases

JOBS_DOC = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")


@parametrize_cases("empty")
@pytest.mark.parametrize("job", sorted(discover_all_jobs()))
def test_documented_columns_match_job_output(job, result):
    documented_columns = re.search(
        rf"### {job}\n.*?- Returns: ([`\w,\s]*)", JOBS_DOC, re.DOTALL
    )[1]
    assert re.findall(r"\w+", documented_columns) == result.column_names

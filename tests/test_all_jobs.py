"""Run every job on three datasets and compare the results with its equivalent SQL, where available."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, run_reference_sql
from ticketlake.equivalent_sql import build_equivalent_sql
from ticketlake.jobs import discover_jobs

JOBS = discover_jobs()
SESSIONS = {"data_dir": "spark", "awkward_dir": "split_spark", "empty_dir": "spark"}
CATALOGUE = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` .* \| (.+) \|$", CATALOGUE, re.MULTILINE)
)


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected cases, run concurrently because small jobs spend most of their time waiting."""

    def run_job(name, spark, input_dir):
        return JOBS[name](spark, input_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job,
            case["name"],
            *map(request.getfixturevalue, (SESSIONS[case["folder"]], case["folder"])),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", SESSIONS)
def test_job_matches_documented_columns_and_equivalent_sql(
    request, results, name, folder
):
    result = results[name, folder].result()
    assert ", ".join(result.column_names) == DOCUMENTED_COLUMNS[name]
    if build_equivalent_sql(JOBS[name]):
        assert_same_rows(
            result, run_reference_sql(JOBS[name], request.getfixturevalue(folder))
        )
    elif folder == "empty_dir":
        assert result.num_rows == 0
    assert result.num_rows > 0 or folder == "empty_dir"

"""Tests that each job with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from chartmill import plain_sql
from chartmill.catalog import JOBS
from tests.comparison import assert_matches_sql
from tests.folders import write_input_tables
from tests.hostile import FuzzTableGenerator

JOBS_WITH_SQL = [name for name in JOBS if name in plain_sql.names()]

# Row counts for jobs that report a fixed set of tables, rules or columns even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "column_profile": 19,
    "delivery_batch_run": 10,
    "incremental_batch_run": 30,
    "star_corrections_refresh": 4,
    "star_integrity_check": 18,
    "validation_summary": 10,
    "validation_summary_compat": 10,
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory, sample_dir) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "hostile": write_input_tables(
            tmp_path_factory.mktemp("hostile"), **FuzzTableGenerator(seed=1).all()
        ),
        "empty": write_input_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Small jobs mostly wait, so they run concurrently."""
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    with ThreadPoolExecutor(max_workers=4) as pool:

        def submit_job(name: str, kind: str) -> Future:
            return pool.submit(lambda: JOBS[name](spark, folders[kind]).toArrow())

        yield {(case["name"], case["kind"]): submit_job(**case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["sample", "hostile"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, folders, name, kind):
    result = results[name, kind].result()
    assert result.num_rows > 0
    assert_matches_sql(result, folders[kind], name)

"""Compare every deterministic job with its reference SQL on realistic and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardsieve.cli import find_jobs
from cardsieve.plans.statements import list_sql_jobs
from tests.checks import assert_matches_sql, physical_plan

JOBS = find_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    input_dirs = {"realistic": data_dir, "odd": odd_dir}

    def compare(job, tables):
        result_df = JOBS[job](spark, input_dirs[tables])
        plan = physical_plan(result_df)
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )
        assert_matches_sql(result_df, job, input_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "odd"])
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()

"""Tests that every job matches its SQL specification on real, messy and empty tables.

Small jobs mostly wait on Spark's scheduler, so the jobs for each dataset run concurrently.
"""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from ordermart.plans import specifications
from ordermart.plans.index import JOBS
from tests.comparing import assert_matches_sql, physical_plan
from tests.settings import large_data_settings


def check(spark, name: str, data_dir: str) -> None:
    """Check a job's physical plan and compare its output with its SQL specification.

    Jobs without an exact expected result only need to run; dedicated tests validate their output.
    """
    result_df = JOBS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
    )
    if name in specifications.names():
        assert_matches_sql(result_df, data_dir, specifications.load_specification(name))
    else:
        result_df.collect()


@pytest.fixture(scope="module", params=["small_data", "messy_data", "empty_data"])
def checks(request, spark) -> Iterator[dict[str, Future]]:
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    with large_data_settings(spark) if request.param == "messy_data" else nullcontext():
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(check, spark, name, data_dir) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []

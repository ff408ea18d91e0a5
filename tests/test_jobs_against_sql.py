"""Check that every job with an exact expected result matches its reference SQL run on another engine."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from moorline.jobs import discover_jobs
from moorline.sources.scratch import scratch_scope
from tests.helpers import LARGE_DATA_CONF, assert_matches_sql, get_reference_sql

EXACT_JOBS = [
    pytest.param(job, id=name)
    for name, job in sorted(discover_jobs().items())
    if get_reference_sql(job)
]


def compare(spark, job, source):
    with scratch_scope(spark):
        result_df = job(spark, source)
        assert_matches_sql(result_df, source, get_reference_sql(job))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since a single small job leaves most cores idle.

    The `awkward` dataset uses a separate session configured to shuffle and partition it like large data.
    """
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(name, value)
    pool = ThreadPoolExecutor(4)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            job = test.callspec.params["job"]
            tables = test.callspec.params["tables"]
            session = large_data_session if tables == "awkward" else spark
            futures[job, tables] = pool.submit(
                compare, session, job, request.getfixturevalue(tables)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()

"""Check that every job with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chalkline.catalog import JOBS
from chalkline.statements import list_statement_names
from tests.support import assert_results_equal, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in list_statement_names()]


@pytest.fixture(scope="module")
def results(request, spark, messy_dir):
    """Yield a future per selected job. Jobs mostly wait on small tables, so they run concurrently."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, messy_dir).toArrow(), JOBS[name])
            for name in (test.callspec.params["name"] for test in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(name, results, messy_dir):
    expected = run_reference_sql(messy_dir, name)
    assert len(expected) > 0
    assert_results_equal(results[name].result(), expected)

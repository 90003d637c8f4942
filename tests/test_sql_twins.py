"""Check that every job with a SQL equivalent returns the same rows as that query on the sample feeds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketwake.catalog import discover_jobs
from marketwake.sql_twins import SqlEquivalents
from tests.comparison import diff_tables

JOBS, TWINS = discover_jobs(), SqlEquivalents()


@pytest.fixture(scope="module")
def results(request, spark, sample):
    """Run the selected jobs in a thread pool and yield their futures by job name.

    Each job gets its own Spark session with a non-UTC time zone, which must not affect the result.
    """

    def run_job(name):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        return JOBS[name](session, sample.dir).toArrow()

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    executor = ThreadPoolExecutor(5)
    yield {name: executor.submit(run_job, name) for name in selected_jobs}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name in TWINS])
def test_job_matches_sql_equivalent(results, sample, name):
    assert not diff_tables(results[name].result(), sample.twin(name).to_arrow_table())

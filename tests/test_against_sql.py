"""Check that each job with a reference SQL query matches its rows, column names and types."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from scorewright.plans.catalog import all_jobs
from scorewright.plans.sql import get_statement, list_statement_names
from tests.support import arrow_rows, assert_same_rows, run_sql

# Maps each scenario to its session fixture and data fixture.
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "salted": ("big_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def outcomes(request):
    """Run all selected cases concurrently, since small jobs are dominated by query planning."""
    jobs = all_jobs()

    def run_case(name, session, data_dir):
        threshold_key = "spark.sql.autoBroadcastJoinThreshold"
        job_session = session.newSession()
        job_session.conf.set(threshold_key, session.conf.get(threshold_key))
        return jobs[name](job_session, data_dir).toArrow(), run_sql(
            data_dir, get_statement(name)
        )

    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.module is request.module:
            name, setting = (
                item.callspec.params["name"],
                item.callspec.params["setting"],
            )
            session, data_dir = map(request.getfixturevalue, SCENARIOS[setting])
            futures[name, setting] = pool.submit(run_case, name, session, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SCENARIOS)
@pytest.mark.parametrize("name", list_statement_names())
def test_job_matches_reference_sql(outcomes, name, setting):
    actual, expected = outcomes[name, setting].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(arrow_rows(actual), arrow_rows(expected))

"""Test that every job with a DuckDB reference query returns the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from nextclick.plans.registry import discover_jobs
from tests.compare import assert_equals_sql


def get_reference_sql(job):
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, large_data_session, sample_dir, messy_dir, empty_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    inputs = {
        "sample": (spark, sample_dir),
        "messy without broadcasts": (large_data_session, messy_dir),
        "empty": (spark, empty_dir),
    }

    def compare(job_name, input_name):
        job, (session, data_dir) = JOBS_WITH_SQL[job_name], inputs[input_name]
        assert_equals_sql(job(session, data_dir), data_dir, get_reference_sql(job))

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(compare, *case) for case in cases}


@pytest.mark.parametrize("tables", ["sample", "messy without broadcasts", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()

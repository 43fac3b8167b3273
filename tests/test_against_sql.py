"""Check that each job with a reference SQL query matches it on both the sample and edge-case datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from barwright.catalog import jobs
from tests.support import assert_rows_equal, run_sql, get_sample_dir


def get_reference_sql(job) -> str | None:
    module_name = (
        "barwright.streaming.results_sql"
        if ".streaming." in job.__module__
        else f"{job.__module__}_sql"
    )
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = {name: job for name, job in jobs().items() if get_reference_sql(job)}


def compare(spark, job, folder: str) -> None:
    expected = run_sql(folder, get_reference_sql(job))
    assert expected.num_rows > 0
    assert_rows_equal(job(spark, folder), expected)


@pytest.fixture(scope="module")
def comparisons(spark, odd_market, request):
    """Run all selected comparisons concurrently, since a single small job leaves most cores idle."""
    data_dirs = {"sample": get_sample_dir("sf0.01"), "odd": str(odd_market)}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                compare, spark, JOBS_WITH_SQL[case["name"]], data_dirs[case["tables"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()

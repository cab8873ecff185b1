"""Test that every job with a reference SQL query matches it exactly on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from feeledger.plans.catalog import JOBS
from feeledger.plans.sql import list_sql_jobs, build_query
from feeledger.sources.settings import session_settings
from tests.conftest import LARGE_DATA_CONF, fail_on_unscalable_plans
from tests.support import assert_same_rows, run_sql

MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def folders(data_root, messy_dir, empty_dir) -> dict[str, str]:
    return {"sample": str(data_root / "sf0.01"), "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected cases. Small jobs are mostly idle, so run them concurrently in separate sessions."""

    def run_job(job: str, dataset: str):
        session = spark.newSession()
        with session_settings(session, LARGE_DATA_CONF if dataset == "messy" else {}):
            result = JOBS[job](session, folders[dataset])
            return result.columns, result.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS
    ) as pool:
        fail_on_unscalable_plans(monkeypatch)
        cases = [(case["job"], case["tables"]) for case in selected_params]
        yield {
            case: pool.submit(inheritable_thread_target(spark)(run_job), *case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list_sql_jobs())
@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
def test_job_matches_reference_sql(results, folders, job, tables):
    expected_columns, expected_rows = run_sql(build_query(job), folders[tables])
    actual_columns, actual_rows = results.pop((job, tables)).result()
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)
    assert expected_rows or tables == "empty"

"""Test that every job runs on each dataset and matches its DuckDB query, if it has one."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from profitloom.jobs import JOBS
from profitloom.plans.sql_checks import sql_files
from tests.odd_rows import populate_edge_case_rows
from tests.support import DataFolder, assert_matches_sql


@pytest.fixture(scope="module", params=["generated", "odd", "empty"])
def data_dir(request, spark, test_data, tmp_path_factory) -> str:
    if request.param == "generated":
        return str(test_data / "sf0.01")
    folder = DataFolder(tmp_path_factory.mktemp(request.param))
    return (
        populate_edge_case_rows(folder, seed=1) if request.param == "odd" else folder
    ).path


@pytest.fixture(scope="module")
def checks(request, spark, data_dir) -> dict[str, Future]:
    """Check each selected job and return the completed futures by job name.

    The checks run concurrently because a single job leaves most cores idle.
    """
    test_items = (item for item in request.session.items if item.function is test_job)
    selected_jobs = {item.callspec.params["name"] for item in test_items}

    def check_job(name: str) -> None:
        result_df = JOBS[name](spark, data_dir)
        if name in sql_files():
            assert_matches_sql(result_df, data_dir, name)
        else:
            result_df.collect()

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(check_job, name) for name in JOBS if name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()

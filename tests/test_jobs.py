"""End-to-end tests comparing each built-in job with its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    data_dir,
    session_settings,
)
from tillstar.plans import JOBS
from tillstar.plans.sql import list_sql_jobs, load_statement

SORTED_JOBS = {
    "sales_by_product",
    "sales_by_month_channel",
    "top_products",
    "outlets_by_revenue",
    "outlet_directory",
}


class ConcurrentJobRunner:
    """Runs a test class's selected jobs concurrently, since each uses only one core on small tables."""

    settings = {}

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, folder):
        selected_jobs = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        with session_settings(spark, cls.settings), ThreadPoolExecutor(4) as pool:
            yield {
                name: pool.submit(lambda job=JOBS[name]: job(spark, folder).toArrow())
                for name in selected_jobs
            }
            pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", list_sql_jobs())
    def test_job_matches_its_sql(self, results, folder, name):
        assert_matches_sql(
            results[name].result(),
            load_statement(name),
            folder,
            ordered=name in SORTED_JOBS,
        )


class TestSharedTables(ConcurrentJobRunner):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls):
        return data_dir("sf0.001")


class TestAwkwardTablesTreatedAsLarge(ConcurrentJobRunner):
    settings = LARGE_TABLE_CONF

    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, awkward_dir):
        return awkward_dir


def test_readme_documents_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^- `(\w+)`: ", readme, re.MULTILINE)) == sorted(JOBS)

"""Check that every job with a SQL definition matches it on input containing nulls and duplicates."""

import pytest

from panelwright.definitions import load_sql_definition
from panelwright.registry import get_all_jobs
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if load_sql_definition(job)
}


@pytest.fixture(scope="module")
def comparisons(spark, rough_dir, for_selected_jobs):
    def compare_with_sql(name):
        job = JOBS_WITH_SQL[name]
        return assert_matches_sql(
            job(spark, rough_dir), load_sql_definition(job), rough_dir
        )

    return for_selected_jobs(compare_with_sql)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(comparisons, name):
    row_count = comparisons[name].result()
    assert row_count > 0

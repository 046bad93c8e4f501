"""Compare each job that has a reference SQL query with DuckDB's result."""

import pytest

from tests.support import assert_same_table, run_sql
from yardbook.catalog import get_all_jobs, get_expected_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_expected_sql(name)]


def assert_job_matches_sql(spark, name, data_dir):
    expected = run_sql(data_dir, get_expected_sql(name))
    assert_same_table(JOBS[name](spark, data_dir).toArrow(), expected)
    return expected


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_job_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_large_table_strategy_matches_sql_on_malformed_rows(
    spark, awkward_dir, as_if_huge, name
):
    assert assert_job_matches_sql(spark, name, awkward_dir).num_rows > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    if name in JOBS_WITH_SQL:
        assert_job_matches_sql(spark, name, empty_dir)
    else:
        assert JOBS[name](spark, empty_dir).collect() == []

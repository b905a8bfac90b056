"""Test that each job with a reference .sql file matches that query's result in DuckDB."""

import pytest

from driftload.jobs import all_jobs
from tests.support.tables import JOB_SQL, assert_same_rows, run_sql


@pytest.mark.parametrize("name", JOB_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected_columns, expected_rows = run_sql(data_dir, JOB_SQL[name])
    result_df = all_jobs()[name](spark, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)

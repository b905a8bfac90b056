"""Check jobs that can be expressed in SQL against their DuckDB reference queries."""

import duckdb
import pytest

from driftload.llm import jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

SQL_BY_JOB = {
    jobs.deduplicate_lines: jobs.REPEATED_LINES_SQL,
    jobs.group_near_duplicates: jobs.NEAR_DUPLICATES_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, job):
    sample = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs = sample.union(documents(spark, enumerate(EDGE_CASE_TEXTS * 2, start=-100)))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
    )
    expected = connection.sql(SQL_BY_JOB[job])
    result = job(spark, str(tmp_path))
    assert result.columns == expected.columns
    assert sorted(result.collect()) == sorted(expected.fetchall())

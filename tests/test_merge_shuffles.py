"""Test the shuffle size of a large merge, using synthetic records with incompressible names."""

import pytest

from driftload.jobs import all_jobs
from driftload.staff import EMPLOYEE_RECORDS_SCHEMA, EMPLOYEES_SCHEMA

RECORDS, PEOPLE, NAME_BYTES = 10_000, 100, 1_024


def get_shuffle_write_bytes(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stage_ids
    )


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("job", ["upsert_without_row_loss"])
def test_superseded_records_are_not_shuffled(spark, tmp_path, job):
    records_df = spark.range(RECORDS).selectExpr(
        "id AS record_id",
        f"string(id % {PEOPLE}) AS id",
        "'staff.json' AS file_name",
        f"timestampadd(DAY, id DIV {PEOPLE}, TIMESTAMP_NTZ '2025-02-01') AS arrived_at",
        f"array_join(transform(sequence(1, {NAME_BYTES // 32}), n -> md5(id || n)), '') AS name",
        "array(named_struct('currency', 'EUR', 'type', 'Base', 'value', id)) AS salaryvalues",
    )
    records_df = spark.createDataFrame([], EMPLOYEE_RECORDS_SCHEMA).unionByName(
        records_df, True
    )
    records_df.write.parquet(f"{tmp_path}/employee_records.parquet")
    spark.createDataFrame([], EMPLOYEES_SCHEMA).write.parquet(
        f"{tmp_path}/employees.parquet"
    )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job)
    try:
        merged_df = all_jobs()[job](spark, str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row.value for row in merged_df.collect()) == [
        *range(RECORDS - PEOPLE, RECORDS)
    ]
    assert 0 < get_shuffle_write_bytes(spark, job) < RECORDS * NAME_BYTES / 5

"""Tests for query plan properties that only matter at scale."""

import re

import pytest

from driftload.jobs import all_jobs
from driftload.session import configured


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(job: str) -> str:
        all_jobs()[job](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", ["flatten_with_lineage", "flatten_arrays_cross", "append_with_widening"]
)
def test_flattening_and_widening_avoid_shuffles_joins_and_python_udfs(plan_of, job):
    assert not re.search("Exchange|Join|Cartesian|Python", plan_of(job))


def test_file_name_jobs_prune_content_column(plan_of):
    plan = plan_of("silent_senders")
    assert "StringEndsWith(path" in plan
    assert "content" not in plan


def test_latest_delivery_scan_reads_only_four_fields(plan_of):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan_of("snapshot_as_of"))
    scalar_fields = "file_name:string,arrived_at:timestamp_ntz,id:string"
    assert (
        f"struct<{scalar_fields},salaryvalues:array<struct<type:string>>>"
        in read_schemas
    )


@pytest.mark.usefixtures("large_plans")
def test_large_merge_avoids_broadcasts_and_windows(plan_of):
    assert not re.search(
        "Broadcast|Window|SinglePartition|Expand", plan_of("snapshot_as_of")
    )


@pytest.mark.parametrize("job", ["employee_version_history"])
def test_jobs_that_write_output_clean_up_staged_data(spark, awkward_dir, tmp_path, job):
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with configured(spark, checkpoint_conf):
        all_jobs()[job](spark, awkward_dir)
    assert [path.name.split("-")[0] for path in tmp_path.iterdir()] == ["output"]

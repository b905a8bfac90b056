"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from driftload.cli import build_parser, main
from driftload.jobs import all_jobs
from driftload.sources.store import Table
from tests.support.tables import read_rows


def test_run_passes_options_to_job(spark, awkward_dir, tmp_path):
    result_path = f"{tmp_path}/result"
    options = [
        "--data-dir",
        awkward_dir,
        "--as-of",
        "2000-01-01",
        "--result",
        result_path,
    ]
    main(["run", "snapshot_as_of", *options])
    assert spark.read.parquet(result_path).count() == len(
        read_rows(awkward_dir, "employees")
    )


def test_rerun_does_not_duplicate_notices(spark, awkward_dir, tmp_path):
    for _ in range(2):
        options = ["--data-dir", awkward_dir, "--output-dir", str(tmp_path)]
        main(["run", "run_status_messages", *options])
    notices_df = Table(spark, f"{tmp_path}/notices").read()
    assert notices_df.count() == notices_df.select("event_id").distinct().count() > 0


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for name in all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(["run", name, "--help"])
        assert "--data-dir" in capsys.readouterr().out

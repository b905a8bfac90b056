from driftload.llm.__main__ import main


def test_job_writes_result(spark, sample_dir, tmp_path):
    main(
        ["scan_for_secrets", "--data-dir", sample_dir, "--result", f"{tmp_path}/found"]
    )
    result = spark.read.parquet(f"{tmp_path}/found")
    assert (
        result.count() == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )

"""The command line runs a job and writes its result."""

from __future__ import annotations

from conftest import data_dir

from citylens.__main__ import main


def test_job_command_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "zips")
    assert main(["job", "block_zips", data_dir("sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["block_id", "zipcode"] and written.count() > 0

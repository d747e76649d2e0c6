"""Feeds exported as folders of part files, stable work folders, and answers without a zip."""

from __future__ import annotations

import json

from conftest import data_dir
from pyspark.sql import functions as F

from citylens import jobs
from citylens.session import run_folder


def test_stream_reads_single_files_and_folders_alike(spark, tmp_path):
    root = data_dir("sf0.001")
    want = sorted(map(tuple, jobs.clean_incidents(spark, root).select("lat", "lon").collect()))
    assert want and sorted(map(tuple, jobs.incident_stream_clean(spark, root).select("lat", "lon").collect())) == want
    folder = str(tmp_path / "export")
    spark.read.parquet(f"{root}/complaint_lines.parquet").repartition(3).write.parquet(f"{folder}/complaint_lines.parquet")
    for _ in range(2):  # the second run starts from the checkpoint
        got = jobs.incident_stream_clean(spark, folder).select("lat", "lon").collect()
        assert sorted(map(tuple, got)) == want


def test_work_folder_of_a_uri_does_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    before = run_folder(spark, "job", "hdfs://nn/data")
    monkeypatch.chdir(tmp_path)
    assert run_folder(spark, "job", "hdfs://nn/data") == before


def test_population_quarantine_is_written(spark):
    root = data_dir("sf0.001")
    assert jobs.load_population(spark, root).count() > 0
    rejects = spark.read.parquet(f"{run_folder(spark, 'clean', root)}/population_rejects")
    assert rejects.where(F.col("reason").isNotNull()).count() > 0


def test_answer_without_a_zip_has_a_null_zipcode(spark):
    from citylens.plans.lookup import zip_response

    none = F.lit(None).cast("double")
    row = spark.range(1).select(zip_response(F.lit(404), F.lit(None).cast("string"), none, none, none, none)).first()
    assert json.loads(row[0]) == {"status": 404, "zipcode": None}

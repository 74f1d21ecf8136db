"""The command-line runner lists the jobs and writes a job's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from conftest import data_dir
from stayflow.__main__ import jobs, main


def test_every_plan_job_is_listed():
    names = set(jobs())
    assert {"stays_build", "episodes_alcohol_by_year", "stays_stream_maintain", "patient_link_components"} <= names


def test_runner_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["stays_cancer_by_year", data_dir("sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["year", "n_stays"] and written.count() > 0

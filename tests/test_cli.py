"""The command line runs a job and writes its result to a new folder."""

import os

import pytest

from martkit.__main__ import find_job, main


def test_cli_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "product_feedback")
    assert main(["product_feedback", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_refuses_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")

"""The command-line runner lists jobs and writes a job's result as a table version."""

import uuid

from cohortkit.__main__ import JOBS, main
from cohortkit.session import checkpoint_root


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS) and "patient_features" in listed


def test_runs_a_job_into_a_table(spark, sf0001, capsys):
    out = f"{checkpoint_root(spark)}/tests/cli-{uuid.uuid4().hex[:8]}"
    assert main(["gender_code_map", sf0001, "--output", out]) == 0
    version = capsys.readouterr().out.strip().splitlines()[-1]
    assert spark.read.parquet(version).columns == ["raw", "code", "n_rows"]

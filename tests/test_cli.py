"""The command line knows every job and runs one."""

from __future__ import annotations

import os

import ordo.__main__ as cli


def test_every_listed_job_resolves():
    assert len(set(cli.JOB_NAMES)) == len(cli.JOB_NAMES)
    for name in cli.JOB_NAMES:
        assert callable(cli.find_job(name))


def test_runs_a_job_and_writes_its_result(spark, sf001, scratch, capsys):
    out = os.path.join(scratch, "result")
    assert cli.main(["double_bookings", sf001, "--write", out]) == 0
    assert "double_bookings:" in capsys.readouterr().out
    assert spark.read.parquet(out).count() > 0

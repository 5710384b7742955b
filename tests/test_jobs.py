"""Job lookup and the command-line runner."""

import os

import pytest

from loadcurve.jobs import main


def test_command_line_runs_a_job_and_writes_its_result(spark, data_root, scratch, capsys):
    out = os.path.join(scratch, "calendar")
    main(["holiday_calendar_by_day", os.path.join(data_root, "sf0.001"), "--show", "3", "--out", out])
    assert "fr_holiday" in capsys.readouterr().out
    assert spark.read.parquet(out).count() > 0

"""The command line lists the jobs and lands a job's result write-once."""

import os

from dugout.cli import jobs, main
from dugout.sources.landing import read_landed


def test_run_lands_once(spark, sf001, scratch, capsys):
    out = os.path.join(scratch, "gaps")
    assert main(["run", "team_season_gaps", sf001, "--out", out]) == 0
    assert main(["run", "team_season_gaps", sf001, "--out", out]) == 0
    printed = capsys.readouterr().out
    assert "written to" in printed and "already complete" in printed
    assert read_landed(spark, out).count() > 0

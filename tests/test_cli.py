"""The command-line entry lists the jobs and rejects unknown ones."""

from __future__ import annotations

import pytest

from meterflow.__main__ import job_names, main


def test_lists_every_job(capsys):
    names = job_names()
    assert {"monthly_report", "refresh_all", "ingest_feed", "penalty_near_misses"} <= set(names)
    assert "job_folder" not in names and "run_folder" not in names
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == names


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])

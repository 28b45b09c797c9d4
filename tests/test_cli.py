"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

from tidemark import __main__ as cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    for name in ("scd2_history", "cdc_change_event", "stream_scd2", "point_in_time_batch"):
        assert name in names


def test_unknown_job_is_refused():
    import pytest
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/x", "/y"])

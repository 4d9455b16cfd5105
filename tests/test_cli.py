from __future__ import annotations

import pytest
from eventstate.cli import main
from eventstate.model import INBOX, LEDGER, STORED_STATE
from tests.samples import history, write_file


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args, status=0):
        assert main([str(tmp_path / "store"), *map(str, args)], spark) == status
        captured = capsys.readouterr()
        return (captured.out + captured.err).replace(" ", "")

    return run_command


def test_failed_commands_print_error_reason(run, tmp_path):
    assert "Nostore" in run("refresh", status=1)
    run("setup")
    assert "--reset" in run("setup", status=1)
    run("setup", "--reset")
    events_path = write_file(tmp_path / "events", LEDGER, history(4242, "X1@1"))
    assert "4242" in run("load-strict", events_path, status=1)

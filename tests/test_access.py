"""Tests that small refreshes do little I/O and the time-ordered ledger copy stays in sync."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from eventstate import latest_state
from eventstate.model import EVENT_TYPES, INBOX, LEDGER, QUEUE, STORED_STATE
from eventstate.plans import load, queue, refresh
from eventstate.queries import operations
from tests.comparing import assert_matches_sql
from tests.samples import (
    RULE_EVENTS,
    TYPE_ROWS,
    history,
    minute,
    write_data_folder,
)


def rows_scanned(df) -> int:
    """Return the output row count of the plan's first scan. Requires AQE to be disabled."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_two_run_report_scans_each_ledger_file_once(spark, tmp_path):
    early = datetime(2024, 7, 1, 12)
    late = datetime(2024, 7, 3)
    # Covers a duplicate row, a late-arriving event, an entity without an arrival, and null keys.
    inbox = [(1, 3, 1, early, early)] * 2 + [
        (1, 5, 1, minute(0), late),
        (1, 4, 1, late, late),
    ]
    inbox += [
        (2, 5, 1, minute(0), early),
        (50, 5, 1, late, early),
        (None, None, 1, late, late),
    ]
    tables = {LEDGER: RULE_EVENTS, INBOX: inbox, EVENT_TYPES: TYPE_ROWS}
    folder = write_data_folder(tmp_path, tables)
    report_df = operations.maintain_access_paths(spark, folder)
    assert_matches_sql(
        report_df.toArrow(), operations.MAINTAIN_ACCESS_PATHS_SQL, folder
    )

    leaves = report_df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(i).relation() for i in range(leaves.size()))
    files = [
        path
        for scan in scans
        for path in scan.inputFiles()
        if f"/{LEDGER.name}/" in path
    ]
    assert len(files) == len(set(files)) > 0

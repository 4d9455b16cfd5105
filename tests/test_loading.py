from __future__ import annotations

import pytest
from eventstate.model import (
    CSV_LINES,
    INBOX,
    STORED_STATE,
)
from eventstate.plans import load
from eventstate.sources.exports import read_lines
from tests.comparing import assert_rows
from tests.samples import history, minute
from tests.sessions import session_with

# Synthetic export lines, some intentionally invalid.
LINES = [
    ("sound", 1, "1,1,1,2024-01-01 00:10:00"),
    ("overlapping", 1, "01,1,1,2024-01-01 00:10:00.0"),
    ("repeating", 1, "2,1,1,2024-01-01 00:10:00"),
    ("repeating", 2, " 2,1,1,2024-01-01 00:10:00"),
    ("broken", 1, "3,1,1,2024-01-01 00:10:00"),
    ("broken", 2, "3,9,1,2024-01-01 00:10:00"),
    ("broken", 3, None),
]
BAD_LINES = [(*LINES[-2], "unknown_type"), (*LINES[-1], "malformed")]

OUTCOMES = [
    (1, 1, 1, minute(10), minute(90), "already_loaded"),
    (1, 2, 1, minute(11), minute(90), "appended"),
    (1, 2, 1, minute(11), minute(90), "repeat"),
    (1, 2, 1, minute(11), minute(95), "repeat"),
    (50, 1, 1, minute(-99_999), minute(95), "appended"),
    (1, 9, 1, minute(11), minute(90), "unknown_type"),
    (None, 9, 1, minute(11), minute(90), "null_value"),
    (None, 9, 1, minute(11), minute(90), "null_value"),
]
INCOMING_EVENTS = [row[:-1] for row in OUTCOMES]
APPENDED = [row[:-1] for row in OUTCOMES if row[-1] == "appended"]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.files.openCostInBytes": 1,
    }
    session = session_with(spark, split_conf)
    files = {
        "long": [f"line {n}" * (n % 4) for n in range(300)],
        "a": ["x"],
        "b": ["y"],
    }
    expected = []
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        expected += [
            (f"file:{tmp_path / name}", *line) for line in enumerate(lines, start=1)
        ]
    assert_rows(read_lines(session, str(tmp_path)), expected)

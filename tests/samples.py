"""Small synthetic test tables.

In a history string such as ``"A1@10 a1@20"``, each event is written as ``<type><trip>@<minute>``.
``A`` is an arrival, ``a`` its cancellation, ``L`` a departure, ``l`` its cancellation and ``X`` a
sighting.
"""

from __future__ import annotations

import json
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from eventstate import model
from eventstate.model import LEDGER, Table
from eventstate.sources.tables import create_dataframe

START = datetime(2024, 1, 1)
MAX_ID = 2**63 - 1
HOT_ENTITY = 9_999_999_999

TYPE_ROWS = [
    (1, "ARRIVE", "in"),
    (2, "CAN_ARRIVE", "not in"),
    (3, "LEAVE", "out"),
    (4, "CAN_LEAVE", "not out"),
    (5, "OTHER", "seen"),
]

# Maps each entity ID to its history and expected state: (trip, last event, arrival, departure).
RULE_CASES = {
    1: ("A1@10", (1, 10, 10, None)),
    2: ("A1@10 L1@20", (1, 20, 10, 20)),
    3: ("A1@10 a1@20", (None, 20, None, None)),
    4: ("A1@10 L1@20 l1@30", (1, 30, 10, None)),
    5: ("A1@10 a1@20 A1@30", (1, 30, 30, None)),
    6: ("A1@10 L1@20 A2@30 a2@40", (1, 40, 10, 20)),
    7: ("A1@10 a1@10", (1, 10, 10, None)),
    8: ("A1@10 a2@20", (1, 20, 10, None)),
    9: ("A1@10 A1@20 a1@30", (None, 30, None, None)),
    10: ("L1@10", (None, 10, None, None)),
    11: ("L1@10 A1@20", (1, 20, 20, 10)),
    12: ("A1@10 A2@20 L1@30", (2, 30, 20, None)),
    13: ("A1@10 L1@20 l1@30 L1@40", (1, 40, 10, 40)),
    14: ("A1@10 L1@20 l1@20", (1, 20, 10, 20)),
    15: ("A9@10 A2@20", (2, 20, 20, None)),
    16: ("A1@10 X1@20", (1, 20, 10, None)),
    17: ("A1@10 L1@20 L1@30 l1@40", (1, 40, 10, None)),
    18: ("A1@10 L1@20 a1@30", (None, 30, None, None)),
    19: ("A1@10 A2@10", (2, 10, 10, None)),
    20: ("A1@10 A2@10 a2@20", (1, 20, 10, None)),
    21: ("A1@10 A2@10 A2@15 a2@20", (1, 20, 10, None)),
}


def minute(number: float | None) -> datetime | None:
    return None if number is None else START + timedelta(minutes=number)


def history(entity_id: int, text: str) -> list[tuple]:
    """Parse a history string into ledger rows, with the load time set to the event time."""
    return [
        (
            entity_id,
            "AaLlX".index(type_code) + 1,
            int(trip_id),
            minute(int(offset)),
            minute(int(offset)),
        )
        for type_code, trip_id, offset in re.findall(r"(\w)(\d+)@(\d+)", text)
    ]


def state_row(entity_id: int, trip_id: int | None, *minutes: int | None) -> tuple:
    return (entity_id, trip_id, *map(minute, minutes))


RULE_EVENTS = [
    row for entity, (text, _) in RULE_CASES.items() for row in history(entity, text)
]
RULE_STATES = [state_row(entity, *state) for entity, (_, state) in RULE_CASES.items()]


def make_df(spark, rows, table: Table = LEDGER):
    return create_dataframe(spark, rows, table.schema)


def write_file(path: Path, table: Table, rows) -> str:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)), temp_path
    )
    return str(temp_path.rename(path))


def generate_skewed_ledger(seed: int, size: int = 900) -> list[tuple]:
    """Generate events with many cancellations and ties, and a hot entity, trip, visit and timestamp.

    Timestamps cluster around the built-in queries' date boundaries and a DST transition.
    """
    rng = random.Random(seed)
    days = [(3, 10), (4, 2), (5, 1), (6, 1), (6, 24), (6, 26), (6, 28), (6, 30), (7, 1)]
    offsets = [timedelta(microseconds=micros) for micros in (-1, 0, 1, 999, 1000)]
    offsets += [timedelta(hours=hours) for hours in (-30, 1, 2.5, 12)]
    timestamps = [datetime(2024, *day) + offset for day in days for offset in offsets]
    delays = [timedelta(hours=hours) for hours in (-40, 0, 0, 1, 6, 24, 25, 200, 3000)]
    entities = [HOT_ENTITY] * 45 + [-MAX_ID, -1, 0, MAX_ID, *range(1, 60)]
    events = {}
    while len(events) < size:
        entity = rng.choice(entities)
        trips = (
            range(100, 160)
            if entity == HOT_ENTITY
            else range(entity % 50, entity % 50 + 3)
        )
        trip = -MAX_ID if rng.random() < 0.35 else rng.choice(trips)
        event_ts = timestamps[-1] if rng.random() < 0.15 else rng.choice(timestamps)
        event_type = rng.choice([1, 1, 1, 2, 2, 3, 3, 4, 5])
        events[entity, event_type, trip, event_ts] = event_ts + rng.choice(delays)
    return [(*event, loaded_ts) for event, loaded_ts in events.items()]


def edge_case_tables() -> dict[Table, list[tuple]]:
    """Build a data folder's tables with nulls, duplicates, boundary values and malformed lines."""
    rng = random.Random(7)
    unknown_type_events = [
        (3, event_type, 4, START, START) for event_type in (-1, 0, 77)
    ]
    ledger = generate_skewed_ledger(1) + unknown_type_events
    new_events = [row[:4] for row in generate_skewed_ledger(2, 120)]
    received_times = [datetime(2024, 7, day) for day in (1, 2, 6)]
    inbox = (
        new_events
        + new_events[:20]
        + [new_events[0]] * 150
        + [row[:4] for row in ledger[:20]]
    )
    inbox += [(None,) * 4] * 60 + [
        (1, None, 1, START),
        (1, 9, 1, START),
        (1, -1, None, START),
    ]
    inbox += [
        (1, 256, 1, START),
        (1, 255, 1, None),
        (777, 1, 1, datetime(1899, 12, 31)),
    ]
    stored_states = [
        (entity, trip, event_ts, event_ts, rng.choice([None, loaded_ts]))
        for entity, (_, _, trip, event_ts, loaded_ts) in zip(
            range(-1, 90, 2), ledger, strict=False
        )
    ]
    csv = [
        f"{entity},{event_type},{trip},{event_ts}"
        for entity, event_type, trip, event_ts in new_events
    ]
    bad_csv = [
        None,
        "",
        "1,1,1",
        "1,9,1,2024-01-01 00:00:00",
        "1,1,1,2024-02-30 00:00:00",
    ]
    files = {
        "a.csv": csv[:100],
        "A.csv": csv[90:] + csv[-1:],
        "": bad_csv,
        "b c.csv": csv[:5],
    }
    records = [dict(zip(LEDGER.key, event, strict=True)) for event in new_events]
    json_lines = [json.dumps(record, default=datetime.isoformat) for record in records]
    json_lines += [None, "", "[]", "{}", '{"entity_id":']
    run_starts = sorted({row[4] for row in ledger})[5:-40:3]
    runs = [
        (start, rng.choice([None, start, start]))
        for start in run_starts + run_starts[:9]
    ]
    return {
        LEDGER: ledger,
        model.INBOX: [(*event, rng.choice(received_times)) for event in inbox],
        model.CSV_LINES: [
            (name, line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        model.JSON_LINES: [
            ("a", line_no, line) for line_no, line in enumerate(json_lines, start=1)
        ],
        model.STORED_STATE: stored_states,
        model.QUEUE: [
            (entity,) for entity in (HOT_ENTITY, MAX_ID, 5000, *range(0, 90, 3))
        ],
        model.EVENT_TYPES: [*TYPE_ROWS, (300, "C" * 21, "\N{GRINNING FACE}" * 100)],
        model.PARAMETERS: [
            ("last_load_date", " 6/28/2024"),
            ("k" * 101, None),
            ("x", " " * 1001),
        ],
        model.LOAD_RUNS: [(run_no, *run) for run_no, run in enumerate(runs)],
    }


def write_data_folder(folder: Path, tables: dict[Table, list[tuple]]) -> str:
    for table, rows in tables.items():
        write_file(folder / f"{table.name}.parquet", table, rows)
    return str(folder)

"""Event type ids and table definitions.

Tagged objects (*entities*) arrive at and leave a site on *trips*. Every scan is an *event* in an
append-only *ledger*. An incorrect scan is never updated; a later event cancels it. A *visit* is one
entity on one trip. Timestamps are timezone-naive with microsecond precision.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Event type ids. Any id other than the first four only records that the entity was seen.
ARRIVE = 1
CANCEL_ARRIVE = 2
LEAVE = 3
CANCEL_LEAVE = 4
OTHER = 5

EVENT_KEY = ("entity_id", "event_type_id", "trip_id", "event_ts")
VISIT_KEY = ("entity_id", "trip_id")

# The cursor of a target that has never been refreshed.
INITIAL_CURSOR = datetime(1900, 1, 1)

# Default lookback window for the refresh queue and late-event repair.
DEFAULT_LOOKBACK = timedelta(days=1)

RAW = "raw"
DERIVED = "derived"

BIGINT = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table's name, columns and constraints.

    Parquet does not enforce constraints, so every write to a store rejects nulls in columns not
    listed in ``optional`` and reports violations of ``limits``. Writes through
    :mod:`eventstate.plans.checked` also reject those violations. ``limits`` gives the inclusive
    range of an integer column's value or a text column's length. ``sort_by`` holds the SQL
    expressions used to sort each output file, so that filters on the first one can skip pages.
    """

    name: str
    namespace: str
    types: Mapping[str, DataType] = field(hash=False)
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    limits: Mapping[str, tuple[int, int]] = field(default_factory=dict, hash=False)
    sort_by: tuple[str, ...] = ()
    # Foreign key constraint: every row must match this lookup table on the lookup's key columns.
    references: Table | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.types if name not in self.key]

    @property
    def required(self) -> list[str]:
        """The non-nullable columns."""
        return [name for name in self.types if name not in self.optional]


_EVENT_FIELDS = {
    "entity_id": BIGINT,
    "event_type_id": BIGINT,
    "trip_id": BIGINT,
    "event_ts": TIME,
}
_LINE_FIELDS = {"file_name": TEXT, "line_no": BIGINT, "line_text": TEXT}
_LINE_KEY = ("file_name", "line_no")

EVENT_TYPES = Table(
    "event_types",
    RAW,
    {"event_type_id": BIGINT, "code": TEXT, "description": TEXT},
    key=("event_type_id",),
    limits={"event_type_id": (0, 255), "code": (0, 20), "description": (0, 100)},
)
LEDGER = Table(
    "event_ledger",
    RAW,
    {**_EVENT_FIELDS, "loaded_ts": TIME},
    key=EVENT_KEY,
    limits={"event_type_id": (0, 255)},
    sort_by=(*VISIT_KEY, "event_ts"),
    references=EVENT_TYPES,
)
INBOX = Table(
    "event_inbox",
    RAW,
    {**_EVENT_FIELDS, "received_ts": TIME},
    optional=EVENT_KEY,
    limits={"event_type_id": (0, 255)},
)
REJECTED_EVENTS = Table(
    "rejected_events", RAW, {**INBOX.types, "outcome": TEXT}, optional=EVENT_KEY
)
CSV_LINES = Table(
    "event_csv_lines", RAW, _LINE_FIELDS, key=_LINE_KEY, optional=("line_text",)
)
JSON_LINES = Table(
    "event_json_lines", RAW, _LINE_FIELDS, key=_LINE_KEY, optional=("line_text",)
)
REJECTED_LINES = Table(
    "rejected_lines",
    RAW,
    {**_LINE_FIELDS, "problem": TEXT},
    key=_LINE_KEY,
    optional=("line_text",),
)

STORED_STATE = Table(
    "stored_state",
    DERIVED,
    {
        "entity_id": BIGINT,
        "last_trip_id": BIGINT,
        "last_event_ts": TIME,
        "arrival_ts": TIME,
        "departure_ts": TIME,
    },
    key=("entity_id",),
    optional=("departure_ts",),
    sort_by=("entity_id",),
)
QUEUE = Table("refresh_queue", DERIVED, {"entity_id": BIGINT}, key=("entity_id",))
PARAMETERS = Table(
    "job_parameters",
    DERIVED,
    {"key_name": TEXT, "key_value": TEXT},
    key=("key_name",),
    optional=("key_value",),
    limits={"key_name": (0, 100), "key_value": (0, 1000)},
)
LOAD_RUNS = Table(
    "load_runs",
    DERIVED,
    {"run_id": BIGINT, "started_ts": TIME, "finished_ts": TIME},
    key=("run_id",),
    optional=("finished_ts",),
)

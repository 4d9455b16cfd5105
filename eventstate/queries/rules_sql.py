"""DuckDB SQL builders for the state and merge rules, used by the queries' ``*_SQL`` constants.

The ``events`` and ``target`` arguments are SQL queries returning event and target rows.
"""

from __future__ import annotations

from eventstate.model import STORED_STATE

EVENT_COLUMNS = "entity_id, event_type_id, trip_id, event_ts"

VALID_INBOX_SQL = """
    SELECT * FROM event_inbox
    WHERE entity_id IS NOT NULL AND trip_id IS NOT NULL AND event_ts IS NOT NULL
      AND event_type_id IN (SELECT event_type_id FROM event_types)
"""

LEDGER_AND_INBOX_SQL = f"""
    SELECT {EVENT_COLUMNS} FROM event_ledger UNION SELECT {EVENT_COLUMNS} FROM ({VALID_INBOX_SQL})
"""


def uncancelled_events_sql(events: str = "FROM event_ledger") -> str:
    """Build SQL for arrivals and departures with no later matching cancellation in their visit."""
    return f"""
        SELECT scan.entity_id, scan.event_type_id, scan.trip_id, scan.event_ts
        FROM ({events}) scan ANTI JOIN ({events}) cancel
          ON cancel.entity_id = scan.entity_id AND cancel.trip_id = scan.trip_id
         AND cancel.event_type_id = scan.event_type_id + 1 AND cancel.event_ts > scan.event_ts
        WHERE scan.event_type_id IN (1, 3)
    """


def visits_sql(events: str = "FROM event_ledger") -> str:
    """Build SQL for the latest uncancelled arrival and departure of each visit that has either."""
    return f"""
        SELECT entity_id, trip_id,
               max(event_ts) FILTER (event_type_id = 1) AS arrival_ts,
               max(event_ts) FILTER (event_type_id = 3) AS departure_ts
        FROM ({uncancelled_events_sql(events)}) GROUP BY ALL
    """


def state_sql(events: str = "FROM event_ledger") -> str:
    """Build SQL for the latest state of each entity."""
    return f"""
        SELECT entity_id, trip_id AS last_trip_id, last_event_ts, arrival_ts, departure_ts
        FROM (SELECT entity_id, max(event_ts) AS last_event_ts FROM ({events}) GROUP BY ALL)
        LEFT JOIN (
          SELECT * FROM ({visits_sql(events)}) WHERE arrival_ts IS NOT NULL
          QUALIFY
            row_number() OVER (PARTITION BY entity_id ORDER BY arrival_ts DESC, trip_id DESC) = 1
        ) USING (entity_id)
    """


def rebuild_sql(events: str = "FROM event_ledger") -> str:
    """Build SQL for the target rows after a full refresh."""
    return f"SELECT * FROM ({state_sql(events)}) WHERE arrival_ts IS NOT NULL"


def merge_sql(
    keys: str = "SELECT entity_id FROM event_ledger",
    target: str = "FROM stored_state",
    events: str = "FROM event_ledger",
    when_equal: str = "none",
) -> str:
    """Build SQL for each entity's final values and merge action after merging ``keys``.

    The result covers every entity that is in the target before or after the merge.
    """
    value_cols = STORED_STATE.values
    equal_condition = " AND ".join(
        f"old.{name} IS NOT DISTINCT FROM new.{name}" for name in value_cols
    )
    return f"""
        WITH old AS ({target}),
             taken AS (SELECT * FROM ({state_sql(events)}) WHERE entity_id IN ({keys})),
             new AS (SELECT * FROM taken WHERE arrival_ts IS NOT NULL
                     UNION ALL SELECT * FROM old ANTI JOIN taken USING (entity_id))
        SELECT entity_id, {", ".join(f"new.{name}" for name in value_cols)},
               CASE WHEN old.entity_id IS NULL THEN 'insert'
                    WHEN new.entity_id IS NULL THEN 'delete'
                    WHEN new.entity_id NOT IN (SELECT entity_id FROM taken) THEN 'none'
                    WHEN {equal_condition} THEN '{when_equal}'
                    ELSE 'update' END AS merge_action
        FROM old FULL JOIN new USING (entity_id)
    """


def target_sql(merge_query: str) -> str:
    """Build SQL for the target rows after a merge."""
    return f"SELECT * EXCLUDE (merge_action) FROM ({merge_query}) WHERE merge_action != 'delete'"

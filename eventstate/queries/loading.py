"""Queries that load events into the ledger."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.model import (
    CSV_LINES,
    EVENT_KEY,
    EVENT_TYPES,
    INITIAL_CURSOR,
    INBOX,
    JSON_LINES,
    LEDGER,
    STORED_STATE,
)
from eventstate.operators.integrity import ConstraintError
from eventstate.operators.parsing import csv_events, json_events
from eventstate.plans import cycle, ingest, load, refresh
from eventstate.plans.parameters import set_cursor
from eventstate.plans.views import ENTITY_STATE
from eventstate.queries.common import NOW, catalogued_store, create_store, clone_store
from eventstate.queries.rules_sql import (
    EVENT_COLUMNS,
    LEDGER_AND_INBOX_SQL,
    merge_sql,
    rebuild_sql,
)
from eventstate.sources.exports import read_events
from eventstate.sources.files import escape_glob
from eventstate.sources.tables import read_table, table_path


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically load the Parquet ledger into an empty store.

    Returns the ``loaded`` events or, if the load is ``refused``, those that violate a constraint.
    """
    store = clone_store(spark, data_dir, EVENT_TYPES)
    events = read_events(spark, escape_glob(table_path(data_dir, LEDGER)), "parquet")
    try:
        load.bulk_load(store, events, NOW)
    except ConstraintError as exc:
        rows, status = exc.violations.select(*LEDGER.columns), "refused"
    else:
        rows, status = store.read(LEDGER), "loaded"
    return rows.withColumn("load_status", F.lit(status))


BULK_LOAD_SQL = """
    WITH unknown AS (FROM event_ledger ANTI JOIN event_types USING (event_type_id))
    SELECT *, 'refused' AS load_status FROM unknown
    UNION ALL SELECT *, 'loaded' FROM event_ledger WHERE NOT EXISTS (FROM unknown)
"""


def bulk_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV export lines into an empty ledger and return the loaded events."""
    store = clone_store(spark, data_dir, EVENT_TYPES)
    load.load_lines(store, read_table(spark, data_dir, CSV_LINES), csv_events, NOW)
    return store.read(LEDGER).select(*EVENT_KEY)


_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_IS_VALID_EVENT = """
    entity_id IS NOT NULL AND trip_id IS NOT NULL AND year(event_ts) > 0
    AND event_type_id IN (SELECT event_type_id FROM event_types)
"""

PARSED_CSV_SQL = f"""
    SELECT *, coalesce(well_formed AND {_IS_VALID_EVENT}, false) AS is_good
    FROM (
      SELECT file_name,
             line_text SIMILAR TO '( *-?[0-9]+ *,){{3}} *{_DATE} {_CLOCK} *' AS well_formed,
             TRY_CAST(split_part(line_text, ',', 1) AS BIGINT) AS entity_id,
             TRY_CAST(split_part(line_text, ',', 2) AS BIGINT) AS event_type_id,
             TRY_CAST(split_part(line_text, ',', 3) AS BIGINT) AS trip_id,
             TRY_CAST(trim(split_part(line_text, ',', 4)) AS TIMESTAMP) AS event_ts
      FROM event_csv_lines
    )
"""
BULK_LOAD_CSV_SQL = (
    f"SELECT DISTINCT {EVENT_COLUMNS} FROM ({PARSED_CSV_SQL}) WHERE is_good"
)


def bulk_load_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid JSON export lines into an empty ledger and return the loaded events."""
    store = clone_store(spark, data_dir, EVENT_TYPES)
    load.load_lines(store, read_table(spark, data_dir, JSON_LINES), json_events, NOW)
    return store.read(LEDGER).select(*EVENT_KEY)


def _json_integer_sql(name: str) -> str:
    is_integer = f"json_type(line, '$.{name}') IN ('BIGINT', 'UBIGINT')"
    return f"TRY_CAST(if({is_integer}, line ->> '$.{name}', NULL) AS BIGINT) AS {name}"


BULK_LOAD_JSON_SQL = f"""
    WITH objects AS (
      SELECT if(json_valid(line_text), line_text, NULL) AS line FROM event_json_lines
    ), members AS (
      SELECT {", ".join(map(_json_integer_sql, ["entity_id", "event_type_id", "trip_id"]))},
             line ->> '$.event_ts' AS moment, TRY_CAST(moment AS TIMESTAMP) AS event_ts
      FROM objects
    )
    SELECT DISTINCT {EVENT_COLUMNS} FROM members
    WHERE regexp_full_match(moment, '{_DATE}T{_CLOCK}') AND {_IS_VALID_EVENT}
"""


def bulk_load_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV export file atomically and return the per-file validation results."""
    store = clone_store(spark, data_dir, EVENT_TYPES)
    load.load_whole_files(
        store, read_table(spark, data_dir, CSV_LINES), csv_events, NOW
    )
    return store.read(load.FILE_VALIDATION_RESULTS)


BULK_LOAD_WHOLE_FILES_SQL = f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT is_good) AS bad_lines,
           count(*) FILTER (is_good) - count(DISTINCT ({EVENT_COLUMNS})) FILTER (is_good)
             AS repeated_lines,
           if(bad_lines + repeated_lines = 0, 'loaded', 'refused') AS load_status
    FROM ({PARSED_CSV_SQL}) GROUP BY file_name
"""


def load_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load: set up the store, load the CSV exports and build the target."""
    with catalogued_store(spark, data_dir) as store:
        load.load_lines(store, read_table(spark, data_dir, CSV_LINES), csv_events, NOW)
        refresh.refresh_full(store)
    return store.read(STORED_STATE)


LOAD_AND_REBUILD_SQL = rebuild_sql(BULK_LOAD_CSV_SQL)


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the inbox to the ledger and return each inbox row with its outcome."""
    store = clone_store(spark, data_dir, LEDGER, EVENT_TYPES)
    return ingest.append_events(store, read_table(spark, data_dir, INBOX))


APPEND_EVENTS_SQL = f"""
    SELECT {EVENT_COLUMNS}, received_ts,
           CASE WHEN entity_id IS NULL OR event_type_id IS NULL OR trip_id IS NULL
                     OR event_ts IS NULL THEN 'null_value'
                WHEN event_type_id NOT IN (SELECT event_type_id FROM event_types)
                     THEN 'unknown_type'
                WHEN loaded_ts IS NOT NULL THEN 'already_loaded'
                WHEN row_number() OVER (PARTITION BY {EVENT_COLUMNS} ORDER BY received_ts) = 1
                     THEN 'appended'
                ELSE 'repeat' END AS outcome
    FROM event_inbox LEFT JOIN event_ledger USING ({EVENT_COLUMNS})
"""


def ingest_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target, ingest the inbox and return the changed target rows."""
    store = clone_store(spark, data_dir, LEDGER, EVENT_TYPES)
    refresh.refresh_full(store)
    return ingest.ingest_and_refresh(store, read_table(spark, data_dir, INBOX)).changes


INGEST_AND_REFRESH_SQL = f"""
    SELECT * FROM (
      {merge_sql("SELECT entity_id FROM event_inbox", rebuild_sql(), LEDGER_AND_INBOX_SQL)}
    ) WHERE merge_action != 'none'
"""


def close_singleton_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return a departure for each of the first 50 single-event visits."""
    store = clone_store(spark, data_dir, LEDGER)
    return ingest.close_singleton_trips(store, NOW).departures.select(*EVENT_KEY)


def departures_sql(event_ts_sql: str) -> str:
    """Build SQL for the departures that close the first batch of single-event visits."""
    return f"""
        SELECT entity_id, 3::BIGINT AS event_type_id, trip_id, {event_ts_sql} AS event_ts
        FROM event_ledger GROUP BY entity_id, trip_id HAVING count(*) = 1
        ORDER BY entity_id, trip_id LIMIT {ingest.SINGLETONS_PER_RUN}
    """


def _closed_ledger_sql(seconds_after_latest: int) -> str:
    event_ts_sql = f"(SELECT max(event_ts) + INTERVAL {seconds_after_latest} SECOND FROM event_ledger)"
    return f"SELECT {EVENT_COLUMNS} FROM event_ledger UNION ALL ({departures_sql(event_ts_sql)})"


CLOSE_SINGLETON_TRIPS_SQL = departures_sql(f"TIMESTAMP '{NOW}'")


def close_trips_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target, close up to 50 single-event visits, refresh and return the changed rows."""
    store = clone_store(spark, data_dir, LEDGER)
    refresh.refresh_full(store)
    max_event_ts = (
        store.read(LEDGER).agg(F.max("event_ts")).first()[0] or INITIAL_CURSOR
    )
    set_cursor(store, ENTITY_STATE.cursor, max_event_ts)
    ingest.close_singleton_trips(store, max_event_ts + timedelta(seconds=1))
    merge_result = refresh.refresh_incremental(
        store, max_event_ts + timedelta(seconds=2)
    )
    return merge_result.changes.select(*STORED_STATE.columns)


CLOSE_TRIPS_AND_REFRESH_SQL = (
    f"({rebuild_sql(_closed_ledger_sql(1))}) EXCEPT ({rebuild_sql()})"
)


def full_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full lifecycle on a new store and return each step's row count."""
    return cycle.run_full_cycle(
        create_store(spark, data_dir), read_table(spark, data_dir, LEDGER)
    )


FULL_CYCLE_SQL = f"""
    WITH first AS ({rebuild_sql()}), last AS ({rebuild_sql(_closed_ledger_sql(3))}),
         onsite AS (SELECT count(*) FROM last WHERE departure_ts IS NULL)
    SELECT step_no::BIGINT AS step_no, job_name, row_count::BIGINT AS row_count FROM (VALUES
      (1, 'refresh_full', (SELECT count(*) FROM first)),
      (2, 'merge_all', (SELECT count(*) FROM first)),
      (3, 'merge_changed', 0),
      (4, 'merge_since', 0),
      (5, 'refresh_incremental', 0),
      (6, 'refresh_incremental', 0),
      (7, 'close_singleton_trips', (SELECT count(*) FROM ({CLOSE_SINGLETON_TRIPS_SQL}))),
      (8, 'refresh_incremental', (SELECT count(*) FROM (FROM last EXCEPT FROM first))),
      (9, 'onsite_count_stored', (FROM onsite)),
      (10, 'onsite_count_live', (FROM onsite)),
      (11, 'enqueue_where', (FROM onsite)),
      (12, 'drain_queue', 0),
      (13, 'enqueue_where', (FROM onsite)),
      (14, 'refresh_keys', 0)
    ) steps(step_no, job_name, row_count)
"""

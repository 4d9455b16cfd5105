"""Queries for late-arriving events and their impact on refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventstate.model import INITIAL_CURSOR, LEDGER, LOAD_RUNS, PARAMETERS, QUEUE
from eventstate.operators import lateness
from eventstate.plans.parameters import read_cursor
from eventstate.plans.views import ENTITY_STATE
from eventstate.queries.common import NOW
from eventstate.queries.integrity import CURSOR_SQL
from eventstate.queries.rules_sql import EVENT_COLUMNS
from eventstate.sources.tables import read_table

LOOKBACK_HOURS = [1, 6, 24, 72, 168, 720]


def load_delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's time of day, load delay in milliseconds and fixed-width log label."""
    return lateness.label_load_delays(read_table(spark, data_dir, LEDGER))


LOAD_DELAY_LABELS_SQL = f"""
    SELECT {EVENT_COLUMNS}, strftime(event_ts, '%H:%M:%S:%g') AS event_clock,
           date_diff('millisecond', event_ts, loaded_ts) AS delay_ms,
           printf('elapsed: %10d', delay_ms) AS delay_label
    FROM event_ledger
"""


def missed_by_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late events missed by scheduled refreshes and when, if ever, each was merged."""
    runs = read_table(spark, data_dir, LOAD_RUNS)
    return lateness.find_events_missed_by_cursor(
        read_table(spark, data_dir, LEDGER), runs
    )


MISSED_BY_CURSOR_SQL = f"""
    WITH runs AS (
      SELECT started_ts,
             lag(started_ts, 1, TIMESTAMP '{INITIAL_CURSOR}') OVER (ORDER BY started_ts) AS cursor_ts
      FROM (SELECT DISTINCT started_ts FROM load_runs WHERE finished_ts IS NOT NULL)
    ), merges AS (
      SELECT DISTINCT entity_id AS merged_id, started_ts AS merge_ts
      FROM event_ledger JOIN runs ON loaded_ts <= started_ts AND event_ts > cursor_ts
    ), missed AS (
      SELECT {EVENT_COLUMNS}, started_ts AS first_seen_ts
      FROM event_ledger ASOF JOIN runs ON loaded_ts <= started_ts WHERE event_ts <= cursor_ts
    )
    SELECT missed.*, min(merge_ts) AS merged_ts
    FROM missed LEFT JOIN merges ON merged_id = entity_id AND merge_ts >= first_seen_ts GROUP BY ALL
"""


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event coverage and queued entity counts for lookbacks from one hour to 30 days."""
    return lateness.compute_lookback_coverage(
        read_table(spark, data_dir, LEDGER), NOW, LOOKBACK_HOURS
    )


LOOKBACK_COVERAGE_SQL = " UNION ALL ".join(f"""
    SELECT {hours}::BIGINT AS lookback_hours, count(*) FILTER (late) AS uncovered_events,
           count(DISTINCT entity_id) FILTER (late) AS uncovered_entities,
           avg(if(late, 0, 1)) AS covered_share,
           count(DISTINCT entity_id) FILTER (event_ts >= TIMESTAMP '{NOW}' - INTERVAL {hours} HOUR)
             AS queued_entities
    FROM (SELECT *, loaded_ts > event_ts + INTERVAL {hours} HOUR AS late FROM event_ledger)
    """ for hours in LOOKBACK_HOURS)


def refresh_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refresh lag: cursor, latest event time, pending and missed work, queue depth."""
    cursor = read_cursor(read_table(spark, data_dir, PARAMETERS), ENTITY_STATE.cursor)
    ledger = read_table(spark, data_dir, LEDGER)
    queue = read_table(spark, data_dir, QUEUE)
    return lateness.summarize_refresh_backlog(ledger, queue, cursor)


REFRESH_BACKLOG_SQL = f"""
    WITH cursor AS ({CURSOR_SQL}), pending AS (FROM event_ledger WHERE event_ts > (FROM cursor))
    SELECT cursor_ts, (SELECT max(event_ts) FROM event_ledger) AS max_event_ts,
           (SELECT count(*) FROM pending) AS pending_events,
           (SELECT count(DISTINCT entity_id) FROM pending) AS pending_entities,
           (SELECT count(DISTINCT entity_id) FROM event_ledger ANTI JOIN pending USING (entity_id)
            WHERE loaded_ts > cursor_ts) AS passed_over_entities,
           (SELECT count(*) FROM refresh_queue) AS queue_depth
    FROM cursor
"""

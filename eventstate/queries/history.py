"""Point-in-time and historical state queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventstate.model import LEDGER
from eventstate.operators import history
from eventstate.plans.upkeep import STATE_SNAPSHOTS, backfill_snapshots
from eventstate.queries.common import clone_store
from eventstate.queries.rules_sql import state_sql
from eventstate.sources.tables import read_table

MONTH_STARTS = [datetime(2024, month, 1) for month in range(2, 8)]
LAST_CLOSING = datetime(2024, 6, 1)


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of every entity's state at the start of each month."""
    store = clone_store(spark, data_dir, LEDGER)
    backfill_snapshots(store, MONTH_STARTS)
    return store.read(STATE_SNAPSHOTS)


STATE_AS_OF_SQL = " UNION ALL ".join(f"""
    SELECT TIMESTAMP '{as_of_ts}' AS as_of_ts, *
    FROM ({state_sql(f"FROM event_ledger WHERE event_ts < '{as_of_ts}'")})
    """ for as_of_ts in MONTH_STARTS)


def state_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values of states at the last monthly close that late events restated."""
    return history.find_state_restatements(
        read_table(spark, data_dir, LEDGER), LAST_CLOSING
    )


_EVENTS_BEFORE_CLOSING_SQL = f"FROM event_ledger WHERE event_ts < '{LAST_CLOSING}'"
STATE_RESTATEMENTS_SQL = f"""
    SELECT entity_id, old.last_trip_id AS known_trip_id, old.arrival_ts AS known_arrival_ts,
           old.departure_ts AS known_departure_ts,
           new.last_trip_id, new.arrival_ts, new.departure_ts
    FROM ({state_sql(_EVENTS_BEFORE_CLOSING_SQL)}) new
    LEFT JOIN ({state_sql(f"{_EVENTS_BEFORE_CLOSING_SQL} AND loaded_ts < '{LAST_CLOSING}'")}) old
    USING (entity_id)
    WHERE old.last_trip_id IS DISTINCT FROM new.last_trip_id
       OR old.arrival_ts IS DISTINCT FROM new.arrival_ts
       OR old.departure_ts IS DISTINCT FROM new.departure_ts
"""


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each entity's state with its validity interval (SCD Type 2)."""
    return history.build_state_history(read_table(spark, data_dir, LEDGER))


STATE_HISTORY_SQL = """
    WITH scans AS (
      SELECT scan.entity_id, scan.event_type_id, scan.trip_id, scan.event_ts,
             coalesce(min(cancel.event_ts), 'infinity') AS voided_ts
      FROM event_ledger scan LEFT JOIN event_ledger cancel
        ON cancel.entity_id = scan.entity_id AND cancel.trip_id = scan.trip_id
       AND cancel.event_type_id = scan.event_type_id + 1 AND cancel.event_ts > scan.event_ts
      WHERE scan.event_type_id IN (1, 3) GROUP BY ALL
    ), arrived AS (
      SELECT i.entity_id, i.event_ts AS valid_from,
             max({'time': s.event_ts, 'trip': s.trip_id}) AS best
      FROM (SELECT DISTINCT entity_id, event_ts FROM event_ledger) i
      LEFT JOIN scans s ON s.entity_id = i.entity_id AND s.event_type_id = 1
                       AND s.event_ts <= i.event_ts AND i.event_ts < s.voided_ts
      GROUP BY ALL
    ), states AS (
      SELECT a.entity_id, valid_from, best.trip AS last_trip_id, best.time AS arrival_ts,
             max(s.event_ts) AS departure_ts
      FROM arrived a
      LEFT JOIN scans s ON s.entity_id = a.entity_id AND s.trip_id = best.trip
                       AND s.event_type_id = 3
                       AND s.event_ts <= valid_from AND valid_from < s.voided_ts
      GROUP BY ALL
    ), versions AS (
      SELECT * FROM states
      QUALIFY (last_trip_id, arrival_ts, departure_ts) IS DISTINCT FROM
              lag((last_trip_id, arrival_ts, departure_ts))
                OVER (PARTITION BY entity_id ORDER BY valid_from)
    )
    SELECT entity_id, valid_from,
           lead(valid_from) OVER (PARTITION BY entity_id ORDER BY valid_from) AS valid_to,
           last_trip_id, arrival_ts, departure_ts
    FROM versions
"""


def daily_onsite_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day and peak on-site counts for each day."""
    return history.compute_daily_onsite_count(read_table(spark, data_dir, LEDGER))


DAILY_ONSITE_COUNT_SQL = f"""
    WITH onsite AS (
      SELECT * FROM ({STATE_HISTORY_SQL}) WHERE arrival_ts IS NOT NULL AND departure_ts IS NULL
    ), moves AS (
      SELECT valid_from AS moment, 1 AS move FROM onsite
      UNION ALL SELECT valid_to, -1 FROM onsite WHERE valid_to IS NOT NULL
      UNION ALL
      SELECT unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY)), 0
      FROM event_ledger
    ), counts AS (
      SELECT moment, (sum(move) OVER (ORDER BY moment))::BIGINT AS present FROM moves
    )
    SELECT moment::DATE AS event_day, arg_max(present, moment) AS closing_count,
           max(present) AS peak_count
    FROM counts GROUP BY ALL
"""

"""Queries for the current state of each entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventstate.model import EVENT_KEY, EVENT_TYPES, LEDGER, STORED_STATE
from eventstate.operators import joins, merge, state
from eventstate.plans.setup import STATE_VIEW
from eventstate.queries.common import NOW
from eventstate.queries.rules_sql import (
    EVENT_COLUMNS,
    rebuild_sql,
    state_sql,
    visits_sql,
)
from eventstate.sources.tables import read_table

LONGEST_ONSITE_TOP = 100


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest state and register it as the temp view ``latest_state``."""
    state_df = state.latest_state(read_table(spark, data_dir, LEDGER))
    state_df.createOrReplaceTempView(STATE_VIEW)
    return state_df


LATEST_STATE_SQL = state_sql()


def latest_state_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's state, with one row per trip tied for the latest arrival."""
    return state.latest_state_all_ties(read_table(spark, data_dir, LEDGER))


LATEST_STATE_ALL_TIES_SQL = f"""
    SELECT s.entity_id, tied.trip_id AS last_trip_id, s.last_event_ts, s.arrival_ts, v.departure_ts
    FROM ({LATEST_STATE_SQL}) s
    LEFT JOIN event_ledger tied
      ON tied.entity_id = s.entity_id AND tied.event_type_id = 1 AND tied.event_ts = s.arrival_ts
    LEFT JOIN ({visits_sql()}) v ON v.entity_id = s.entity_id AND v.trip_id = tied.trip_id
"""


def latest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest uncancelled arrival and its trip."""
    return state.latest_arrival(read_table(spark, data_dir, LEDGER))


LATEST_ARRIVAL_SQL = (
    f"SELECT entity_id, last_trip_id, arrival_ts FROM ({rebuild_sql()})"
)


def latest_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest uncancelled departure per entity and trip."""
    return state.latest_departure(read_table(spark, data_dir, LEDGER))


LATEST_DEPARTURE_SQL = f"""
    SELECT entity_id, trip_id, departure_ts FROM ({visits_sql()}) WHERE departure_ts IS NOT NULL
"""


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest events, including ties, with their event type codes."""
    events_df = read_table(spark, data_dir, LEDGER).select(*EVENT_KEY)
    latest_df = joins.latest_per_key(events_df, ["entity_id"], "event_ts")
    event_types_df = read_table(spark, data_dir, EVENT_TYPES)
    return joins.lookup_join(latest_df, event_types_df, EVENT_TYPES.key, "left").select(
        *EVENT_KEY, "code"
    )


LATEST_PER_KEY_SQL = f"""
    SELECT {EVENT_COLUMNS}, code FROM event_ledger LEFT JOIN event_types USING (event_type_id)
    QUALIFY event_ts = max(event_ts) OVER (PARTITION BY entity_id)
"""


def onsite_count_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-site entities directly from the ledger."""
    return state.onsite_count(state.latest_state(read_table(spark, data_dir, LEDGER)))


ONSITE_SQL = f"SELECT * FROM ({rebuild_sql()}) WHERE departure_ts IS NULL"
ONSITE_COUNT_LIVE_SQL = f"SELECT count(*) AS onsite_count FROM ({ONSITE_SQL})"


def onsite_count_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-site entities from the target table, which may be stale."""
    return state.onsite_count(read_table(spark, data_dir, STORED_STATE))


ONSITE_COUNT_STORED_SQL = """
    SELECT count(*) AS onsite_count FROM stored_state WHERE departure_ts IS NULL
"""


def longest_onsite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 entities that have been on site the longest."""
    state_df = state.latest_state(read_table(spark, data_dir, LEDGER))
    return state.longest_onsite(state_df, NOW, LONGEST_ONSITE_TOP)


LONGEST_ONSITE_SQL = f"""
    SELECT row_number() OVER (ORDER BY arrival_ts, entity_id) AS rank_no,
           entity_id, last_trip_id, arrival_ts,
           date_diff('microsecond', arrival_ts, TIMESTAMP '{NOW}') / 3.6e9 AS onsite_hours
    FROM ({ONSITE_SQL}) QUALIFY rank_no <= {LONGEST_ONSITE_TOP}
"""


def drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the target with the ledger and report missing, extra, orphaned and stale rows."""
    state_df = state.latest_state(read_table(spark, data_dir, LEDGER))
    target_df = read_table(spark, data_dir, STORED_STATE)
    return merge.audit_drift(target_df, state_df, STORED_STATE, state.HAS_ARRIVAL)


DRIFT_AUDIT_SQL = f"""
    WITH compared AS (
      SELECT entity_id,
             concat_ws(',',
               if(old.last_trip_id IS DISTINCT FROM new.last_trip_id, 'last_trip_id', NULL),
               if(old.last_event_ts IS DISTINCT FROM new.last_event_ts, 'last_event_ts', NULL),
               if(old.arrival_ts IS DISTINCT FROM new.arrival_ts, 'arrival_ts', NULL),
               if(old.departure_ts IS DISTINCT FROM new.departure_ts, 'departure_ts', NULL)
             ) AS differing,
             CASE WHEN new.entity_id IS NULL THEN 'orphan'
                  WHEN old.entity_id IS NULL THEN if(new.arrival_ts IS NULL, NULL, 'missing')
                  WHEN new.arrival_ts IS NULL THEN 'extra'
                  WHEN differing != '' THEN 'stale' END AS drift_kind
      FROM stored_state old FULL JOIN ({LATEST_STATE_SQL}) new USING (entity_id)
    )
    SELECT entity_id, drift_kind, if(drift_kind = 'stale', differing, NULL) AS changed_columns
    FROM compared WHERE drift_kind IS NOT NULL
"""

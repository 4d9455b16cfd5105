"""Table maintenance queries: data corrections, compaction and file layouts."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.functions.times import shift_days, timestamp_lit
from eventstate.model import EVENT_TYPES, INBOX, LEDGER, QUEUE, STORED_STATE, VISIT_KEY
from eventstate.operators import activity
from eventstate.operators.intake import VALID, flag_invalid_events
from eventstate.operators.state import latest_state
from eventstate.plans import upkeep
from eventstate.plans.summaries import TRIP_SUMMARY, upsert_trip_summary
from eventstate.queries.common import NOW, clone_store
from eventstate.queries.rules_sql import EVENT_COLUMNS, LEDGER_AND_INBOX_SQL, state_sql
from eventstate.settings import get_shuffle_partitions
from eventstate.sources import layout
from eventstate.sources.scratch import new_scratch_path
from eventstate.sources.tables import read_table

MAX_OPEN_STAY_DAYS = 90
LAST_MONTH = datetime(2024, 6, 1)


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close stored stays that have been open for more than 90 days and return the target."""
    store = clone_store(spark, data_dir, STORED_STATE)
    now = timestamp_lit(NOW)
    is_overdue = F.isnull("departure_ts") & (
        F.col("arrival_ts") < shift_days(now, -MAX_OPEN_STAY_DAYS)
    )
    upkeep.update_where(
        store, STORED_STATE, is_overdue, {"departure_ts": now, "last_event_ts": now}
    )
    return store.read(STORED_STATE)


UPDATE_WHERE_SQL = f"""
    SELECT entity_id, last_trip_id, if(overdue, now, last_event_ts) AS last_event_ts, arrival_ts,
           if(overdue, now, departure_ts) AS departure_ts
    FROM (
      SELECT *, TIMESTAMP '{NOW}' AS now,
             departure_ts IS NULL AND arrival_ts < now - INTERVAL {MAX_OPEN_STAY_DAYS} DAY AS overdue
      FROM stored_state
    )
"""


def remove_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete target rows for entities with no ledger events and return the target."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE)
    upkeep.remove_orphans(store)
    return store.read(STORED_STATE)


REMOVE_ORPHANS_SQL = (
    "SELECT * FROM stored_state SEMI JOIN event_ledger USING (entity_id)"
)


def delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete target rows for entities in the refresh queue and return the target."""
    store = clone_store(spark, data_dir, STORED_STATE)
    upkeep.delete_keys(store, STORED_STATE, read_table(spark, data_dir, QUEUE))
    return store.read(STORED_STATE)


DELETE_KEYS_SQL = "SELECT * FROM stored_state ANTI JOIN refresh_queue USING (entity_id)"


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest event per entity, trip and event type."""
    store = clone_store(spark, data_dir, LEDGER)
    upkeep.compact_ledger(store)
    return store.read(upkeep.COMPACT_LEDGER)


COMPACT_LEDGER_SQL = """
    SELECT * FROM event_ledger
    QUALIFY event_ts = max(event_ts) OVER (PARTITION BY entity_id, trip_id, event_type_id)
"""


def consolidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ledger into files range-partitioned by visit and return it."""
    store = clone_store(spark, data_dir, LEDGER)
    upkeep.consolidate_files(store, LEDGER)
    return store.read(LEDGER)


CONSOLIDATE_FILES_SQL = "SELECT * FROM event_ledger"


def trip_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip summary from the ledger, upsert the valid inbox rows, and return it."""
    store = clone_store(spark, data_dir, LEDGER, EVENT_TYPES)
    upsert_trip_summary(store, store.read(LEDGER))
    flagged_inbox_df = flag_invalid_events(
        read_table(spark, data_dir, INBOX), store.read(EVENT_TYPES)
    )
    upsert_trip_summary(store, flagged_inbox_df.filter(VALID))
    return store.read(TRIP_SUMMARY)


TRIP_SUMMARY_UPSERT_SQL = f"""
    SELECT entity_id, trip_id,
           max(event_ts) FILTER (event_type_id = 1) AS last_arrive_ts,
           max(event_ts) FILTER (event_type_id = 2) AS last_cancel_arrive_ts,
           max(event_ts) FILTER (event_type_id = 3) AS last_leave_ts,
           max(event_ts) FILTER (event_type_id = 4) AS last_cancel_leave_ts,
           max(event_ts) AS last_event_ts
    FROM ({LEDGER_AND_INBOX_SQL}) GROUP BY ALL
"""


def layout_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger partitioned by event day and summarize daily activity from that copy."""
    by_day_df = layout.write_layout(clone_store(spark, data_dir, LEDGER), layout.BY_DAY)
    return activity.summarize_activity_by(by_day_df, "event_day")


LAYOUT_BY_DAY_SQL = """
    SELECT event_ts::DATE AS event_day, count(*) AS event_count,
           count(DISTINCT entity_id) AS entity_count,
           min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
    FROM event_ledger GROUP BY ALL
"""


def layout_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger sorted by entity and read the queued entities' histories from that copy."""
    by_entity_df = layout.write_layout(
        clone_store(spark, data_dir, LEDGER), layout.BY_ENTITY
    )
    return activity.get_numbered_histories(
        by_entity_df, read_table(spark, data_dir, QUEUE)
    )


LAYOUT_BY_ENTITY_SQL = f"""
    SELECT {EVENT_COLUMNS},
           row_number() OVER (PARTITION BY entity_id ORDER BY event_ts, event_type_id, trip_id)
             AS event_no
    FROM event_ledger JOIN refresh_queue USING (entity_id)
"""


def layout_by_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger sorted by trip and summarize activity per trip from that copy."""
    by_trip_df = layout.write_layout(
        clone_store(spark, data_dir, LEDGER), layout.BY_TRIP
    )
    trips_df = activity.summarize_activity_by(by_trip_df, "trip_id")
    return trips_df.select(
        "trip_id", "entity_count", "event_count", "first_event_ts", "last_event_ts"
    )


LAYOUT_BY_TRIP_SQL = """
    SELECT trip_id, count(DISTINCT entity_id) AS entity_count, count(*) AS event_count,
           min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
    FROM event_ledger GROUP BY ALL
"""


def layout_stored_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a time-sorted target copy and filter it to last month's arrivals and departures."""
    store = clone_store(spark, data_dir, STORED_STATE)
    by_stay_times_df = layout.write_layout(store, layout.BY_STAY_TIMES)
    return activity.filter_arrived_or_departed(by_stay_times_df, LAST_MONTH, NOW)


LAYOUT_STORED_STATE_SQL = f"""
    SELECT *, arrival_ts >= '{LAST_MONTH}' AND arrival_ts < '{NOW}' AS arrived,
           coalesce(departure_ts >= '{LAST_MONTH}' AND departure_ts < '{NOW}', false) AS departed
    FROM stored_state WHERE arrived OR departed
"""


def cluster_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger bucketed by visit and derive the state from it with one small shuffle."""
    table_name = f"ledger_by_visit_{uuid4().hex}"
    bucketed_df = layout.write_bucketed(
        read_table(spark, data_dir, LEDGER),
        table_name,
        path=new_scratch_path(spark, "bucketed"),
        bucket_by=VISIT_KEY,
        buckets=get_shuffle_partitions(spark),
    )
    spark.sql(
        f"DROP TABLE {table_name}"
    )  # The files remain and the plan retains the bucket spec.
    return latest_state(bucketed_df)


CLUSTER_LAYOUT_SQL = state_sql()

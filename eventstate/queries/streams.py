"""Streaming queries, each run until all available input files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventstate.model import (
    CSV_LINES,
    EVENT_KEY,
    EVENT_TYPES,
    INBOX,
    LEDGER,
    QUEUE,
    STORED_STATE,
)
from eventstate.queries.common import queue_with_new_key_flag, clone_store
from eventstate.queries.loading import PARSED_CSV_SQL
from eventstate.queries.queue import queue_after_enqueue_sql
from eventstate.queries.rules_sql import (
    EVENT_COLUMNS,
    LEDGER_AND_INBOX_SQL,
    VALID_INBOX_SQL,
    merge_sql,
    state_sql,
    target_sql,
)
from eventstate.sources.tables import read_parquet, stream_table
from eventstate.streaming import feeds, state


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV export lines into an empty ledger and return line counts per file."""
    store = clone_store(spark, data_dir, EVENT_TYPES)
    feeds.stream_load_files(
        store, stream_table(spark, data_dir, CSV_LINES)
    ).awaitTermination()
    return feeds.loaded_files(store)


STREAM_LOAD_FILES_SQL = f"""
    SELECT file_name, count(*) FILTER (is_good) AS good_lines,
           count(*) FILTER (NOT is_good) AS bad_lines,
           max(event_ts) FILTER (is_good) AS last_event_ts
    FROM ({PARSED_CSV_SQL}) GROUP BY ALL
"""


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox into the ledger and return the newly appended events."""
    store = clone_store(spark, data_dir, LEDGER, EVENT_TYPES)
    initial_snapshot = store.snapshot()
    feeds.stream_ingest(store, stream_table(spark, data_dir, INBOX)).awaitTermination()
    new_paths = store.snapshot().paths_since(initial_snapshot, LEDGER)
    return read_parquet(spark, LEDGER.schema, new_paths).select(*EVENT_KEY)


STREAM_INGEST_SQL = f"""
    SELECT {EVENT_COLUMNS} FROM ({VALID_INBOX_SQL}) EXCEPT SELECT {EVENT_COLUMNS} FROM event_ledger
"""


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox into the ledger, merging each micro-batch's entities; return the target."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, EVENT_TYPES)
    feeds.stream_refresh(store, stream_table(spark, data_dir, INBOX)).awaitTermination()
    return store.read(STORED_STATE)


STREAM_REFRESH_SQL = target_sql(
    merge_sql(f"SELECT entity_id FROM ({VALID_INBOX_SQL})", events=LEDGER_AND_INBOX_SQL)
)


def stream_enqueue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream entity IDs from the inbox into the refresh queue and return the queue."""
    store = clone_store(spark, data_dir, QUEUE, EVENT_TYPES)
    feeds.stream_enqueue(store, stream_table(spark, data_dir, INBOX)).awaitTermination()
    return queue_with_new_key_flag(store)


STREAM_ENQUEUE_SQL = queue_after_enqueue_sql(VALID_INBOX_SQL)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and compute the latest state of each entity."""
    store = clone_store(spark, data_dir)
    state.stream_latest_state(
        store, stream_table(spark, data_dir, LEDGER)
    ).awaitTermination()
    return store.read(state.STREAMED_STATE).select(*STORED_STATE.columns)


STREAM_LATEST_STATE_SQL = state_sql()


def stream_onsite_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and count entities that are on site, have departed or have no arrival."""
    store = clone_store(spark, data_dir)
    state.stream_onsite_count(
        store, stream_table(spark, data_dir, LEDGER)
    ).awaitTermination()
    return store.read(state.PRESENCE_COUNTS)


STREAM_ONSITE_COUNT_SQL = f"""
    SELECT count(arrival_ts) - count(departure_ts) AS onsite_count,
           count(departure_ts) AS departed_count, count(*) - count(arrival_ts) AS no_arrival_count
    FROM ({state_sql()})
"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and count total and late-arriving events per hour and event type."""
    store = clone_store(spark, data_dir)
    state.stream_hourly_activity(
        store, stream_table(spark, data_dir, LEDGER)
    ).awaitTermination()
    return store.read(state.HOURLY_ACTIVITY)


STREAM_HOURLY_ACTIVITY_SQL = """
    SELECT date_trunc('hour', event_ts) AS hour_start, event_type_id, count(*) AS event_count,
           count(*) FILTER (loaded_ts > event_ts + INTERVAL 1 DAY) AS late_count
    FROM event_ledger GROUP BY ALL
"""

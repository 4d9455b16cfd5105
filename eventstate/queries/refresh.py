"""Queries that refresh the target table using full, incremental and key-based strategies."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.functions.times import timestamp_lit
from eventstate.model import INITIAL_CURSOR, LEDGER, PARAMETERS, QUEUE, STORED_STATE
from eventstate.operators.integrity import ConstraintError
from eventstate.operators.state import latest_state_all_ties
from eventstate.plans import refresh, strategies
from eventstate.plans.drills import FailurePoint, run_with_failures
from eventstate.plans.merging import CHANGE_NO, change_feed
from eventstate.plans.parameters import read_cursor, set_cursor
from eventstate.plans.views import ENTITY_STATE
from eventstate.queries.common import (
    LAST_WEEK,
    NOW,
    target_with_merge_actions,
    union_all,
    clone_store,
)
from eventstate.queries.integrity import CURSOR_SQL
from eventstate.queries.rules_sql import merge_sql, rebuild_sql, state_sql, target_sql
from eventstate.queries.state import LATEST_STATE_ALL_TIES_SQL
from eventstate.sources.store import Snapshot

LAST_LOAD_TIME = datetime(2024, 6, 28)
DAILY_STARTS = [NOW - timedelta(days=days) for days in range(6, -1, -1)]


def _with_cursor(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    cursor = read_cursor(snapshot.read(PARAMETERS), ENTITY_STATE.cursor)
    return df.withColumn("cursor_ts", timestamp_lit(cursor))


def refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the target from the full ledger and return it."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE)
    refresh.refresh_full(store)
    return store.read(STORED_STATE)


REFRESH_FULL_SQL = rebuild_sql()


def merge_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all entities, updating every matched row; return the target with merge actions."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE)
    return target_with_merge_actions(store, refresh.merge_all(store))


MERGE_ALL_SQL = merge_sql(when_equal="update")


def merge_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all entities, skipping unchanged rows; return the target with merge actions."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE)
    return target_with_merge_actions(store, refresh.merge_changed(store))


MERGE_CHANGED_SQL = merge_sql()


def merge_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge entities with an event in the last week; return the target with merge actions."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE)
    return target_with_merge_actions(store, refresh.merge_since(store, LAST_WEEK))


_LAST_WEEKS_ENTITIES_SQL = (
    f"SELECT entity_id FROM event_ledger WHERE event_ts > '{LAST_WEEK}'"
)
MERGE_SINCE_SQL = merge_sql(_LAST_WEEKS_ENTITIES_SQL)


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh incrementally from the stored cursor; return the target with the new cursor."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, PARAMETERS)
    refresh.refresh_incremental(store, NOW)
    snapshot = store.snapshot()
    return _with_cursor(snapshot.read(STORED_STATE), snapshot)


_PENDING_ENTITIES_SQL = (
    f"SELECT entity_id FROM event_ledger WHERE event_ts > ({CURSOR_SQL})"
)
REFRESH_INCREMENTAL_SQL = f"""
    SELECT *, TIMESTAMP '{NOW}' AS cursor_ts FROM ({target_sql(merge_sql(_PENDING_ENTITIES_SQL))})
"""


def refresh_by_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge entities with rows loaded in the last three days, regardless of event time."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE)
    set_cursor(store, refresh.LOAD_TIME_CURSOR, LAST_LOAD_TIME)
    return target_with_merge_actions(store, refresh.refresh_by_load_time(store))


REFRESH_BY_LOAD_TIME_SQL = merge_sql(
    f"SELECT entity_id FROM event_ledger WHERE loaded_ts > '{LAST_LOAD_TIME}'"
)


def refresh_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the queued entity with the lowest ID; return the target with merge actions."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, QUEUE)
    min_entity_id = store.read(QUEUE).agg(F.min("entity_id")).first()[0]
    return target_with_merge_actions(store, refresh.refresh_key(store, min_entity_id))


REFRESH_KEY_SQL = merge_sql("SELECT min(entity_id) FROM refresh_queue")


def refresh_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all queued entities in one batch; return the target with merge actions."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, QUEUE)
    return target_with_merge_actions(store, refresh.refresh_keys(store))


REFRESH_KEYS_SQL = merge_sql("SELECT entity_id FROM refresh_queue")


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail an incremental refresh just before commit, rerun it twice, and report each attempt."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE)
    set_cursor(store, ENTITY_STATE.cursor, LAST_WEEK)
    job = partial(refresh.refresh_incremental, now=NOW)
    attempts = run_with_failures(
        store,
        job,
        [FailurePoint.BEFORE_PUBLISHING, FailurePoint.NEVER, FailurePoint.NEVER],
    )
    return union_all(
        _with_cursor(report_df, snapshot) for snapshot, report_df in attempts
    )


def attempts_sql(merge_query: str) -> str:
    """Build SQL reporting three merge attempts, of which only the second changes the target."""
    count_exprs = (
        "count(*) AS target_rows, count(*) FILTER (departure_ts IS NULL) AS onsite_rows"
    )
    return f"""
        WITH merged AS ({merge_query}), written AS ({target_sql("FROM merged")})
        SELECT 1::BIGINT AS attempt_no, {count_exprs}, 0 AS changed_rows FROM stored_state
        UNION ALL
        SELECT 2, {count_exprs}, (SELECT count(*) FROM merged WHERE merge_action != 'none') FROM written
        UNION ALL
        SELECT 3, {count_exprs}, 0 FROM written
    """


REFRESH_RESTART_SQL = f"""
    SELECT *, if(attempt_no = 1, TIMESTAMP '{LAST_WEEK}', TIMESTAMP '{NOW}') AS cursor_ts
    FROM ({attempts_sql(MERGE_SINCE_SQL)})
"""


def scheduled_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty target with a week of daily incremental runs; return the change feed."""
    store = clone_store(spark, data_dir, LEDGER)
    refresh.catch_up_schedule(store, DAILY_STARTS)
    return change_feed(store, STORED_STATE).drop(CHANGE_NO)


def schedule_sql(start_times: list[datetime], ledger: str = "event_ledger") -> str:
    """Build the CTEs ``merge_<n>`` and ``target_<n>`` for each scheduled refresh."""
    ctes = [f"target_0 AS ({rebuild_sql()} AND false)"]
    for run_no, (cursor, start) in enumerate(
        pairwise([INITIAL_CURSOR, *start_times]), start=1
    ):
        loaded_events = f"FROM {ledger} WHERE loaded_ts <= '{start}'"
        keys = f"SELECT entity_id {loaded_events} AND event_ts > '{cursor}'"
        merge_query = merge_sql(keys, f"FROM target_{run_no - 1}", loaded_events)
        ctes.append(f"merge_{run_no} AS MATERIALIZED ({merge_query})")
        ctes.append(
            f"target_{run_no} AS MATERIALIZED ({target_sql(f'FROM merge_{run_no}')})"
        )
    return ", ".join(ctes)


_DAILY_MERGES_SQL = " UNION ALL ".join(
    f"SELECT TIMESTAMP '{start}' AS run_ts, * FROM merge_{run_no}"
    for run_no, start in enumerate(DAILY_STARTS, start=1)
)
SCHEDULED_REFRESH_RUNS_SQL = f"""
    WITH {schedule_sql(DAILY_STARTS)} FROM ({_DAILY_MERGES_SQL}) WHERE merge_action != 'none'
"""


def merge_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to merge the state with ties included, and report duplicate merge keys."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE)
    view_with_ties = replace(ENTITY_STATE, derive=latest_state_all_ties, unique=False)
    try:
        refresh.merge_changed(store, view_with_ties)
        violations_df = store.read(STORED_STATE).filter(F.lit(False))
    except ConstraintError as exc:
        violations_df = exc.violations
    return violations_df.groupBy("entity_id", "arrival_ts").agg(
        F.count("*").alias("source_rows"),
        F.min("last_trip_id").alias("lowest_trip_id"),
        F.max("last_trip_id").alias("highest_trip_id"),
    )


MERGE_KEY_GUARD_SQL = f"""
    SELECT entity_id, arrival_ts, count(*) AS source_rows,
           min(last_trip_id) AS lowest_trip_id, max(last_trip_id) AS highest_trip_id
    FROM ({LATEST_STATE_ALL_TIES_SQL}) GROUP BY ALL HAVING count(*) > 1
"""


def refresh_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run four merge strategies, counting inserted, updated, deleted and unaffected rows."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, QUEUE)
    return strategies.preview_strategies(store.snapshot(), LAST_WEEK)


def _stats_sql(strategy: str, keys: str, when_equal: str = "unchanged") -> str:
    return f"""
        SELECT '{strategy}' AS strategy,
               count(*) FILTER (merge_action = 'insert') AS inserted,
               count(*) FILTER (merge_action = 'update') AS updated,
               count(*) FILTER (merge_action = 'delete') AS deleted,
               count(*) FILTER (merge_action = 'unchanged') AS unchanged,
               (SELECT count(*) FROM ({state_sql()}) ANTI JOIN stored_state USING (entity_id)
                WHERE arrival_ts IS NULL AND entity_id IN ({keys})) AS skipped,
               count(*) FILTER (merge_action = 'none') AS kept,
               inserted + updated + deleted AS affected
        FROM ({merge_sql(keys, when_equal=when_equal)})
    """


REFRESH_STATS_SQL = " UNION ALL ".join(
    [
        _stats_sql(
            "merge_all", "SELECT entity_id FROM event_ledger", when_equal="update"
        ),
        _stats_sql("merge_changed", "SELECT entity_id FROM event_ledger"),
        _stats_sql("merge_since", _LAST_WEEKS_ENTITIES_SQL),
        _stats_sql("refresh_keys", "SELECT entity_id FROM refresh_queue"),
    ]
)


def time_refresh_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each refresh strategy and both on-site count queries on the dataset."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, QUEUE)
    return strategies.benchmark_strategies(store.snapshot(), LAST_WEEK)

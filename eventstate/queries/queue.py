"""Queries that populate and drain the refresh queue."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.model import DEFAULT_LOOKBACK, LEDGER, QUEUE, STORED_STATE
from eventstate.operators.merge import ACTION, NONE
from eventstate.operators.state import ON_SITE
from eventstate.plans import queue
from eventstate.plans.drills import FailurePoint, run_with_failures
from eventstate.queries.common import (
    NOW,
    queue_with_new_key_flag,
    target_with_merge_actions,
    union_all,
    clone_store,
)
from eventstate.queries.refresh import REFRESH_KEYS_SQL, attempts_sql
from eventstate.queries.rules_sql import merge_sql, target_sql
from eventstate.queries.state import ONSITE_SQL

QUEUE_PARTS = 4


def _with_queue_depth(df: DataFrame, depth: int) -> DataFrame:
    return df.withColumn("queue_depth", F.lit(depth).cast("bigint"))


def queue_after_enqueue_sql(source_query: str) -> str:
    """Build SQL for the queue contents after enqueuing the entities in ``source_query``."""
    return f"""
        SELECT entity_id, false AS newly_queued FROM refresh_queue
        UNION SELECT entity_id, true FROM ({source_query}) ANTI JOIN refresh_queue USING (entity_id)
    """


def enqueue_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue entities with events at most one day old and return the queue."""
    store = clone_store(spark, data_dir, LEDGER, QUEUE)
    queue.enqueue_since(store, now=NOW)
    return queue_with_new_key_flag(store)


ENQUEUE_SINCE_SQL = queue_after_enqueue_sql(
    f"FROM event_ledger WHERE event_ts >= '{NOW - DEFAULT_LOOKBACK}'"
)


def enqueue_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the on-site entities and return the queue."""
    store = clone_store(spark, data_dir, LEDGER, QUEUE)
    queue.enqueue_where(store, ON_SITE)
    return queue_with_new_key_flag(store)


ENQUEUE_WHERE_SQL = queue_after_enqueue_sql(ONSITE_SQL)


def drain_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue and return the target with the remaining queue depth."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, QUEUE)
    remaining_depth = queue.drain_queue(store).left
    return _with_queue_depth(store.read(STORED_STATE), remaining_depth)


DRAIN_QUEUE_SQL = (
    f"SELECT *, 0::BIGINT AS queue_depth FROM ({target_sql(REFRESH_KEYS_SQL)})"
)


def refresh_queued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue entities with a one-day lookback, drain the queue and report its pre-drain depth."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, QUEUE)
    drain_result = queue.refresh_queued(store, now=NOW)
    return _with_queue_depth(
        target_with_merge_actions(store, drain_result.merge), drain_result.taken.size
    )


REFRESH_QUEUED_SQL = f"""
    SELECT *, (SELECT count(*) FROM ({ENQUEUE_SINCE_SQL})) AS queue_depth
    FROM ({merge_sql(f"SELECT entity_id FROM ({ENQUEUE_SINCE_SQL})")})
"""


def refresh_onsite_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all on-site entities to an empty queue, drain it and return the target."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE)
    queue.enqueue_where(store, ON_SITE)
    queue.drain_queue(store)
    return store.read(STORED_STATE)


REFRESH_ONSITE_QUEUE_SQL = target_sql(
    merge_sql(f"SELECT entity_id FROM ({ONSITE_SQL})")
)


def drain_queue_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue with injected failures and report each attempt.

    The worker fails once before and once after publishing the target, then runs to completion.
    """
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, QUEUE)
    failure_points = [
        FailurePoint.BEFORE_PUBLISHING,
        FailurePoint.AFTER_PUBLISHING,
        FailurePoint.NEVER,
    ]
    return union_all(
        _with_queue_depth(report, snapshot.read(QUEUE).count())
        for snapshot, report in run_with_failures(
            store, queue.drain_queue, failure_points
        )
    )


DRAIN_QUEUE_RESTART_SQL = f"""
    SELECT *, if(attempt_no = 3, 0, (SELECT count(*) FROM refresh_queue)) AS queue_depth
    FROM ({attempts_sql(REFRESH_KEYS_SQL)})
"""


def drain_queue_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue in up to four batches and return each key's round number and merge action."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, QUEUE)
    batch_size = max(ceil(store.read(QUEUE).count() / QUEUE_PARTS), 1)
    drain_results = queue.drain_queue_in_rounds(store, batch_size)
    dequeued_keys = union_all(
        result.taken.keys.withColumn("round_no", F.lit(round_no).cast("bigint"))
        for round_no, result in enumerate(drain_results, start=1)
    )
    actions = union_all(
        result.merge.changes.select("entity_id", ACTION) for result in drain_results
    )
    return dequeued_keys.join(actions, "entity_id", "left").fillna({ACTION: NONE})


DRAIN_QUEUE_IN_ROUNDS_SQL = f"""
    SELECT entity_id,
           ceil(row_number() OVER (ORDER BY entity_id)
                / ceil(count(*) OVER () / {QUEUE_PARTS}))::BIGINT AS round_no,
           coalesce(merge_action, 'none') AS merge_action
    FROM refresh_queue LEFT JOIN ({REFRESH_KEYS_SQL}) USING (entity_id)
"""

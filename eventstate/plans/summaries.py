"""Incremental state updates from new events only, using a per-visit summary table.

All other refresh strategies read the history of the changed entities. A visit summary holds all
the history needed to derive the state, and new events can only advance its timestamps.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame

from eventstate.model import BIGINT, DERIVED, TIME, VISIT_KEY, Table
from eventstate.operators.keys import KeySet
from eventstate.operators.merge import ALWAYS
from eventstate.operators.state import (
    LATEST_BY_TYPE,
    SUMMARY_TIMES,
    combine_summary_value,
    state_from_summaries,
    visit_summaries,
)
from eventstate.plans.merging import MergeResult, merge_rows
from eventstate.settings import bounded_tasks
from eventstate.sources.scratch import Staged
from eventstate.sources.store import Run, Store

TRIP_SUMMARY = Table(
    "trip_summary",
    DERIVED,
    {**dict.fromkeys(VISIT_KEY, BIGINT), **dict.fromkeys(SUMMARY_TIMES, TIME)},
    key=VISIT_KEY,
    optional=tuple(LATEST_BY_TYPE),
    sort_by=VISIT_KEY,
)


def with_event_count(table: Table, name: str) -> Table:
    """Copy a table definition and add ``event_count``, which requires exactly-once delivery."""
    return replace(table, name=name, types={**table.types, "event_count": BIGINT})


def upsert_summary(run: Run, summary_table: Table, events_df: DataFrame) -> int:
    """Upsert aggregated events into the summary table and return the number of affected rows."""
    updates_df = visit_summaries(events_df).select(*summary_table.columns)
    if not run.paths(summary_table):
        return run.replace(summary_table, updates_df).size
    with Staged(updates_df) as staged:
        visit_keys = KeySet(staged.rows.select(*VISIT_KEY), staged.size)
        result = merge_rows(
            run,
            summary_table,
            staged.rows,
            scope=visit_keys,
            combine=combine_summary_value,
        )
    return result.affected


def upsert_trip_summary(store: Store, events_df: DataFrame) -> int:
    """Upsert valid events into ``TRIP_SUMMARY``. Calls are idempotent and order-independent."""
    with store.run("upsert_trip_summary") as run, _size_shuffle_partitions(
        run, TRIP_SUMMARY, events_df
    ):
        return upsert_summary(run, TRIP_SUMMARY, events_df)


def update_state_from_summary(
    run: Run,
    summary_table: Table,
    state_table: Table,
    events_df: DataFrame,
    live: str = ALWAYS,
) -> MergeResult:
    """Upsert the summary, then merge each affected entity's state from all its visit summaries."""
    is_initial_load = not run.paths(summary_table)
    with _size_shuffle_partitions(run, summary_table, events_df):
        upsert_summary(run, summary_table, events_df)
        if is_initial_load:
            return merge_rows(
                run, state_table, state_from_summaries(run.read(summary_table)), live
            )
        with KeySet.staged(events_df.select("entity_id")) as entity_keys:
            states_df = entity_keys.restrict(
                run.read(summary_table), state_from_summaries
            )
            return merge_rows(run, state_table, states_df, live, entity_keys)


def _size_shuffle_partitions(
    run: Run, summary_table: Table, events_df: DataFrame
) -> AbstractContextManager[None]:
    """Size shuffle partitions for the incoming events plus the existing visits.

    This applies to both sessions because a streaming micro-batch has its own SparkSession.
    """
    visit_count = run.read(summary_table).count() if run.paths(summary_table) else 0
    return bounded_tasks(
        events_df.count() + visit_count, run.spark, events_df.sparkSession
    )

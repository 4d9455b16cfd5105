"""Refresh strategies for a target table, from a full rebuild to a single-key merge."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.functions.times import timestamp_lit
from eventstate.model import DEFAULT_LOOKBACK, PARAMETERS
from eventstate.operators.keys import KeySet
from eventstate.operators.merge import ACTION, INSERT, delete_keys
from eventstate.plans.merging import (
    MergeResult,
    current_rows,
    derive_rows,
    merge_affected_keys,
    merge_rows,
    merge_view,
    write_changes,
)
from eventstate.plans.parameters import read_cursor, write_cursor
from eventstate.plans.views import ENTITY_STATE, View
from eventstate.settings import bounded_tasks
from eventstate.sources.access import append_rows, read_by_time, replace_rows
from eventstate.sources.scratch import Staged
from eventstate.sources.store import Run, Snapshot, Store
from eventstate.sources.tables import estimated_rows, create_dataframe

LOAD_TIME_CURSOR = "last_loaded_ts"
RUNS_PER_SCAN = 32


def refresh_full(store: Store, view: View = ENTITY_STATE) -> int:
    """Rebuild the target from the full source and return the number of rows written.

    Unlike the merge strategies, this also drops keys that no longer exist in the source.
    """
    with store.run("refresh_full") as run:
        live_df = current_rows(run, view).filter(view.live)
        run.counts["written"] = replace_rows(run, view.target, live_df).size
    return run.counts["written"]


def merge_all(store: Store, view: View = ENTITY_STATE) -> MergeResult:
    """Merge all keys, rewriting matched live rows even if their values are unchanged."""
    with store.run("merge_all") as run:
        return merge_view(run, view, rewrite_equal=True)


def merge_changed(
    store: Store, view: View = ENTITY_STATE, now: datetime | None = None
) -> MergeResult:
    """Merge all keys, modifying only rows that differ. Nothing is committed if none differ."""
    with store.run("merge_changed", now) as run:
        return merge_view(run, view)


def insert_missing(store: Store, view: View = ENTITY_STATE) -> MergeResult:
    """Insert live keys missing from the target without modifying existing rows or files."""
    with store.run("insert_missing") as run:
        derived_df = derive_rows(view, run.read(view.source))
        missing_df = delete_keys(derived_df, run.read(view.target), view.key).filter(
            view.live
        )
        return write_changes(
            run, view.target, missing_df.withColumn(ACTION, F.lit(INSERT))
        )


def merge_since(
    store: Store, since: datetime, view: View = ENTITY_STATE
) -> MergeResult:
    """Merge keys that have a source row with an event time strictly after ``since``."""
    with store.run("merge_since") as run:
        recent_df = read_by_time(run, view.source, view.time, since)
        return merge_affected_keys(
            run, view, recent_df.filter(F.col(view.time) > timestamp_lit(since))
        )


def refresh_key(store: Store, key: object, view: View = ENTITY_STATE) -> MergeResult:
    """Merge a single key, given as a scalar or as a tuple for a composite key."""
    key_values = key if isinstance(key, tuple) else (key,)
    keys = KeySet(
        create_dataframe(store.spark, [key_values], view.queue.schema), size=1
    )
    with store.run("refresh_key") as run:
        return merge_view(run, view, keys)


def refresh_keys(store: Store, view: View = ENTITY_STATE) -> MergeResult:
    """Merge all queued keys in one batch without dequeuing them."""
    with store.run("refresh_keys") as run:
        return merge_view(run, view, KeySet.counted(run.read(view.queue)))


def append_and_merge(
    store: Store, df: DataFrame, view: View = ENTITY_STATE
) -> MergeResult:
    """Append rows to the view's source without deduplication and merge their keys in one run."""
    with store.run("append_and_merge") as run:
        appended = append_rows(run, view.source, df)
        return merge_affected_keys(run, view, run.read(view.source, appended.paths))


def refresh_incremental(
    store: Store, now: datetime | None = None, view: View = ENTITY_STATE
) -> MergeResult:
    """Run the scheduled load: merge keys with events after the cursor, then set it to ``now``.

    A late row, loaded after the cursor has passed its event time, is missed until its key gets a
    newer row. Use :func:`repair_late_events` or :func:`refresh_by_load_time` to handle late data.
    """
    with store.run("refresh_incremental", now) as run:
        return _merge_from_cursor(run, view)


def refresh_by_load_time(
    store: Store,
    view: View = ENTITY_STATE,
    load_time_col: str = "loaded_ts",
    cursor_name: str = LOAD_TIME_CURSOR,
) -> MergeResult:
    """Merge keys with rows loaded after a separate load-time cursor, regardless of event time.

    The cursor advances to the latest load time seen and is unchanged if there are no new rows.
    """
    with store.run("refresh_by_load_time") as run:
        cursor = read_cursor(run.read(PARAMETERS), cursor_name)
        recent_df = run.read(view.source).filter(
            F.col(load_time_col) > timestamp_lit(cursor)
        )
        with Staged(
            recent_df.groupBy(*view.key).agg(F.max(load_time_col).alias(load_time_col))
        ) as staged:
            result = merge_view(
                run, view, KeySet(staged.rows.drop(load_time_col), staged.size)
            )
            if staged.size:
                write_cursor(
                    run, cursor_name, staged.rows.agg(F.max(load_time_col)).first()[0]
                )
    return result


def repair_late_events(
    store: Store,
    now: datetime | None = None,
    lookback: timedelta = DEFAULT_LOOKBACK,
    view: View = ENTITY_STATE,
) -> MergeResult:
    """Reprocess every key with an event time at or after ``now - lookback``.

    This picks up late rows in the lookback window that the cursor skipped. The cursor is unchanged.
    """
    with store.run("repair_late_events", now) as run:
        start = run.started - lookback
        recent_df = read_by_time(run, view.source, view.time, start)
        return merge_affected_keys(
            run, view, recent_df.filter(F.col(view.time) >= timestamp_lit(start))
        )


def catch_up_schedule(
    store: Store,
    start_times: Iterable[datetime],
    view: View = ENTITY_STATE,
    load_time_col: str = "loaded_ts",
) -> dict[datetime, MergeResult]:
    """Backfill the runs scheduled after the cursor, in chronological order.

    Each run sees only the rows loaded by its start time, so the change feed matches what on-time
    runs would have produced. Each run commits separately. If the view supports ``derive_runs``,
    the source is scanned once per batch of ``RUNS_PER_SCAN`` runs.
    """
    clock, results = store.snapshot().clock, {}
    pending = sorted(set(map(clock.read, start_times)))
    while True:
        snapshot = store.snapshot()
        cursor = read_cursor(snapshot.read(PARAMETERS), view.cursor)
        batch = [start for start in pending if start > cursor][:RUNS_PER_SCAN]
        if not batch:
            return results
        if view.derive_runs and len(batch) > 1:
            results |= _run_refreshes_with_shared_scan(
                store, snapshot, view, [cursor, *batch], load_time_col
            )
        else:
            with store.run("refresh_incremental", batch[0]) as run:
                results[batch[0]] = _merge_from_cursor(run, view, load_time_col)


def _run_refreshes_with_shared_scan(
    store: Store,
    snapshot: Snapshot,
    view: View,
    cursors: list[datetime],
    load_time_col: str,
) -> dict[datetime, MergeResult]:
    """Refresh each cursor interval from one scan, or rescan per run if the source has changed."""
    periods = [
        (snapshot.clock.earliest_after(cursor), start)
        for cursor, start in pairwise(cursors)
    ]
    source_df = snapshot.read(view.source)
    results = {}
    with (
        bounded_tasks(estimated_rows(source_df), store.spark),
        Staged(view.derive_runs(source_df, periods, load_time_col)) as derived,
    ):
        row_counts = dict(derived.rows.groupBy("run_no").count().collect())
        for run_no, (_, start) in enumerate(periods):
            with store.run("refresh_incremental", start) as run:
                if run.paths(view.source) != snapshot.paths(view.source):
                    results[start] = _merge_from_cursor(run, view, load_time_col)
                    continue
                run_df = derived.rows.filter(F.col("run_no") == run_no)
                keys = KeySet(run_df.select(*view.key), row_counts.get(run_no, 0))
                results[start] = merge_rows(run, view.target, run_df, view.live, keys)
                write_cursor(run, view.cursor, start)
    return results


def _merge_from_cursor(
    run: Run, view: View, load_time_col: str | None = None
) -> MergeResult:
    """Merge incrementally. With ``load_time_col``, read only rows loaded by the run's start."""
    is_visible = (
        F.col(load_time_col) <= timestamp_lit(run.started)
        if load_time_col
        else F.lit(True)
    )
    since = run.base.clock.earliest_after(
        read_cursor(run.read(PARAMETERS), view.cursor)
    )
    is_recent = F.col(view.time) > timestamp_lit(since)
    recent_df = read_by_time(run, view.source, view.time, since).filter(
        is_visible & is_recent
    )
    with KeySet.staged(recent_df.select(*view.key)) as keys:
        if load_time_col:
            derived_df = derive_rows(
                view, run.read(view.source).filter(is_visible), keys
            )
        else:
            derived_df = current_rows(run, view, keys)
        result = merge_rows(run, view.target, derived_df, view.live, keys)
    write_cursor(run, view.cursor, run.started)
    return result

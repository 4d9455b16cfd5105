"""Queue-based refresh, where the queue is a set of keys waiting to be merged.

Keys are dequeued only after the target is published. If a worker fails in between, the next worker
reprocesses those keys, which is safe because the merge is idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate.functions.times import timestamp_lit
from eventstate.model import DEFAULT_LOOKBACK
from eventstate.operators.keys import KeySet
from eventstate.operators.merge import (
    classify_changes,
    delete_keys,
    filter_effective_changes,
)
from eventstate.operators.ordered import assign_identity, take_first_rows
from eventstate.plans.merging import MergeResult, derive_rows, merge_rows, merge_view
from eventstate.plans.views import ENTITY_STATE, View
from eventstate.sources.access import read_by_time
from eventstate.sources.scratch import Staged
from eventstate.sources.store import Run, Snapshot, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DrainResult:
    """The processed keys, their merge result, and the number of keys still queued."""

    taken: KeySet
    merge: MergeResult
    left: int


@dataclass(frozen=True)
class RefillResult:
    """The start of the lookback window and the queue depth after a refill."""

    start: datetime
    depth: int


def enqueue_new_keys(run: Run, view: View, rows: DataFrame) -> int:
    """Enqueue the keys in ``rows`` that are not already queued and return the number added."""
    run.rely_on(view.queue)
    keys = rows.select(*view.key).dropna().distinct()
    added_count = run.append(
        view.queue, delete_keys(keys, run.read(view.queue), view.key)
    ).size
    run.counts["queued"] += added_count
    return added_count


def enqueue_since(
    store: Store,
    start: datetime | None = None,
    now: datetime | None = None,
    view: View = ENTITY_STATE,
) -> int:
    """Enqueue keys with a source row at or after ``start`` (default: one day before ``now``)."""
    with store.run("enqueue_since", now) as run:
        start = start or run.started - DEFAULT_LOOKBACK
        recent = read_by_time(run, view.source, view.time, start)
        return enqueue_new_keys(
            run, view, recent.filter(F.col(view.time) >= timestamp_lit(start))
        )


def refill_queue(
    store: Store,
    now: datetime | None = None,
    view: View = ENTITY_STATE,
    load_ts_col: str = "loaded_ts",
) -> RefillResult:
    """Overwrite the queue with keys active in the last day, using only rows loaded by ``now``."""
    with store.run("refill_queue", now) as run:
        start = run.started - DEFAULT_LOOKBACK
        recent = read_by_time(run, view.source, view.time, start)
        loaded = recent.filter(F.col(load_ts_col) <= timestamp_lit(run.started))
        run.point(view.queue, [])
        return RefillResult(
            start,
            enqueue_new_keys(
                run, view, loaded.filter(F.col(view.time) >= timestamp_lit(start))
            ),
        )


def enqueue_where(
    store: Store, condition: Column | str, view: View = ENTITY_STATE
) -> int:
    """Enqueue the keys whose current row, derived from the source, matches ``condition``."""
    with store.run("enqueue_where") as run:
        materialized = view.shared_rows(run.paths(view.source))
        rows = (
            view.derive(run.read(view.source)) if materialized is None else materialized
        )
        return enqueue_new_keys(run, view, rows.filter(condition))


def rebuild_queue(store: Store, view: View = ENTITY_STATE) -> int:
    """Rebuild a lost or unreliable queue with exactly the keys that a merge would change."""
    with store.run("rebuild_queue") as run:
        run.rely_on(view.source)
        rows = derive_rows(view, run.read(view.source))
        diff = classify_changes(run.read(view.target), rows, view.target, view.live)
        run.counts["queued"] = run.replace(
            view.queue, filter_effective_changes(diff)
        ).size
    return run.counts["queued"]


def acknowledge(
    store: Store, view: View, merged_keys: KeySet, source_snapshot: Snapshot
) -> int:
    """Remove merged keys from the queue and return the number of keys remaining.

    A key whose source rows changed during the merge stays queued. The concurrent writer saw it in
    the queue and did not enqueue it again, so removing it would lose the change.
    """
    with store.run("acknowledge") as run:
        run.rely_on(view.source)
        remaining = delete_keys(run.read(view.queue), merged_keys.keys, view.key)
        changed_paths = set(run.paths(view.source)).symmetric_difference(
            source_snapshot.paths(view.source)
        )
        if changed_paths:
            changed_keys = run.read(view.source, sorted(changed_paths)).select(
                *view.key
            )
            remaining = remaining.unionByName(
                merged_keys.restrict(changed_keys, lambda keys: keys.distinct())
            )
        run.counts.update(
            taken=merged_keys.size, left=run.replace(view.queue, remaining).size
        )
    return run.counts["left"]


def drain_queue(
    store: Store, view: View = ENTITY_STATE, most: int | None = None
) -> DrainResult:
    """Merge all queued keys in one batch, or the first ``most`` in key order, then dequeue them."""
    _validate_batch_size(most)
    with store.run("drain_queue") as run:
        batch_keys = KeySet.counted(run.read(view.queue))
        log.info("Keys to work off: %d", batch_keys.size)
        run.counts["queue_depth"] = batch_keys.size
        if most is not None and most < batch_keys.size:
            batch_keys = KeySet(
                Staged(
                    take_first_rows(batch_keys.keys, view.key, most, batch_keys.size)
                ).rows,
                most,
            )
        result = merge_view(run, view, batch_keys)
    return DrainResult(
        batch_keys,
        result,
        acknowledge(store, view, batch_keys, run.base) if batch_keys.size else 0,
    )


def drain_queue_in_rounds(
    store: Store, batch_size: int, view: View = ENTITY_STATE
) -> list[DrainResult]:
    """Drain the queue in batches of ``batch_size`` keys. A restart resumes with the remaining keys.

    Each pass numbers the queued keys and reads the source once for all of its batches. Keys that
    arrive or change during a pass stay queued and are processed in the next one.
    """
    _validate_batch_size(batch_size)
    results = list(_drain_pass(store, view, batch_size))
    while results[-1].left:
        results += _drain_pass(store, view, batch_size)
    return results


def _drain_pass(store: Store, view: View, batch_size: int) -> Iterator[DrainResult]:
    snapshot = store.snapshot()
    queued = KeySet.counted(snapshot.read(view.queue))
    if queued.size <= batch_size:
        yield drain_queue(store, view, batch_size)
        return
    numbered = Staged(
        assign_identity(queued.keys, view.key, "_turn", 0, queued.size)
    ).rows
    derived = derive_rows(view, snapshot.read(view.source), queued)
    with Staged(
        derived.join(numbered, view.key).sortWithinPartitions("_turn")
    ) as pending:
        for offset in range(0, queued.size, batch_size):
            in_batch = F.col("_turn").between(offset, offset + batch_size - 1)
            key_count = min(batch_size, queued.size - offset)
            batch_keys = KeySet(numbered.filter(in_batch).drop("_turn"), key_count)
            with store.run("drain_queue") as run:
                run.counts["queue_depth"] = queued.size - offset
                result = merge_rows(
                    run,
                    view.target,
                    pending.rows.filter(in_batch),
                    view.live,
                    batch_keys,
                )
            yield DrainResult(
                batch_keys, result, acknowledge(store, view, batch_keys, snapshot)
            )


def _validate_batch_size(batch_size: int | None) -> None:
    if batch_size is not None and batch_size < 1:
        raise ValueError("At least one key must be taken at a time")


def refresh_queued(
    store: Store,
    start: datetime | None = None,
    now: datetime | None = None,
    view: View = ENTITY_STATE,
) -> DrainResult:
    """Enqueue recently active keys, report the queue depth, and drain the queue."""
    enqueue_since(store, start, now, view)
    return drain_queue(store, view)

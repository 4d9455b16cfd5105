"""Concurrent workers that drain the queue while producers continue to enqueue keys."""

from __future__ import annotations

import logging
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import functions as F

from eventstate.operators.keys import KeySet
from eventstate.operators.merge import (
    to_change_records,
    classify_changes,
    filter_effective_changes,
)
from eventstate.plans.merging import derive_rows, merge_records
from eventstate.plans.queue import acknowledge
from eventstate.plans.views import ENTITY_STATE, View
from eventstate.sources.scratch import Staged
from eventstate.sources.store import ConflictError, Snapshot, Store

log = logging.getLogger(__name__)


@dataclass
class WorkerStats:
    """Cumulative metrics for a single worker."""

    passes: int = 0
    keys_taken: int = 0
    rows_affected: int = 0


class QueueWorkers:
    """A worker pool that consumes the queue during a ``with`` block and drains it on exit.

    Each worker owns one hash shard, so no two process the same key and no claim tracking is needed.
    Workers read history and compute changes in parallel, as separate Spark jobs. Writes are
    serialized because rows from different shards share the target's files.
    Every pass reads the source, so a single ``drain_queue`` call is cheaper when throughput matters
    more than latency.

    Producers must append events and enqueue their keys in one run, as ``ingest_and_enqueue`` does.
    """

    def __init__(
        self,
        store: Store,
        num_workers: int,
        view: View = ENTITY_STATE,
        idle_seconds: float = 0.2,
    ):
        self._store = store
        self._view = view
        self._idle_seconds = idle_seconds
        self._pool = ThreadPoolExecutor(num_workers, thread_name_prefix="queue-worker")
        self._closing = threading.Event()
        self._aborted = False
        self._futures = []
        self.tallies = [WorkerStats() for _ in range(num_workers)]

    def __enter__(self) -> QueueWorkers:
        for shard in range(len(self.tallies)):
            worker_fn = inheritable_thread_target(self._store.spark)(self._work)
            self._futures.append(self._pool.submit(worker_fn, shard))
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._aborted = exc_type is not None
        self._closing.set()
        self._pool.shutdown()
        if not self._aborted:
            for future in self._futures:
                future.result()

    def _work(self, shard: int) -> None:
        is_in_shard = (
            F.pmod(F.xxhash64(*self._view.key), F.lit(len(self.tallies))) == shard
        )
        last_empty_paths = None
        while not self._aborted:
            # Read the flag before the snapshot so the final poll sees keys queued before shutdown.
            is_closing = self._closing.is_set()
            snapshot = self._store.snapshot()
            if snapshot.paths(self._view.queue) != last_empty_paths:
                keys = KeySet.counted(
                    snapshot.read(self._view.queue).filter(is_in_shard)
                )
                if keys.size:
                    self._work_off(snapshot, keys, self.tallies[shard])
                    continue
                last_empty_paths = snapshot.paths(self._view.queue)
            if is_closing:
                return
            self._closing.wait(self._idle_seconds)

    def _work_off(self, snapshot: Snapshot, keys: KeySet, stats: WorkerStats) -> None:
        view = self._view
        derived_df = derive_rows(view, snapshot.read(view.source), keys)
        stored_df = keys.restrict(snapshot.read(view.target))
        changes_df = filter_effective_changes(
            classify_changes(stored_df, derived_df, view.target, view.live)
        )
        try:
            with (
                Staged(to_change_records(changes_df, view.target)) as records,
                self._store.run("queue_worker") as run,
            ):
                result = merge_records(run, view.target, records)
            stats.rows_affected += result.affected
            acknowledge(self._store, view, keys, snapshot)
        except ConflictError as conflict:
            log.info("The keys stay queued for another pass: %s", conflict)
            return
        stats.passes += 1
        stats.keys_taken += keys.size

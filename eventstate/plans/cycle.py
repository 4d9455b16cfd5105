"""An end-to-end run on a single store, used as an acceptance test for a new installation."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.model import INITIAL_CURSOR, STORED_STATE
from eventstate.operators.state import ON_SITE, onsite_count
from eventstate.plans import queue, refresh
from eventstate.plans.ingest import close_singleton_trips
from eventstate.plans.load import bulk_load
from eventstate.plans.merging import derived_once
from eventstate.plans.views import CLUSTERED_ENTITY_STATE
from eventstate.sources.store import Store
from eventstate.sources.tables import create_dataframe


def run_full_cycle(store: Store, events: DataFrame) -> DataFrame:
    """Load ``events`` into a new store, run every refresh strategy, and return per-step counts.

    On a healthy installation, the full refresh and the unconditional merge report the same row
    count, the only later refresh that changes rows is the one after the new departures, and all
    on-site counts match.
    """
    bulk_load(store, events, check_types=False)
    steps = [
        (step_no, *step) for step_no, step in enumerate(_run_steps(store), start=1)
    ]
    return create_dataframe(
        store.spark, steps, "step_no bigint, job_name string, row_count bigint"
    )


def _run_steps(store: Store) -> Iterator[tuple[str, int]]:
    """Run the jobs in order, using a simulated clock that starts at the latest event timestamp.

    The ledger changes only once, so the full state is computed once before and once after that
    change. The refresh in between reads the ledger directly, and the on-site counts verify it.
    """
    with derived_once(store, CLUSTERED_ENTITY_STATE) as view:
        latest_ts = (
            view.derived.rows.agg(F.max("last_event_ts")).first()[0] or INITIAL_CURSOR
        )
        second = timedelta(seconds=1)

        def refresh_after(seconds: int) -> int:
            return refresh.refresh_incremental(
                store, latest_ts + seconds * second, view
            ).affected

        yield "refresh_full", refresh.refresh_full(store, view)
        yield "merge_all", refresh.merge_all(store, view).affected
        yield "merge_changed", refresh.merge_changed(store, view).affected
        yield "merge_since", refresh.merge_since(store, latest_ts, view).affected
        yield "refresh_incremental", refresh_after(1)
        yield "refresh_incremental", refresh_after(2)
        yield "close_singleton_trips", close_singleton_trips(
            store, latest_ts + 3 * second
        ).appended
        yield "refresh_incremental", refresh_after(4)
    yield "onsite_count_stored", onsite_count(store.read(STORED_STATE)).first()[0]
    with derived_once(store, CLUSTERED_ENTITY_STATE) as view:
        yield "onsite_count_live", onsite_count(view.derived.rows).first()[0]
        yield "enqueue_where", queue.enqueue_where(store, ON_SITE, view)
        yield "drain_queue", queue.drain_queue(store, view).merge.affected
        yield "enqueue_where", queue.enqueue_where(store, ON_SITE, view)
        yield "refresh_keys", refresh.refresh_keys(store, view).affected

"""Append new events to the ledger, enforcing its key, event type and not-null constraints."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.model import (
    EVENT_KEY,
    EVENT_TYPES,
    INBOX,
    LEDGER,
    REJECTED_EVENTS,
    STORED_STATE,
    VISIT_KEY,
)
from eventstate.operators.intake import (
    APPENDED,
    INVALID,
    VALID,
    classify_batch_rows,
    deduplicate_events,
    flag_invalid_events,
    find_new_events,
)
from eventstate.operators.joins import lookup_join
from eventstate.operators.keys import KeySet
from eventstate.operators.state import HAS_ARRIVAL, latest_state
from eventstate.operators.stays import closing_departures
from eventstate.plans.merging import MergeResult, merge_affected_keys, merge_rows
from eventstate.plans.queue import enqueue_new_keys
from eventstate.plans.views import ENTITY_STATE
from eventstate.sources.access import append_rows, read_by_time
from eventstate.sources.scratch import Staged
from eventstate.sources.store import Run, Store
from eventstate.sources.tables import conform_to_schema

SINGLETONS_PER_RUN = 50


@dataclass(frozen=True)
class VisitClosureResult:
    """The departures generated for single-event visits, and how many were new to the ledger."""

    departures: DataFrame
    appended: int


def append_new_events(run: Run, events: DataFrame, load_ts_col: str) -> DataFrame:
    """Deduplicate valid ``events``, then append and return those not already in the ledger."""
    if run.paths(LEDGER):
        new_events = find_new_events(read_by_time(run, LEDGER), events, load_ts_col)
    else:
        new_events = deduplicate_events(events, load_ts_col)
    written = append_rows(run, LEDGER, new_events)
    run.counts["appended"] += written.size
    return run.read(LEDGER, written.paths)


def append_and_refresh(run: Run, events: DataFrame, load_ts_col: str) -> MergeResult:
    """Append the new events in a valid batch and merge all its entities, in one ledger scan.

    The scan reduces each entity's history to what the two steps need: the events that also appear
    in the batch, and the latest of the remaining events per visit and event type.
    """
    with Staged(deduplicate_events(events, load_ts_col)) as batch:
        entities = KeySet(batch.rows.select("entity_id"), batch.size)
        batch_keys = batch.rows.select(
            *EVENT_KEY, F.col("event_ts").alias("offered_ts")
        )

        def reduce_history(history: DataFrame) -> DataFrame:
            # Event keys are unique in the ledger, so there is no need to sample it for hot keys.
            joined = lookup_join(
                history, batch_keys, EVENT_KEY, "left", batch.size, like=batch_keys
            )
            grouped = joined.groupBy(*VISIT_KEY, "event_type_id", "offered_ts")
            return grouped.agg(F.max("event_ts").alias("event_ts")).select(*EVENT_KEY)

        with Staged(entities.restrict(run.read(LEDGER), reduce_history)) as existing:
            new_events = batch.rows.join(existing.rows, list(EVENT_KEY), "left_anti")
            run.counts["appended"] += append_rows(run, LEDGER, new_events).size
            states = latest_state(
                existing.rows.unionByName(batch.rows.select(*EVENT_KEY))
            )
            return merge_rows(run, STORED_STATE, states, HAS_ARRIVAL, entities)


def quarantine_invalid(
    run: Run, batch: DataFrame, skip_known: bool = False
) -> DataFrame:
    """Quarantine a batch's invalid rows in ``REJECTED_EVENTS`` and return its valid rows.

    With ``skip_known``, rows quarantined by an earlier run are not appended again.
    """
    flagged = flag_invalid_events(
        conform_to_schema(batch, INBOX), run.read(EVENT_TYPES)
    )
    invalid = flagged.filter(INVALID).withColumnRenamed("problem", "outcome")
    if skip_known and run.paths(REJECTED_EVENTS):
        # Join on a struct for null-safe equality of its fields.
        row_struct = F.struct(*REJECTED_EVENTS.columns).alias("row")
        quarantined = run.read(REJECTED_EVENTS).select(row_struct).distinct()
        invalid = lookup_join(
            invalid.select(row_struct), quarantined, ["row"], "left_anti"
        ).select("row.*")
    run.counts["rejected"] += run.append(REJECTED_EVENTS, invalid).size
    return flagged.filter(VALID).drop("problem")


def append_events(store: Store, batch: DataFrame) -> DataFrame:
    """Append a batch and return each input row with its ``outcome``.

    Every row goes to either the ledger or ``REJECTED_EVENTS``. There is no cutoff for late events.
    """
    batch = conform_to_schema(batch, INBOX)
    with store.run("append_events") as run:
        outcomes = classify_batch_rows(
            batch, run.read(LEDGER), run.read(EVENT_TYPES)
        ).rows
        is_accepted = F.col("outcome") == APPENDED
        events = outcomes.filter(is_accepted).withColumnRenamed(
            "received_ts", "loaded_ts"
        )
        run.counts["appended"] = append_rows(run, LEDGER, events).size
        run.counts["rejected"] = run.append(
            REJECTED_EVENTS, outcomes.filter(~is_accepted)
        ).size
    return outcomes


def ingest_and_refresh(store: Store, batch: DataFrame) -> MergeResult:
    """Atomically append a batch's new events and refresh their entities.

    This is idempotent: rerunning with the same batch changes nothing.
    """
    with store.run("ingest_and_refresh") as run:
        valid = quarantine_invalid(run, batch, skip_known=True)
        return merge_affected_keys(
            run, ENTITY_STATE, append_new_events(run, valid, "received_ts")
        )


def ingest_and_enqueue(store: Store, batch: DataFrame) -> int:
    """Append a batch's new events, enqueue their entities, and return the number of keys added."""
    with store.run("ingest_and_enqueue") as run:
        valid = quarantine_invalid(run, batch, skip_known=True)
        return enqueue_new_keys(
            run, ENTITY_STATE, append_new_events(run, valid, "received_ts")
        )


def close_singleton_trips(
    store: Store, now: datetime | None = None, max_visits: int = SINGLETONS_PER_RUN
) -> VisitClosureResult:
    """Append a departure at ``now`` for up to ``max_visits`` visits with exactly one event."""
    with store.run("close_singleton_trips", now) as run:
        departures = Staged(
            closing_departures(run.read(LEDGER), run.started, max_visits)
        ).rows
        append_new_events(run, departures, "loaded_ts")
    return VisitClosureResult(departures, run.counts["appended"])

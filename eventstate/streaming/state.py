"""Entity state and counts from a stream of ledger rows, without reading earlier events again.

What must be remembered is one summary per visit, forever. It is kept in a Parquet table and not in
the executors' state store, because it never shrinks, and because a touched entity needs the
summaries of all its visits and not only those in the batch.

``every`` is the trigger interval; see :func:`eventstate.streaming.sink.start_stream`.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventstate.functions.times import hour_start
from eventstate.model import (
    BIGINT,
    DEFAULT_LOOKBACK,
    DERIVED,
    STORED_STATE,
    TIME,
    Table,
)
from eventstate.operators.keys import KeySet
from eventstate.operators.merge import ALWAYS
from eventstate.operators.state import HAS_ARRIVAL, presence_counts
from eventstate.plans.merging import MergeResult, merge_rows
from eventstate.plans.summaries import (
    TRIP_SUMMARY,
    update_state_from_summary,
    with_event_count,
)
from eventstate.sources.store import Run, Store
from eventstate.streaming.sink import start_stream

# Every entity seen; the same for the on-site count; and only the entities that have an arrival.
_NULLABLE_STATE = replace(
    STORED_STATE, optional=("last_trip_id", "arrival_ts", "departure_ts")
)
STREAMED_STATE = with_event_count(_NULLABLE_STATE, "streamed_state")
PRESENCE_STATE = with_event_count(_NULLABLE_STATE, "presence_state")
STREAMED_TARGET = with_event_count(STORED_STATE, "streamed_target")

PRESENCE_COUNTS = Table(
    "presence_counts",
    DERIVED,
    {"onsite_count": BIGINT, "departed_count": BIGINT, "no_arrival_count": BIGINT},
)
HOURLY_ACTIVITY = Table(
    "hourly_activity",
    DERIVED,
    {
        "hour_start": TIME,
        "event_type_id": BIGINT,
        "event_count": BIGINT,
        "late_count": BIGINT,
    },
    key=("hour_start", "event_type_id"),
)


def _merge_state_batch(
    run: Run, state: Table, batch: DataFrame, live: str = ALWAYS
) -> MergeResult:
    return update_state_from_summary(
        run, with_event_count(TRIP_SUMMARY, f"{state.name}_visits"), state, batch, live
    )


def stream_latest_state(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``STREAMED_STATE`` equal to the state of all events so far, in whatever order."""

    def apply(run: Run, batch: DataFrame) -> None:
        _merge_state_batch(run, STREAMED_STATE, batch)

    return start_stream(store, "stream_latest_state", events, apply, every)


def stream_target(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``STREAMED_TARGET`` equal to a rebuild, with each entity's number of events."""

    def apply(run: Run, batch: DataFrame) -> None:
        _merge_state_batch(run, STREAMED_TARGET, batch, HAS_ARRIVAL)

    return start_stream(store, "stream_target", events, apply, every)


def stream_onsite_count(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep the one row of ``PRESENCE_COUNTS`` current. It starts as zeros.

    A batch counts only the entities that it changed: out as they were, and in as they are now.
    """

    def apply(run: Run, batch: DataFrame) -> None:
        before = run.read(PRESENCE_STATE)
        merge = _merge_state_batch(run, PRESENCE_STATE, batch)
        replaced = KeySet(merge.changes.select("entity_id"), merge.affected).restrict(
            before
        )
        names = PRESENCE_COUNTS.columns
        gone = presence_counts(replaced).select(*(-F.col(name) for name in names))
        terms = (
            run.read(PRESENCE_COUNTS).union(gone).union(presence_counts(merge.changes))
        )
        run.replace(
            PRESENCE_COUNTS, terms.agg(*(F.sum(name).alias(name) for name in names))
        )

    with store.run("stream_onsite_count") as first:
        if not first.paths(PRESENCE_COUNTS):
            first.replace(PRESENCE_COUNTS, presence_counts(first.read(PRESENCE_STATE)))
    return start_stream(store, "stream_onsite_count", events, apply, every)


def stream_hourly_activity(
    store: Store,
    events: DataFrame,
    late_after: timedelta = DEFAULT_LOOKBACK,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``HOURLY_ACTIVITY`` current: events per hour and type, and those loaded late.

    Hours and types are few, so this one is a streaming aggregate whose updates are merged.
    """
    is_late = F.col("loaded_ts") - F.col("event_ts") > F.lit(late_after)
    hours = events.groupBy(
        hour_start(F.col("event_ts")).alias("hour_start"), "event_type_id"
    ).agg(F.count("*").alias("event_count"), F.count_if(is_late).alias("late_count"))

    def apply(run: Run, updated: DataFrame) -> None:
        merge_rows(run, HOURLY_ACTIVITY, updated)

    return start_stream(
        store, "stream_hourly_activity", hours, apply, every, output_mode="update"
    )

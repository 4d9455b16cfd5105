"""Streaming ingestion of deliveries and export lines into the ledger, target table and queue.

See :func:`eventstate.streaming.sink.start_stream` for the ``trigger_interval`` parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventstate.functions.times import timestamp_lit
from eventstate.model import BIGINT, EVENT_TYPES, RAW, REJECTED_LINES, TEXT, TIME, Table
from eventstate.operators.intake import INVALID, VALID, flag_invalid_events, parse_lines
from eventstate.operators.parsing import LineReader, csv_events
from eventstate.plans.ingest import (
    append_and_refresh,
    append_new_events,
    quarantine_invalid,
)
from eventstate.plans.queue import enqueue_new_keys
from eventstate.plans.views import ENTITY_STATE
from eventstate.sources.exports import numbered
from eventstate.sources.scratch import Staged
from eventstate.sources.store import Run, Store
from eventstate.streaming.sink import start_stream

# One row per input file per micro-batch.
FILE_PROGRESS = Table(
    "file_progress",
    RAW,
    {
        "file_name": TEXT,
        "good_lines": BIGINT,
        "bad_lines": BIGINT,
        "last_event_ts": TIME,
    },
    optional=("last_event_ts",),
)


def stream_ingest(
    store: Store,
    deliveries_df: DataFrame,
    trigger_interval: str | None = None,
    enqueue: bool = False,
) -> StreamingQuery:
    """Append new valid events to the ledger and quarantine invalid rows.

    Events are deduplicated against the ledger, so duplicates are detected however late they
    arrive. With ``enqueue``, the entities of the new events are enqueued in the same transaction.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        appended_df = append_new_events(
            run, quarantine_invalid(run, batch_df), "received_ts"
        )
        if enqueue:
            enqueue_new_keys(run, ENTITY_STATE, appended_df)

    return start_stream(
        store, "stream_ingest", deliveries_df, process_batch, trigger_interval
    )


def stream_refresh(
    store: Store, deliveries_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest each batch and merge its entities, including those with late or duplicate events."""

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        append_and_refresh(run, quarantine_invalid(run, batch_df), "received_ts")

    return start_stream(
        store, "stream_refresh", deliveries_df, process_batch, trigger_interval
    )


def stream_enqueue(
    store: Store, deliveries_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Enqueue the entity of each valid row, unless it is already queued.

    The events must be ingested into the ledger separately before the queue is drained.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        enqueue_new_keys(
            run,
            ENTITY_STATE,
            flag_invalid_events(batch_df, run.read(EVENT_TYPES)).filter(VALID),
        )

    return start_stream(
        store, "stream_enqueue", deliveries_df, process_batch, trigger_interval
    )


def stream_load_files(
    store: Store,
    lines_df: DataFrame,
    reader: LineReader = csv_events,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append new events from valid export lines, quarantine invalid lines, and count both per file.

    ``lines_df`` streams from a table of lines, or from text files via ``exports.stream_lines``.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        with (
            numbered(batch_df) as numbered_df,
            Staged(parse_lines(numbered_df, reader, run.read(EVENT_TYPES))) as parsed,
        ):
            valid_df = parsed.rows.filter(VALID).withColumn(
                "loaded_ts", timestamp_lit(run.started)
            )
            append_new_events(run, valid_df, "loaded_ts")
            run.counts["rejected"] = run.append(
                REJECTED_LINES, parsed.rows.filter(INVALID)
            ).size
            progress_df = parsed.rows.groupBy("file_name").agg(
                F.expr(f"count_if({VALID}) AS good_lines"),
                F.expr(f"count_if({INVALID}) AS bad_lines"),
                F.expr(f"max(event_ts) FILTER (WHERE {VALID}) AS last_event_ts"),
            )
            run.append(FILE_PROGRESS, progress_df)

    return start_stream(
        store, "stream_load_files", lines_df, process_batch, trigger_interval
    )


def loaded_files(store: Store) -> DataFrame:
    """Return cumulative valid and invalid line counts and the latest event time for each file."""
    return (
        store.read(FILE_PROGRESS)
        .groupBy("file_name")
        .agg(
            F.sum("good_lines").alias("good_lines"),
            F.sum("bad_lines").alias("bad_lines"),
            F.max("last_event_ts").alias("last_event_ts"),
        )
    )

"""A ``foreachBatch`` sink that writes to a store with exactly-once semantics."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventstate.model import Table
from eventstate.plans.setup import GENERATION
from eventstate.plans.upkeep import consolidate_files
from eventstate.settings import MAINTENANCE_INTERVAL_BATCHES
from eventstate.sources.files import Folder
from eventstate.sources.store import ConflictError, Run, Store

log = logging.getLogger(__name__)

CONFLICT_RETRIES = 5
SMALL_FILE_BYTES = 32 << 20


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Run, DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that processes each micro-batch in its own run.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it
    processes the available input and stops. Restarting with the same ``name`` resumes from the
    checkpoint.

    The batch ID is committed atomically with the batch's writes, so a batch replayed because Spark
    had not yet checkpointed it is detected and not written twice. A batch that conflicts with a
    concurrent writer is retried. Small output files are compacted every few batches.
    """
    generation = store.snapshot().properties.get(GENERATION, "first")
    checkpoint = f"{store.root}/_streams/{generation}/{name}"
    tables_to_compact: set[Table] = set()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Track progress per query ID: a new checkpoint resets batch IDs and gets a new query ID.
        query_id = json.loads(Folder(store.spark, checkpoint).read_text("metadata"))[
            "id"
        ]
        last_batch_key = f"last_batch:{name}:{query_id}"
        with store.run(name) as run:
            if batch_id > run.base.properties.get(last_batch_key, -1):
                process_batch(run, batch_df)
                run.set_property(last_batch_key, batch_id)
                run.counts["batches"] = 1
                tables_to_compact.update(run.changed_tables())
            elif output_mode != "append":
                # A replayed batch must still be evaluated for the aggregation state to advance.
                batch_df.write.format("noop").mode("append").save()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _retry_on_conflict(lambda: commit_batch(batch_df, batch_id))
        if (batch_id + 1) % MAINTENANCE_INTERVAL_BATCHES.get(store.spark) == 0:
            for table in tables_to_compact:
                # On conflict, either the other writer compacted the files or the next pass will.
                with suppress(ConflictError):
                    consolidate_files(store, table, SMALL_FILE_BYTES, adopted=False)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _retry_on_conflict(operation: Callable[[], None]) -> None:
    for _ in range(CONFLICT_RETRIES):
        try:
            return operation()
        except ConflictError as conflict:
            log.info("Applying the batch again: %s", conflict)
    return operation()

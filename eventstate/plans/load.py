"""Bulk loads that overwrite the ledger, and rollback of faulty loads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.functions.times import timestamp_lit, in_time_range
from eventstate.model import (
    BIGINT,
    EVENT_KEY,
    EVENT_TYPES,
    LEDGER,
    RAW,
    REJECTED_LINES,
    TEXT,
    Table,
)
from eventstate.operators.intake import INVALID, VALID, validate_files, parse_lines
from eventstate.operators.integrity import (
    check_foreign_key,
    require_keys_and_values,
    require_no_violations,
)
from eventstate.operators.joins import lookup_join
from eventstate.operators.keys import KeySet
from eventstate.operators.parsing import LineReader, csv_events
from eventstate.plans.merging import MergeResult, derive_rows, merge_rows
from eventstate.plans.views import ENTITY_STATE, View
from eventstate.sources.access import replace_rows, with_copies
from eventstate.sources.scratch import Staged
from eventstate.sources.store import FILE, Run, Store

FILE_VALIDATION_RESULTS = Table(
    "file_verdicts",
    RAW,
    {
        "file_name": TEXT,
        "line_count": BIGINT,
        "bad_lines": BIGINT,
        "repeated_lines": BIGINT,
        "load_status": TEXT,
    },
    key=("file_name",),
)


@dataclass(frozen=True)
class LoadResult:
    """Counts of events loaded into the ledger and lines quarantined in ``REJECTED_LINES``."""

    loaded: int
    rejected: int


def bulk_load(
    store: Store,
    events: DataFrame,
    now: datetime | None = None,
    check_types: bool = True,
) -> int:
    """Atomically overwrite the ledger with typed events and return the number loaded.

    A duplicate event, a null or an unknown event type raises ``ConstraintError`` before anything is
    written. With ``check_types`` disabled, e.g. when restoring a ledger, unknown types are accepted
    as sightings. A null ``loaded_ts`` defaults to the run's start time.
    """
    with store.run("bulk_load", now) as run:
        events = events.withColumn(
            "loaded_ts", F.coalesce("loaded_ts", timestamp_lit(run.started))
        )
        require_keys_and_values(events, LEDGER)
        if check_types:
            unknown_type_events = check_foreign_key(
                events, run.read(EVENT_TYPES), EVENT_TYPES.key
            )
            require_no_violations(
                unknown_type_events, "Some events are of an unknown type"
            )
        run.counts["loaded"] = replace_rows(run, LEDGER, events).size
    return run.counts["loaded"]


def load_lines(
    store: Store,
    lines: DataFrame,
    reader: LineReader = csv_events,
    now: datetime | None = None,
) -> LoadResult:
    """Load deduplicated events from valid export lines and quarantine the invalid lines."""
    with (
        store.run("load_lines", now) as run,
        Staged(parse_lines(lines, reader, run.read(EVENT_TYPES))) as parsed,
    ):
        return _replace_ledger(
            run, parsed.rows.filter(VALID), parsed.rows.filter(INVALID)
        )


def load_whole_files(
    store: Store,
    lines: DataFrame,
    reader: LineReader = csv_events,
    now: datetime | None = None,
) -> LoadResult:
    """Load only files with no invalid lines or duplicate events, skipping other files entirely.

    One row per file is written to ``FILE_VALIDATION_RESULTS``.
    """
    with (
        store.run("load_whole_files", now) as run,
        Staged(parse_lines(lines, reader, run.read(EVENT_TYPES))) as parsed,
    ):
        run.replace(FILE_VALIDATION_RESULTS, validate_files(parsed.rows))
        valid_files = (
            run.read(FILE_VALIDATION_RESULTS)
            .filter("load_status = 'loaded'")
            .select("file_name")
        )
        valid_lines = lookup_join(parsed.rows, valid_files, ["file_name"], "left_semi")
        return _replace_ledger(run, valid_lines, parsed.rows.filter(INVALID))


def retract_load(
    store: Store,
    start: datetime,
    end: datetime,
    view: View = ENTITY_STATE,
    load_ts_col: str = "loaded_ts",
) -> MergeResult:
    """Atomically delete the rows loaded from ``start`` up to ``end`` and refresh the target.

    Only files containing those rows are rewritten, and only the affected keys are merged. Unlike
    other merges, this deletes keys with no remaining source rows. The operation is idempotent.
    """
    is_retracted = F.coalesce(
        in_time_range(F.col(load_ts_col), start, end), F.lit(False)
    )
    with store.run("retract_load") as run:
        retracted = run.read(view.source).filter(is_retracted)
        with with_copies(run, view.source) as copies:
            for table in (view.source, *copies):
                files_df = (
                    run.read_with_files(table)
                    .filter(is_retracted)
                    .agg(F.collect_set(FILE))
                )
                if files := files_df.first()[0]:
                    run.rewrite_files(table, files, lambda df: df.filter(~is_retracted))
        with KeySet.staged(retracted.select(*view.key)) as keys:
            derived = derive_rows(view, run.read(view.source), keys)
            rows = keys.keys.join(
                derived.withColumn("has_rows", F.lit(True)), view.key, "left"
            )
            return merge_rows(
                run, view.target, rows, f"has_rows AND ({view.live})", keys
            )


def _replace_ledger(
    run: Run, valid_lines: DataFrame, invalid_lines: DataFrame
) -> LoadResult:
    events = (
        valid_lines.select(*EVENT_KEY)
        .distinct()
        .withColumn("loaded_ts", timestamp_lit(run.started))
    )
    loaded = replace_rows(run, LEDGER, events)
    result = LoadResult(loaded.size, run.replace(REJECTED_LINES, invalid_lines).size)
    run.counts.update(loaded=result.loaded, rejected=result.rejected)
    return result

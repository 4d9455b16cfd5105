"""Run jobs against a persistent store, from a shell or a scheduler."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventstate.model import (
    DEFAULT_LOOKBACK,
    EVENT_TYPES,
    INBOX,
    LEDGER,
    PARAMETERS,
    QUEUE,
    REJECTED_EVENTS,
    REJECTED_LINES,
    STORED_STATE,
)
from eventstate.operators.integrity import ConstraintError
from eventstate.operators.lateness import summarize_refresh_backlog
from eventstate.operators.merge import audit_drift
from eventstate.operators.parsing import csv_events, json_events
from eventstate.operators.state import HAS_ARRIVAL, latest_state, onsite_count
from eventstate.plans import ingest, load, queue, refresh, upkeep
from eventstate.plans.parameters import read_cursor
from eventstate.plans.setup import set_site_zone, setup_store
from eventstate.plans.views import ENTITY_STATE
from eventstate.settings import build_session
from eventstate.sources.access import keep_time_copy
from eventstate.sources.exports import read_events, read_lines, stream_lines
from eventstate.sources.store import ConflictError, Store
from eventstate.sources.tables import file_stream
from eventstate.streaming.feeds import stream_load_files, stream_refresh

_LINE_READERS = {"csv": csv_events, "json": json_events}
_INGEST_MODES = {
    "refresh": ingest.ingest_and_refresh,
    "enqueue": ingest.ingest_and_enqueue,
    "nothing": ingest.append_events,
}
_REFRESH_STRATEGIES = {
    "cursor": refresh.refresh_incremental,
    "load-time": refresh.refresh_by_load_time,
    "changed": refresh.merge_changed,
    "all": refresh.merge_all,
    "full": refresh.refresh_full,
}


def _setup(store: Store, args: Namespace) -> None:
    """Create the store."""
    if store.exists() and not args.reset:
        raise FileExistsError(
            f"There is a store at {store.root}; add --reset to empty it"
        )
    event_types_df = None
    if args.event_types:
        event_types_df = store.spark.read.schema(EVENT_TYPES.schema).parquet(
            args.event_types
        )
    setup_store(store.spark, store.root, event_types_df, args.catalog_name, args.zone)


def _set_timezone(store: Store, args: Namespace) -> None:
    """Set the time zone that the site's gates use for event timestamps."""
    set_site_zone(store, args.zone)


def _load(store: Store, args: Namespace) -> None:
    """Overwrite the ledger with the valid lines from export files."""
    job = load.load_whole_files if args.whole_files else load.load_lines
    job(store, read_lines(store.spark, args.path), _LINE_READERS[args.format], args.now)


def _load_strict(store: Store, args: Namespace) -> None:
    """Overwrite the ledger from typed event files, failing on any constraint violation."""
    load.bulk_load(store, read_events(store.spark, args.path, args.format), args.now)


def _ingest(store: Store, args: Namespace) -> None:
    """Append the new, valid events from a Parquet batch."""
    _INGEST_MODES[args.then](
        store, store.spark.read.schema(INBOX.schema).parquet(args.path)
    )


def _stream_ingest(store: Store, args: Namespace) -> None:
    """Ingest Parquet files as they land in a directory and refresh the stored state."""
    events_df = file_stream(store.spark).schema(INBOX.schema).parquet(args.path)
    stream_refresh(store, events_df, args.every).awaitTermination()


def _stream_exports(store: Store, args: Namespace) -> None:
    """Append the valid lines from export files as they land in a directory."""
    lines_df = stream_lines(store.spark, args.path)
    stream_load_files(
        store, lines_df, _LINE_READERS[args.format], args.every
    ).awaitTermination()


def _refresh(store: Store, args: Namespace) -> None:
    """Refresh the stored state."""
    kwargs = {"now": args.now} if args.strategy == "cursor" else {}
    _REFRESH_STRATEGIES[args.strategy](store, **kwargs)


def _refresh_entity(store: Store, args: Namespace) -> None:
    """Refresh the stored state of a single entity."""
    refresh.refresh_key(store, args.entity_id)


def _refresh_queued(store: Store, args: Namespace) -> None:
    """Enqueue entities with recent events, drain the queue, and report its depth."""
    result = queue.refresh_queued(store, args.start, args.now)
    print(f"Queue depth {result.taken.size}, rows changed {result.merge.affected}")


def _rollback_load(store: Store, args: Namespace) -> None:
    """Delete the ledger rows loaded within a time range and repair the stored state."""
    load.retract_load(store, args.start, args.end)


def _enable_time_sorted_copy(store: Store, _: Namespace) -> None:
    """Start maintaining a time-sorted copy of the ledger to speed up reads of recent events."""
    keep_time_copy(store)


def _repair(store: Store, args: Namespace) -> None:
    """Re-merge entities with recent events to pick up late-arriving data."""
    refresh.repair_late_events(store, args.now, timedelta(hours=args.hours))


def _enqueue(store: Store, args: Namespace) -> None:
    """Enqueue entities, by default those with an event in the last day."""
    if args.where:
        queue.enqueue_where(store, args.where)
    else:
        queue.enqueue_since(store, args.start, args.now)


def _drain_queue(store: Store, args: Namespace) -> None:
    """Drain the refresh queue."""
    if args.at_a_time is None:
        queue.drain_queue(store)
    else:
        queue.drain_queue_in_rounds(store, args.at_a_time)


def _count_onsite(store: Store, args: Namespace) -> DataFrame:
    """Count the entities on site."""
    return onsite_count(
        latest_state(store.read(LEDGER)) if args.live else store.read(STORED_STATE)
    )


def _audit(store: Store, _: Namespace) -> DataFrame:
    """Count the entities whose stored state has drifted from the ledger."""
    snapshot = store.snapshot()
    expected_df = latest_state(snapshot.read(LEDGER))
    drift_df = audit_drift(
        snapshot.read(STORED_STATE), expected_df, STORED_STATE, HAS_ARRIVAL
    )
    return drift_df.groupBy("drift_kind").count().orderBy("drift_kind")


def _backlog(store: Store, _: Namespace) -> DataFrame:
    """Summarize the refresh backlog."""
    snapshot = store.snapshot()
    cursor = read_cursor(snapshot.read(PARAMETERS), ENTITY_STATE.cursor)
    return summarize_refresh_backlog(
        snapshot.read(LEDGER), snapshot.read(QUEUE), cursor
    )


def _list_runs(store: Store, _: Namespace) -> DataFrame:
    """List the latest runs and their counts."""
    return store.history().orderBy("version", ascending=False)


def _compact(store: Store, args: Namespace) -> None:
    """Compact small files in the growing tables and list unreferenced directories."""
    for table in (LEDGER, STORED_STATE, REJECTED_EVENTS, REJECTED_LINES):
        upkeep.consolidate_files(store, table, below_bytes=args.below_gib << 30)
    for folder in upkeep.find_unreferenced_folders(store, args.keep_versions):
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="eventstate", description=__doc__)
    parser.add_argument("store", help="the store's root folder")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[Store, Namespace], DataFrame | None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if job in (_load, _load_strict, _refresh, _refresh_queued, _repair, _enqueue):
            help_text = "run as of this time of the site's clock, or this instant if it has an offset"
            subparser.add_argument("--now", type=datetime.fromisoformat, help=help_text)
        return subparser

    setup_parser = add_command("setup", _setup)
    setup_parser.add_argument(
        "--event-types", help="Parquet data to use instead of the standard four"
    )
    setup_parser.add_argument(
        "--catalog-name", help="also offer the tables as views under this name"
    )
    setup_parser.add_argument(
        "--reset", action="store_true", help="empty the store if it exists"
    )
    setup_parser.add_argument(
        "--zone", help="the site's time zone; by default that of each Spark session"
    )
    add_command("set-zone", _set_timezone).add_argument(
        "zone", help="such as America/New_York"
    )

    load_parser = add_command("load", _load)
    load_parser.add_argument("path")
    load_parser.add_argument("--format", choices=_LINE_READERS, default="csv")
    load_parser.add_argument(
        "--whole-files", action="store_true", help="refuse files with any flaw"
    )

    strict_parser = add_command("load-strict", _load_strict)
    strict_parser.add_argument("path")
    strict_parser.add_argument(
        "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("path")
    ingest_parser.add_argument("--then", choices=_INGEST_MODES, default="refresh")

    exports_parser = add_command("follow-exports", _stream_exports)
    exports_parser.add_argument("--format", choices=_LINE_READERS, default="csv")
    for stream_parser in (add_command("follow", _stream_ingest), exports_parser):
        stream_parser.add_argument("path")
        stream_parser.add_argument(
            "--every", help='keep running at this interval, such as "1 minute"'
        )

    add_command("refresh", _refresh).add_argument(
        "--strategy", choices=_REFRESH_STRATEGIES, default="cursor"
    )
    add_command("refresh-entity", _refresh_entity).add_argument("entity_id", type=int)
    queued_parser = add_command("refresh-queued", _refresh_queued)
    queued_parser.add_argument(
        "--start", type=datetime.fromisoformat, help="the earliest event time"
    )
    lookback_hours = DEFAULT_LOOKBACK / timedelta(hours=1)
    add_command("repair", _repair).add_argument(
        "--hours", type=float, default=lookback_hours
    )

    enqueue_filters = add_command("enqueue", _enqueue).add_mutually_exclusive_group()
    enqueue_filters.add_argument(
        "--start", type=datetime.fromisoformat, help="the earliest event time"
    )
    enqueue_filters.add_argument(
        "--where", help="an SQL condition on the current state"
    )

    add_command("drain", _drain_queue).add_argument(
        "--at-a-time", type=int, help="the most keys per merge"
    )
    add_command("onsite", _count_onsite).add_argument(
        "--live", action="store_true", help="use the ledger"
    )
    add_command("audit", _audit)
    add_command("backlog", _backlog)
    add_command("history", _list_runs)

    retract_parser = add_command("retract", _rollback_load)
    retract_parser.add_argument(
        "start", type=datetime.fromisoformat, help="the first load time to take"
    )
    retract_parser.add_argument(
        "end", type=datetime.fromisoformat, help="the first load time to keep"
    )
    add_command("keep-time-copy", _enable_time_sorted_copy)

    compact_parser = add_command("tidy", _compact)
    compact_parser.add_argument(
        "--below-gib", type=int, default=100, help="leave larger pieces alone"
    )
    compact_parser.add_argument("--keep-versions", type=int, default=10)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("eventstate").setLevel(logging.INFO)
    try:
        report_df = args.job(
            Store(spark or build_session("eventstate"), args.store), args
        )
    except (
        ConstraintError,
        ConflictError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(f"eventstate: {error}", file=sys.stderr)
        if isinstance(error, ConstraintError):
            error.violations.show(truncate=False)
        return 1
    if report_df is not None:
        report_df.show(truncate=False)
    return 0

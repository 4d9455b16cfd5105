"""Table maintenance: updates, deletes, compaction, snapshots and unreferenced file detection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate.functions.times import timestamp_lit
from eventstate.model import (
    DERIVED,
    LEDGER,
    RAW,
    STORED_STATE,
    TEXT,
    TIME,
    VISIT_KEY,
    Table,
)
from eventstate.operators.history import state_as_of
from eventstate.operators.merge import ACTION, DELETE, UPDATE
from eventstate.plans.merging import CONSOLIDATION, MergeResult, write_changes
from eventstate.plans.views import ENTITY_STATE, View
from eventstate.sources.access import with_copies
from eventstate.sources.files import Folder
from eventstate.sources.store import Run, Store
from eventstate.sources.tables import repartition_by_sort_key

COMPACT_LEDGER = replace(
    LEDGER, name="compact_ledger", namespace=DERIVED, key=(*VISIT_KEY, "event_type_id")
)
STATE_SNAPSHOTS = Table(
    "state_snapshots",
    DERIVED,
    {"as_of_ts": TIME, **STORED_STATE.types},
    key=("as_of_ts", "entity_id"),
    optional=("last_trip_id", "arrival_ts", "departure_ts"),
    sort_by=("entity_id",),
)


def update_where(
    store: Store,
    table: Table,
    condition: Column | str,
    assignments: Mapping[str, Column],
) -> MergeResult:
    """Update rows matching ``condition``. All expressions are evaluated on the pre-update row."""
    with store.run("update_where") as run:
        return write_changes(
            run, table, build_update_records(run, table, condition, assignments)
        )


def build_update_records(
    run: Run, table: Table, condition: Column | str, assignments: Mapping[str, Column]
) -> DataFrame:
    """Build the change records for an update without writing them."""
    if invalid_cols := set(assignments).difference(table.values):
        raise ValueError(
            f"{sorted(invalid_cols)} are not among the values of {table.name}"
        )
    matched_df = run.read_with_files(table).filter(condition)
    return matched_df.withColumns({**assignments, ACTION: F.lit(UPDATE)})


def delete_keys(store: Store, table: Table, keys_df: DataFrame) -> MergeResult:
    """Delete the rows whose key is in ``keys_df``."""
    with store.run("delete_keys") as run:
        return _delete(run, table, keys_df, "left_semi")


def remove_orphans(store: Store, view: View = ENTITY_STATE) -> MergeResult:
    """Delete target rows whose key is absent from the source. Merges never remove these rows."""
    with store.run("remove_orphans") as run:
        return _delete(run, view.target, run.read(view.source), "left_anti")


def _delete(run: Run, table: Table, keys_df: DataFrame, join_type: str) -> MergeResult:
    key_cols = list(table.key)
    deletes_df = run.read_with_files(table).join(
        keys_df.select(key_cols).distinct(), key_cols, join_type
    )
    null_values = dict.fromkeys(table.values, F.lit(None))
    return write_changes(
        run, table, deletes_df.withColumns({**null_values, ACTION: F.lit(DELETE)})
    )


def compact_ledger(store: Store) -> int:
    """Write the latest event per visit and type to ``COMPACT_LEDGER`` and return the row count.

    It yields the same state as the full ledger, even after more events are appended to both.
    """
    with store.run("compact_ledger") as run:
        latest_df = (
            run.read(LEDGER)
            .groupBy(*COMPACT_LEDGER.key)
            .agg(
                *(
                    F.max_by(name, "event_ts").alias(name)
                    for name in COMPACT_LEDGER.values
                )
            )
        )
        run.counts["written"] = run.replace(COMPACT_LEDGER, latest_df).size
    return run.counts["written"]


def consolidate_files(
    store: Store, table: Table, below_bytes: int | None = None, adopted: bool = True
) -> int:
    """Compact a table into fewer files, range-partitioned by its sort key.

    Appends and merges leave many small files with overlapping key ranges. After compaction, a
    refresh of a few keys reads and rewrites only the files whose ranges contain them.

    If ``below_bytes`` is set, only folders below that size are compacted, so routine maintenance
    does not rewrite the full history. In that mode, ``adopted=False`` also skips folders that the
    store did not write.
    """
    with store.run(CONSOLIDATION) as run, with_copies(run, table) as copies:
        for target in (table, *copies):
            input_paths = run.paths(target)
            if below_bytes is not None:
                candidates = (
                    path
                    for path in input_paths
                    if adopted or path.startswith(f"{store.root}/")
                )
                small_paths = [
                    p
                    for p in candidates
                    if Folder(run.spark, p).size_in_bytes() < below_bytes
                ]
                input_paths = small_paths if len(small_paths) > 1 else []
            if input_paths:
                df = run.read(target, input_paths)
                df = (
                    repartition_by_sort_key(df, target)
                    if table.sort_by
                    else df.hint("rebalance")
                )
                compacted = run.move(target, df)
                run.point(
                    target,
                    sorted(set(run.paths(target)) - set(input_paths)) + compacted.paths,
                )
                run.counts["written"] += compacted.size
    return run.counts["written"]


def backfill_snapshots(store: Store, timestamps: Iterable[datetime]) -> int:
    """Write the state as of each timestamp to its own partition of ``STATE_SNAPSHOTS``.

    Existing snapshots for the same timestamps are replaced; other partitions are preserved.
    """
    labels = {ts: f"{ts:%Y%m%dT%H%M%S%f}" for ts in timestamps}
    map_args = (
        arg for ts, label in labels.items() for arg in (timestamp_lit(ts), F.lit(label))
    )
    partitioned_table = replace(
        STATE_SNAPSHOTS, types={**STATE_SNAPSHOTS.types, "moment": TEXT}
    )
    partitions = {f"moment={label}" for label in labels.values()}
    with store.run("backfill_snapshots") as run:
        states_df = state_as_of(run.read(LEDGER), labels)
        states_df = states_df.withColumn(
            "moment", F.create_map(*map_args)[F.col("as_of_ts")]
        )
        written = run.write(partitioned_table, states_df, partition_by=["moment"])
        active_paths = [
            path
            for path in run.paths(STATE_SNAPSHOTS)
            if path.split("/")[-1] not in partitions
        ]
        for path in written.paths:
            written_partitions = partitions.intersection(
                Folder(run.spark, path).names()
            )
            active_paths += [f"{path}/{name}" for name in sorted(written_partitions)]
        run.point(STATE_SNAPSHOTS, active_paths)
        run.counts["written"] = written.size
    return written.size


def find_unreferenced_folders(store: Store, keep_versions: int = 1) -> list[str]:
    """Return the data folders not referenced by any of the latest ``keep_versions`` versions.

    These are left over from older versions and aborted runs. The library never deletes them. Before
    deleting them, make sure that no reader is using an older version and no job is writing.
    """
    if keep_versions < 1:
        raise ValueError("The newest version is always kept")
    snapshots = store.latest_snapshots(keep_versions)
    paths = {
        path
        for snapshot in snapshots
        for paths in snapshot.tables.values()
        for path in paths
    }
    referenced_names = {part for path in paths for part in path.split("/")}

    def list_children(parent: str) -> list[str]:
        return [f"{parent}/{name}" for name in Folder(store.spark, parent).names()]

    table_dirs = list_children(f"{store.root}/{RAW}") + list_children(
        f"{store.root}/{DERIVED}"
    )
    folders = (
        folder for table_dir in table_dirs for folder in list_children(table_dir)
    )
    return [
        folder for folder in folders if folder.split("/")[-1] not in referenced_names
    ]

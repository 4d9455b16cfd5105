"""The merge implementation shared by all refreshes.

A merge writes in two phases. It first writes the change records, which are counted during the write
and retained as a change feed. It then rewrites only the target files that contain changed rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventstate.functions.times import timestamp_lit
from eventstate.model import BIGINT, TEXT, TIME, Table
from eventstate.operators.integrity import (
    ConstraintError,
    any_null,
    check_primary_key,
    require_no_violations,
)
from eventstate.operators.joins import salted_join
from eventstate.operators.keys import KeySet
from eventstate.operators.merge import (
    ACTION,
    ALWAYS,
    DELETE,
    INSERT,
    UPDATE,
    CombineFn,
    apply_changes,
    to_change_records,
    classify_changes,
    filter_effective_changes,
)
from eventstate.plans.views import ViewSnapshot, View
from eventstate.sources.scratch import Staged
from eventstate.sources.store import FILE, Run, Snapshot, Store
from eventstate.sources.tables import (
    conform_to_schema,
    read_parquet,
    estimate_scan_partitions,
)

# The file compaction job, the only one that rewrites a table's files without changing any rows.
CONSOLIDATION = "consolidate_files"

CHANGE_NO = "change_no"

_COUNT_ACTIONS = {"inserted": INSERT, "updated": UPDATE, "deleted": DELETE}


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. ``changes`` holds each action and its new values (null on delete)."""

    changes: DataFrame
    inserted: int = 0
    updated: int = 0
    deleted: int = 0

    @property
    def affected(self) -> int:
        return self.inserted + self.updated + self.deleted


def last_changes_table(target: Table) -> Table:
    """Return the table that holds the records of the latest change to ``target``."""
    types = {CHANGE_NO: BIGINT, "run_ts": TIME, **target.types, ACTION: TEXT}
    key = (CHANGE_NO, *target.key)
    optional = (*target.optional, *target.values)
    return Table(f"{target.name}_changes", target.namespace, types, key, optional)


def change_feed(store: Store, target: Table, after_version: int = 0) -> DataFrame:
    """Return the change records of all merges, updates and deletes after ``after_version``.

    Each record has a ``run_ts`` and a ``change_no``. The latter increases with every change to the
    target regardless of clock time: it is derived from the run's base version, and only one run per
    base version can publish.

    Rebuilds and resets produce no change records. If one occurred in the version range,
    ``LookupError`` is raised and the consumer must reread the full target.
    """
    feed = last_changes_table(target)
    base_snapshot = (
        store.snapshot(after_version) if after_version else Snapshot(store.spark)
    )
    paths = []
    for before, after in pairwise(
        chain([base_snapshot], store.snapshots(after_version))
    ):
        change_paths = after.paths_since(before, feed)
        files_changed = after.paths(target) != before.paths(target)
        if files_changed and not change_paths and after.job != CONSOLIDATION:
            raise LookupError(
                f"{after.job} replaced {target.name} in version {after.version}"
            )
        paths += change_paths
    return read_parquet(store.spark, feed.schema, paths)


def replay_changes(store: Store, replica: Table, records: DataFrame) -> MergeResult:
    """Update a replica of a target using only records from the target's :func:`change_feed`.

    Records can be in any order, as only the highest ``change_no`` per key is applied. A high-water
    mark is published with the replica, and later calls skip records at or below it.
    """
    watermark_key = f"replayed:{replica.name}"
    with store.run("replay_changes") as run:
        pending = records.filter(
            F.col(CHANGE_NO) > (run.get_property(watermark_key) or 0)
        )
        record = F.max_by(
            F.struct(CHANGE_NO, *replica.values, ACTION), CHANGE_NO
        ).alias("record")
        with Staged(
            pending.groupBy(*replica.key).agg(record).select(*replica.key, "record.*")
        ) as latest:
            if latest.size:
                run.set_property(
                    watermark_key, latest.rows.agg(F.max(CHANGE_NO)).first()[0]
                )
            return merge_records(run, replica, latest)


def merge_records(run: Run, target: Table, records: Staged) -> MergeResult:
    """Merge change records, one per key, computed against a different state of the target."""
    keys = KeySet(records.rows.select(*target.key), records.size)
    return merge_rows(run, target, records.rows, f"{ACTION} != '{DELETE}'", keys)


def write_changes(run: Run, target: Table, records: DataFrame) -> MergeResult:
    """Apply change records. For updates and deletes, ``FILE`` must identify the old row's file.

    Raise ``ConstraintError`` and apply nothing if any record would leave a required column null.
    """
    if FILE not in records.columns:
        records = records.withColumn(FILE, F.lit(None).cast(TEXT))
    observation = Observation()
    violates_not_null = (F.col(ACTION) != DELETE) & any_null(target.required)
    observed = records.observe(
        observation,
        F.collect_set(FILE).alias("files"),
        F.count_if(violates_not_null).alias("incomplete"),
        *(
            F.expr(f"count_if({ACTION} = '{action}') AS {name}")
            for name, action in _COUNT_ACTIONS.items()
        ),
    )
    feed = last_changes_table(target)
    audit_columns = {
        CHANGE_NO: F.lit(run.base.version + 1),
        "run_ts": timestamp_lit(run.started),
    }
    written = run.move(
        feed, conform_to_schema(observed.withColumns(audit_columns), feed)
    )
    changes = _read_changes(run, target, written.paths)
    metrics = observation.get
    files = metrics.pop("files")
    if violation_count := metrics.pop("incomplete"):
        message = (
            f"Changes to {target.name} lack a required value ({violation_count} found)"
        )
        raise ConstraintError(message, changes.filter(violates_not_null))
    if written.size:
        run.point(feed, written.paths)
        extra_partitions = (
            estimate_scan_partitions(changes) * metrics["inserted"] // written.size
        )
        merge_fn = partial(apply_changes, records=changes, table=target)
        run.rewrite_files(
            target, files, merge_fn, extra_partitions, metrics["inserted"]
        )
    run.counts.update(metrics, affected=written.size)
    return MergeResult(changes, **metrics)


def merge_rows(
    run: Run,
    target: Table,
    source: DataFrame,
    live_condition: str = ALWAYS,
    scope: KeySet | None = None,
    rewrite_equal: bool = False,
    combine: CombineFn | None = None,
) -> MergeResult:
    """Merge a source with one row per key. Pass its keys as ``scope`` to filter the target scan."""
    if scope is not None and not scope.size:
        run.counts.update(affected=0)
        return MergeResult(_read_changes(run, target, []))
    run.rely_on(target)
    existing = run.read_with_files(target)
    if scope is not None:
        existing = scope.restrict(existing)
    diff = classify_changes(
        existing, source, target, live_condition, rewrite_equal, combine
    )
    return write_changes(
        run, target, to_change_records(filter_effective_changes(diff), target, FILE)
    )


def derive_rows(view: View, source: DataFrame, keys: KeySet | None = None) -> DataFrame:
    """Compute the view's rows for ``keys`` (default: all) from each key's full history.

    New events alone are not enough, because a cancellation can make any older trip current again.
    If a key yields multiple rows, raise ``ConstraintError`` with all the duplicate rows.
    """
    rows = view.derive(source) if keys is None else keys.restrict(source, view.derive)
    if view.unique:
        return rows
    rows = Staged(rows).rows
    duplicates = salted_join(
        rows, check_primary_key(rows, view.key), view.key, "left_semi"
    )
    require_no_violations(
        duplicates, f"The source of {view.target.name} has several rows for one key"
    )
    return rows


@contextmanager
def derived_once(store: Store, view: View) -> Iterator[View]:
    """Yield the view with its rows materialized, so jobs in the ``with`` block can reuse them.

    Published files are immutable, so the rows stay valid while the source's paths are unchanged. A
    job that sees different paths recomputes its rows from the source.
    """
    snapshot = store.snapshot()
    with Staged(derive_rows(view, snapshot.read(view.source))) as staged:
        yield replace(
            view, derived=ViewSnapshot(staged.rows, snapshot.paths(view.source))
        )


def current_rows(run: Run, view: View, keys: KeySet | None = None) -> DataFrame:
    """Return the view's rows for ``keys`` (default: all) as of the run's version of the source."""
    materialized = view.shared_rows(run.paths(view.source))
    if materialized is None:
        return derive_rows(view, run.read(view.source), keys)
    return materialized if keys is None else keys.restrict(materialized)


def merge_view(
    run: Run, view: View, keys: KeySet | None = None, rewrite_equal: bool = False
) -> MergeResult:
    """Compute the view's rows for ``keys`` (default: all) and merge them into its target."""
    rows = current_rows(run, view, keys)
    return merge_rows(run, view.target, rows, view.live, keys, rewrite_equal)


def merge_affected_keys(run: Run, view: View, rows: DataFrame) -> MergeResult:
    """Refresh the view's target for the keys present in ``rows``."""
    with KeySet.staged(rows.select(*view.key)) as keys:
        return merge_view(run, view, keys)


def _read_changes(run: Run, target: Table, paths: list[str]) -> DataFrame:
    return run.read(last_changes_table(target), paths).drop(CHANGE_NO, "run_ts")

"""Appends, updates and upserts that validate all declared constraints before writing.

Unlike the loaders, which quarantine invalid rows and continue, these writes are all-or-nothing. One
invalid row rejects the whole write, which changes nothing and reports violation counts per rule.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate.model import Table
from eventstate.operators.integrity import any_null, beyond_limits, check_foreign_key
from eventstate.operators.keys import KeySet
from eventstate.operators.merge import ACTION
from eventstate.plans.merging import merge_rows, write_changes
from eventstate.plans.upkeep import build_update_records
from eventstate.sources.access import append_rows
from eventstate.sources.scratch import Staged
from eventstate.sources.store import FILE, Run, Store
from eventstate.sources.tables import conform_to_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The input row count and the violation count per constraint. A row can violate several.

    ``key_rows`` counts rows whose key has no nulls and is either duplicated in the input or, for an
    append, already in the table.
    """

    offered_rows: int
    null_rows: int
    limit_rows: int
    reference_rows: int
    key_rows: int

    @property
    def is_accepted(self) -> bool:
        return not (
            self.null_rows or self.limit_rows or self.reference_rows or self.key_rows
        )


def checked_append(store: Store, table: Table, rows: DataFrame) -> ValidationResult:
    """Append ``rows`` to the table only if every row passes validation."""
    with store.run("checked_append") as run, Staged(
        conform_to_schema(rows, table)
    ) as staged:
        result = _validate_rows(run, table, staged, needs_free_keys=True)
        if result.is_accepted:
            run.counts["appended"] = append_rows(run, table, staged.rows).size
    return result


def checked_upsert(store: Store, table: Table, rows: DataFrame) -> ValidationResult:
    """Upsert ``rows`` by key only if every row passes validation."""
    with store.run("checked_upsert") as run, Staged(
        conform_to_schema(rows, table)
    ) as staged:
        result = _validate_rows(run, table, staged)
        if result.is_accepted:
            keys = KeySet(staged.rows.select(*table.key), staged.size)
            merge_rows(run, table, staged.rows, scope=keys)
    return result


def checked_update(
    store: Store, table: Table, condition: Column | str, values: Mapping[str, Column]
) -> ValidationResult:
    """Update the rows matching ``condition`` only if every updated row passes validation."""
    with store.run("checked_update") as run:
        updates = build_update_records(run, table, condition, values)
        with Staged(conform_to_schema(updates, table, ACTION, FILE)) as staged:
            result = _validate_rows(run, table, staged)
            if result.is_accepted:
                write_changes(run, table, staged.rows)
    return result


def _validate_rows(
    run: Run, table: Table, staged: Staged, needs_free_keys: bool = False
) -> ValidationResult:
    """Count constraint violations. Staging ensures the validated rows are the ones published."""
    violation_counts = F.count_if(any_null(table.required)), F.count_if(
        beyond_limits(table)
    )
    orphan_count = 0
    if table.references:
        run.rely_on(table.references)
        parent = run.read(table.references)
        orphan_count = check_foreign_key(
            staged.rows, parent, table.references.key
        ).count()
    existing = run.read(table, None if needs_free_keys else [])
    conflict_count = (
        _count_key_conflicts(staged, existing, list(table.key)) if table.key else 0
    )
    result = ValidationResult(
        staged.size,
        *staged.rows.agg(*violation_counts).first(),
        orphan_count,
        conflict_count,
    )
    if not result.is_accepted:
        log.warning("%s of %s is refused: %s", run.job, table.name, result)
    return result


def _count_key_conflicts(staged: Staged, existing: DataFrame, key: list[str]) -> int:
    input_keys = staged.rows.select(key).filter(~any_null(key))
    existing_keys = KeySet(input_keys, staged.size).restrict(existing.select(key))
    all_keys = input_keys.withColumn("offers", F.lit(1)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    key_counts = all_keys.groupBy(key).agg(
        F.count("*").alias("uses"), F.count("offers").alias("offers")
    )
    return (
        key_counts.filter("uses > 1").selectExpr("coalesce(sum(offers), 0)").first()[0]
    )

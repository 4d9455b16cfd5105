"""Keyed merge built from plain joins: classify changes, apply them, and report on the result.

=============  ======================  =========
In the target  Source row              Action
=============  ======================  =========
no             live                    insert
yes            live, values differ     update
yes            live, values equal      unchanged
yes            not live                delete
no             not live                skip
yes            absent                  keep
=============  ======================  =========

Target rows not matched by the source are kept, so it is safe to merge a subset of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate.model import Table
from eventstate.sources.tables import conform_to_schema

ACTION = "merge_action"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"
SKIP = "skip"
KEEP = "keep"
NONE = "none"

ALWAYS = "true"

# Maps (column name, target value, source value) to the merged value.
CombineFn = Callable[[str, Column, Column], Column]

_DRIFT_KINDS = {INSERT: "missing", DELETE: "extra", KEEP: "orphan", UPDATE: "stale"}


def classify_changes(
    target: DataFrame,
    source: DataFrame,
    table: Table,
    live_condition: str = ALWAYS,
    rewrite_unchanged: bool = False,
    combine: CombineFn | None = None,
) -> DataFrame:
    """Return one row per key on either side, with ``old`` and ``new`` structs and the merge action.

    Source values are cast to the table's declared types and compared with null-safe equality.
    ``live_condition`` is a SQL predicate on a source row. With ``rewrite_unchanged``, every live
    match is an update. With ``combine``, new values are computed from both sides instead of taken
    from the source. Columns of ``target`` outside the declared schema pass through in ``old``.
    """
    non_key_cols = [name for name in target.columns if name not in table.key]
    old_df = target.select(*table.key, F.struct(*non_key_cols).alias("old"))
    extra_cols = (name for name in source.columns if name not in table.columns)
    new_df = conform_to_schema(source, table, *extra_cols).select(
        *table.key,
        F.struct(*table.values).alias("new"),
        F.expr(f"({live_condition}) IS TRUE AS is_live"),
    )
    in_target = F.isnotnull("old")
    is_unchanged = F.struct(*(f"old.{name}" for name in table.values)) == F.col("new")
    action = (
        F.when(F.isnull("new"), KEEP)
        .when(~F.col("is_live"), F.when(in_target, DELETE).otherwise(SKIP))
        .when(~in_target, INSERT)
        .when(is_unchanged, UPDATE if rewrite_unchanged else UNCHANGED)
        .otherwise(UPDATE)
    )
    joined_df = new_df.join(old_df, list(table.key), "full")
    if combine:
        values = (
            combine(n, F.col("old")[n], F.col("new")[n]).alias(n) for n in table.values
        )
        joined_df = joined_df.withColumn(
            "new", F.when(F.isnotnull("new"), F.struct(*values))
        )
    return joined_df.select(*table.key, "old", "new", "is_live", action.alias(ACTION))


def filter_effective_changes(classified_df: DataFrame) -> DataFrame:
    """Filter classified rows to inserts, updates and deletes."""
    # Requiring a source row lets Spark optimize the full outer join into a left join.
    return classified_df.filter(
        F.isnotnull("is_live") & F.col(ACTION).isin(INSERT, UPDATE, DELETE)
    )


def to_change_records(changes: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Flatten effective changes into the key, new values (null for deletes) and merge action."""
    masked_df = changes.withColumn("new", F.when(F.col(ACTION) != DELETE, F.col("new")))
    return masked_df.select(
        *table.key, "new.*", ACTION, *(f"old.{name}" for name in extra_cols)
    )


def apply_changes(target: DataFrame, records: DataFrame, table: Table) -> DataFrame:
    """Return ``target`` with the upserts and deletes in ``records`` applied."""
    upserts = records.filter(F.col(ACTION) != DELETE).select(*table.columns)
    return upserts.unionByName(delete_keys(target, records, table.key))


def delete_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Drop the rows of ``df`` whose key appears in ``keys_df``."""
    return df.join(keys_df.select(*key_cols), list(key_cols), "left_anti")


def label_with_actions(
    merged_df: DataFrame, records: DataFrame, table: Table
) -> DataFrame:
    """Return every key present before or after a merge, with its final values and merge action."""
    is_delete = F.col(ACTION) == DELETE
    actions = records.filter(~is_delete).select(*table.key, ACTION)
    labeled_df = merged_df.join(actions, list(table.key), "left")
    return labeled_df.fillna({ACTION: NONE}).unionByName(records.filter(is_delete))


def differing_columns(table: Table) -> Column:
    """Return the comma-separated names of the columns that differ between ``old`` and ``new``."""
    names = (
        F.expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in table.values
    )
    return F.concat_ws(",", *names)


def audit_drift(
    target: DataFrame, source: DataFrame, table: Table, live_condition: str = ALWAYS
) -> DataFrame:
    """Reconcile a target against its full source and return each drifted key with its drift kind.

    The kinds are ``missing`` (should be in the target), ``extra`` (no longer live), ``orphan`` (not
    in the source) and ``stale``, for which ``changed_columns`` lists the mismatched columns.
    """
    kind_by_action = F.create_map(
        *(F.lit(text) for pair in _DRIFT_KINDS.items() for text in pair)
    )
    drift_df = classify_changes(target, source, table, live_condition).filter(
        F.col(ACTION).isin(*_DRIFT_KINDS)
    )
    return drift_df.select(
        *table.key,
        kind_by_action[F.col(ACTION)].alias("drift_kind"),
        F.when(F.col(ACTION) == UPDATE, differing_columns(table)).alias(
            "changed_columns"
        ),
    )

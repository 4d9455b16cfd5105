"""Dry runs and benchmarks for comparing refresh strategies."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate.functions.times import timestamp_lit
from eventstate.model import LEDGER, QUEUE, STORED_STATE
from eventstate.operators.merge import (
    ACTION,
    DELETE,
    INSERT,
    KEEP,
    SKIP,
    UNCHANGED,
    UPDATE,
    classify_changes,
)
from eventstate.operators.state import HAS_ARRIVAL, latest_state, onsite_count
from eventstate.plans import refresh
from eventstate.plans.parameters import set_cursor
from eventstate.plans.queue import drain_queue
from eventstate.plans.views import ENTITY_STATE
from eventstate.sources.files import ManagedFolder
from eventstate.sources.scratch import scratch_root
from eventstate.sources.store import Snapshot, Store
from eventstate.sources.tables import create_dataframe

_COUNT_ACTIONS = {
    "inserted": INSERT,
    "updated": UPDATE,
    "deleted": DELETE,
    "unchanged": UNCHANGED,
    "skipped": SKIP,
    "kept": KEEP,
}


def preview_strategies(snapshot: Snapshot, since: datetime) -> DataFrame:
    """Return dry-run row counts per merge strategy and action, computed from a single diff."""
    states_df = latest_state(snapshot.read(LEDGER))
    action_counts_df = (
        classify_changes(
            snapshot.read(STORED_STATE), states_df, STORED_STATE, HAS_ARRIVAL
        )
        .join(
            snapshot.read(QUEUE).withColumn("is_queued", F.lit(True)),
            "entity_id",
            "left",
        )
        .groupBy(
            ACTION,
            "is_queued",
            F.isnotnull("old").alias("is_stored"),
            (F.col("new.last_event_ts") > timestamp_lit(since)).alias("is_recent"),
        )
        .count()
    )
    out_of_scope_action = f"if(is_stored, '{KEEP}', NULL)"
    actions = {
        "merge_all": f"if({ACTION} = '{UNCHANGED}', '{UPDATE}', {ACTION})",
        "merge_changed": ACTION,
        "merge_since": f"if(is_recent, {ACTION}, {out_of_scope_action})",
        "refresh_keys": f"if(is_queued, {ACTION}, {out_of_scope_action})",
    }

    def build_counts_struct(strategy: str) -> Column:
        count_exprs = (
            F.expr(
                f"coalesce(sum(count) FILTER (WHERE {strategy} = '{action}'), 0) AS {name}"
            )
            for name, action in _COUNT_ACTIONS.items()
        )
        return F.struct(F.lit(strategy).alias("strategy"), *count_exprs)

    return (
        action_counts_df.withColumns(
            {strategy: F.expr(action) for strategy, action in actions.items()}
        )
        .agg(F.array(*map(build_counts_struct, actions)).alias("rows"))
        .select(F.inline("rows"))
        .withColumn("affected", F.expr("inserted + updated + deleted"))
    )


def benchmark_strategies(snapshot: Snapshot, since: datetime) -> DataFrame:
    """Run each strategy on its own temporary store clone and return row counts and timings.

    The incremental refresh starts from ``since`` and then reruns with no new data. ``row_count`` is
    the number of rows written or affected, or the query result for the two on-site counts.
    """
    spark = snapshot.spark
    # This query also warms up Spark, so the first strategy's timing excludes the startup cost.
    max_event_ts = (
        latest_state(snapshot.read(LEDGER)).agg(F.max("last_event_ts")).first()[0]
        or since
    )
    first_key = snapshot.read(QUEUE).agg(F.min("entity_id")).first()[0]

    def run_incremental(store: Store) -> int:
        return refresh.refresh_incremental(store, max_event_ts).affected

    trials: list[dict[str, Callable[[Store], int]]] = [
        {
            "refresh_full": refresh.refresh_full,
            "onsite_count_stored": lambda s: onsite_count(s.read(STORED_STATE)).first()[
                0
            ],
            "onsite_count_live": lambda s: onsite_count(
                latest_state(s.read(LEDGER))
            ).first()[0],
        },
        {"merge_all": lambda store: refresh.merge_all(store).affected},
        {"merge_changed": lambda store: refresh.merge_changed(store).affected},
        {
            "refresh_incremental": run_incremental,
            "refresh_incremental_idle": run_incremental,
        },
        {"drain_queue": lambda store: drain_queue(store).merge.affected},
        {"refresh_key": lambda store: refresh.refresh_key(store, first_key).affected},
    ]
    table_paths = {
        table: snapshot.paths(table) for table in (LEDGER, STORED_STATE, QUEUE)
    }
    timings = []
    for trial in trials:
        folder = ManagedFolder(spark, f"{scratch_root(spark)}/trials")
        trial_store = Store(spark, folder.path).adopt(table_paths)
        if run_incremental in trial.values():
            set_cursor(trial_store, ENTITY_STATE.cursor, since)
        for strategy, job in trial.items():
            start_time = perf_counter()
            timings.append((strategy, job(trial_store), perf_counter() - start_time))
        folder.remove()
    return create_dataframe(
        spark, timings, "strategy string, row_count bigint, seconds double"
    )

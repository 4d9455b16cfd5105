"""Shared reference dates, temporary stores and reporting helpers for the predefined queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.model import DERIVED, EVENT_TYPES, QUEUE, RAW, STORED_STATE, Table
from eventstate.operators.merge import label_with_actions
from eventstate.plans.merging import MergeResult
from eventstate.plans.setup import setup_store
from eventstate.sources.scratch import new_scratch_path
from eventstate.sources.store import Store
from eventstate.sources.tables import read_parquet, read_table, table_path

# Fixed "current" time for the queries, and the start of the preceding week.
NOW = datetime(2024, 7, 1)
LAST_WEEK = datetime(2024, 6, 24)


def clone_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store as a zero-copy clone of the given tables in ``data_dir``."""
    store = Store(spark, new_scratch_path(spark, "store"))
    return store.adopt({table: [table_path(data_dir, table)] for table in tables})


def create_store(
    spark: SparkSession, data_dir: str, catalog_name: str | None = None
) -> Store:
    """Initialize a new store with the event types from ``data_dir``."""
    event_types_df = read_table(spark, data_dir, EVENT_TYPES)
    return setup_store(
        spark, new_scratch_path(spark, "store"), event_types_df, catalog_name
    )


@contextmanager
def catalogued_store(spark: SparkSession, data_dir: str) -> Iterator[Store]:
    """Yield a new store with its own catalog namespaces, which are dropped on exit."""
    store = create_store(spark, data_dir, f"store_{uuid4().hex}")
    try:
        yield store
    finally:
        for namespace in (RAW, DERIVED):
            spark.sql(f"DROP NAMESPACE {store.catalog().qualified(namespace)} CASCADE")


def target_with_merge_actions(store: Store, merge_result: MergeResult) -> DataFrame:
    """Return the merged target plus the rows just deleted, each with its ``merge_action``."""
    return label_with_actions(
        store.read(STORED_STATE), merge_result.changes, STORED_STATE
    )


def queue_with_new_key_flag(store: Store) -> DataFrame:
    """Return a cloned store's queue, flagging keys appended since cloning as ``newly_queued``."""
    initial = store.snapshot(1)
    latest = store.snapshot()
    added_df = read_parquet(
        store.spark, QUEUE.schema, latest.paths_since(initial, QUEUE)
    )
    existing_df = initial.read(QUEUE).withColumn("newly_queued", F.lit(False))
    return existing_df.unionByName(added_df.withColumn("newly_queued", F.lit(True)))


def row_count(df: DataFrame, table: Table) -> DataFrame:
    """Return a single row with the table name and the row count of ``df``."""
    return df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS row_count")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)

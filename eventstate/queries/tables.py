"""Queries that create, reset and populate a store's tables and register them in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.model import DERIVED, EVENT_TYPES, LEDGER, QUEUE, STORED_STATE
from eventstate.plans import queue, refresh, setup
from eventstate.queries.common import (
    catalogued_store,
    row_count,
    union_all,
    clone_store,
)
from eventstate.queries.rules_sql import rebuild_sql, state_sql
from eventstate.queries.state import DRIFT_AUDIT_SQL
from eventstate.sources.scratch import new_scratch_path
from eventstate.sources.tables import read_table, table_path


def setup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store with its namespaces and views, reset it in place, and return row counts."""
    with catalogued_store(spark, data_dir) as store:
        event_types_df = read_table(spark, data_dir, EVENT_TYPES)
        snapshot = setup.setup_store(spark, store.root, event_types_df).snapshot()
    return union_all(
        row_count(snapshot.read(table), table) for table in setup.CORE_TABLES
    )


SETUP_STORE_SQL = """
    SELECT 'event_types' AS table_name, count(*) AS row_count FROM event_types
    UNION ALL
    VALUES ('job_parameters', 1), ('event_ledger', 0), ('stored_state', 0), ('refresh_queue', 0)
"""


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated store and return table row counts for the versions before and after."""
    store = clone_store(spark, data_dir, *setup.CORE_TABLES)
    setup.setup_store(spark, store.root, store.read(EVENT_TYPES))
    return union_all(
        row_count(snapshot.read(table), table).withColumn(
            "version", F.lit(snapshot.version).cast("bigint")
        )
        for snapshot in store.snapshots()
        for table in setup.CORE_TABLES
    )


RESET_TABLES_SQL = " UNION ALL ".join(
    [
        f"SELECT *, 2::BIGINT AS version FROM ({SETUP_STORE_SQL})",
        *(
            f"SELECT '{table.name}', count(*), 1 FROM {table.name}"
            for table in setup.CORE_TABLES
        ),
    ]
)


def seed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a store with the standard event types and count the ledger's events by type.

    A null ``code`` marks a type that must be added before the ledger can be loaded into the store.
    """
    event_types_df = setup.setup_store(spark, new_scratch_path(spark, "store")).read(
        EVENT_TYPES
    )
    counts_df = read_table(spark, data_dir, LEDGER).groupBy("event_type_id").count()
    return event_types_df.join(counts_df, "event_type_id", "full").selectExpr(
        "event_type_id", "code", "coalesce(count, 0) AS event_count"
    )


SEED_VALUES_SQL = """
    SELECT event_type_id::BIGINT AS event_type_id, code, count(entity_id) AS event_count
    FROM (VALUES (1, 'ARRIVE'), (2, 'CAN_ARRIVE'), (3, 'LEAVE'), (4, 'CAN_LEAVE'))
         seeded(event_type_id, code)
    FULL JOIN event_ledger USING (event_type_id) GROUP BY ALL
"""


def define_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the state view in the catalog, then populate the ledger and read the view."""
    with catalogued_store(spark, data_dir) as store:
        store.adopt({LEDGER: [table_path(data_dir, LEDGER)]})
        return spark.table(store.catalog().qualified(DERIVED, setup.STATE_VIEW))


DEFINE_VIEW_SQL = state_sql()


def append_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing entity states without modifying existing rows, and return the target."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE)
    refresh.insert_missing(store)
    return store.read(STORED_STATE)


APPEND_SELECT_SQL = f"""
    SELECT * FROM stored_state
    UNION ALL SELECT * FROM ({rebuild_sql()}) ANTI JOIN stored_state USING (entity_id)
"""


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the queue, reload it with the entities a merge would change, and return it."""
    store = clone_store(spark, data_dir, LEDGER, STORED_STATE, QUEUE)
    queue.rebuild_queue(store)
    return store.read(QUEUE)


TRUNCATE_RELOAD_SQL = (
    f"SELECT entity_id FROM ({DRIFT_AUDIT_SQL}) WHERE drift_kind != 'orphan'"
)

"""Create or reset a store."""

from __future__ import annotations

from uuid import uuid4
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from eventstate.model import (
    ARRIVE,
    CANCEL_ARRIVE,
    CANCEL_LEAVE,
    DERIVED,
    EVENT_TYPES,
    INITIAL_CURSOR,
    LEAVE,
    LEDGER,
    PARAMETERS,
    QUEUE,
    RAW,
    STORED_STATE,
)
from eventstate.operators.integrity import require_keys_and_values
from eventstate.operators.state import latest_state_sql
from eventstate.plans.parameters import write_cursor
from eventstate.plans.views import ENTITY_STATE
from eventstate.sources.catalog import Catalog
from eventstate.sources.clock import SITE_ZONE
from eventstate.sources.store import CATALOG_NAME, Store
from eventstate.sources.tables import create_dataframe

CORE_TABLES = (EVENT_TYPES, LEDGER, STORED_STATE, PARAMETERS, QUEUE)
STATE_VIEW = "latest_state"

# Store property regenerated on every setup so that streams restart from scratch after a reset.
GENERATION = "generation"

# Event types supported by the state rules, as (id, code, description).
STANDARD_EVENT_TYPES = (
    (ARRIVE, "ARRIVE", "The entity came to the site"),
    (CANCEL_ARRIVE, "CAN_ARRIVE", "Earlier arrivals of this entity and trip are void"),
    (LEAVE, "LEAVE", "The entity left the site"),
    (CANCEL_LEAVE, "CAN_LEAVE", "Earlier departures of this entity and trip are void"),
)


def setup_store(
    spark: SparkSession,
    root: str,
    event_types_df: DataFrame | None = None,
    catalog_name: str | None = None,
    time_zone: str | None = None,
) -> Store:
    """Create or reset the store at ``root`` with the core tables, event types and initial cursor.

    If ``catalog_name`` is set, the tables are also registered as views in the ``<name>_raw`` and
    ``<name>_derived`` namespaces and kept in sync with later changes. The
    ``<name>_derived.latest_state`` view computes the state directly from the ledger.
    See :func:`set_site_zone` for ``time_zone``.

    A reset deletes no files, so earlier versions remain readable. It preserves the catalog name
    and time zone unless new values are provided.
    """
    if event_types_df is None:
        event_types_df = create_dataframe(
            spark, STANDARD_EVENT_TYPES, EVENT_TYPES.schema
        )
    require_keys_and_values(event_types_df, EVENT_TYPES)
    store = Store(spark, root)
    with store.run("setup_store", create=True) as run:
        catalog_name = catalog_name or run.base.properties.get(CATALOG_NAME)
        time_zone = time_zone or run.base.clock.zone
        run.clear()
        run.set_property(GENERATION, uuid4().hex)
        if catalog_name:
            run.set_property(CATALOG_NAME, catalog_name)
        if time_zone:
            run.set_property(SITE_ZONE, ZoneInfo(time_zone).key)
        for table in CORE_TABLES:
            run.point(table, [])
        run.replace(EVENT_TYPES, event_types_df)
        write_cursor(run, ENTITY_STATE.cursor, INITIAL_CURSOR)
    if catalog := store.catalog():
        _define_state_view(catalog)
    return store


def set_site_zone(store: Store, time_zone: str) -> None:
    """Set the time zone the site's gates use for event timestamps, e.g. ``America/New_York``.

    All jobs on the store then use it for the current time, regardless of host or session time zone.
    """
    with store.run("set_site_zone") as run:
        run.set_property(SITE_ZONE, ZoneInfo(time_zone).key)


def restore_views(store: Store) -> None:
    """Recreate the store's views in a session catalog where they are missing or stale."""
    catalog = store.catalog()
    if catalog is None:
        raise ValueError(f"The store at {store.root} was set up without a catalog name")
    snapshot = store.snapshot()
    for table in CORE_TABLES:
        catalog.expose(table, snapshot.paths(table))
    _define_state_view(catalog)


def _define_state_view(catalog: Catalog) -> None:
    catalog.define_view(
        DERIVED, STATE_VIEW, latest_state_sql(catalog.qualified(RAW, LEDGER.name))
    )

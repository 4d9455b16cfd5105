"""Definitions of the materialized views maintained by refresh jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.model import LEDGER, QUEUE, STORED_STATE, Table
from eventstate.operators.history import Period, states_by_run
from eventstate.operators.merge import ALWAYS
from eventstate.operators.state import HAS_ARRIVAL, latest_state


@dataclass(frozen=True)
class ViewSnapshot:
    """A view's ``rows`` for all keys, precomputed from the source data in ``paths``."""

    rows: DataFrame
    paths: Sequence[str]


@dataclass(frozen=True)
class View:
    """A materialized view: a ``target`` table derived from an append-only ``source``.

    The output of ``derive`` for a target key must depend only on the source rows with that key.
    This allows a refresh to process a subset of keys.
    """

    source: Table
    target: Table
    derive: Callable[[DataFrame], DataFrame]
    # Source timestamp column used by cursors and lookback windows.
    time: str
    # Name of the cursor in the job parameters.
    cursor: str
    # Table of keys pending a refresh.
    queue: Table
    # SQL predicate on derived rows; only matching rows are stored.
    live: str = ALWAYS
    # Whether ``derive`` guarantees one row per key. If not, every refresh validates uniqueness.
    unique: bool = False
    # Optional fast path for backfilling multiple incremental refreshes; see ``states_by_run``.
    derive_runs: Callable[[DataFrame, Sequence[Period], str], DataFrame] | None = None
    # Precomputed rows shared across jobs while the source is unchanged; see ``derived_once``.
    derived: ViewSnapshot | None = None

    @property
    def key(self) -> list[str]:
        return list(self.target.key)

    def shared_rows(self, paths: Sequence[str]) -> DataFrame | None:
        """Return the precomputed rows if they were derived from ``paths``, otherwise ``None``."""
        return (
            self.derived.rows if self.derived and self.derived.paths == paths else None
        )


ENTITY_STATE = View(
    source=LEDGER,
    target=STORED_STATE,
    derive=latest_state,
    time="event_ts",
    cursor="last_load_date",
    queue=QUEUE,
    live=HAS_ARRIVAL,
    unique=True,
    derive_runs=states_by_run,
)

# Variant for a bulk-loaded ledger that shuffles far less data at the cost of a second scan.
CLUSTERED_ENTITY_STATE = replace(
    ENTITY_STATE, derive=partial(latest_state, arranged=True)
)


def latest_row_view(
    source: Table, target: Table, time_col: str, tiebreakers: Sequence[str] = ()
) -> View:
    """Build a view of the latest source row per key, ordered by ``time_col``.

    Ties go to the highest ``tiebreakers`` values. Rows with a null key or timestamp are dropped.
    """
    order_cols = [time_col, *tiebreakers]
    payload_cols = [name for name in target.values if name not in order_cols]

    def get_latest_rows(df: DataFrame) -> DataFrame:
        valid_df = df.dropna(subset=[*target.key, time_col])
        latest_df = valid_df.groupBy(*target.key).agg(
            F.max(F.struct(*order_cols, *payload_cols)).alias("row")
        )
        return latest_df.select(*target.key, "row.*")

    key_types = {name: target.types[name] for name in target.key}
    queue = Table(f"{target.name}_queue", target.namespace, key_types, target.key)
    return View(
        source,
        target,
        get_latest_rows,
        time_col,
        f"{target.name}_cursor",
        queue,
        unique=True,
    )
